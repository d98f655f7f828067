"""Count words and stems in texts, and learn which of them predict a document class.

A *term* is a whole lowercase word, such as ``idiot``, or a word prefix, such as ``idio*``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, xxhash64

from keywarden.functions.columns import total
from keywarden.llm.arrays import iter_batch_slices, value_counts
from keywarden.sources.scratch import stage

STEM_LENGTHS = range(4, 9)

MAX_CANDIDATES = 20_000

# Cap on a term's count per document, and the number of matches that fully covers a document.
_MIN_SIGNIFICANT_COUNT = 3

_CANDIDATES_PER_DOCUMENT = 100


class TermCounts(NamedTuple):
    """Sparse term counts: text ``rows[i]`` contains term ``terms[i]`` ``counts[i]`` times.

    ``words`` holds each text's word count. A word can match several terms: the j-th matching word
    is in text ``word_rows[j]`` and matches the terms ``word_terms[j]``, padded with -1.
    """

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    word_rows: np.ndarray
    word_terms: np.ndarray

    def hits(self, term_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that match any term selected by ``term_mask``."""
        is_match = np.append(term_mask, False)[self.word_terms].any(axis=1)
        return np.bincount(self.word_rows[is_match], minlength=len(self.words))


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[TermCounts, pa.Array]:
    """Count the terms in ``vocabulary`` (default: all), and return the counts and vocabulary."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", ""
    )
    lengths = pc.utf8_length(words)
    forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    forms = pa.concat_arrays(forms)
    vocabulary = forms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, len(words)).T

    word_ids = tokens.indices.to_numpy()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    match_indices = np.flatnonzero((term_ids >= 0).any(axis=1)[word_ids])
    rows = rows[match_indices]
    terms = term_ids[word_ids[match_indices]]
    pairs, counts = value_counts((rows[:, None] << 32 | terms)[terms >= 0])
    word_counts = pc.list_value_length(token_lists).to_numpy()
    return (
        TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts, word_counts, rows, terms),
        vocabulary,
    )


def learn_lexicon(examples: DataFrame, max_terms: int = 500) -> dict[str, float]:
    """Learn terms that predict label 1 in ``(text, label)`` examples, mapped to their precision.

    Duplicates of a document would make all its rare words look predictive. Terms are therefore
    selected greedily from the most significant candidates, each to cover documents that earlier
    terms leave uncovered. ``examples`` must be a bounded sample, because a few values per positive
    example are collected to the driver.
    """
    candidates = _select_significant_terms(examples)
    vocabulary = candidates["term"].combine_chunks()

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], 1 << 21):
                freqs, _ = count_terms(batch["text"][chunk], vocabulary)
                rank_in_doc = np.arange(len(freqs.rows)) - np.searchsorted(
                    freqs.rows, freqs.rows
                )
                columns = [
                    batch["id"][chunk].take(freqs.rows),
                    freqs.terms,
                    freqs.counts,
                ]
                matches = pa.record_batch(columns, ["id", "term", "count"])
                yield matches.filter(rank_in_doc < _CANDIDATES_PER_DOCUMENT)

    positives = examples.filter("label = 1").select(
        xxhash64("text").alias("id"), "text"
    )
    matches = positives.mapInArrow(
        find_matches, "id bigint, term bigint, count bigint"
    ).toArrow()
    ids, terms, counts = (column.to_numpy() for column in matches.columns)
    doc_ids, rows = np.unique(ids, return_inverse=True)
    uncovered = np.full(len(doc_ids), _MIN_SIGNIFICANT_COUNT)
    n_pos, n_neg = (candidates[name].to_numpy() for name in ("positive", "negative"))

    # Among terms with similar coverage, the longest is least likely to match harmless words.
    length_bonus = 1 + pc.utf8_length(vocabulary).to_numpy() / 200
    lexicon, costs = {}, n_neg * 1.0
    while len(lexicon) < min(max_terms, len(vocabulary)):
        coverage = np.minimum(counts, uncovered[rows])
        gains = np.bincount(terms, coverage, len(vocabulary)) - costs
        best = (gains * length_bonus).argmax()
        if gains[best] <= _MIN_SIGNIFICANT_COUNT:
            break
        lexicon[vocabulary[best].as_py()] = n_pos[best] / (
            n_pos[best] + n_neg[best] + 1
        )
        uncovered[rows[terms == best]] -= coverage[terms == best]
        costs[best] = np.inf
    return lexicon


def count_occurrences_by_label(
    examples: DataFrame, terms: Iterable[str]
) -> dict[str, tuple[int, int]]:
    """Count each term's occurrences under label 1 and label 0, omitting terms that never occur."""
    counts = _count_terms_by_label(examples, pa.array(terms, pa.string())).collect()
    return {
        row.term: (row.positive, row.negative)
        for row in counts
        if row.positive + row.negative
    }


def _count_terms_by_label(
    examples: DataFrame, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return ``(term, documents, positive, negative)``; ``documents`` counts label 1 only."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], 1 << 21):
                freqs, terms = count_terms(batch["text"][chunk], vocabulary)
                labels = batch["label"][chunk].to_numpy()[freqs.rows]
                counts = np.minimum(freqs.counts, _MIN_SIGNIFICANT_COUNT)
                weights = (labels, counts * labels, counts * (1 - labels))
                sums = [
                    np.bincount(freqs.terms, w, len(terms)).astype(int) for w in weights
                ]
                yield pa.record_batch([terms, *sums], ["term", *measures])

    measures = ["documents", "positive", "negative"]
    schema = ", ".join(["term string", *(f"{name} bigint" for name in measures)])
    partial_counts = examples.select("text", "label").mapInArrow(
        aggregate_batches, schema
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _select_significant_terms(examples: DataFrame) -> pa.Table:
    """Return the terms most significantly associated with label 1, with their counts by label."""
    sums = {name: total(name) for name in ("positive", "negative")}
    counts = stage(_count_terms_by_label(examples), **sums)
    prior = (counts.measures["positive"] + 1) / (sum(counts.measures.values()) + 2)
    positive = col("positive")
    negative = col("negative")
    share = positive / (positive + negative + 1)
    significance = positive * log(share / prior) + negative * log(
        (1 - share) / (1 - prior)
    )
    candidates = counts.rows.filter((col("documents") > 1) & (share > max(prior, 0.5)))
    return (
        candidates.orderBy(significance.desc(), "term").limit(MAX_CANDIDATES).toArrow()
    )
