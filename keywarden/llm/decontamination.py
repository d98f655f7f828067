"""Detect benchmark contamination in documents using approximate substring matching.

An item may differ from a document substring by up to k edits. If the item is split into k + 1
seeds, at least one must match exactly (pigeonhole principle). A single scan therefore searches for
all seeds of all items, and only the window around each hit is verified, using the bit-parallel edit
distance of Myers (1999).

Most hits on a short seed are false positives. By the same argument, at least one of an item's
*sections* of g seeds has fewer than g edits. A section fits in a machine word, so all hits in a
batch are checked against their sections at once, leaving few to verify against full items.

Texts are compared by code point after lowercasing and collapsing whitespace. Documents are never
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from types import SimpleNamespace
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    explode,
    inline,
    length,
    pmod,
    size,
    split,
    trim,
    xxhash64,
)

from keywarden.functions.columns import total, union_all
from keywarden.llm.arrays import concat_ranges, iter_batch_slices
from keywarden.llm.corpus import valid_text
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage

_WORD_BITS = 64
_HIT_BATCH_SIZE = 1 << 14

# Section checks compare code points modulo this value, which can never increase an edit distance.
_ALPHABET_SIZE = 128

_MATCHES_TYPE = pa.list_(pa.struct([("item_no", pa.int64()), ("distance", pa.int32())]))

Bits = TypeVar("Bits", int, np.ndarray)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching of benchmark items.

    An item matches with up to ``error_rate`` edits per character, rounded down. Null items are
    skipped, as are items shorter than ``min_chars``, which would match by chance. Items are indexed
    and broadcast in shards of about ``shard_chars`` characters, and each shard requires a separate
    scan of the documents.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    shard_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_chars < 1:
            raise ValueError(
                "the error rate must be in [0, 1), and an item needs a character"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, distance)`` per document-item match, with its minimum edit distance.

    ``benchmark`` has columns ``(item_id, text)`` and is deduplicated. Every row of ``docs`` is
    searched independently and in full, regardless of its ``doc_id`` or length. Null and empty texts
    never match, other columns are ignored, and the result is empty if either input is empty.
    """
    items, search_cols = _build_shard_searches(benchmark, config)
    doc_matches = union_all(
        docs.select("doc_id", search_col.alias("matches")) for search_col in search_cols
    )
    matches = stage(doc_matches.select("doc_id", inline("matches"))).rows
    return skew_join(matches, items, ["item_no"], "inner").select(
        "doc_id", "item_id", "distance"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_leaks` finds no match."""
    *earlier_search_cols, last_search_col = _build_shard_searches(benchmark, config)[1]
    previous_staged = None
    for search_col in earlier_search_cols:
        # Materialize after each shard so that no task holds two shards in memory at once.
        staged = stage(docs.filter(size(search_col) == 0))
        if previous_staged:
            previous_staged.discard()
        docs, previous_staged = staged.rows, staged
    return docs.filter(size(last_search_col) == 0)


def expand_with_long_lines(benchmark: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return each item plus its lines of at least ``min_chars`` characters, under the same id.

    Use this to detect partial items in documents that have had lines removed.
    """
    lines = F.filter(split("text", "\n"), lambda line: length(trim(line)) >= min_chars)
    texts = array_append(lines, col("text"))
    return benchmark.select("item_id", explode(texts).alias("text"))


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def _build_shard_searches(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, list[Column]]:
    """Return an ``(item_no, item_id)`` lookup table and one column of document matches per shard."""

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalized, texts.to_pylist()), pa.string())

    items = stage(
        benchmark.select("item_id", normalize(valid_text()).alias("text"))
        .filter(length("text") >= config.min_chars)
        .distinct()
        .withColumn("item_no", xxhash64("text")),
        chars=total(length("text")),
    )
    shard_count = items.measures["chars"] // config.shard_chars + 1
    search_cols = []
    for shard_id in range(shard_count):
        shard = items.rows.filter(pmod("item_no", shard_count) == shard_id)
        texts = dict(shard.select("item_no", "text").distinct().collect())
        search_cols.append(
            _build_search_column(
                benchmark.sparkSession, _build_index(texts, config.error_rate)
            )
        )
    return items.rows.select("item_no", "item_id"), search_cols


def _build_search_column(spark: SparkSession, index: SimpleNamespace) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)

    @arrow_udf("array<struct<item_no: bigint, distance: int>>")
    def search(texts: pa.Array) -> pa.Array:
        chunks = (texts[s].to_pylist() for s in iter_batch_slices(texts, 1 << 21))
        return pa.array(
            [
                m
                for chunk in chunks
                for m in _find_matches(chunk, broadcast_index.value)
            ],
            _MATCHES_TYPE,
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it for both the filter and the projection.
    return search.asNondeterministic()(valid_text())


def _build_index(texts: dict[int, str], error_rate: float) -> SimpleNamespace:
    """Build an Aho-Corasick automaton of all seeds, with their section offsets and section bitmasks."""
    items = []
    sections = []
    masks = []
    seed_postings = defaultdict(list)
    for item_no, text in texts.items():
        max_edits = int(len(text) * error_rate)
        seed_bounds = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
        seeds_per_section = max(_WORD_BITS // -(-len(text) // (max_edits + 1)), 1)
        for seed_indices in np.array_split(
            range(max_edits + 1), -(-(max_edits + 1) // seeds_per_section)
        ):
            section_seed_bounds = seed_bounds[seed_indices[0] : seed_indices[-1] + 2]
            for start, stop in pairwise(section_seed_bounds):
                seed_postings[text[start:stop]].append(
                    (len(sections), stop - section_seed_bounds[0])
                )
            symbols = _encode_symbols(
                text[section_seed_bounds[0] : section_seed_bounds[-1]][:_WORD_BITS]
            )
            masks.append(np.zeros(_ALPHABET_SIZE, np.uint64))
            np.bitwise_or.at(
                masks[-1], symbols, 1 << np.arange(len(symbols), dtype=np.uint64)
            )
            sections.append(
                (
                    len(items),
                    section_seed_bounds[0],
                    len(symbols),
                    len(seed_indices) - 1,
                )
            )
        items.append((item_no, text, max_edits))

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for seed_id, seed in enumerate(seed_postings):
        automaton.add_word(seed, seed_id)
    automaton.make_automaton()
    return SimpleNamespace(
        items=items,
        automaton=automaton,
        first_use=np.cumsum([0, *map(len, seed_postings.values())]),
        uses=np.array(list(chain(*seed_postings.values()))),
        sections=np.array(sections),
        masks=np.array(masks).ravel(),
    )


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE).astype(
        np.uint8
    )


def _find_matches(
    texts: list[str], index: SimpleNamespace
) -> list[list[tuple[int, int]]]:
    """Return the ``(item_no, distance)`` matches for each text."""
    texts, matches = [normalized(text) for text in texts], [[] for _ in texts]
    for (text_idx, item_idx), starts in _find_candidates(texts, index).items():
        item_no, pattern, max_edits = index.items[item_idx]
        windows = _merge_windows(sorted(starts), max_edits, len(pattern) + max_edits)
        distance = min(
            substring_edit_distance(pattern, texts[text_idx][window])
            for window in windows
        )
        if distance <= max_edits:
            matches[text_idx].append((item_no, distance))
    return matches


def _merge_windows(starts: list[int], before: int, after: int) -> Iterator[slice]:
    """Yield the windows around sorted start offsets, merging any that overlap."""
    first_start = starts[0]
    for start, next_start in pairwise([*starts, None]):
        if next_start is None or next_start - before > start + after:
            yield slice(max(first_start - before, 0), start + after)
            first_start = next_start


def _find_candidates(
    texts: list[str], index: SimpleNamespace
) -> dict[tuple[int, int], set[int]]:
    """Map each (text, item) index pair to the item start offsets of hits that pass the section check."""
    candidates = defaultdict(set)
    if not index.items:
        return candidates
    joined_text = "\n".join(texts)
    symbols = _encode_symbols(joined_text)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    hit_stream = chain.from_iterable(index.automaton.iter(joined_text))
    while len(hits := np.fromiter(islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64)):
        hit_ends, seed_ids = hits[::2], hits[1::2]
        counts = index.first_use[seed_ids + 1] - index.first_use[seed_ids]
        postings = index.uses[
            np.repeat(index.first_use[seed_ids], counts) + concat_ranges(counts)
        ]
        hit_ends = np.repeat(hit_ends, counts)
        section_ids = postings[:, 0]
        section_starts = hit_ends + 1 - postings[:, 1]
        is_verified = _verify_sections(symbols, section_starts, section_ids, index)
        text_indices = np.searchsorted(text_offsets, hit_ends[is_verified], "right") - 1
        item_indices, section_offsets = index.sections[section_ids[is_verified], :2].T
        item_starts = (
            section_starts[is_verified] - section_offsets - text_offsets[text_indices]
        )
        for text_idx, item_idx, start in zip(
            text_indices.tolist(), item_indices.tolist(), item_starts.tolist()
        ):
            candidates[text_idx, item_idx].add(start)
    return candidates


def _verify_sections(
    symbols: np.ndarray,
    starts: np.ndarray,
    section_ids: np.ndarray,
    index: SimpleNamespace,
) -> np.ndarray:
    """Return a mask of the sections that match near their start offset within their edit limit."""
    lengths, max_edits = index.sections[section_ids, 2:].T
    scores = lengths.copy()
    window_starts = starts - max_edits
    mask_offsets = section_ids * _ALPHABET_SIZE
    min_scores = scores.copy()
    high_bit = 1 << (lengths - 1).astype(np.uint64)
    vert_pos = ~np.zeros_like(high_bit)
    vert_neg = np.zeros_like(high_bit)
    for step in range((lengths + 2 * max_edits).max()):
        match_mask = index.masks.take(
            mask_offsets + symbols.take(window_starts + step, mode="clip")
        )
        vert_pos, vert_neg, scores = _myers_step(
            match_mask, vert_pos, vert_neg, scores, high_bit
        )
        np.minimum(min_scores, scores, out=min_scores)
    return min_scores <= max_edits


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``."""
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg, min_score = full_mask, 0, (score := len(pattern))
    for symbol in text:
        vert_pos, vert_neg, score = _myers_step(
            masks[symbol], vert_pos & full_mask, vert_neg, score, high_bit
        )
        if not (min_score := min(min_score, score)):
            break
    return min_score


def _myers_step(
    match_mask: Bits, vert_pos: Bits, vert_neg: Bits, score: Bits, high_bit: Bits
) -> tuple[Bits, ...]:
    """Advance the edit distance matrix one column, encoded as bit vectors of +1/-1 vertical deltas."""
    diag_zero = (
        (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
    )
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = diag_zero & vert_pos
    score = score + ((horiz_pos & high_bit) != 0) - ((horiz_neg & high_bit) != 0)
    horiz_pos = horiz_pos << 1
    return horiz_neg << 1 | ~(diag_zero | horiz_pos), diag_zero & horiz_pos, score
