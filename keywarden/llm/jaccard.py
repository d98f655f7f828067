"""Exact Jaccard similarity self-join over word shingles, using adaptive prefix filtering.

Sort every set's shingles in one global order, rarest first. If two sets share at least o shingles,
the first m of those lie within the first ``size - o + m`` of each. The standard prefix filter uses
m = 1. A longer prefix makes the join larger, but a pair must then match m times to be verified.
Each text uses the m with the lowest estimated cost, following Wang, Li and Feng, "Can We Beat the
Prefix Filtering?" (2012).

Texts derived from the same original can share prefixes even when their similarity is below the
threshold. Each text therefore also has a short signature, the XOR of one bit per shingle. The
Hamming distance between two signatures is a lower bound on the number of differing shingles
(Sandes, Teodoro and Melo, "Bitmap Filter", 2020), so the join prunes such pairs before emitting them.

A text's set contains the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, with A-Z
lowercased. A shorter text produces one shingle. A text that is null or has no words produces the
empty set and matches nothing, not even its exact duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    count,
    greatest,
    least,
    min_by,
    posexplode,
    shiftright,
    struct,
    when,
)

from keywarden.llm.arrays import (
    combine_hashes,
    concat_ranges,
    mix64,
    run_start_mask,
    word_hashes,
)
from keywarden.llm.census import CountLookup, stage_distinct_texts, map_with_counts
from keywarden.llm.corpus import (
    materialize_result,
    digest,
    deduplicate_by_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from keywarden.operators.graph import connected_components
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import Staged, stage

MAX_PREFIX_MATCHES = 8

_SIGNATURE_WORDS = 8

# Verifying a pair costs about as much as one prefix join row for every this many shingles.
_SHINGLES_PER_JOIN_ROW = 16

_SET_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(["size", "unshared", "matches"], pa.int64())
    | dict.fromkeys(["prefix", "signature", "shingles"], pa.list_(pa.int64()))
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two texts match if their Jaccard similarity is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the lowest ``doc_id`` in the row's connected component, with nulls sorted
    last. There is one output row per input row, so empty input gives empty output. Repeated rows
    are treated as exact duplicates. Other columns are ignored.
    """
    groups = materialize_result(docs.sparkSession, lambda: _cluster_texts(docs, config))
    doc_digests = docs.select("doc_id", digest(text_or_empty()).alias("digest"))
    component_id = when(col("size") > 0, col("keeper.doc_id")).otherwise(col("doc_id"))
    return skew_join(doc_digests, groups, ["digest"], "inner").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group from :func:`find_similar_groups`.

    All columns are preserved. Rows with the same ``doc_id`` and text are deduplicated even if they
    have no words.
    """
    groups = materialize_result(docs.sparkSession, lambda: _cluster_texts(docs, config))
    key = struct("doc_id", digest(text_or_empty()).alias("digest"))
    members = skew_join(
        docs.select(key.alias("key")).withColumn("digest", col("key.digest")),
        groups.filter(col("size") > 0),
        ["digest"],
        "inner",
    )
    duplicate_keys = stage(
        members.filter(col("key") != col("keeper")).select("key").distinct()
    )
    return unpack_rows(
        deduplicate_by_key(pack_rows(docs, key)).join(
            duplicate_keys.rows, "key", "anti"
        )
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, other_doc_id, jaccard)`` for every similar pair of distinct texts.

    Each text is identified by the lowest ``doc_id`` among its exact duplicates, and the lower id of
    a pair comes first. A group of n near duplicates produces up to n^2/2 pairs, so prefer
    :func:`find_similar_groups` when only the groups are needed.
    """

    def compute_pairs() -> DataFrame:
        shingle_sets = _build_shingle_table(docs, config)
        postings = _build_postings(shingle_sets)
        doc_ids = shingle_sets.select("text_no", "first_doc_id")
        edges = _verify_candidate_pairs(
            shingle_sets,
            postings,
            postings,
            col("text_no") < _other_col("text_no"),
            config,
        )
        pairs = skew_join(edges.rows, doc_ids, ["text_no"])
        pairs = skew_join(
            pairs, _with_other_prefix(doc_ids), ["other_text_no"], like=edges.rows
        )
        sorted_ids = array_sort(array("first_doc_id", _other_col("first_doc_id")))
        return pairs.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_doc_id"),
            "jaccard",
        )

    return materialize_result(docs.sparkSession, compute_pairs)


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(digest, size, keeper)`` per distinct text; ``keeper`` is its group's lowest-id row.

    Near duplicates share prefix shingles, which would make the self-join quadratic. Each text is
    therefore first compared only with the pivot (most central text) of each of its shingles, which
    connects such groups in linear work. The full join then skips pairs already in the same group.
    """
    shingle_sets = _build_shingle_table(docs, config)
    postings = _build_postings(shingle_sets)
    centrality = struct(col("position") / col("size"), "text_no")
    posting = struct(*postings.drop("shingle").columns)
    pivots = stage(
        postings.groupBy("shingle")
        .agg(min_by(posting, centrality).alias("leader"), count("*").alias("texts"))
        .filter(col("texts") > 1)
        .select("shingle", "leader.*")
    ).rows
    pivot_edges = _verify_candidate_pairs(
        shingle_sets, postings, pivots, col("text_no") != _other_col("text_no"), config
    )
    roots = _find_component_roots(pivot_edges.rows.drop("jaccard"))

    pivot_groups = _with_group(pivots, roots).select(
        "shingle", col("group").alias("lead")
    )
    member_postings = _build_postings(
        _with_group(shingle_sets.filter(col("matches") > 0).drop("shingles"), roots),
        "group",
    )
    labeled_postings = stage(
        skew_join(
            member_postings,
            stage(pivot_groups).rows,
            ["shingle"],
            "inner",
            like=postings,
        )
    ).rows
    cross_group_postings = stage(
        labeled_postings.filter(col("group") != col("lead"))
    ).rows
    is_canonical_pair = (col("group") == col("lead")) | (
        col("group") < _other_col("group")
    )
    cross_group_edges = _verify_candidate_pairs(
        shingle_sets, labeled_postings, cross_group_postings, is_canonical_pair, config
    )
    if cross_group_edges.row_count:
        roots = _find_component_roots(
            roots.union(cross_group_edges.rows.drop("jaccard"))
        )

    texts = shingle_sets.select(
        "text_no", "digest", "size", col("first_doc_id").alias("doc_id")
    )
    texts = stage(_with_group(texts, roots)).rows
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    representatives = texts.groupBy("group").agg(
        min_by(struct("doc_id", "digest"), sort_key).alias("keeper")
    )
    return skew_join(texts, stage(representatives).rows, ["group"]).select(
        "digest", "size", "keeper"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return stage(connected_components(edges.toDF("node", "next"))).rows


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``group`` column: the text's component root, or its own ``text_no`` if it has no edges."""
    joined_df = skew_join(df, roots.withColumnRenamed("node", "text_no"), ["text_no"])
    return joined_df.withColumn("group", coalesce("root", "text_no")).drop("root")


def _other_col(name: str) -> Column:
    return col(f"other_{name}")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in df.columns)
    )


def _build_postings(shingle_sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per potentially shared prefix shingle, with its position in the set."""
    exploded_prefix = posexplode("prefix").alias("position", "shingle")
    postings = shingle_sets.select(
        "text_no",
        "size",
        "matches",
        "unshared",
        "signature",
        *extra_cols,
        exploded_prefix,
    )
    return postings.withColumn("position", col("position") + col("unshared"))


def _verify_candidate_pairs(
    shingle_sets: DataFrame,
    postings: DataFrame,
    other_postings: DataFrame,
    pair_filter: Column,
    config: SimilarityConfig,
) -> Staged:
    """Return the pairs that pass ``pair_filter``, the prefix filter and exact Jaccard verification."""
    numerator, denominator = config.ratio.as_integer_ratio()
    total_size = col("size") + _other_col("size")
    required_matches = least("matches", _other_col("matches"))

    def meets_threshold(overlap: Column) -> Column:
        return overlap * (numerator + denominator) >= total_size * numerator

    remaining = least(
        col("size") - col("position"), _other_col("size") - _other_col("position")
    )
    positional_filter = meets_threshold(
        least(remaining + required_matches - 1, col("size"), _other_col("size"))
    )
    min_difference = col("unshared") + _other_col("unshared")
    for i in range(_SIGNATURE_WORDS):
        min_difference += F.bit_count(
            col("signature")[i].bitwiseXOR(_other_col("signature")[i])
        )
    # The same pair can appear in either order on different shingles.
    pair_cols = ["text_no", "other_text_no"]
    candidates = stage(
        skew_join(postings, _with_other_prefix(other_postings), ["shingle"], "inner")
        .filter(
            pair_filter
            & positional_filter
            & meets_threshold(shiftright(total_size - min_difference, 1))
        )
        .groupBy(
            least(*pair_cols).alias(pair_cols[0]),
            greatest(*pair_cols).alias(pair_cols[1]),
        )
        .agg((count("*") >= F.min(required_matches)).alias("enough"))
        .filter("enough")
    ).rows

    matchable_sets = shingle_sets.filter(col("matches") > 0).select(
        "text_no", "size", "shingles"
    )
    pairs = skew_join(candidates, matchable_sets, ["text_no"], "inner")
    pairs = skew_join(
        pairs,
        _with_other_prefix(matchable_sets),
        ["other_text_no"],
        "inner",
        like=candidates,
    )
    overlap = F.size(array_intersect("shingles", _other_col("shingles"))).cast("bigint")
    jaccard = (overlap / (total_size - overlap)).alias("jaccard")
    return stage(pairs.filter(meets_threshold(overlap)).select(*pair_cols, jaccard))


def _build_shingle_table(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each distinct text's set ``size``, plus ``prefix`` and ``shingles`` if it can match.

    ``prefix`` and ``signature`` exclude the ``unshared`` shingles, which sort first and cannot
    match any other text.
    """
    shingle_words = config.shingle_words
    threshold = config.ratio

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return np.concatenate(compute_shingle_sets(texts, shingle_words))

    def summarize_batch(batch: pa.RecordBatch, lookup_counts: CountLookup) -> pa.Table:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        summaries = pa.array(
            [_summarize_set(s, lookup_counts(s), threshold) for s in shingle_sets],
            _SET_SUMMARY_TYPE,
        )
        columns = [*batch.select(id_cols).columns, *summaries.flatten()]
        return pa.table(columns, [*id_cols, *_SET_SUMMARY_TYPE.names])

    texts = stage_distinct_texts(docs)
    id_cols = ["text_no", "digest", "first_doc_id"]
    schema = (
        f"{texts.rows.select(id_cols).schema.toDDL()}, size bigint, unshared bigint, matches bigint, "
        "prefix array<bigint>, signature array<bigint>, shingles array<bigint>"
    )
    estimated_words = texts.measures["bytes"] // 6
    shingle_sets = stage(
        map_with_counts(
            texts.rows, extract_shingles, estimated_words, summarize_batch, schema
        )
    )
    texts.discard()
    return shingle_sets.rows


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_counts = word_hashes(texts)
    # Zero-pad each text so that a short text still fills one complete shingle.
    words = np.insert(words, np.repeat(np.cumsum(word_counts), shingle_words), 0)
    hashes = words
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes[:-1], words[shift:])
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_offsets = np.cumsum(word_counts + shingle_words) - word_counts - shingle_words
    hashes = mix64(
        hashes[np.repeat(text_offsets, shingle_counts) + concat_ranges(shingle_counts)]
    )
    return [
        s[run_start_mask(s)]
        for s in map(np.sort, np.split(hashes, shingle_counts.cumsum()[:-1]))
    ]


def _summarize_set(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> tuple:
    """Build a ``_SET_SUMMARY_TYPE`` row for one set, given each shingle's document frequency."""
    size = len(shingles)
    min_overlap = math.ceil(threshold * len(shingles))
    shingles = shingles.view(np.int64)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    unshared_count = size - len(shared_indices)
    min_prefix_len = len(shared_indices) - min_overlap + 1
    if min_prefix_len < 1 or not min_overlap:
        return size, unshared_count, 0, None, None, None
    rarest = shared_indices[np.argsort(doc_freqs[shared_indices], kind="stable")][
        : min_prefix_len + MAX_PREFIX_MATCHES - 1
    ]
    required_matches = choose_prefix_match_count(
        doc_freqs[rarest], min_prefix_len, size
    )
    bit_count = 64 * _SIGNATURE_WORDS
    signature = np.packbits(
        np.bincount(shingles[shared_indices] % bit_count, minlength=bit_count) & 1
    )
    prefix = shingles[rarest[: min_prefix_len + required_matches - 1]]
    return (
        size,
        unshared_count,
        required_matches,
        prefix,
        signature.view(np.int64),
        shingles,
    )


def choose_prefix_match_count(
    doc_freqs: np.ndarray, min_prefix_len: int, size: int
) -> int:
    """Return the number of required prefix matches, m, that minimizes a text's estimated cost.

    ``doc_freqs`` holds the document frequencies of the text's leading shingles. Each additional
    match extends the prefix by one shingle beyond ``min_prefix_len``. The join emits a row for every
    other text sharing a prefix shingle, and each candidate requires m of these rows.
    """
    join_rows = np.cumsum(doc_freqs - 1)[min_prefix_len - 1 :]
    candidate_counts = join_rows / np.arange(1, len(join_rows) + 1)
    return (
        int(
            np.argmin(
                join_rows + candidate_counts * (1 + size / _SHINGLES_PER_JOIN_ROW)
            )
        )
        + 1
    )
