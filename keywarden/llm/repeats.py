"""Exact substring deduplication: remove long repeated byte strings using a suffix array.

Sorting shuffles about fifty bytes per suffix, so two lossless steps reduce the input first.
Identical strings are indexed only once. A window is also skipped if its *anchor* (its minimizer,
the slightly shorter substring with the lowest hash) is unique, since equal windows have equal
anchors. The remaining windows are checked by :mod:`keywarden.llm.suffix_array`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from keywarden.functions.columns import total, union_all
from keywarden.llm import suffix_array
from keywarden.llm.arrays import (
    concat_ranges,
    flatten_bytes,
    mix64,
    iter_batch_slices,
    sliding_min,
    run_start_mask,
    window_hashes,
    window_start_mask,
)
from keywarden.llm.census import CountLookup, stage_distinct_texts, map_with_counts
from keywarden.llm.corpus import (
    join_packed,
    materialize_result,
    digest,
    let,
    unpack_with_text,
    text_or_empty,
    unpack_rows,
)
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import StagedUnion, stage, stage_result

MAX_PIECE_WINDOWS = 1 << 14

# Scratch bytes per input byte needed by the largest sort in suffix array construction.
_SCRATCH_PER_BYTE = 28

# Minimum scratch budget: saving less space than this doesn't justify the time of another pass.
FREE_SCRATCH_BYTES = 1 << 29

_PIECE = "digest binary, offset bigint, pass bigint, content binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, scratch_share: float = 2.0
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including the first, even if they overlap or are in the same text. Each input row
    is returned with ``spans``, the maximal removed ranges as ``(start, stop)`` byte offsets, and
    ``kept``, the remaining bytes. ``kept`` is binary because a removal can split a character.

    Null text is treated as empty. Duplicate rows count as repeats, and ``doc_id`` is ignored.
    Existing ``spans`` or ``kept`` columns are replaced. Empty input produces empty output.

    A suffix array needs scratch space many times the size of its input, so it is built in enough
    passes to stay within ``scratch_share`` times the size of the texts. Equal windows are assigned
    to the same pass, so the number of passes never affects the result.
    """
    packed_docs = _with_spans(docs, min_bytes, scratch_share)
    spans = coalesce("spans", array())
    content = coalesce(col("row.text"), lit("")).cast("binary")
    return unpack_rows(
        packed_docs, spans=spans, kept=let(content, partial(_remove_spans, spans))
    )


def remove_repeats_from_text(
    docs: DataFrame, min_bytes: int = 200, scratch_share: float = 2.0
) -> DataFrame:
    """Return all rows of ``docs`` with ``text`` deduplicated as in :func:`remove_repeats`.

    Partially covered characters are removed entirely, so valid UTF-8 stays valid. Null text stays
    null. If an ``n_chars`` column is present, it is updated when the text changes.
    """

    def remove_aligned_spans(content: Column) -> Column:
        return let(
            _align_spans_to_utf8(col("spans"), content),
            lambda spans: _remove_spans(spans, content),
        )

    text = when(
        col("spans").isNotNull(),
        let(col("row.text").cast("binary"), remove_aligned_spans),
    )
    return unpack_with_text(
        _with_spans(docs, min_bytes, scratch_share), text.cast("string")
    )


def _with_spans(docs: DataFrame, min_bytes: int, scratch_share: float) -> DataFrame:
    """Join the packed documents to their ``spans``, which are null for texts with no repeats."""
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    repeated_spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(docs, min_bytes, scratch_share)
    )
    return join_packed(docs, digest(text_or_empty()), repeated_spans)


def _align_spans_to_utf8(spans: Column, content: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(pos: Column) -> Column:
            return when(~substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)

        nearest = coalesce(
            *(boundary_or_null(offset + step * distance) for distance in range(4)),
            offset,
        )
        return greatest(nearest, lit(0))

    def expand_span(span: Column) -> Column:
        directions = (("start", -1), ("stop", 1))
        return struct(
            *(
                find_boundary(span[field], step).alias(field)
                for field, step in directions
            )
        )

    return transform(spans, expand_span)


def _remove_spans(spans: Column, content: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = concat(spans["start"], array(length(content)))
    segments = zip_with(
        starts, stops, lambda start, stop: substring(content, start + 1, stop - start)
    )
    return array_join(segments.cast("array<string>"), "").cast("binary")


def _find_repeated_spans(
    docs: DataFrame, width: int, scratch_share: float
) -> DataFrame:
    """Return ``(key, spans)`` for each distinct text that contains a repeated substring."""
    texts = stage_distinct_texts(docs)
    duplicates = texts.rows.filter((col("copies") > 1) & (length("text") >= width))
    full_spans = stage(
        duplicates.select("digest", lit(0).alias("start"), length("text").alias("stop"))
    )
    passages = stage(
        _find_candidate_passages(texts.rows, width, texts.measures["bytes"]),
        bytes=total(length("content")),
    )
    texts.discard()

    scratch_bytes = max(scratch_share * texts.measures["bytes"], FREE_SCRATCH_BYTES)
    bytes_per_pass = min(scratch_bytes / _SCRATCH_PER_BYTE, suffix_array.MAX_BYTES / 4)
    pass_count = math.ceil(passages.measures["bytes"] / bytes_per_pass)
    if not pass_count:
        return _merged(full_spans.rows)
    partitioned = _partition_into_passes(passages.rows, width, pass_count)
    chunks = stage(partitioned.withColumn("id", digest(col("content"))), "pass").rows
    passages.discard()

    pass_results = (
        stage_result(
            partial(
                _find_repeats_in_chunks, chunks.filter(col("pass") == pass_id), width
            )
        )
        for pass_id in range(pass_count)
    )
    chunk_spans = StagedUnion(next(pass_results))
    for pass_result in pass_results:
        chunk_spans.add(pass_result)
    joined = skew_join(
        chunks.select("id", "digest", "offset"), chunk_spans.rows, ["id"], "inner"
    )
    absolute_bounds = (
        (col("offset") + col(field)).alias(field) for field in ("start", "stop")
    )
    return _merged(
        union_all([full_spans.rows, joined.select("digest", *absolute_bounds)])
    )


def _find_repeats_in_chunks(pieces: DataFrame, width: int) -> DataFrame:
    """Return repeated spans as ``(id, start, stop)``.

    Each distinct chunk is indexed once, and duplicate chunks are marked as repeated in full.
    """
    distinct_chunks = stage(
        pieces.groupBy("id", "content").count(), bytes=total(length("content"))
    )
    duplicates = distinct_chunks.rows.filter(col("count") > 1)
    full_spans = duplicates.select(
        "id", lit(0).alias("start"), length("content").alias("stop")
    )
    window_spans = suffix_array.repeated_windows(
        distinct_chunks.rows, width, distinct_chunks.measures["bytes"]
    )
    return union_all([window_spans, full_spans])


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    starts, stops = col("start"), col("stop")
    sorted_bounds = (
        sort_array(collect_list(col(field).cast("int"))).alias(field)
        for field in ("start", "stop")
    )
    # With starts and stops sorted independently, a start past the previous stop marks a gap.
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
    )
    merged = arrays_zip(merged_starts.alias("start"), merged_stops.alias("stop"))
    bounds_by_text = spans.groupBy(col("digest").alias("key")).agg(*sorted_bounds)
    return bounds_by_text.select("key", merged.alias("spans"))


def _find_anchor_runs(
    texts: pa.Array, width: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, stops and hashes of runs of windows that share one anchor occurrence.

    Equal windows have their anchors at different positions, so they never share a run.
    """
    data, offsets = flatten_bytes(texts)
    is_window_start = window_start_mask(np.diff(offsets), width)
    hashes = window_hashes(data, anchor_width, rough=True)
    min_hashes = sliding_min(hashes, width - anchor_width + 1)
    is_run_start = run_start_mask(min_hashes) | run_start_mask(is_window_start)
    is_run_start[1:] |= hashes[:-1] == min_hashes[:-1]
    boundaries = np.append(np.flatnonzero(is_run_start), len(data))
    valid_runs = np.flatnonzero(is_window_start[boundaries[:-1]])
    return (
        boundaries[valid_runs],
        boundaries[valid_runs + 1],
        mix64(min_hashes[boundaries[valid_runs]]),
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, byte_count: int
) -> DataFrame:
    """Return the passages in which every window's anchor also occurs elsewhere."""
    max_anchor_offset = width // 8

    def hash_anchors(contents: pa.Array) -> np.ndarray:
        return _find_anchor_runs(contents, width, width - max_anchor_offset)[2]

    def extract_passages(batch: pa.RecordBatch, lookup_counts: CountLookup) -> pa.Table:
        starts, stops, hashes = _find_anchor_runs(
            batch["text"], width, width - max_anchor_offset
        )
        repeated = np.flatnonzero(lookup_counts(hashes) > 1)
        offsets = np.zeros(len(batch), np.int64)
        full_texts = pa.record_batch(
            {"digest": batch["digest"], "offset": offsets, "content": batch["text"]}
        )
        return _extract_chunks(
            full_texts,
            starts[repeated],
            stops[repeated],
            np.zeros_like(repeated),
            width,
        )

    return map_with_counts(
        texts,
        hash_anchors,
        2 * byte_count // (max_anchor_offset + 2),
        extract_passages,
        _PIECE,
    )


def _partition_into_passes(
    passages: DataFrame, width: int, pass_count: int
) -> DataFrame:
    """Assign windows to passes by anchor hash, splitting passages where the pass changes.

    A short anchor is used because it rarely changes between consecutive windows.
    """

    def assign_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["content"]):
                starts, stops, hashes = _find_anchor_runs(
                    batch["content"][batch_slice], width, width // 8 + 1
                )
                pass_ids = (hashes % pass_count).astype(np.int64)
                yield from _extract_chunks(
                    batch[batch_slice], starts, stops, pass_ids, width
                ).to_batches()

    return passages.mapInArrow(assign_passes, _PIECE)


def _extract_chunks(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    pass_ids: np.ndarray,
    width: int,
) -> pa.Table:
    """Extract runs of windows as size-limited chunks, merging adjacent runs in the same pass."""
    data, offsets = flatten_bytes(batch["content"])
    is_start = run_start_mask(pass_ids) | (starts != np.roll(stops, 1))
    starts, stops, pass_ids = (
        starts[is_start],
        stops[np.roll(is_start, -1)],
        pass_ids[is_start],
    )

    chunk_counts = -((starts - stops) // MAX_PIECE_WINDOWS)
    starts = np.repeat(starts, chunk_counts) + MAX_PIECE_WINDOWS * concat_ranges(
        chunk_counts
    )
    stops = (
        np.minimum(np.repeat(stops, chunk_counts), starts + MAX_PIECE_WINDOWS)
        + width
        - 1
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    contents = [data[start:stop].tobytes() for start, stop in zip(starts, stops)]
    return pa.table(
        {
            "digest": batch["digest"].take(row_indices),
            "offset": batch["offset"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "pass": np.repeat(pass_ids, chunk_counts),
            "content": pa.array(contents, pa.binary()),
        }
    )
