"""Count fingerprints across the corpus and join the counts back to the texts that contain them.

Texts are deduplicated first, then split into blocks. Each block emits one partial count per
fingerprint, so even a fingerprint present in every text does not become a hot key. Only
fingerprints that occur more than once are shuffled back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from keywarden.functions.columns import total
from keywarden.llm.arrays import (
    lookup_sorted,
    iter_batch_slices,
    radix_argsort,
    run_start_mask,
    value_counts,
)
from keywarden.llm.corpus import digest, text_or_empty
from keywarden.llm.messages import (
    MESSAGE_SCHEMA,
    decode_messages,
    build_records,
    encode_messages,
)
from keywarden.sources.scratch import Staged, stage

BLOCK_BYTES = 1 << 22
BUCKET_FINGERPRINTS = 1 << 20

# A fingerprint's leading bits identify its bucket, so only the next 32 bits are shuffled.
_REPORT = np.dtype([("tail", "<u4"), ("count", "<u2")])
_SHARED = np.dtype([("tail", "<u4"), ("count", "<u4")])

CountLookup = Callable[[np.ndarray], np.ndarray]


def stage_distinct_texts(docs: DataFrame) -> Staged:
    """Stage the deduplicated texts as ``(text, copies, first_doc_id, digest, text_no, block)``.

    Texts are stored as binary, with null treated as empty. The ``bytes`` measure is their total
    length.
    """

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], block_bytes):
                text_ids = np.arange(
                    start_id, start_id + batch_slice.stop - batch_slice.start
                )
                block = batch[batch_slice].append_column("text_no", pa.array(text_ids))
                yield block.append_column(
                    "block", pa.array(np.full_like(text_ids, start_id))
                )
                start_id += len(text_ids)

    block_bytes = BLOCK_BYTES
    texts = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .groupBy("text")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("first_doc_id"))
        .withColumn("digest", digest(col("text")))
    )
    texts_with_ids = texts.mapInArrow(
        assign_ids, f"{texts.schema.toDDL()}, text_no bigint, block bigint"
    )
    return stage(texts_with_ids, bytes=total(length("text")))


def map_with_counts(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Array], np.ndarray],
    expected_count: int,
    map_fn: Callable[[pa.RecordBatch, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count fingerprints in the output of :func:`stage_distinct_texts`, then apply ``map_fn``.

    ``map_fn`` receives a batch of texts and a lookup for the corpus-wide counts of their
    fingerprints. A repeated fingerprint is never reported as unique. About one in 4,000 collides
    with another and shares its count, but that count is consistent across all texts.
    """
    dropped_bits = 32 - (expected_count // BUCKET_FINGERPRINTS).bit_length()

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(block_ids)), len(block_ids)]
            ):
                block_texts = batch["text"][start:stop]
                fingerprints = np.concatenate(
                    [
                        fingerprint_fn(block_texts[s])
                        for s in iter_batch_slices(block_texts)
                    ]
                )
                keys, counts = value_counts(fingerprints >> dropped_bits)
                partial_counts = build_records(
                    _REPORT, keys, np.minimum(counts, 0xFFFF)
                )
                yield from encode_messages(
                    block_ids[start], keys >> 32, partial_counts
                ).to_batches()

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        block_ids, partial_counts = decode_messages(messages, _REPORT)
        order = radix_argsort(partial_counts["tail"])
        group_ids = np.empty_like(order)
        group_ids[order] = np.cumsum(run_start_mask(partial_counts["tail"][order]))
        counts = np.minimum(
            np.bincount(group_ids, partial_counts["count"]), 0xFFFFFFFF
        )[group_ids]
        shared_indices = np.flatnonzero(counts > 1)
        shared_counts = build_records(
            _SHARED, partial_counts["tail"][shared_indices], counts[shared_indices]
        )
        return encode_messages(
            messages["to"][0].as_py(), block_ids[shared_indices], shared_counts
        )

    def map_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        bucket_ids, shared_counts = decode_messages(messages, _SHARED)
        keys = bucket_ids.view(np.uint64) << 32 | shared_counts["tail"]
        order = radix_argsort(keys)
        keys, counts = keys[order], shared_counts["count"][order].astype(np.int64)

        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            return lookup_sorted(keys, counts, fingerprints >> dropped_bits, 1)

        chunks = (
            batch[s]
            for batch in block.to_batches()
            for s in iter_batch_slices(batch["text"])
        )
        return pa.concat_tables(
            map_fn(chunk, lookup_counts) for chunk in chunks
        ).combine_chunks()

    partial_counts_df = texts.select("block", "text").mapInArrow(
        emit_partial_counts, MESSAGE_SCHEMA
    )
    shared_counts_df = stage(
        partial_counts_df.groupBy("to").applyInArrow(aggregate_counts, MESSAGE_SCHEMA)
    ).rows
    return (
        texts.groupBy("block")
        .cogroup(shared_counts_df.groupBy("to"))
        .applyInArrow(map_block, schema)
    )
