"""Enforce key constraints on a stream by routing each row to exactly one of two tables.

Batches append to both tables, so read them with ``ResultStore.history``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from keywarden.functions.columns import any_null, column, columns, union_all
from keywarden.operators.referential import Reference
from keywarden.operators.repair import with_failed_columns
from keywarden.operators.skew import with_reliable_size, skew_join
from keywarden.plans.cleanup import ACCEPTED, QUARANTINE, REJECTED
from keywarden.sources.store import Draft, ResultStore
from keywarden.streaming.runner import start_job, start_stateful_job


def quarantine_stream(
    stream: DataFrame,
    references: Sequence[Reference],
    store: ResultStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows that pass every foreign key check to 'accepted', and the rest to 'quarantine'.

    Quarantined rows have an additional ``failed_columns`` column.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        checked_df = with_failed_columns(batch_df, references)
        draft.route(
            checked_df,
            to=when(col("failed_columns") == "", ACCEPTED).otherwise(QUARANTINE),
            tables={ACCEPTED: batch_df.columns, QUARANTINE: checked_df.columns},
        )
        store.carry_history(draft, ACCEPTED, QUARANTINE)

    return start_job(stream, store, process_batch, every)


def enforce_unique_key(
    stream: DataFrame,
    key: Sequence[str],
    store: ResultStore,
    row_id: str = "row_id",
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream: append each key's first row to 'accepted' and the rest to 'rejected'.

    The first row is the one with the lowest row ID in the earliest batch containing the key. Row
    IDs must be unique. Rejected rows get a ``reject_reason`` of 'null_key' or 'duplicate'.
    Duplicates are detected no matter how late they arrive.
    """
    running_counts = (
        stream.filter(~any_null(key))
        .groupBy(*columns(key))
        .agg(count("*").alias("_rows"))
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame, draft: Draft) -> None:
        row_id_col = column(row_id)
        total_rows = F.sum("_rows")
        duplicate_keys = (
            union_all([batch_df.select(*columns([row_id, *key])), state_df])
            .groupBy(*columns(key))
            .agg(
                total_rows.alias("_rows"),
                when(count(row_id_col) == total_rows, F.min(row_id_col)).alias(
                    "_first"
                ),
            )
            .filter(col("_rows") > 1)
        )
        is_duplicate = col("_rows").isNotNull() & ~row_id_col.eqNullSafe(col("_first"))
        reason = when(any_null(key), "null_key").when(is_duplicate, "duplicate")
        draft.route(
            skew_join(batch_df, with_reliable_size(duplicate_keys), key).withColumn(
                "reject_reason", reason
            ),
            to=when(col("reject_reason").isNull(), ACCEPTED).otherwise(REJECTED),
            tables={
                ACCEPTED: batch_df.columns,
                REJECTED: [*batch_df.columns, "reject_reason"],
            },
        )
        store.carry_history(draft, ACCEPTED, REJECTED)

    return start_stateful_job(stream, running_counts, store, process_batch, every)


def get_accepted_keys(
    store: ResultStore, key: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return keys accepted by :func:`enforce_unique_key`, with row ID and ``rejected_copies``."""
    accepted_df = store.history(ACCEPTED).select(*columns([*key, row_id]))
    duplicates_df = store.history(REJECTED).filter(~any_null(key)).select(*columns(key))
    return (
        union_all([accepted_df, duplicates_df])
        .groupBy(*columns(key))
        .agg(
            F.max(column(row_id)).alias(row_id),
            count_if(column(row_id).isNull()).alias("rejected_copies"),
        )
    )
