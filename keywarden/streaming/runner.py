"""Shared streaming job runner that publishes each batch to a result store exactly once.

A batch's outputs and its ID are published atomically. If a job stops after publishing but before
Spark's own commit, Spark replays the batch, and the stored batch ID prevents a duplicate write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from keywarden.functions.columns import columns
from keywarden.operators.referential import Reference
from keywarden.session import apply_defaults
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import Draft, ResultStore

# Keys are never evicted, so keep their state on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def cached_parents(references: Sequence[Reference]) -> Iterator[Sequence[Reference]]:
    """Cache static parents' key counts, partitioned by key, so that only batches are shuffled."""
    for reference in references:
        reference.parent_keys.persist()
    try:
        yield references
    finally:
        for reference in references:
            reference.parent_keys.unpersist()


def start_job(
    stream: DataFrame,
    store: ResultStore,
    handler: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, draft)`` once per batch, and ``after_batch`` after publishing it.

    If ``every`` is a trigger interval such as '1 minute', the job runs indefinitely. Otherwise it
    processes the available data and stops. Its checkpoint is kept in the store's directory.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        _publish_once(store, batch_id, lambda draft: handler(batch_df, draft))
        if after_batch:
            after_batch()

    return _start_query(stream, store, on_batch, "append", every)


def start_stateful_job(
    stream: DataFrame,
    agg_df: DataFrame,
    store: ResultStore,
    handler: Callable[[DataFrame, DataFrame, Draft], None],
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_job`, but for a job that maintains per-key state.

    ``agg_df`` is a streaming aggregation. ``handler(batch_df, state_df, draft)`` receives its
    current rows for the keys updated by the batch. Unlike deduplication or custom state, an
    aggregation combines rows before the shuffle, so a hot key never overloads a single task.
    """
    combined_df = stream.select(
        struct(*columns(stream.columns)).alias("row")
    ).unionByName(
        agg_df.select(struct(*columns(agg_df.columns)).alias("state")),
        allowMissingColumns=True,
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state, so materialize it exactly once, even on a replay.
        with scratch_scope():
            staged = stage(batch_df)
            # Read through the store's session, as the batch's own has adaptive execution disabled.
            staged_df = store.spark.read.schema(batch_df.schema).parquet(
                staged.folder.path
            )
            input_df, state_df = (
                staged_df.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in combined_df.columns
            )
            _publish_once(
                store, batch_id, lambda draft: handler(input_df, state_df, draft)
            )

    with _apply_default_settings(store.spark, _STATE_SETTINGS):
        return _start_query(combined_df, store, on_batch, "update", every)


def _publish_once(
    store: ResultStore, batch_id: int, write: Callable[[Draft], None]
) -> None:
    if batch_id > next(store.notes("batch_id"), -1):
        with scratch_scope(), store.draft() as draft:
            draft.notes["batch_id"] = batch_id
            write(draft)


def _start_query(
    stream: DataFrame,
    store: ResultStore,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.path}/stream")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already set on the session."""
    applied_names = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for name in applied_names:
            spark.conf.unset(name)
