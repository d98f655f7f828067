"""Run a streaming job over stored tables to backfill its results or to test it.

Each run ingests all files that no previous run has ingested. In a single pass, their rows are
range-partitioned by time into *deliveries* of about ``spark.keywarden.batchBytes``, oldest first.
The deliveries and the file manifest are published atomically inside the job's store, so retrying
an interrupted run neither loses nor duplicates rows.

Tables may only grow by adding files. If an ingested file is modified or deleted, its rows can no
longer be distinguished from new ones, and the run fails.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keywarden.functions.columns import column, columns, union_all
from keywarden.model import AuditError
from keywarden.sources.store import Draft, Part, ResultStore
from keywarden.sources.tables import ParquetDatabase

BATCH_BYTES_SETTING = "spark.keywarden.batchBytes"
DEFAULT_BATCH_BYTES = 64 << 30

# Split even small tables into multiple deliveries so that a test run exercises a restart.
MIN_DELIVERIES = 2


def backfill(
    database: ParquetDatabase,
    table: str,
    time_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    store: ResultStore,
    required_columns: Sequence[str] | None = None,
) -> None:
    """Stream a table's new rows, or only their ``required_columns``, through an order-agnostic job.

    ``start_query`` is called with a file stream for each delivery. It must start a job that
    publishes to ``store`` and terminates after processing all available data.
    """
    landing = _get_landing_store(store)
    _ingest_new_files(
        _list_new_files(database, [table], landing),
        database,
        time_column,
        required_columns,
        landing,
    )
    _process_pending_deliveries(
        landing, start_query, {"maxBytesPerTrigger": str(_get_batch_bytes(store))}
    )


def replay(
    database: ParquetDatabase,
    tables: Sequence[str],
    time_column: str,
    start_query: Callable[..., StreamingQuery],
    store: ResultStore,
    required_columns: Sequence[str] | None = None,
) -> None:
    """Like :func:`backfill`, but for a job that needs one stream per table in event-time order.

    Rows with the same timestamp stay in one batch, and null timestamps come first. Files added
    after the first run are rejected because they could contain out-of-order rows.
    """
    landing = _get_landing_store(store)
    new_files = _list_new_files(database, tables, landing)
    if landing.version_count() and (
        changed_tables := [table for table in tables if new_files[table]]
    ):
        raise AuditError(
            f"{', '.join(changed_tables)} grew after the replay into {store.path} began"
        )
    _ingest_new_files(new_files, database, time_column, required_columns, landing)
    _process_pending_deliveries(landing, start_query, {})


def _get_landing_store(store: ResultStore) -> ResultStore:
    return ResultStore(store.spark, f"{store.path}/deliveries")


def _get_batch_bytes(store: ResultStore) -> int:
    return int(store.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def _list_new_files(
    database: ParquetDatabase, tables: Sequence[str], landing: ResultStore
) -> dict[str, dict[str, int]]:
    """Return ``{table: {file: size}}`` for the files that haven't been ingested yet."""
    new_files = {}
    for table in tables:
        current_files = database.files(table)
        ingested = dict(
            ChainMap(*(manifest[table] for manifest in landing.notes("files")))
        )
        for name, size in ingested.items():
            if current_files.get(name) != size:
                raise AuditError(
                    f"{name} has changed or gone since {landing.path} took its rows"
                )
        new_files[table] = {
            name: size for name, size in current_files.items() if name not in ingested
        }
    return new_files


def _ingest_new_files(
    new_files: Mapping[str, Mapping[str, int]],
    database: ParquetDatabase,
    time_column: str,
    required_columns: Sequence[str] | None,
    landing: ResultStore,
) -> None:
    if not any(new_files.values()):
        return
    dfs = [
        database.read_files(table, list(files)) for table, files in new_files.items()
    ]
    if required_columns is not None:
        dfs = [df.select(*columns([*required_columns, time_column])) for df in dfs]
    total_bytes = sum(size for files in new_files.values() for size in files.values())
    num_deliveries = max(
        math.ceil(total_bytes / _get_batch_bytes(landing)), MIN_DELIVERIES
    )
    boundaries = _compute_time_boundaries(dfs, time_column, num_deliveries)
    with landing.draft() as draft:
        parts = [
            _write_time_partitions(draft, *pair, time_column, boundaries)
            for pair in zip(new_files, dfs)
        ]
        draft.notes.update(files=new_files, deliveries=list(zip(*parts)))


def _compute_time_boundaries(
    dfs: Sequence[DataFrame], time_column: str, num_partitions: int
) -> list[Column]:
    """Return time boundaries for roughly equal partitions, or none if no row has a timestamp."""
    times_df = union_all(df.select(column(time_column).alias("time")) for df in dfs)
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    quantiles = percentile_approx("time", probabilities, accuracy=100 * num_partitions)
    # Collect the boundaries as strings so that the driver's local time zone can't shift them.
    (boundaries,) = times_df.agg(quantiles.cast("array<string>")).first()
    return [
        lit(boundary).cast(times_df.schema[0].dataType)
        for boundary in dict.fromkeys(boundaries or ())
    ]


def _write_time_partitions(
    draft: Draft,
    table: str,
    df: DataFrame,
    time_column: str,
    boundaries: Sequence[Column],
) -> list[Part]:
    names = [f"{table}_{index}" for index in range(len(boundaries) + 1)]

    def assign_partition(low: int, high: int) -> Column:
        if low == high:
            return lit(names[low])
        mid = (low + high) // 2
        is_later = column(time_column) > boundaries[mid]
        return when(is_later, assign_partition(mid + 1, high)).otherwise(
            assign_partition(low, mid)
        )

    if boundaries:
        draft.route(
            df, assign_partition(0, len(boundaries)), dict.fromkeys(names, df.columns)
        )
    else:
        # This writes a file even for empty input, so the job runs and publishes its empty result.
        draft.write(names[0], df)
    return [draft.tables[name] for name in names]


def _process_pending_deliveries(
    landing: ResultStore,
    start_query: Callable[..., StreamingQuery],
    options: Mapping[str, str],
) -> None:
    """Restart the job for each delivery that it hasn't finished processing."""

    def read_stream(part: Part) -> DataFrame:
        reader = landing.spark.readStream.schema(StructType.fromJson(part["schema"]))
        # Use a glob: a restarted job would expect a plain directory to hold its last batch's files.
        return reader.options(**options).parquet(
            f"{landing.path}/{part['folder']}/part-*"
        )

    deliveries = [
        delivery
        for run in reversed(list(landing.notes("deliveries")))
        for delivery in run
    ]
    for index in range(next(landing.notes("finished"), 0), len(deliveries)):
        start_query(*map(read_stream, deliveries[index])).awaitTermination()
        with landing.draft() as draft:
            draft.notes["finished"] = index + 1
