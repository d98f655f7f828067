"""Streaming integrity checks, backfilled from stored tables.

Each job processes its table in micro-batches. Rerunning with the same ``output_dir`` processes only
newly added files. To run a check on live data, pass your own stream to the corresponding function
in :mod:`keywarden.streaming`.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from keywarden.functions.columns import union_all
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    ACCOUNT_CHANGES,
    PARCELS,
    SCANS,
    get_output_store,
    read,
    read_parents,
)
from keywarden.operators.referential import Reference
from keywarden.plans.audit import REPORT
from keywarden.plans.cleanup import ACCEPTED, QUARANTINE
from keywarden.sources.tables import ParquetDatabase
from keywarden.streaming import monitors, parents, routing
from keywarden.streaming.replay import backfill, replay
from keywarden.streaming.runner import cached_parents

GRACE_PERIOD = timedelta(hours=24)


def stream_fk_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of orphan and ambiguous references in the scans stream."""
    references = read_parents(spark, data_dir, SCANS)
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    start_query = partial(
        monitors.monitor_references, references=references, store=store
    )
    with cached_parents(references):
        backfill(
            database, "scans", "loaded_at", start_query, store, SCANS.reference_columns
        )
    return store.latest(monitors.REFERENCE_COUNTS)


STREAM_FK_AUDIT_SQL = sql.union(f"""
    SELECT '{fk.column}' AS fk_column, row_count, orphans, ambiguous,
        {sql.truncate_rate_sql("referential")} AS error_rate
    FROM ({sql.rates_sql(sql.counts([SCANS.only(fk.column)]))})
    """ for fk in SCANS.foreign_keys)


def stream_pk_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the entity error rate and pass/fail status of the parcels stream."""
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    start_query = partial(monitors.monitor_primary_key, table=PARCELS, store=store)
    backfill(database, "parcels", "loaded_at", start_query, store, PARCELS.primary_key)
    return store.latest(REPORT)


STREAM_PK_AUDIT_SQL = f"""
    SELECT tableName, row_count, null_rows, surplus_rows, entityError, OK
    FROM ({sql.report_sql(sql.counts([PARCELS.only()]), leading="*")})
"""


def stream_hourly_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the hourly referential error rate of scans, updating past windows for late data."""
    references = read_parents(spark, data_dir, SCANS)
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    required_columns = ["scanned_at", *SCANS.reference_columns]

    def start_query(stream: DataFrame) -> StreamingQuery:
        return monitors.monitor_hourly_errors(stream, "scanned_at", references, store)

    with cached_parents(references):
        backfill(database, "scans", "loaded_at", start_query, store, required_columns)
    return store.latest(monitors.HOURLY_VERDICTS)


STREAM_HOURLY_VERDICTS_SQL = f"""
    SELECT * EXCLUDE (rate), {sql.truncate_rate_sql("rate")} AS referentialError,
        if(rate > 1, 'N', 'Y') AS OK
    FROM (
        SELECT date_trunc('hour', scanned_at) AS hour_start, count(*) AS row_count,
            sum(failures)::BIGINT AS referential_errors,
            {sql.percent_sql("referential_errors", "row_count * 3")} AS rate
        FROM ({sql.SCAN_FAILURES}) GROUP BY hour_start
    )
"""


def stream_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check foreign keys and route each scan exactly once to the accepted or quarantine table."""
    references = read_parents(spark, data_dir, SCANS)
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    start_query = partial(routing.quarantine_stream, references=references, store=store)
    with cached_parents(references):
        backfill(database, "scans", "loaded_at", start_query, store)
    routed_df = union_all(
        store.history(name).withColumn("destination", lit(name))
        for name in (ACCEPTED, QUARANTINE)
    )
    return routed_df.select("row_id", "destination", "failed_columns").fillna(
        "", "failed_columns"
    )


STREAM_QUARANTINE_SQL = f"""
    SELECT row_id, if(failures = 0, 'accepted', 'quarantine') AS destination,
        concat_ws(
            ',',
            if(shipment_rows <> 1, 'shipment_no', NULL),
            if(account_rows <> 1, 'account_no', NULL),
            if(depot_rows <> 1, 'depot_code', NULL)
        ) AS failed_columns
    FROM ({sql.SCAN_FAILURES})
"""


def stream_enforce_unique_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream by scan number, rejecting null keys and later duplicates."""
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    start_query = partial(
        routing.enforce_unique_key, key=SCANS.primary_key, store=store
    )
    backfill(database, "scans", "loaded_at", start_query, store)
    return routing.get_accepted_keys(store, SCANS.primary_key)


def stream_wait_for_parent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream parcels and shipments, and alert when a parcel's shipment is over 24 hours late.

    Both streams are finalized at the end of their tables, so a rerun rejects newly added files.
    """
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)

    def start_query(
        parcel_stream: DataFrame, shipment_stream: DataFrame
    ) -> StreamingQuery:
        shipment_ref = Reference("shipment_no", shipment_stream, "shipment_no")
        return parents.monitor_late_parents(
            parcel_stream, shipment_ref, "loaded_at", GRACE_PERIOD, store
        )

    replay(
        database,
        ["parcels", "shipments"],
        "loaded_at",
        start_query,
        store,
        ["row_id", "shipment_no"],
    )
    return parents.flush_pending_children(store)


STREAM_WAIT_FOR_PARENT_SQL = """
    SELECT row_id, shipment_no, loaded_at + INTERVAL 24 HOURS AS deadline FROM parcels p
    WHERE NOT EXISTS (
        FROM shipments s
        WHERE s.shipment_no = p.shipment_no AND s.loaded_at <= p.loaded_at + INTERVAL 24 HOURS
    )
"""


def stream_parent_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track foreign key violations in ``shipments.account_no`` as account changes stream in."""
    shipments_df, accounts_df = read(spark, data_dir, "shipments", "accounts")
    account_ref = Reference("account_no", accounts_df, "account_no")
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)

    def start_query(stream: DataFrame) -> StreamingQuery:
        return parents.track_parent_changes(
            stream, ACCOUNT_CHANGES, shipments_df, account_ref, store
        )

    backfill(database, "account_changes", "changed_at", start_query, store)
    return parents.get_open_violations(store)


STREAM_PARENT_CHANGES_SQL = f"""
    SELECT *, if(parent_rows = 0, 'orphan', 'ambiguous') AS status
    FROM (
        SELECT account_no,
            (
                SELECT count(*) FROM ({sql.CHANGED_ACCOUNTS}) a WHERE a.account_no = s.account_no
            ) AS parent_rows,
            count(*) AS child_rows
        FROM shipments s WHERE account_no IS NOT NULL GROUP BY account_no
    )
    WHERE parent_rows <> 1
"""
