"""Diagnostic jobs for the source, timing and impact of the carrier's key errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keywarden.functions.times import truncate_to_month
from keywarden.jobs import sql
from keywarden.jobs.carrier import PARCELS, SCANS, SHIPMENTS, read_child
from keywarden.operators import arrivals, diagnosis
from keywarden.operators.scoring import build_report

TOP_PLACES = 20


def error_rates_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key error rates in scans for each source feed."""
    scans, references = read_child(spark, data_dir, SCANS)
    counts = diagnosis.error_counts_by(scans, SCANS.primary_key, references, "feed")
    return build_report(
        counts, leading=["feed", "row_count", "entity_errors", "referential_errors"]
    )


ERROR_RATES_BY_FEED_SQL = sql.report_sql(
    f"""
    SELECT 'scans' AS table_name, feed, 3 AS foreign_keys, count(*) AS row_count,
        count(*) FILTER (scan_no IS NULL) + count(*) FILTER (copy > 1) AS entity_errors,
        sum(failures)::BIGINT AS referential_errors
    FROM (
        SELECT *, row_number() OVER (PARTITION BY scan_no ORDER BY row_id) AS copy
        FROM ({sql.SCAN_FAILURES})
    )
    GROUP BY feed
    """,
    leading="feed, row_count, entity_errors, referential_errors",
)


def audit_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time audit results for parcels as of the end of each day."""
    parcels, (shipment_ref,) = read_child(spark, data_dir, PARCELS)
    return arrivals.audit_by_day(
        parcels, PARCELS.primary_key, shipment_ref, "loaded_at"
    )


AUDIT_AS_OF_EACH_DAY_SQL = """
    WITH days AS (
        SELECT loaded_at::DATE AS as_of FROM parcels UNION SELECT loaded_at::DATE FROM shipments
    ),
    parents AS (
        SELECT as_of, shipment_no, count(*) AS parent_rows
        FROM days JOIN shipments ON loaded_at::DATE <= as_of GROUP BY ALL
    )
    SELECT as_of, count(row_id) AS row_count,
        count(row_id) FILTER (shipment_no IS NULL OR piece_no IS NULL) AS null_rows,
        count(row_id) - count(DISTINCT [shipment_no, piece_no]) FILTER (row_id IS NOT NULL)
            AS surplus_rows,
        count(row_id) FILTER (parent_rows IS NULL) AS orphans,
        count(row_id) FILTER (parent_rows > 1) AS ambiguous
    FROM days LEFT JOIN parcels ON loaded_at::DATE <= as_of
    LEFT JOIN parents USING (as_of, shipment_no)
    GROUP BY as_of
"""


def rank_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top missing parent keys per foreign key, ranked by orphan scan count."""
    return diagnosis.top_missing_parents(
        *read_child(spark, data_dir, SCANS),
        TOP_PLACES,
        first_loaded_at=F.min("loaded_at"),
        last_loaded_at=F.max("loaded_at"),
    )


TOP_MISSING_PARENTS_SQL = f"""
    SELECT fk_column,
        (row_number() OVER (PARTITION BY fk_column ORDER BY count(*) DESC, fk_value))::INT AS place,
        fk_value, count(*) AS row_count,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM ({sql.SCAN_REFERENCES}) WHERE parent_rows = 0 AND fk_value IS NOT NULL
    GROUP BY fk_column, fk_value QUALIFY place <= {TOP_PLACES}
"""


def orphan_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing shipment numbers referenced by parcels, for backfilling."""
    parcels, (shipment_ref,) = read_child(spark, data_dir, PARCELS)
    return diagnosis.orphan_key_gaps(parcels, shipment_ref)


ORPHAN_KEY_GAPS_SQL = """
    SELECT below_key, above_key,
        min(shipment_no) AS first_missing, max(shipment_no) AS last_missing,
        count(DISTINCT shipment_no) AS orphan_keys, count(*) AS orphan_rows
    FROM (
        SELECT shipment_no,
            (SELECT max(shipment_no) FROM shipments WHERE shipment_no < p.shipment_no) AS below_key,
            (SELECT min(shipment_no) FROM shipments WHERE shipment_no > p.shipment_no) AS above_key
        FROM parcels p ANTI JOIN shipments USING (shipment_no) WHERE shipment_no IS NOT NULL
    )
    GROUP BY ALL
"""


def fk_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scans by combination of foreign key statuses to show which keys fail together."""
    scans, references = read_child(spark, data_dir, SCANS)
    status_columns = ("shipment_status", "account_status", "depot_status")
    return diagnosis.failure_patterns(scans, dict(zip(status_columns, references)))


_STATUS = "if({0} IS NULL, 'null', ['missing', 'ok', 'ambiguous'][least({1}, 2) + 1])"
FK_FAILURE_PATTERNS_SQL = f"""
    SELECT {_STATUS.format("shipment_no", "shipment_rows")} AS shipment_status,
        {_STATUS.format("account_no", "account_rows")} AS account_status,
        {_STATUS.format("depot_code", "depot_rows")} AS depot_status,
        failures AS failed_keys, count(*) AS row_count
    FROM ({sql.SCAN_FAILURES}) GROUP BY ALL
"""


def find_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scans with foreign key violations over a cube of feed, device and scan type."""
    scans, references = read_child(spark, data_dir, SCANS)
    return diagnosis.error_hotspots(scans, references, ["feed", "device", "scan_type"])


ERROR_HOTSPOTS_SQL = f"""
    WITH judged AS (SELECT *, (failures > 0)::INT AS fails FROM ({sql.SCAN_FAILURES}))
    SELECT
        concat_ws(
            ',',
            if(grouping(feed) = 0, 'feed', NULL),
            if(grouping(device) = 0, 'device', NULL),
            if(grouping(scan_type) = 0, 'scan_type', NULL)
        ) AS grouped_by,
        feed, device, scan_type, count(*) AS row_count, sum(fails)::BIGINT AS failing_rows,
        avg(fails) / (SELECT nullif(avg(fails), 0) FROM judged) AS lift
    FROM judged GROUP BY CUBE (feed, device, scan_type) HAVING row_count > 0
"""


def profile_relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fan-out, cardinality and join size of each foreign key in scans."""
    return diagnosis.relationship_cardinality(*read_child(spark, data_dir, SCANS))


RELATIONSHIP_CARDINALITY_SQL = sql.union(f"""
    SELECT '{fk.column}' AS fk_column,
        (SELECT count(DISTINCT {fk.target}) FROM {fk.parent}) AS parent_values,
        count(*) AS linked_values,
        coalesce(max(children), 0) AS max_children, coalesce(max(parents), 0) AS max_parents,
        (SELECT count(*) FROM scans JOIN {fk.parent} USING ({fk.column})) AS join_rows,
        if(
            linked_values = 0,
            'none',
            if(max_parents > 1, 'many', 'one') || '_to_' || if(max_children > 1, 'many', 'one')
        ) AS kind
    FROM (SELECT {fk.column}, count(*) AS children FROM scans GROUP BY ALL)
    NATURAL JOIN (SELECT {fk.column}, count(*) AS parents FROM {fk.parent} GROUP BY ALL)
    """ for fk in SCANS.foreign_keys)


def measure_join_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly shipment charges dropped or duplicated by a join to accounts."""
    shipments, (account_ref,) = read_child(
        spark, data_dir, SHIPMENTS.only("account_no")
    )
    with_month = shipments.withColumn(
        "booked_month", truncate_to_month(col("booked_at"))
    )
    return diagnosis.join_impact(with_month, account_ref, "charge", ["booked_month"])


JOIN_DAMAGE_SQL = """
    SELECT date_trunc('month', booked_at)::DATE AS booked_month, count(*) AS row_count,
        count(*) FILTER (m = 0) AS lost_rows, sum(if(m > 1, m - 1, 0))::BIGINT AS extra_rows,
        sum(amount)::DECIMAL(38, 2) AS total_charge,
        sum(if(m = 0, amount, 0))::DECIMAL(38, 2) AS lost_charge,
        sum(if(m > 1, amount * (m - 1), 0))::DECIMAL(38, 2) AS extra_charge,
        sum(amount * m)::DECIMAL(38, 2) AS joined_charge
    FROM (
        SELECT booked_at, coalesce(charge, 0) AS amount,
            (SELECT count(*) FROM accounts a WHERE a.account_no = s.account_no) AS m
        FROM shipments s
    )
    GROUP BY ALL
"""


def measure_late_parent_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving shipment lag per scan feed and count scans with no matching shipment."""
    scans, (shipment_ref,) = read_child(spark, data_dir, SCANS.only("shipment_no"))
    return arrivals.late_parent_lag(scans, shipment_ref, ["feed"], "loaded_at")


LATE_PARENT_LAG_SQL = """
    SELECT * EXCLUDE (waits), waits[(late_rows * 50 + 99) // 100] AS median_wait,
        waits[(late_rows * 95 + 99) // 100] AS p95_wait, waits[late_rows] AS max_wait
    FROM (
        SELECT feed, count(*) FILTER (lag <= 0) AS on_time_rows,
            count(*) FILTER (lag > 0) AS late_rows, count(*) FILTER (lag IS NULL) AS never_rows,
            list(lag // 1000000 ORDER BY lag) FILTER (lag > 0) AS waits
        FROM (
            SELECT feed, (
                SELECT epoch_us(min(loaded_at)) FROM shipments p WHERE p.shipment_no = s.shipment_no
            ) - epoch_us(loaded_at) AS lag
            FROM scans s WHERE shipment_no IS NOT NULL
        )
        GROUP BY feed
    )
"""
