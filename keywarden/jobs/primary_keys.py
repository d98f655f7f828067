"""Jobs that count, list and classify primary key violations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    AGREEMENTS,
    CARRIER_SCHEMA,
    PARCELS,
    SCANS,
    SHIPMENTS,
    TARIFFS,
    build_agreement_periods,
    read,
    read_repartitioned,
    read_tables,
    write_result,
)
from keywarden.model import TableKeys
from keywarden.operators import checks, entity
from keywarden.operators.discovery import candidate_keys
from keywarden.operators.periods import period_overlaps
from keywarden.sources import tables

SHIPMENT_FACTS = (
    "account_no",
    "depot_code",
    "service_code",
    "waybill",
    "booked_at",
    "charge",
    "remarks",
)
PARCEL_KEY_CANDIDATES = (
    "shipment_no",
    "piece_no",
    "waybill",
    "weight_g",
    "feed",
    "loaded_at",
)

_COMPOSITE_KEYS = (TARIFFS, AGREEMENTS.only(), PARCELS.only())


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipments' row IDs and key columns, the only columns an audit needs."""
    shipments = tables.scan_table(
        spark, tables.ParquetDatabase(spark, data_dir), "shipments"
    )
    return shipments.select("row_id", *SHIPMENTS.key_columns)


SCAN_TABLE_SQL = (
    "SELECT row_id, shipment_no, account_no, depot_code, service_code FROM shipments"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scans, for the denominators of their entity and referential error rates."""
    (scans,) = read(spark, data_dir, "scans")
    return entity.row_count(scans)


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM scans"


def pk_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels with a null in any primary key column."""
    (parcels,) = read(spark, data_dir, "parcels")
    return entity.pk_null_count(parcels, PARCELS.primary_key)


PK_NULL_COUNT_SQL = f"SELECT null_rows FROM ({sql.counts([PARCELS.only()])})"


def pk_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate parcel rows, excluding the first row per primary key."""
    (parcels,) = read(spark, data_dir, "parcels")
    return entity.pk_duplicate_count(parcels, PARCELS.primary_key)


PK_DUPLICATE_COUNT_SQL = f"SELECT surplus_rows FROM ({sql.counts([PARCELS.only()])})"


def entity_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, null-key and duplicate rows in each of the carrier's tables."""
    return checks.entity_error_count(
        read_tables(spark, data_dir, CARRIER_SCHEMA), CARRIER_SCHEMA
    )


ENTITY_ERROR_COUNTS_SQL = f"""
    SELECT table_name, row_count, null_rows, surplus_rows, entity_errors
    FROM ({sql.counts(CARRIER_SCHEMA)})
"""


def profile_null_key_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each combination of null columns in the composite keys."""
    return entity.null_key_patterns(
        read_tables(spark, data_dir, _COMPOSITE_KEYS), _COMPOSITE_KEYS
    )


NULL_KEY_PATTERNS_SQL = sql.union(
    f"""
    SELECT '{table.name}' AS table_name, concat_ws(',', {null_exprs}) AS null_columns,
        count(*) AS row_count,
        count(*)::DOUBLE * 100 / (SELECT count(*) FROM {table.name}) AS percent_of_rows
    FROM {table.name} WHERE null_columns <> '' GROUP BY null_columns
    """
    for table in _COMPOSITE_KEYS
    for null_exprs in [
        ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in table.primary_key)
    ]
)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate agreement keys with their row counts."""
    (agreements,) = read(spark, data_dir, "agreements")
    groups = entity.duplicate_key_groups(agreements, AGREEMENTS.primary_key)
    return groups.withColumn("surplus", groups["n"] - 1)


DUPLICATE_KEY_GROUPS_SQL = """
    SELECT account_no, service_code, valid_from, count(*) AS n, count(*) - 1 AS surplus
    FROM agreements GROUP BY ALL HAVING n > 1
"""


def pk_violation_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scans that violate the primary key so that data owners can fix them."""
    (scans,) = read(spark, data_dir, "scans")
    return write_result(
        entity.pk_violation_rows(scans, SCANS.primary_key), "violations", output_dir
    )


PK_VIOLATION_ROWS_SQL = """
    SELECT row_id, scan_no, scan_no IS NULL AS is_null_key,
        row_id <> min(row_id) OVER copies AS is_surplus, min(row_id) OVER copies AS first_row_id
    FROM scans WINDOW copies AS (PARTITION BY scan_no) QUALIFY is_null_key OR is_surplus
"""


def find_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact from conflicting shipment duplicates and list the differing columns."""
    (shipments,) = read(spark, data_dir, "shipments")
    return entity.duplicate_conflicts(shipments, SHIPMENTS.primary_key, SHIPMENT_FACTS)


_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in SHIPMENT_FACTS
)
DUPLICATE_CONFLICTS_SQL = f"""
    SELECT shipment_no, count(*) AS n, count(DISTINCT ({", ".join(SHIPMENT_FACTS)})) AS versions,
        concat_ws(',', {_DIFFERING}) AS differing_columns
    FROM shipments WHERE shipment_no IS NOT NULL GROUP BY shipment_no HAVING n > 1
"""


def find_text_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct waybills that collide after normalizing case, padding and separators."""
    (shipments,) = read(spark, data_dir, "shipments")
    return entity.text_key_collisions(shipments, "waybill")


TEXT_KEY_COLLISIONS_SQL = f"""
    SELECT {sql.normalize_code_sql("waybill")} AS clean_key, count(DISTINCT waybill) AS spellings,
        count(*) AS row_count, min(row_id) AS first_row_id
    FROM shipments WHERE clean_key <> '' GROUP BY ALL HAVING spellings > 1
"""


def find_missing_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with piece number gaps: missing parcel rows that key checks cannot detect."""
    (parcels,) = read(spark, data_dir, "parcels")
    return entity.sequence_gaps(parcels, PARCELS.primary_key)


MISSING_PIECES_SQL = """
    SELECT shipment_no, len(pieces) AS held, highest, len(lacking) AS missing,
        list_max(lacking)::INT AS last_missing
    FROM (
        SELECT *, [n FOR n IN range(1, highest) IF n NOT IN pieces] AS lacking
        FROM (
            SELECT shipment_no, list(DISTINCT piece_no) AS pieces, max(piece_no) AS highest
            FROM parcels WHERE shipment_no IS NOT NULL AND piece_no >= 1 GROUP BY ALL
        )
    )
    WHERE missing > 0
"""


def key_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which agreements overlap for the same account and service."""
    (agreements,) = read(spark, data_dir, "agreements")
    return period_overlaps(build_agreement_periods(agreements))


KEY_PERIOD_OVERLAPS_SQL = """
    WITH periods AS (
        SELECT account_no, service_code, valid_from, coalesce(valid_to, 'infinity') AS valid_to
        FROM agreements
    ),
    turning_days AS (
        SELECT *, (
            SELECT count(*) FROM periods p
            WHERE p.account_no = d.account_no AND p.service_code = d.service_code
                AND p.valid_from <= d.day AND d.day < p.valid_to
        ) AS in_force
        FROM (
            SELECT DISTINCT account_no, service_code, unnest([valid_from, valid_to]) AS day
            FROM periods
        ) d
    ),
    crowded AS (
        SELECT *, (
            SELECT min(day) FROM turning_days e
            WHERE e.account_no = d.account_no AND e.service_code = d.service_code
                AND e.day > d.day AND e.in_force < 2
        ) AS ends
        FROM turning_days d WHERE in_force > 1
    )
    SELECT account_no, service_code, min(day) AS overlap_from,
        nullif(ends, 'infinity') AS overlap_to, max(in_force) AS peak_rows
    FROM crowded GROUP BY account_no, service_code, ends
"""


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal sets of parcel columns that would pass the audit as a primary key."""
    parcels = read_repartitioned(spark, data_dir, "parcels", "row_id")
    return candidate_keys(parcels, PARCEL_KEY_CANDIDATES, max_size=3)


_TRIED_KEYS = sql.union(
    f"SELECT {list(key)} AS key, * FROM ({sql.counts([TableKeys('parcels', key)])})"
    for size in (1, 2, 3)
    for key in combinations(PARCEL_KEY_CANDIDATES, size)
)
DISCOVER_CANDIDATE_KEYS_SQL = f"""
    WITH tried AS (SELECT *, entity_errors * 100 <= row_count AS passes FROM ({_TRIED_KEYS}))
    SELECT array_to_string(key, ',') AS key_columns, null_rows, surplus_rows, passes,
        passes AND NOT EXISTS (
            FROM tried part WHERE part.passes AND part.key <@ t.key AND part.key <> t.key
        ) AS is_minimal
    FROM tried t
"""
