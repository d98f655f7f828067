"""Referential integrity jobs that count foreign key violations and list the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType

from keywarden.functions.columns import union_all
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    ACCOUNTS,
    CARRIER_SCHEMA,
    PARCELS,
    SCANS,
    SHIPMENTS,
    build_agreement_periods,
    read,
    read_child,
    read_tables,
    write_result,
)
from keywarden.model import TableKeys
from keywarden.operators import checks, referential, versions
from keywarden.operators.discovery import candidate_foreign_keys
from keywarden.operators.periods import period_fk_violations
from keywarden.operators.scoring import score_optional_references

KEY_COLUMNS = (
    ("depots", "depot_code"),
    ("tariffs", "service_code"),
    ("accounts", "account_no"),
    ("shipments", "shipment_no"),
    ("shipments", "waybill"),
    ("scans", "scan_no"),
)

OPTIONAL_REFERENCES = tuple(
    TableKeys(table.name, foreign_keys=table.foreign_keys)
    for table in (ACCOUNTS, SHIPMENTS.only("account_no"), SCANS.only("account_no"))
)


def fk_orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scans whose shipment number matches no shipment."""
    scans, shipments = read(spark, data_dir, "scans", "shipments")
    return referential.fk_orphan_count(scans, "shipment_no", shipments, "shipment_no")


FK_ORPHAN_COUNT_SQL = f"SELECT orphans FROM ({sql.counts([SCANS.only('shipment_no')])})"


def fk_ambiguous_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scans whose shipment number matches multiple shipments."""
    scans, shipments = read(spark, data_dir, "scans", "shipments")
    return referential.fk_ambiguous_count(
        scans, "shipment_no", shipments, "shipment_no"
    )


FK_AMBIGUOUS_COUNT_SQL = (
    f"SELECT ambiguous FROM ({sql.counts([SCANS.only('shipment_no')])})"
)


def referential_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan and ambiguous references in each of the carrier's tables."""
    tables = read_tables(spark, data_dir, CARRIER_SCHEMA)
    return checks.referential_error_count(tables, CARRIER_SCHEMA)


REFERENTIAL_ERROR_COUNTS_SQL = f"""
    SELECT table_name, row_count, foreign_keys, orphans, ambiguous, referential_errors
    FROM ({sql.counts(CARRIER_SCHEMA)})
"""


def fk_orphan_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one violation per scan and foreign key with no matching parent row."""
    orphans = referential.orphan_rows(*read_child(spark, data_dir, SCANS))
    return write_result(orphans, "violations", output_dir)


FK_ORPHAN_ROWS_SQL = f"""
    SELECT row_id, fk_column, fk_value, if(fk_value IS NULL, 'null', 'missing') AS reason
    FROM ({sql.SCAN_REFERENCES}) WHERE parent_rows = 0
"""


def fk_ambiguous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every shipment whose account or service matches more than one parent row."""
    shipment_keys = SHIPMENTS.only("account_no", "service_code")
    return referential.ambiguous_rows(*read_child(spark, data_dir, shipment_keys))


FK_AMBIGUOUS_ROWS_SQL = sql.union(f"""
    SELECT s.row_id, '{name}' AS fk_column, {name}::VARCHAR AS fk_value, count(*) AS parent_rows
    FROM shipments s JOIN {parent} USING ({name}) GROUP BY ALL HAVING parent_rows > 1
    """ for name, parent in [("account_no", "accounts"), ("service_code", "tariffs")])


def audit_optional_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit nullable foreign keys without counting nulls as violations."""
    tables = read_tables(spark, data_dir, OPTIONAL_REFERENCES)
    return score_optional_references(checks.key_counts(tables, OPTIONAL_REFERENCES))


_OPTIONAL_COUNTS = sql.union(f"""
    SELECT '{table.name}' AS table_name, '{fk.column}' AS fk_column,
        count(*) - count(value) AS null_rows, count(value) AS checked_rows,
        count(value) FILTER (parent_rows = 0) AS orphans,
        count(value) FILTER (parent_rows > 1) AS ambiguous
    FROM (
        SELECT {fk.column} AS value,
            (SELECT count(*) FROM {fk.parent} WHERE {fk.target} = c.{fk.column}) AS parent_rows
        FROM {table.name} c
    )
    """ for table in OPTIONAL_REFERENCES for fk in table.foreign_keys)
AUDIT_OPTIONAL_FOREIGN_KEYS_SQL = f"""
    SELECT * EXCLUDE (rate), {sql.truncate_rate_sql("rate")} AS error_rate, if(rate > 1, 'N', 'Y') AS OK
    FROM (
        SELECT *, {sql.percent_sql("orphans + ambiguous", "checked_rows")} AS rate
        FROM ({_OPTIONAL_COUNTS})
    )
"""


def composite_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scans whose composite foreign key doesn't match exactly one parcel, with the reason."""
    scans, parcels = read(spark, data_dir, "scans", "parcels")
    join_keys = PARCELS.primary_key
    violations = referential.composite_fk_violations(
        scans, join_keys, parcels, join_keys
    )
    status_mapping = {
        "unknown_member": "unknown_piece",
        "unknown_group": "unknown_shipment",
    }
    return violations.replace(status_mapping, subset=["status"])


COMPOSITE_FK_CHECK_SQL = """
    SELECT *,
        CASE WHEN shipment_no IS NULL AND piece_no IS NULL THEN 'null'
             WHEN shipment_no IS NULL OR piece_no IS NULL THEN 'partly_null'
             WHEN parent_rows > 1 THEN 'ambiguous'
             WHEN shipment_no IN (SELECT shipment_no FROM parcels) THEN 'unknown_piece'
             ELSE 'unknown_shipment' END AS status
    FROM (
        SELECT s.row_id, shipment_no, piece_no, count(p.row_id) AS parent_rows
        FROM scans s LEFT JOIN parcels p USING (shipment_no, piece_no) GROUP BY ALL
    )
    WHERE parent_rows <> 1
"""


def period_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments that don't match exactly one agreement valid on the booking date."""
    shipments, agreements = read(spark, data_dir, "shipments", "agreements")
    return period_fk_violations(
        shipments, "booked_at", build_agreement_periods(agreements)
    )


PERIOD_FK_CHECK_SQL = """
    SELECT row_id,
        count(*) FILTER (
            valid_from <= booked_at::DATE AND booked_at::DATE < coalesce(valid_to, 'infinity')
        ) AS parent_rows,
        CASE WHEN s.account_no IS NULL OR s.service_code IS NULL OR booked_at IS NULL THEN 'null'
             WHEN parent_rows > 1 THEN 'ambiguous'
             WHEN count(a.account_no) > 0 THEN 'out_of_period'
             ELSE 'orphan' END AS status
    FROM shipments s LEFT JOIN agreements a USING (account_no, service_code)
    GROUP BY row_id, s.account_no, s.service_code, booked_at HAVING parent_rows <> 1
"""


def find_denormalized_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans whose denormalized account number differs from the parent shipment's."""
    scans, (shipment_ref,) = read_child(spark, data_dir, SCANS.only("shipment_no"))
    mismatches = referential.copied_key_mismatches(
        scans, shipment_ref, "account_no", "account_no"
    )
    return mismatches.withColumnsRenamed(
        {"child_value": "scan_account_no", "parent_value": "shipment_account_no"}
    )


COPIED_KEY_MISMATCHES_SQL = """
    SELECT c.row_id, shipment_no, c.account_no AS scan_account_no,
        p.account_no AS shipment_account_no,
        CASE WHEN c.account_no IS NULL THEN 'child_null'
             WHEN p.account_no IS NULL THEN 'parent_null'
             ELSE 'different' END AS kind
    FROM scans c
    JOIN (FROM shipments QUALIFY count(*) OVER (PARTITION BY shipment_no) = 1) p USING (shipment_no)
    WHERE c.account_no IS DISTINCT FROM p.account_no
"""


def find_childless_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with no parcels or no scans, which may indicate missing batches."""
    shipments, parcels, scans = read(spark, data_dir, "shipments", "parcels", "scans")
    children = {
        "parcel_rows": parcels.select("shipment_no"),
        "scan_rows": scans.select("shipment_no"),
    }
    missing_child = when(col("scan_rows") > 0, "parcels").when(
        col("parcel_rows") > 0, "scans"
    )
    childless = referential.childless_parents(shipments, "shipment_no", children)
    return childless.withColumn("lacks", missing_child.otherwise("both"))


CHILDLESS_PARENTS_SQL = """
    SELECT *,
        CASE WHEN parcel_rows + scan_rows = 0 THEN 'both'
             WHEN parcel_rows = 0 THEN 'parcels'
             ELSE 'scans' END AS lacks
    FROM (
        SELECT row_id, shipment_no,
            (SELECT count(*) FROM parcels c WHERE c.shipment_no = s.shipment_no) AS parcel_rows,
            (SELECT count(*) FROM scans c WHERE c.shipment_no = s.shipment_no) AS scan_rows
        FROM shipments s
    )
    WHERE parcel_rows = 0 OR scan_rows = 0
"""


def find_transitive_fk_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first foreign key violation on each scan -> shipment -> account -> depot path."""
    scans, join_path = read_child(spark, data_dir, SCANS)
    return referential.inherited_errors(scans, join_path)


INHERITED_ERRORS_SQL = """
    WITH first_hop AS (
        SELECT c.row_id, 1 AS hop, c.row_id AS holder, c.shipment_no IS NULL AS is_null,
            count(p.row_id) AS parent_rows, min(p.row_id) AS parent
        FROM scans c LEFT JOIN shipments p USING (shipment_no) GROUP BY ALL
    ),
    second_hop AS (
        SELECT h.row_id, 2, c.row_id, c.account_no IS NULL,
            count(p.row_id) AS parent_rows, min(p.row_id) AS parent
        FROM first_hop h JOIN shipments c ON c.row_id = h.parent AND h.parent_rows = 1
        LEFT JOIN accounts p USING (account_no) GROUP BY ALL
    ),
    third_hop AS (
        SELECT h.row_id, 3, c.row_id, c.depot_code IS NULL, count(p.row_id), min(p.row_id)
        FROM second_hop h JOIN accounts c ON c.row_id = h.parent AND h.parent_rows = 1
        LEFT JOIN depots p USING (depot_code) GROUP BY ALL
    )
    SELECT row_id, hop AS broken_hop,
        CASE WHEN is_null THEN 'null' WHEN parent_rows = 0 THEN 'missing' ELSE 'ambiguous' END
            AS reason,
        holder AS culprit_row_id
    FROM (FROM first_hop UNION ALL FROM second_hop UNION ALL FROM third_hop) WHERE parent_rows <> 1
"""


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys: columns whose values are nearly all contained in a key column."""
    tables = read_tables(spark, data_dir, CARRIER_SCHEMA)
    candidates = [
        (name, field.name)
        for name, df in tables.items()
        for field in df.schema
        if field.name != "row_id" and isinstance(field.dataType, (LongType, StringType))
    ]
    return candidate_foreign_keys(tables, candidates, KEY_COLUMNS)


_CELLS = sql.union(f"""
    SELECT '{table.name}.' || name AS place, cell.type, cell.value
    FROM (
        UNPIVOT (
            SELECT {{'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR}} FROM {table.name}
        ) ON COLUMNS(*) INTO NAME name VALUE cell
    )
    WHERE name <> 'row_id' AND cell.type IN ('BIGINT', 'VARCHAR') AND cell.value IS NOT NULL
    """ for table in CARRIER_SCHEMA)
DISCOVER_FOREIGN_KEYS_SQL = f"""
    WITH cells AS (SELECT *, count(*) OVER (PARTITION BY place) AS filled_rows FROM ({_CELLS})),
    targets AS (
        SELECT DISTINCT place, type, value FROM cells
        WHERE place IN {[".".join(target) for target in KEY_COLUMNS]}
    )
    SELECT c.place AS child, t.place AS parent, filled_rows, count(*) AS matched_rows,
        count(*) / filled_rows AS containment
    FROM cells c JOIN targets t USING (type, value) WHERE child <> parent
    GROUP BY child, parent, filled_rows HAVING matched_rows * 10 >= filled_rows * 9
"""


def find_closed_parent_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments and scans referencing an account that was closed at the event time."""
    timestamp_cols = {"shipments": "booked_at", "scans": "scanned_at"}
    accounts, *child_dfs = read(spark, data_dir, "accounts", *timestamp_cols)
    children = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "row_id",
            "account_no",
            f"{ts_col} AS referred_at",
        )
        for df, (name, ts_col) in zip(child_dfs, timestamp_cols.items())
    )
    account_versions = versions.Versions(accounts, "account_no", "loaded_at")
    is_closed = col("status") == "closed"
    return versions.soft_deleted_parent_references(
        children, "account_no", "referred_at", account_versions, is_closed
    )


CLOSED_PARENT_REFERENCES_SQL = """
    SELECT c.*, a.row_id AS closed_row_id, a.loaded_at AS closed_at
    FROM (
        SELECT 'scans' AS table_name, row_id, account_no, scanned_at AS referred_at FROM scans
        UNION ALL SELECT 'shipments', row_id, account_no, booked_at FROM shipments
    ) c
    JOIN accounts a ON a.account_no = c.account_no AND a.loaded_at <= c.referred_at
    QUALIFY a.status = 'closed' AND 1 = row_number() OVER (
        PARTITION BY table_name, c.row_id ORDER BY a.loaded_at DESC, a.row_id DESC
    )
"""
