"""End-to-end audit jobs that check all keys across multiple tables against an error threshold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keywarden.functions.rates import truncate_rate
from keywarden.functions.times import truncate_to_month
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    AGREEMENTS,
    CARRIER_SCHEMA,
    DEPOTS,
    PARCELS,
    SCANS,
    SHIPMENTS,
    TARIFFS,
    ACCOUNT_FK,
    DEPOT_FK,
    SERVICE_FK,
    SHIPMENT_FK,
    read_declaration_file,
    get_output_store,
    read,
    read_child,
    read_tables,
    write_result,
)
from keywarden.model import DEFAULT_THRESHOLD, ForeignKey, TableKeys
from keywarden.operators import scoring
from keywarden.operators.changes import active_rows
from keywarden.operators.checks import (
    check_log,
    key_counts,
    table_counts,
    violating_keys,
)
from keywarden.operators.declarations import parse_declarations
from keywarden.operators.estate import catalog_columns, mark_key_columns
from keywarden.plans import audit as plan
from keywarden.plans.gate import gate_batches
from keywarden.plans.incremental import audit_loads
from keywarden.plans.inference import audit_undeclared
from keywarden.plans.resumable import resume_audit
from keywarden.sources.scratch import stage
from keywarden.sources.tables import ParquetDatabase

SWEPT_THRESHOLDS = (0, 0.005, 0.01, 0.02, 0.05, 0.1)

# The keys from the two declaration files, resolved against the actual tables. Only the reference
# queries use these; the jobs read the files.
_CURRENT_KEYS = (
    DEPOTS,
    TARIFFS,
    ACCOUNTS,
    AGREEMENTS,
    SHIPMENTS.only("account_no", "depot_code"),
    PARCELS,
    SCANS,
)
_OUTDATED_KEYS = (
    replace(DEPOTS, name="DEPOTS"),
    TableKeys("Tariffs"),
    TableKeys("Accounts", ("account_no",), (DEPOT_FK,)),
    TableKeys(
        "agreements", ("account_no", "service_code"), (ACCOUNT_FK,), (SERVICE_FK,)
    ),
    TableKeys(
        "Shipments", ("waybill",), (ACCOUNT_FK,), (ForeignKey("feed", "feeds", "feed"),)
    ),
    TableKeys(
        "parcels",
        ("shipment_no", "piece_no"),
        (ForeignKey("waybill", "shipments", "waybill"),),
        (SHIPMENT_FK,),
    ),
    TableKeys(
        "scans",
        ("scan_no",),
        (ForeignKey("shipment_no", "parcels", "shipment_no"), DEPOT_FK),
        (ForeignKey("device", "depots", "district"),),
    ),
)


def audit_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_name: str = "current",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Audit every table that a declaration file names, and replace the stored report QM."""
    lines_df = read_declaration_file(spark, data_dir, file_name)
    store = get_output_store(spark, output_dir)
    return plan.run_audit(ParquetDatabase(spark, data_dir), lines_df, store, threshold)


AUDIT_DATABASE_SQL = sql.report_sql(sql.counts(_CURRENT_KEYS))


def audit_outdated_declarations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit at a 5% threshold using outdated declarations, warning about any that are skipped."""
    return audit_database(spark, data_dir, output_dir, "outdated", threshold=0.05)


AUDIT_OUTDATED_DECLARATIONS_SQL = sql.report_sql(sql.counts(_OUTDATED_KEYS), 0.05)


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the current audit's report without storing anything."""
    lines_df = read_declaration_file(spark, data_dir, "current")
    return plan.audit(spark, ParquetDatabase(spark, data_dir), lines_df)


AUDIT_SQL = AUDIT_DATABASE_SQL


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each check of the current audit with its violations, without storing anything."""
    lines_df = read_declaration_file(spark, data_dir, "current")
    return plan.check_results(spark, ParquetDatabase(spark, data_dir), lines_df)


CHECK_RESULTS_SQL = sql.checks_sql(_CURRENT_KEYS)


def audit_check_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current audit's checks and their results, overwriting the previous log."""
    return write_result(check_results(spark, data_dir), plan.CHECK_LOG, output_dir)


AUDIT_CHECK_LOG_SQL = CHECK_RESULTS_SQL


def audit_violating_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the failing key values and violation counts for each check in the current audit."""
    lines_df = read_declaration_file(spark, data_dir, "current")
    tables, schema = plan.prepare(spark, ParquetDatabase(spark, data_dir), lines_df)
    return write_result(violating_keys(tables, schema), "violating_keys", output_dir)


AUDIT_VIOLATING_KEYS_SQL = sql.violating_keys(_CURRENT_KEYS)

_ACCOUNT_KEYS = (
    ACCOUNTS,
    *(
        TableKeys(name, foreign_keys=(ACCOUNT_FK,))
        for name in ("agreements", "shipments", "scans")
    ),
)


def compare_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare check results before and after applying the pending account changes."""
    tables_before = read_tables(spark, data_dir, _ACCOUNT_KEYS)
    (changes_df,) = read(spark, data_dir, "account_changes")
    merged_df = active_rows(
        ACCOUNT_CHANGES.merge(tables_before["accounts"], changes_df)
    )
    tables_after = {
        **tables_before,
        "accounts": stage(merged_df.select(*ACCOUNTS.key_columns)).rows,
    }
    check_logs = [
        check_log(key_counts(tables, _ACCOUNT_KEYS))
        for tables in (tables_before, tables_after)
    ]
    return scoring.compare_checks(*check_logs)


COMPARE_AUDITS_SQL = f"""
    WITH changed AS ({sql.CHANGED_ACCOUNTS})
    SELECT table_name, check_name, key_columns, parent,
        a.violations AS violations_before, {sql.percent_sql("a.violations", "a.row_count")} rate_before,
        b.violations AS violations_after, {sql.percent_sql("b.violations", "b.row_count")} rate_after,
        ['better', 'same', 'worse'][2 + sign(rate_after - rate_before)] AS trend
    FROM ({sql.checks_sql(_ACCOUNT_KEYS)}) a
    JOIN (WITH accounts AS (FROM changed) FROM ({sql.checks_sql(_ACCOUNT_KEYS)})) b
        USING (table_name, check_name, key_columns, parent)
"""


def list_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's actual columns, flagging those declared as keys."""
    catalog_df = catalog_columns(spark, read_tables(spark, data_dir, CARRIER_SCHEMA))
    declarations_df = parse_declarations(
        read_declaration_file(spark, data_dir, "current")
    )
    return mark_key_columns(catalog_df, declarations_df, by=())


def _compute_carrier_counts(
    spark: SparkSession, data_dir: str, *schema: TableKeys
) -> DataFrame:
    return table_counts(key_counts(read_tables(spark, data_dir, schema), schema))


def compute_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity and referential error rates per table, exact and truncated to one decimal."""
    rates_df = scoring.error_rates(
        _compute_carrier_counts(spark, data_dir, *CARRIER_SCHEMA)
    )
    return rates_df.select(
        col("table_name").alias("tableName"),
        col("entityError").alias("entity_rate"),
        col("referentialError").alias("referential_rate"),
        *(truncate_rate(col(name)).alias(name) for name in scoring.RATES),
    )


ERROR_RATES_SQL = f"""
    SELECT tableName, entity AS entity_rate, referential AS referential_rate,
        {sql.truncate_rate_sql("entity")} AS entityError, {sql.truncate_rate_sql("referential")} AS referentialError
    FROM ({sql.rates_sql(sql.counts(CARRIER_SCHEMA))})
"""


def evaluate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each table's exact error rates against a lenient 5% threshold."""
    rates_df = scoring.error_rates(
        _compute_carrier_counts(spark, data_dir, *CARRIER_SCHEMA)
    )
    renamed_df = rates_df.select(col("table_name").alias("tableName"), *scoring.RATES)
    return scoring.threshold_verdict(renamed_df, 0.05)


THRESHOLD_VERDICT_SQL = sql.report_sql(sql.counts(CARRIER_SCHEMA), 0.05)


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit all carrier keys using the schema defined in code, and write the report as QM."""
    report_df = plan.audit(spark, ParquetDatabase(spark, data_dir), CARRIER_SCHEMA)
    return plan.write_report(report_df, get_output_store(spark, output_dir))


WRITE_REPORT_SQL = sql.report_sql(sql.counts(CARRIER_SCHEMA))

_SECOND_AUDIT = (TARIFFS, AGREEMENTS.only(), PARCELS.only())


def replace_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run two primary key audits, overwriting the first report with the second."""
    database = ParquetDatabase(spark, data_dir)
    store = get_output_store(spark, output_dir)
    plan.write_report(plan.audit(spark, database, [DEPOTS, TARIFFS], 0.05), store)
    return plan.write_report(plan.audit(spark, database, _SECOND_AUDIT, 0.01), store)


REPLACE_REPORT_SQL = sql.report_sql(sql.counts(_SECOND_AUDIT))

_SWEPT_KEYS = (DEPOTS, TARIFFS, SHIPMENTS.only("depot_code"), PARCELS)


def sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which tables pass at each candidate threshold, for threshold tuning."""
    counts_df = _compute_carrier_counts(spark, data_dir, *_SWEPT_KEYS)
    return scoring.sweep_thresholds(counts_df, SWEPT_THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""
    SELECT tableName, threshold,
        CASE WHEN least(entity, referential) > threshold * 100 THEN 'both'
             WHEN entity > threshold * 100 THEN 'entity'
             WHEN referential > threshold * 100 THEN 'referential'
             ELSE 'none' END AS failed_on,
        if(failed_on = 'none', 'Y', 'N') AS OK
    FROM (
        SELECT *, unnest({list(SWEPT_THRESHOLDS)})::DOUBLE AS threshold
        FROM ({sql.rates_sql(sql.counts(_SWEPT_KEYS))})
    )
"""

_RESUMED_KEYS = (SHIPMENTS.only(), PARCELS, SCANS.only("shipment_no"))


def audit_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit shipments and parcels, then resume in a new run to audit scans and write the report."""
    database = ParquetDatabase(spark, data_dir)
    store_path = get_output_store(spark, output_dir).path
    resume_audit(
        database, _RESUMED_KEYS, get_output_store(spark, store_path), max_tables=2
    )
    return resume_audit(database, _RESUMED_KEYS, get_output_store(spark, store_path))


AUDIT_RESUME_AFTER_STOP_SQL = f"""
    SELECT *, if(tableName = 'scans', 2, 1) AS finished_in_run
    FROM ({sql.report_sql(sql.counts(_RESUMED_KEYS))})
"""

_LOADED_KEYS = (SHIPMENTS.only(), SCANS.only("shipment_no"))


def audit_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit shipments and scans incrementally by load month, saving a report after each load."""
    tables = read_tables(spark, data_dir, _LOADED_KEYS)
    store = get_output_store(spark, output_dir)
    history_df = audit_loads(
        tables, truncate_to_month(col("loaded_at")), _LOADED_KEYS, store
    )
    return history_df.select(
        col("load_id").cast("date").alias("load_month"), *history_df.columns[1:]
    )


AUDIT_INCREMENTAL_SQL = sql.report_sql(
    """
    WITH months AS (
        SELECT date_trunc('month', loaded_at)::DATE AS load_month FROM shipments
        UNION SELECT date_trunc('month', loaded_at)::DATE FROM scans
    ),
    parents AS (FROM months JOIN shipments ON date_trunc('month', loaded_at) <= load_month),
    loaded AS (
        SELECT load_month, 'shipments' AS table_name, row_id, shipment_no AS key, 1 AS parent_rows
        FROM parents
        UNION ALL
        SELECT load_month, 'scans', row_id, scan_no, (
            SELECT count(*) FROM parents p
            WHERE p.load_month = m.load_month AND p.shipment_no = s.shipment_no
        )
        FROM months m JOIN scans s ON date_trunc('month', loaded_at) <= load_month
    )
    SELECT load_month, table_name, 1 AS foreign_keys, count(row_id) AS row_count,
        2 * count(row_id) - count(key) - count(DISTINCT [key]) FILTER (row_id IS NOT NULL)
            AS entity_errors,
        count(*) FILTER (parent_rows <> 1) AS referential_errors
    FROM (SELECT load_month, unnest(['shipments', 'scans']) AS table_name FROM months)
    LEFT JOIN loaded USING (load_month, table_name)
    GROUP BY ALL
    """,
    leading="load_month, tableName, row_count",
)


def gate_load_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit daily parcel batches per feed, publishing those that pass and quarantining the rest."""
    parcels_df, references = read_child(spark, data_dir, PARCELS)
    store = get_output_store(spark, output_dir)
    return gate_batches(
        parcels_df, PARCELS.primary_key, references, "feed", "loaded_at", store
    )


GATE_LOAD_BATCHES_SQL = sql.report_sql(
    """
    SELECT 'parcels' AS table_name, feed, loaded_at::DATE AS load_date, 1 AS foreign_keys,
        count(*) AS row_count,
        count(*) FILTER (shipment_no IS NULL OR piece_no IS NULL)
            + count(*) - count(DISTINCT [shipment_no, piece_no]) AS entity_errors,
        count(*) FILTER (parent_rows <> 1) AS referential_errors
    FROM (
        SELECT *, (
            SELECT count(*) FROM shipments s
            WHERE s.shipment_no = p.shipment_no AND s.loaded_at::DATE <= p.loaded_at::DATE
        ) AS parent_rows
        FROM parcels p
    )
    GROUP BY ALL
    """,
    leading="feed, load_date, row_count",
)


def audit_undeclared_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer keys from the carrier's tables, write a declaration file, and audit against it."""
    table_names = [table.name for table in CARRIER_SCHEMA]
    tables = dict(zip(table_names, read(spark, data_dir, *table_names)))
    return audit_undeclared(
        tables, get_output_store(spark, output_dir), ignored=["row_id"]
    )
