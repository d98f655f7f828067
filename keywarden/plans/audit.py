"""Audit tables against their key declarations and store the report.

The report has one row per declared table: ``tableName``, ``entityError`` and ``referentialError``
as percentages truncated to one decimal, and ``OK``, which is 'N' if either exceeds the threshold.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from keywarden.functions.columns import columns
from keywarden.model import (
    DEFAULT_THRESHOLD,
    Schema,
    TableKeys,
    Tables,
    check_threshold,
)
from keywarden.operators.checks import check_log, key_counts, table_counts
from keywarden.operators.declarations import malformed_lines, parse_declarations
from keywarden.operators.scoring import REPORT_COLUMNS, build_report
from keywarden.plans.schema import declared_schema, fit_schema
from keywarden.session import run_concurrently
from keywarden.sources.exports import Export, land_exports
from keywarden.sources.jdbc import JdbcDatabase
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import Draft, ResultStore
from keywarden.sources.tables import CatalogDatabase, open_tables
from keywarden.sources.text import read_lines

log = logging.getLogger(__name__)

REPORT = "QM"
CHECK_LOG = "check_log"
KEY_COUNTS = "key_counts"

# Keys can be given as the path of a declaration file, as a DataFrame of its lines (``line_id``,
# ``line_text``), as a DataFrame of parsed declarations, or as ``TableKeys``.
Declarations = str | PathLike | DataFrame | Schema


def read_schema(spark: SparkSession, declarations: Declarations) -> Schema:
    """Read declarations in any supported format. Malformed lines are logged and skipped."""
    if isinstance(declarations, (str, PathLike)):
        declarations = read_lines(spark, declarations)
    if not isinstance(declarations, DataFrame):
        return declarations
    if "line_text" in declarations.columns:
        for line in malformed_lines(declarations).toLocalIterator():
            log.warning(
                "Ignoring malformed declaration line %s: %r",
                line.line_id,
                line.line_text,
            )
        declarations = parse_declarations(declarations)
    return declared_schema(declarations)


def prepare(
    spark: SparkSession, database: Tables, declarations: Declarations
) -> tuple[dict[str, DataFrame], list[TableKeys]]:
    """Open the declared tables and resolve the keys against their schemas.

    No table data is read, so the audit fails fast on a missing table or a foreign key with an
    incompatible type.
    """
    schema = read_schema(spark, declarations)
    tables = open_tables(spark, database, [table.name for table in schema])
    return tables, fit_schema(schema, tables)


def audit(
    spark: SparkSession,
    database: Tables,
    declarations: Declarations,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the audit report without publishing it."""
    return build_report(
        table_counts(key_counts(*prepare(spark, database, declarations))), threshold
    )


def check_results(
    spark: SparkSession, database: Tables, declarations: Declarations
) -> DataFrame:
    """Return one row per audit check, with its violations."""
    return check_log(key_counts(*prepare(spark, database, declarations)))


def write_report(
    report_df: DataFrame, store: ResultStore, target: str = REPORT
) -> DataFrame:
    """Atomically create or replace the stored report, and return the stored copy."""
    store.publish({target: report_df})
    return store.latest(target)


def _write_audit(
    draft: Draft,
    counts_df: DataFrame,
    threshold: float,
    leading_cols: Sequence[str] = ("tableName",),
) -> None:
    """Write the key counts to a draft, along with the check log and report derived from them."""
    key_counts_df = draft.write(KEY_COUNTS, counts_df).coalesce(1)
    report_df = build_report(table_counts(key_counts_df), threshold, leading_cols)
    draft.write_all({CHECK_LOG: check_log(key_counts_df), REPORT: report_df})


def run_audit(
    database: Tables,
    declarations: Declarations,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Audit a database, replace the report and the check log in ``store``, and return the report.

    A failed run leaves the previous report and log in place.
    """
    check_threshold(threshold)
    counts_df = key_counts(*prepare(store.spark, database, declarations))
    with store.draft() as draft:
        _write_audit(draft, counts_df, threshold)
    return store.latest(REPORT)


def audit_catalog(
    database: CatalogDatabase,
    declarations: Declarations,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Audit a session catalog database, and register the stored report in it as table QM."""
    report_df = run_audit(database, declarations, store, threshold)
    database.point_at(REPORT, store.location(REPORT), report_df.schema)
    return database[REPORT]


def audit_jdbc(
    database: JdbcDatabase,
    declarations: Declarations,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Audit a relational database, and create or replace table QM in it.

    Each table's key columns are staged once. This avoids a database scan per key and gives all
    checks on a table the same snapshot, even during concurrent writes.
    """
    check_threshold(threshold)
    spark = store.spark
    tables, schema = prepare(spark, database, declarations)
    with scratch_scope(), store.draft() as draft:
        staged_dfs = run_concurrently(
            spark,
            lambda table: stage(select_key_columns(tables[table.name], table)).rows,
            schema,
        )
        snapshot = {table.name: df for table, df in zip(schema, staged_dfs)}
        _write_audit(draft, key_counts(snapshot, schema), threshold)
    return write_database_report(store.latest(REPORT), database)


def write_database_report(report_df: DataFrame, database: JdbcDatabase) -> DataFrame:
    """Replace table QM with the report, regardless of its schema. A failure leaves it unchanged.

    Returns QM as read back from the database using unquoted table and column identifiers.
    """
    (max_name_bytes,) = report_df.agg(F.max(octet_length("tableName"))).first()
    column_types = f"tableName VARCHAR({max(max_name_bytes or 0, 255)}), OK VARCHAR(1)"
    database.replace_table(REPORT, report_df.select(*REPORT_COLUMNS), column_types)
    statement = f"SELECT {', '.join(REPORT_COLUMNS)} FROM {database.unquoted(REPORT)}"
    return database.query(statement).toDF(*REPORT_COLUMNS)


def select_key_columns(
    df: DataFrame, table: TableKeys, *extra_cols: Column
) -> DataFrame:
    """Select the key columns. A table without keys keeps its first column, for row counts only."""
    return df.select(*columns(table.key_columns or df.columns[:1]), *extra_cols)


def audit_exports(
    exports: Mapping[str, Export],
    declarations: Declarations,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Audit exported files. The report also includes ``row_count``, the number of records read.

    Records that don't match their schema are published with the report as ``NAME_quarantine``.
    """
    check_threshold(threshold)
    with store.draft() as draft:
        counts_df = key_counts(
            *prepare(store.spark, land_exports(exports, draft), declarations)
        )
        _write_audit(draft, counts_df, threshold, ["tableName", "row_count"])
    return store.latest(REPORT)
