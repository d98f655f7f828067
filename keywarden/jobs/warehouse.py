"""Audit jobs for the sales warehouse, a star schema built around orders and line items."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from keywarden.jobs import sql
from keywarden.jobs.carrier import get_output_store, read_tables
from keywarden.model import ForeignKey, TableKeys
from keywarden.operators import checks
from keywarden.plans.audit import audit_catalog
from keywarden.session import run_concurrently
from keywarden.sources.filesystem import Folder
from keywarden.sources.scratch import create_scratch_folder
from keywarden.sources.tables import CatalogDatabase

STAR_SCHEMA = (
    TableKeys("region", ("r_regionkey",)),
    TableKeys(
        "nation",
        ("n_nationkey",),
        (ForeignKey("n_regionkey", "region", "r_regionkey"),),
    ),
    TableKeys(
        "customer",
        ("c_custkey",),
        (ForeignKey("c_nationkey", "nation", "n_nationkey"),),
    ),
    TableKeys(
        "supplier",
        ("s_suppkey",),
        (ForeignKey("s_nationkey", "nation", "n_nationkey"),),
    ),
    TableKeys("part", ("p_partkey",)),
    TableKeys(
        "orders", ("o_orderkey",), (ForeignKey("o_custkey", "customer", "c_custkey"),)
    ),
    TableKeys(
        "lineitem",
        ("l_orderkey", "l_linenumber"),
        (
            ForeignKey("l_orderkey", "orders", "o_orderkey"),
            ForeignKey("l_partkey", "part", "p_partkey"),
            ForeignKey("l_suppkey", "supplier", "s_suppkey"),
        ),
    ),
    TableKeys(
        "events", ("event_id",), (ForeignKey("user_id", "customer", "c_custkey"),)
    ),
)


def _register_external_tables(spark: SparkSession, data_dir: str) -> CatalogDatabase:
    """Register external tables for ``data_dir`` in a database named with a hash of the path."""
    database = CatalogDatabase(
        spark, f"warehouse_{sha256(data_dir.encode()).hexdigest()[:12]}"
    )
    sql_params = {"location": create_scratch_folder(spark, "warehouse").path}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database.name} LOCATION :location", sql_params
    )
    run_concurrently(
        spark,
        lambda table: database.point_at(table.name, f"{data_dir}/{table.name}.parquet"),
        STAR_SCHEMA,
    )
    return database


def audit_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the sales warehouse through the catalog and save the report as catalog table QM."""
    database = _register_external_tables(spark, Folder(spark, data_dir).uri)
    return audit_catalog(database, STAR_SCHEMA, get_output_store(spark, output_dir))


AUDIT_STAR_SCHEMA_SQL = sql.report_sql(sql.counts(STAR_SCHEMA))


def warehouse_entity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys and duplicate-key rows beyond the first in each warehouse table."""
    return checks.entity_error_count(
        read_tables(spark, data_dir, STAR_SCHEMA), STAR_SCHEMA
    )


WAREHOUSE_ENTITY_ERRORS_SQL = f"""
    SELECT table_name, row_count, null_rows, surplus_rows, entity_errors
    FROM ({sql.counts(STAR_SCHEMA)})
"""


def warehouse_referential_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan and ambiguous references in each table of the sales warehouse."""
    return checks.referential_error_count(
        read_tables(spark, data_dir, STAR_SCHEMA), STAR_SCHEMA
    )


WAREHOUSE_REFERENTIAL_ERRORS_SQL = f"""
    SELECT table_name, row_count, foreign_keys, orphans, ambiguous, referential_errors
    FROM ({sql.counts(STAR_SCHEMA)})
"""
