"""Carrier table definitions, keys and I/O helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keywarden.model import ForeignKey, Schema, TableKeys
from keywarden.operators.changes import ChangeLog
from keywarden.operators.declarations import parse_declarations
from keywarden.operators.periods import Periods
from keywarden.operators.referential import Reference, bind_references
from keywarden.sources.scratch import create_scratch_folder, stage
from keywarden.sources.store import ResultStore
from keywarden.sources.tables import ParquetDatabase, open_tables

DEPOT_FK = ForeignKey("depot_code", "depots", "depot_code")
SERVICE_FK = ForeignKey("service_code", "tariffs", "service_code")
ACCOUNT_FK = ForeignKey("account_no", "accounts", "account_no")
PARENT_ACCOUNT_FK = ForeignKey("parent_account_no", "accounts", "account_no")
SHIPMENT_FK = ForeignKey("shipment_no", "shipments", "shipment_no")

DEPOTS = TableKeys("depots", ("depot_code",))
TARIFFS = TableKeys("tariffs", ("service_code", "zone_no"))
ACCOUNTS = TableKeys("accounts", ("account_no",), (PARENT_ACCOUNT_FK, DEPOT_FK))
AGREEMENTS = TableKeys(
    "agreements", ("account_no", "service_code", "valid_from"), (ACCOUNT_FK, SERVICE_FK)
)
SHIPMENTS = TableKeys("shipments", ("shipment_no",), (ACCOUNT_FK, DEPOT_FK, SERVICE_FK))
PARCELS = TableKeys("parcels", ("shipment_no", "piece_no"), (SHIPMENT_FK,))
SCANS = TableKeys("scans", ("scan_no",), (SHIPMENT_FK, ACCOUNT_FK, DEPOT_FK))

CARRIER_SCHEMA = (DEPOTS, TARIFFS, ACCOUNTS, AGREEMENTS, SHIPMENTS, PARCELS, SCANS)

ACCOUNT_CHANGES = ChangeLog(("account_no", "parent_account_no", "depot_code", "status"))


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return list(
        open_tables(spark, ParquetDatabase(spark, data_dir), table_names).values()
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, row_id: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if below the default parallelism."""
    (df,) = read(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, row_id)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, schema: Schema
) -> dict[str, DataFrame]:
    """Read the schema's tables and their parent tables, keyed by name."""
    table_names = [table.name for table in schema]
    table_names += [fk.parent for table in schema for fk in table.foreign_keys]
    return open_tables(spark, ParquetDatabase(spark, data_dir), table_names)


def read_child(
    spark: SparkSession, data_dir: str, table: TableKeys
) -> tuple[DataFrame, list[Reference]]:
    """Read a child table and bind its foreign keys to their parent tables."""
    tables = read_tables(spark, data_dir, [table])
    return tables[table.name], bind_references(table.foreign_keys, tables)


def read_parents(
    spark: SparkSession, data_dir: str, table: TableKeys
) -> list[Reference]:
    """Bind a table's foreign keys to their parent tables, for child rows from another source."""
    parent_names = [fk.parent for fk in table.foreign_keys]
    return bind_references(
        table.foreign_keys,
        open_tables(spark, ParquetDatabase(spark, data_dir), parent_names),
    )


def read_declaration_file(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    """Read the lines of one of the carrier's declaration files."""
    (lines_df,) = read(spark, data_dir, "key_declarations")
    return lines_df.filter(col("file_name") == file_name)


def read_estate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declaration lines for the carrier's other databases."""
    return read_repartitioned(spark, data_dir, "estate_declarations", "line_id")


def estate_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the estate declarations and materialize them to avoid reparsing on each use."""
    return stage(parse_declarations(read_estate_lines(spark, data_dir))).rows


def build_agreement_periods(agreements_df: DataFrame) -> Periods:
    """Build the agreement validity periods for each account and service."""
    return Periods(
        agreements_df, ("account_no", "service_code"), "valid_from", "valid_to"
    )


def get_output_store(spark: SparkSession, output_dir: str | None) -> ResultStore:
    """Return the result store at ``output_dir``, or a new one in the shared scratch directory."""
    return ResultStore(spark, output_dir or create_scratch_folder(spark, "output").path)


def write_result(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Create or replace a result table, then read it back and return it."""
    store = get_output_store(df.sparkSession, output_dir)
    store.publish({name: df})
    return store.latest(name)
