"""Databases as mappings from table name to DataFrame.

All audits accept such a mapping, so a plain ``dict`` works as well as the classes here and in
:mod:`keywarden.sources.jdbc`, which load tables lazily on access.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keywarden.model import AuditError, MissingTableError, Tables
from keywarden.session import run_concurrently
from keywarden.sources.filesystem import Folder


class ParquetDatabase(Mapping[str, DataFrame]):
    """A folder with one Parquet file or folder per table, named ``NAME`` or ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _entries(self) -> dict[str, str]:
        entries = Folder(self.spark, self.path).names()
        return {
            name.removesuffix(".parquet"): name
            for name in entries
            if not name.startswith("_")
        }

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path}/{self._entries[name]}"

    def files(self, name: str) -> dict[str, int]:
        """Return a table's file sizes in bytes, keyed by path relative to the database folder."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_sizes = reader.load(self.location(name)).select("path", "length").collect()
        root = f"{Folder(self.spark, self.path).uri}/"
        return {path.removeprefix(root): size for path, size in file_sizes}

    def read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`."""
        table_df = self[name]
        if list(files) == [self._entries[name]]:
            return table_df
        if not files:
            return table_df.limit(0)
        reader = self.spark.read.schema(table_df.schema).option(
            "basePath", self.location(name)
        )
        return reader.parquet(*(f"{self.path}/{file}" for file in files))


class CatalogDatabase(Mapping[str, DataFrame]):
    """A database (namespace) in the session catalog, specified by its SQL identifier."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def __iter__(self) -> Iterator[str]:
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.name}
        )
        return (
            table.tableName for table in tables_df.collect() if not table.isTemporary
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._qualified(name)):
            raise KeyError(name)
        return self.spark.table(self._qualified(name))

    def point_at(
        self, name: str, location: str, schema: StructType | None = None
    ) -> None:
        """Point an external table at the Parquet files in ``location``, creating it if needed.

        For an existing table this is an atomic catalog update: readers see either the old or the
        new data, never a mix or a missing table. A managed table, or one whose columns differ from
        ``schema``, was not created by an audit, so it is left unchanged and an error is raised.
        """
        # Qualify the path, or the catalog would resolve it relative to the database location.
        table = self._qualified(name)
        location = Folder(self.spark, location).uri
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(table, location, "parquet", schema)
            return
        is_external = self.spark.catalog.getTable(table).tableType == "EXTERNAL"
        if not is_external or (
            schema and schema.names != self.spark.table(table).columns
        ):
            raise AuditError(f"{self.name}.{name} exists and was not made by an audit")
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION :location", {"location": location}
        )
        self.spark.catalog.refreshTable(table)

    def _qualified(self, name: str) -> str:
        return f"{self.name}.`{name.replace('`', '``')}`"


def scan_table(spark: SparkSession, database: Tables, name: str) -> DataFrame:
    """Load a table by case-insensitive name."""
    return open_tables(spark, database, [name])[name]


def open_tables(
    spark: SparkSession, database: Tables, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load tables by case-insensitive name and return them keyed by the requested names.

    Only schemas are read. All missing tables are reported in a single :class:`MissingTableError`.
    """
    available = set(iter(database))
    resolved = {name: _resolve_table_name(name, available) for name in names}
    missing = [
        name for name, resolved_name in resolved.items() if resolved_name is None
    ]
    if missing:
        raise MissingTableError(f"tables not found: {', '.join(missing)}")
    return dict(
        zip(resolved, run_concurrently(spark, database.__getitem__, resolved.values()))
    )


def _resolve_table_name(name: str, available: set[str]) -> str | None:
    if name in available:
        return name
    matches = sorted(
        candidate for candidate in available if candidate.lower() == name.lower()
    )
    if len(matches) > 1:
        raise AuditError(f"table {name} could be any of {', '.join(matches)}")
    return matches[0] if matches else None
