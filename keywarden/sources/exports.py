"""Read and write table exports stored as folders of CSV, JSON Lines, ORC or Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from keywarden.functions.columns import column
from keywarden.sources.store import Draft

RAW_RECORD = "raw_record"

NULL_MARKER = "\\N"

# Preserve microseconds; Spark's default formats truncate to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 CSV with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Export:
    """The path, file format and expected schema of an exported table.

    ``line_end`` is the CSV record separator. It is explicit because auto-detection would also
    normalize line breaks inside quoted fields.

    In a single-column CSV file, an empty field would be a blank line, which readers skip. Such
    files encode null as ``\\N``, and a string consisting of backslashes followed by N is escaped
    with an extra leading backslash.
    """

    path: str
    file_format: str
    schema: StructType
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if self.file_format not in ("csv", "json", "orc", "parquet"):
            raise ValueError(f"unknown export format {self.file_format!r}")

    @property
    def is_text(self) -> bool:
        return self.file_format in ("csv", "json")

    @property
    def _marks_nulls(self) -> bool:
        return self.file_format == "csv" and len(self.schema) == 1

    def _escaped(self, df: DataFrame, pattern: str, replacement: str) -> DataFrame:
        field = self.schema[0]
        if not self._marks_nulls or not isinstance(field.dataType, StringType):
            return df
        return df.withColumn(
            field.name, regexp_replace(column(field.name), pattern, replacement)
        )

    def write(self, df: DataFrame) -> None:
        """Write ``df`` so that it round-trips through :meth:`read`. The path must not exist yet."""
        df = self._escaped(df.to(self.schema), r"\A(\\)\\*+N\z", "$1$0")
        writer = df.write.format(self.file_format)
        if self._marks_nulls:
            writer = writer.option("nullValue", NULL_MARKER)
        if self.is_text:
            writer = writer.options(**_TIME_FORMATS)
        if self.file_format == "csv":
            writer = writer.options(**_CSV_DIALECT, lineSep=self.line_end)
        writer.save(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export. Text formats add a ``raw_record`` column holding malformed records."""
        reader = spark.read.format(self.file_format)
        if not self.is_text:
            return reader.schema(self.schema).load(self.path)
        if self.file_format == "csv":
            # A random null marker matches no field, so only unquoted empty fields are read as null.
            null_marker = NULL_MARKER if self._marks_nulls else uuid4().hex
            reader = reader.options(
                **_CSV_DIALECT,
                lineSep=self.line_end,
                multiLine=True,
                nullValue=null_marker,
            )
            # Validate the header, or Spark would ignore it and silently read swapped columns.
            reader = reader.option("enforceSchema", False)
        schema = StructType([*self.schema, StructField(RAW_RECORD, StringType())])
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", RAW_RECORD)
        return self._escaped(reader.load(self.path), r"\A\\(\\++N)\z", "$1")


def land_exports(exports: Mapping[str, Export], draft: Draft) -> dict[str, DataFrame]:
    """Load exports for auditing, quarantining records that don't match their schema.

    Text formats are parsed once, into the ``NAME`` and ``NAME_quarantine`` tables of ``draft``.
    Columnar formats are already typed and are read in place.
    """
    tables = {}
    for name, export in exports.items():
        df = export.read(draft.spark)
        if export.is_text:
            quarantine_table = f"{name}_quarantine"
            draft.route(
                df,
                to=when(col(RAW_RECORD).isNull(), name).otherwise(quarantine_table),
                tables={name: export.schema.names, quarantine_table: [RAW_RECORD]},
            )
            df = draft.read(name)
        tables[name] = df
    return tables
