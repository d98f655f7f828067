"""Parse rows from SQL dumps of single-line ``INSERT INTO name VALUES (...);`` statements.

Values are 32-bit integers or ``NULL``. Keywords and names are case-insensitive. Spaces, tabs and
carriage returns are allowed around any token.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    lower,
    regexp_replace,
    size,
    split,
    substring_index,
    upper,
    when,
)

from keywarden.functions.columns import any_of, column, columns
from keywarden.operators.entity import with_key_count

_SPACE = r"[ \t\r]*+"
_GAP = r"[ \t\r]++"
_VALUE = rf"{_SPACE}(?:NULL|-?[0-9]++){_SPACE}"
_STARTS_INSERT = rf"(?i)\A{_SPACE}INSERT"
_WHOLE_INSERT = (
    rf"{_STARTS_INSERT}{_GAP}INTO{_GAP}(\w++){_GAP}VALUES{_SPACE}"
    rf"\(({_VALUE}(?:,{_VALUE})*+)\){_SPACE};{_SPACE}\z"
)


@dataclass(frozen=True)
class DumpLayout:
    """Schema of a SQL dump: each table's columns in insert order, keyed by lowercase table name.

    ``enforced_key`` is the single column, present in every table, that the database would enforce
    as non-null and unique. ``dump_column`` identifies the dump that a line belongs to.
    """

    tables: Mapping[str, Sequence[str]]
    enforced_key: str
    dump_column: str = "dump_name"

    @property
    def value_columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for names in self.tables.values() for name in names)
        )


def parse_inserts(lines_df: DataFrame, layout: DumpLayout) -> DataFrame:
    """Parse the lines that start with INSERT, adding ``table_name`` and one column per value.

    The added columns are all null unless the line is a complete insert into a known table with the
    expected number of values, each a 32-bit integer or ``NULL``.
    """
    line = col("line_text")
    table = col("table_name")
    tokens = col("_tokens")
    # Extract both groups in one regex match as "table:values". Non-matching lines become ":".
    parts = regexp_replace(line, rf"{_WHOLE_INSERT}|(?s).++", "$1:$2")
    inserts_df = lines_df.filter(line.rlike(_STARTS_INSERT)).withColumn("_parts", parts)
    tokens_df = inserts_df.withColumns(
        {
            "table_name": lower(substring_index("_parts", ":", 1)),
            "_tokens": split(substring_index("_parts", ":", -1), ","),
        }
    ).drop("_parts")

    def is_int_or_null(token: Column) -> Column:
        return token.try_cast("int").isNotNull() | upper(token).contains("NULL")

    matches_layout = any_of(
        (table == name) & (size(tokens) == len(names))
        for name, names in layout.tables.items()
    )

    def extract_value(col_name: str) -> Column:
        candidates = [
            when(table == name, get(tokens, list(names).index(col_name)))
            for name, names in layout.tables.items()
            if col_name in names
        ]
        return coalesce(*candidates).try_cast("int")

    checked_df = tokens_df.withColumn(
        "table_name", when(matches_layout & forall(tokens, is_int_or_null), table)
    )
    return checked_df.withColumns(
        {name: extract_value(name) for name in layout.value_columns}
    ).drop("_tokens")


def classify_inserts(inserts_df: DataFrame, layout: DumpLayout) -> DataFrame:
    """Add ``outcome`` to parsed inserts: 'malformed', 'refused' or 'loaded'.

    As in the database, an insert is refused if its enforced key is null, or if an earlier line of
    the same dump already inserted that key into the table.
    """
    key = [layout.dump_column, "table_name", layout.enforced_key]
    line_id = col("line_id")
    outcome = (
        when(col("table_name").isNull(), "malformed")
        .when(
            column(layout.enforced_key).isNull() | (line_id > col("_first_line")),
            "refused",
        )
        .otherwise("loaded")
    )
    counted_df = with_key_count(inserts_df, key, _first_line=F.min(line_id))
    return counted_df.select(*columns(inserts_df.columns), outcome.alias("outcome"))
