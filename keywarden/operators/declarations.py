"""Parse key declarations from lines of text into one row per declared key column.

Each line names a table and lists columns, each with zero or more tags::

    parcels (shipment_no(pk)(fk:shipments.shipment_no), piece_no (pk), weight_g)

Names are case-insensitive and consist of Unicode letters, digits and ``_``. Spaces, tabs and
carriage returns are allowed around any name, tag, comma or outer parenthesis. Multiple lines for
the same table are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    explode,
    flatten,
    inline,
    instr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from keywarden.functions.columns import columns
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage
from keywarden.sources.text import read_lines

# All quantifiers are possessive, so lines of any length are matched without backtracking.
_SPACE = r"[ \t\r]*+"
_NAME = rf"{_SPACE}[\p{{L}}\p{{N}}_]++{_SPACE}"
_ENTRY = rf"{_NAME}(?:\((?:pk|fk:{_NAME}\.{_NAME})\){_SPACE})*+"
_WELL_FORMED = rf"\A{_NAME}\({_ENTRY}(?:,{_ENTRY})*+\){_SPACE}\z"
_BLANK = rf"\A{_SPACE}\z"


def is_well_formed(line: Column) -> Column:
    """Return true if the line is a syntactically valid table declaration."""
    return line.rlike(_WELL_FORMED)


def is_malformed(line: Column) -> Column:
    """Return true if the line is neither blank nor well-formed."""
    return ~line.rlike(_BLANK) & ~is_well_formed(line)


def _parse_table_name(line: Column) -> Column:
    return btrim(substring_index(line, "(", 1), lit(" \t\r"))


def _parse_entries(line: Column) -> Column:
    """Split a well-formed line into entries without whitespace or ")", e.g. "a(pk(fk:t.k" or "b"."""
    entries = regexp_replace(substr(line, instr(line, "(") + 1), r"[ \t\r)]+", "")
    return split(entries, ",")


def _parse_tags(line: Column) -> Column:
    """Extract the ``(column_name, tag)`` pairs from a well-formed line, in declaration order."""

    def parse_entry_tags(entry: Column) -> Column:
        name = substring_index(entry, "(", 1)
        tags = F.filter(split(entry, r"\("), lambda _, index: index > 0)
        return transform(
            tags, lambda tag: struct(name.alias("column_name"), tag.alias("tag"))
        )

    return flatten(transform(_parse_entries(line), parse_entry_tags))


def parse_declarations(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into one row per tag, without normalizing or deduplicating.

    ``lines_df`` must have a ``line_text`` column; other columns are passed through. The result adds
    ``table_name``, ``position``, ``column_name``, ``role`` ('pk' or 'fk'), ``parent_table`` and
    ``parent_column``. A line without tags yields one row at position 0 to preserve its table.
    """
    line = col("line_text")
    extra_cols = columns(name for name in lines_df.columns if name != "line_text")
    parts = struct(
        _parse_table_name(line).alias("table_name"), _parse_tags(line).alias("_tags")
    )
    # Unlike a filter, this condition is not pushed down below a shuffle that distributes the lines.
    parsed_df = lines_df.select(
        *extra_cols, inline(when(is_well_formed(line), array(parts)))
    )
    tag = col("_tag.tag")
    target = when(tag != "pk", substring_index(tag, ":", -1))
    return parsed_df.select(
        "*", posexplode_outer("_tags").alias("_place", "_tag")
    ).select(
        *extra_cols,
        "table_name",
        coalesce(col("_place") + 1, lit(0)).alias("position"),
        col("_tag.column_name").alias("column_name"),
        substring_index(tag, ":", 1).alias("role"),
        substring_index(target, ".", 1).alias("parent_table"),
        substring_index(target, ".", -1).alias("parent_column"),
    )


def mentioned_columns(lines_df: DataFrame) -> DataFrame:
    """Return ``table_name`` and ``column_name`` per entry on well-formed lines, tagged or not."""
    line = col("line_text")
    parts = struct(
        _parse_table_name(line).alias("table_name"),
        _parse_entries(line).alias("_entries"),
    )
    parsed_df = lines_df.select("*", inline(when(is_well_formed(line), array(parts))))
    names = transform("_entries", lambda entry: substring_index(entry, "(", 1))
    return parsed_df.withColumn("column_name", explode(names)).drop(
        "line_text", "_entries"
    )


def load_declarations(spark: SparkSession, path: str) -> DataFrame:
    """Parse a declaration file or directory, keeping ``file_name`` and ``line_id``."""
    return parse_declarations(read_lines(spark, path))


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_declarations` cannot parse, unchanged."""
    return lines_df.filter(is_malformed(col("line_text")))


def declaration_problems(
    lines_df: DataFrame, by: Sequence[str] = ("db_name",)
) -> DataFrame:
    """Return the lines that need fixing, each with one ``problem``. ``by`` identifies the database.

    'malformed' lines cannot be parsed, a 'repeated_table' line redeclares a table, and
    'no_primary_key' marks the first line of a table with no ``(pk)`` tag on any of its lines.
    """
    line = col("line_text")
    line_id = col("line_id")
    table_key = [*by, "_table"]
    # Skip the parenthesis that opens the column list: "t(pk)" declares a column named pk.
    has_pk = substr(line, instr(line, "(") + 1).contains("(pk)")
    table_name = when(is_well_formed(line), lower(_parse_table_name(line)))
    staged_df = stage(
        lines_df.filter(~line.rlike(_BLANK)).withColumn("_table", table_name)
    ).rows
    valid_df = staged_df.filter(col("_table").isNotNull())
    flagged_tables_df = (
        valid_df.groupBy(*columns(table_key))
        .agg(
            F.min(line_id).alias("_first_line"),
            count("*").alias("_lines"),
            bool_or(has_pk).alias("_keyed"),
        )
        .filter((col("_lines") > 1) | ~col("_keyed"))
    )
    problem = when(line_id > col("_first_line"), "repeated_table").when(
        ~col("_keyed"), "no_primary_key"
    )

    def label_lines(df: DataFrame, problem: Column) -> DataFrame:
        return df.select("line_id", *columns(by), problem.alias("problem"), "line_text")

    well_formed_df = label_lines(
        skew_join(valid_df, flagged_tables_df, table_key, "inner"), problem
    )
    malformed_df = label_lines(
        staged_df.filter(col("_table").isNull()), lit("malformed")
    )
    return well_formed_df.filter(col("problem").isNotNull()).unionByName(malformed_df)
