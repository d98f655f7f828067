"""Entity integrity checks: count a table's primary key violations and find the affected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from keywarden.functions.columns import (
    any_null,
    column,
    columns,
    concat_matching_names,
    total,
    union_all,
)
from keywarden.functions.rates import percent
from keywarden.functions.text import normalize_code
from keywarden.model import Schema, Tables
from keywarden.operators.census import key_frequencies
from keywarden.operators.skew import with_reliable_size, skew_join


def row_count(df: DataFrame) -> DataFrame:
    """Return the exact row count as a single-row DataFrame."""
    return df.agg(count("*").alias("row_count"))


def pk_null_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the number of rows with a null in any key column as a single-row DataFrame."""
    return df.filter(any_null(key)).agg(count("*").alias("null_rows"))


def duplicate_key_groups(
    df: DataFrame, key: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Return duplicate keys with their row counts. Nulls are treated as equal."""
    return (
        df.groupBy(*columns(key))
        .agg(count("*").alias(count_col))
        .filter(column(count_col) > 1)
    )


def pk_duplicate_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate count (n - 1 per key shared by n rows) as a single-row DataFrame."""
    duplicates_df = duplicate_key_groups(df, key, "_rows")
    return duplicates_df.agg(total(col("_rows") - 1).alias("surplus_rows"))


def null_key_patterns(tables: Tables, schema: Schema) -> DataFrame:
    """Count rows per table for each combination of null primary key columns."""
    patterns_df = union_all(
        tables[table.name].select(
            lit(table.name).alias("table_name"),
            concat_matching_names(
                {name: column(name).isNull() for name in table.primary_key}
            ).alias("null_columns"),
        )
        for table in schema
    )
    counts_df = patterns_df.groupBy("table_name", "null_columns").agg(
        count("*").alias("row_count")
    )
    table_rows = F.sum("row_count").over(Window.partitionBy("table_name"))
    rates_df = counts_df.withColumn(
        "percent_of_rows", percent(col("row_count"), table_rows)
    )
    return rates_df.filter(col("null_columns") != "")


def with_key_count(
    df: DataFrame, key: Sequence[str], how: str = "left", **extra_aggs: Column
) -> DataFrame:
    """Add ``copies``, the number of rows with the same key, and any extra per-key aggregates.

    Nulls are treated as equal. Only duplicate keys are joined back, keeping that side of the join
    small: ``extra_aggs`` are null for unique keys, and ``how="inner"`` drops those rows. A window
    over the key would also work, but would sort all rows of a hot key in a single task.
    """
    aggregates = [
        expr.alias(name) for name, expr in {"copies": count("*"), **extra_aggs}.items()
    ]
    duplicates_df = df.groupBy(*columns(key)).agg(*aggregates).filter(col("copies") > 1)
    joined_df = skew_join(
        df, with_reliable_size(duplicates_df), key, how, null_safe=True
    )
    return joined_df.withColumn("copies", coalesce("copies", lit(1)))


def with_key_status(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``key_status``: 'null' for a null key, 'repeated' for a duplicate key, otherwise 'ok'."""
    status = (
        when(any_null(key), "null").when(col("copies") > 1, "repeated").otherwise("ok")
    )
    return with_key_count(df, key).withColumn("key_status", status).drop("copies")


def pk_violation_rows(
    df: DataFrame, key: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return primary key violations: rows with a null key, and duplicates after the first row.

    ``first_row_id`` is the lowest row ID among the rows with that key.
    """
    keys_df = df.select(*columns([row_id, *key]))
    first_row_id = coalesce("first_row_id", column(row_id))
    return (
        with_key_count(keys_df, key, first_row_id=F.min(column(row_id)))
        .select(
            *columns(keys_df.columns),
            any_null(key).alias("is_null_key"),
            (column(row_id) != first_row_id).alias("is_surplus"),
            first_row_id.alias("first_row_id"),
        )
        .filter(col("is_null_key") | col("is_surplus"))
    )


def duplicate_conflicts(
    df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Return each duplicate key's row count ``n``, distinct ``versions`` and differing columns.

    A single version means the rows are identical on ``compare_cols``, where null is compared as a
    regular value. Rows with a null key are excluded.
    """
    non_null_df = df.select(*columns([row_id, *key, *compare_cols])).filter(
        ~any_null(key)
    )
    duplicates_df = skew_join(
        non_null_df,
        with_reliable_size(duplicate_key_groups(non_null_df, key, "_rows")),
        key,
        "semi",
    )
    versions_df = duplicates_df.groupBy(*columns([*key, *compare_cols])).agg(
        count("*").alias("_rows")
    )

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    return versions_df.groupBy(*columns(key)).agg(
        F.sum("_rows").alias("n"),
        count("*").alias("versions"),
        concat_matching_names(
            {name: has_conflict(column(name)) for name in compare_cols}
        ).alias("differing_columns"),
    )


def text_key_collisions(df: DataFrame, key: str, row_id: str = "row_id") -> DataFrame:
    """Find string keys that collide after normalizing case, padding and separators."""
    variants_df = df.groupBy(column(key).alias("spelling")).agg(
        count("*").alias("row_count"), F.min(column(row_id)).alias("first_row_id")
    )
    return (
        variants_df.groupBy(normalize_code(col("spelling")).alias("clean_key"))
        .agg(
            count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .filter(col("clean_key").isNotNull() & (col("spellings") > 1))
    )


def sequence_gaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find groups with gaps, for a key whose last column is a 1-based sequence number per group.

    ``held`` counts a group's distinct sequence numbers, ``missing`` counts those absent below
    ``highest``, and ``last_missing`` is the largest absent number. Null keys and numbers below 1
    are excluded.
    """
    *group_cols, seq_num = columns(key)
    valid_df = df.filter(~any_null(key) & (seq_num >= 1))
    # Each sequence number implies its predecessor, so gaps can be found without sorting any group.
    sources = {
        "_held": valid_df.select(*group_cols, seq_num),
        "_implied": valid_df.filter(seq_num > 1).select(*group_cols, seq_num - 1),
    }
    is_present = col("_held") > 0
    return (
        key_frequencies(sources, key)
        .groupBy(*group_cols)
        .agg(
            count_if(is_present).alias("held"),
            F.max(seq_num).alias("highest"),
            (F.max(seq_num) - count_if(is_present)).alias("missing"),
            F.max(when(~is_present, seq_num)).alias("last_missing"),
        )
        .filter(col("missing") > 0)
    )
