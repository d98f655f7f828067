"""Shared helpers for corpus operators: tokenization, row keys, and joining results to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from keywarden.operators.skew import skew_join
from keywarden.session import apply_defaults
from keywarden.sources.scratch import stage, stage_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LENGTH_COLUMN = "n_chars"

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_text() -> Column:
    """Return the text with nulls and invalid UTF-8 sequences replaced, so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def words() -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def digest(content: Column) -> Column:
    """Return the binary SHA-256 digest of ``content``, safe to use as a key at any corpus size."""
    return unhex(sha2(content, 256))


def row_key(*extra_cols: str) -> Column:
    """Build a key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write a result to shared storage and clean up its intermediate tables and shuffle files."""
    applied_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return stage_result(compute).rows
    finally:
        for conf_key in applied_keys:
            spark.conf.unset(conf_key)


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, row)``, nesting all columns in the ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def join_packed(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack the documents with :func:`pack_rows` and join them to ``lookup_df`` on ``key``."""
    return skew_join(pack_rows(docs, key), lookup_df, ["key"], how)


def deduplicate_by_key(packed_df: DataFrame) -> DataFrame:
    """Keep one row per key from :func:`pack_rows` output, breaking ties on the non-text columns."""
    window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        packed_df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original document columns, adding or replacing those given in ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def unpack_with_text(
    packed_df: DataFrame, new_text: Column, **columns: Column
) -> DataFrame:
    """Unpack like :func:`unpack_rows`, replacing the text with ``new_text`` where that is not null.

    If the documents have an integer ``n_chars`` column, it is updated to the new text's length.
    """
    columns["text"] = coalesce("new_text", "row.text")
    length_type = {
        field.name: field.dataType for field in packed_df.schema["row"].dataType
    }.get(LENGTH_COLUMN)
    if isinstance(length_type, IntegralType):
        columns[LENGTH_COLUMN] = coalesce(
            length("new_text"), f"row.{LENGTH_COLUMN}"
        ).try_cast(length_type)
    return unpack_rows(packed_df.withColumn("new_text", new_text), **columns)


def hash_sample(df: DataFrame, max_rows: int, *by: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` training rows, regardless of partitioning."""
    staged = stage(df)
    sample_key = shiftrightunsigned(xxhash64(*by), 11) / 2.0**53
    # Prefilter, or every task would send its own top rows to the single task that applies the limit.
    candidates = staged.rows.filter(sample_key * staged.row_count < 2 * max_rows)
    return candidates.orderBy(sample_key, *by).limit(max_rows)
