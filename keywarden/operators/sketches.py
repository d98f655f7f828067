"""Fast sketch-based key estimates for deciding where an exact audit is worth the cost.

Summaries are ordinary rows with a binary sketch column. They can be persisted and merged across
loads without rescanning the source data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
    zeroifnull,
)

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.model import Schema, Tables
from keywarden.operators.referential import Reference, reference_counts
from keywarden.session import run_concurrently
from keywarden.sources.scratch import stage

# 2^20 registers: 1 MB per table, with a standard error of 0.1%.
HLL_PRECISION = 20
# 2^16 hashes: 0.5 MB per column, with a standard error of 0.4%.
THETA_PRECISION = 16
# Counters per column; the count error for a frequent value is well under 0.1% of the rows.
TRACKED_VALUES = 10_000
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_TASKS_PER_MERGE = 512


def _partial_summaries(df: DataFrame, *aggs: Column) -> DataFrame:
    """Compute one row of partial aggregates per ``_TASKS_PER_MERGE`` partitions.

    On a large scan, a plain global aggregate would send every partition's sketch to a single task.
    """
    bucket = floor(spark_partition_id() / _TASKS_PER_MERGE)
    return df.withColumn("_share", bucket).groupBy("_share").agg(*aggs).drop("_share")


def key_summaries(tables: Tables, schema: Schema) -> DataFrame:
    """Compute each table's exact ``row_count`` and ``null_rows``, and a primary key ``sketch``."""
    summaries = []
    for table in schema:
        key = columns(table.primary_key)
        # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
        key_hash = xxhash64(*key, *(key_column.isNull() for key_column in key))
        partial = _partial_summaries(
            tables[table.name].select(*key),
            count("*").alias("row_count"),
            count_if(any_null(table.primary_key)).alias("null_rows"),
            hll_sketch_agg(key_hash, HLL_PRECISION).alias("sketch"),
        )
        summaries.append(
            partial.agg(lit(table.name).alias("table_name"), *_merged_summary())
        )
    return union_all(summaries)


def _merged_summary() -> list[Column]:
    sums = [total(name).alias(name) for name in ("row_count", "null_rows")]
    return [*sums, hll_union_agg("sketch", True).alias("sketch")]


def merge_key_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the unioned :func:`key_summaries` of multiple loads into one row per table."""
    return summaries.groupBy("table_name").agg(*_merged_summary())


def estimate_entity_errors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct key and duplicate row counts from :func:`key_summaries`."""
    row_count = col("row_count")
    distinct_count = least(hll_sketch_estimate("sketch"), row_count)
    estimates = {
        "distinct_keys": distinct_count,
        "surplus_estimate": row_count - distinct_count,
    }
    return summaries.withColumns(estimates).drop("sketch")


def value_summaries(
    tables: Tables, tables_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a theta ``sketch`` of the non-null values per ``key_column`` and table."""
    return union_all(
        _partial_summaries(
            tables[table].select(column(name).cast("string").alias("value")).dropna(),
            theta_sketch_agg(xxhash64("value"), THETA_PRECISION).alias("sketch"),
        ).agg(
            lit(name).alias("key_column"),
            lit(table).alias("table_name"),
            theta_union_agg("sketch", THETA_PRECISION).alias("sketch"),
        )
        for name, table_names in tables_by_column.items()
        for table in table_names
    )


def estimate_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimate the key overlap of each pair of tables using only :func:`value_summaries`."""
    left, right = (
        summaries.select(
            "key_column",
            col("table_name").alias(f"{side}_table"),
            col("sketch").alias(f"{side}_sketch"),
            theta_sketch_estimate("sketch").alias(f"{side}_values"),
        )
        for side in ("left", "right")
    )
    overlap = theta_sketch_estimate(theta_intersection("left_sketch", "right_sketch"))
    pairs = left.join(right, "key_column").filter(
        col("left_table") < col("right_table")
    )
    return pairs.select(
        "key_column",
        "left_table",
        "right_table",
        "left_values",
        "right_values",
        least(overlap, "left_values", "right_values").alias("shared_values"),
    )


def frequent_values(
    child: DataFrame, references: Sequence[Reference], min_fraction: float = 0.01
) -> DataFrame:
    """Return foreign key values in at least ``min_fraction`` of rows, with their ``parent_rows``.

    Uses frequent-items sketches to avoid shuffling keys. The cutoff is lowered to 75% of
    ``min_fraction`` so estimation error does not cause false negatives, which means values down to
    that cutoff may also be returned.
    """
    cutoff = 0.75 * min_fraction
    k = int(1 / cutoff) + 1
    max_tracked = max(TRACKED_VALUES, 20 * k)

    def find_frequent_values(reference: Reference) -> DataFrame:
        sketches = _partial_summaries(
            child.select(reference.value_in(child)),
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        top_k = expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
        )
        frequent = (
            sketches.groupBy(lit(reference.column).alias("fk_column"))
            .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
            .select("fk_column", "rows", inline("top").alias("value", "estimated_rows"))
            .filter(
                col("value").isNotNull()
                & (col("estimated_rows") >= cutoff * col("rows"))
            )
        )
        return _with_exact_parents(stage(frequent).rows, reference)

    return union_all(
        run_concurrently(child.sparkSession, find_frequent_values, references)
    )


def _with_exact_parents(frequent: DataFrame, reference: Reference) -> DataFrame:
    """Count parent matches for a small set of values without aggregating the whole parent."""
    values = reference.parent.select(column(reference.parent_column).alias("value"))
    counts = values.join(frequent, "value", "semi").groupBy("value").count()
    return frequent.join(counts, "value", "left").select(
        "fk_column",
        col("value").cast("string").alias("fk_value"),
        "estimated_rows",
        zeroifnull("count").alias("parent_rows"),
    )


def fanout_quantiles(
    child: DataFrame,
    fk_columns: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the row count per distinct non-null value for each column."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = union_all(
        child.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias("_fanout"))
        .agg(
            lit(name).alias("fk_column"),
            percentile_approx("_fanout", quantiles, QUANTILE_ACCURACY).alias("fanouts"),
        )
        for name in fk_columns
    )
    exploded_percentiles = posexplode(lit(list(percentiles))).alias(
        "place", "percentile"
    )
    return estimates.select("*", exploded_percentiles).select(
        "fk_column", "percentile", get("fanouts", "place").alias("fanout")
    )


def sampled_reference_errors(
    child: DataFrame, references: Sequence[Reference], fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate each foreign key's ``error_rate`` from one random sample of the child's rows.

    Parents are read in full; sampling them too would report valid rows as orphans.
    """
    keys = child.select(*columns(reference.column for reference in references))
    sample = stage(keys.sample(fraction, seed)).rows
    errors = col("orphans") + col("ambiguous")
    return reference_counts(sample, references).select(
        "fk_column",
        keys.agg(count("*")).scalar().alias("row_count"),
        col("row_count").alias("sample_rows"),
        errors.alias("sample_errors"),
        try_divide(errors * 100.0, col("row_count")).alias("error_rate"),
    )
