"""Aggregation with a bounded number of groups per task, regardless of table size.

Spark hashes groups into a fixed number of shuffle partitions and coalesces those by compressed
size. Keys compress well and are mostly distinct, so a task's hash table is many times larger than
its input, and grows with the table. Here the partition count scales with the group count instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import approx_count_distinct, row_number, xxhash64
from pyspark.sql.types import StructField

from keywarden.functions.columns import columns
from keywarden.functions.types import supports_equality
from keywarden.operators.skew import estimated_bytes, find_hot_keys

TASK_GROUPS_SETTING = "spark.keywarden.taskGroups"
DEFAULT_TASK_GROUPS = 1_000_000

# A low estimate of a stored key's size, used to skip cardinality estimation for small tables.
_BYTES_PER_GROUP = 4


def aggregate_by(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(aggregates)`` with enough partitions for its groups.

    Unless the input is small, this first runs a job to estimate the number of groups. The estimate
    affects only partitioning. Hot keys are always pre-aggregated before the shuffle.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*columns(key)).agg(*aggregates)

    max_groups = _groups_per_task(df.sparkSession)
    if (
        not key
        or df.isStreaming
        or estimated_bytes(df) <= max_groups * _BYTES_PER_GROUP
    ):
        return aggregate(df)
    if not all(map(_is_hash_partitionable, df.select(*columns(key)).schema)):
        return aggregate(df)
    (num_groups,) = df.agg(approx_count_distinct(xxhash64(*columns(key)))).first()
    if num_groups <= max_groups:
        return aggregate(df)
    partitioned, hot_rows = repartition_for_groups(df, key, num_groups)
    return (
        aggregate(partitioned)
        if hot_rows is None
        else aggregate(partitioned).union(aggregate(hot_rows))
    )


def distinct_for_join(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct()``, leaving it partitioned and sorted for a join on ``key``.

    Deduplication reuses the sort that the join needs anyway, avoiding an extra shuffle and hash
    table. Hot keys are detected by sampling and their rows are deduplicated beforehand.
    """
    df, hot_rows = repartition_for_groups(df, key, groups=1)
    partitioned = (
        df if hot_rows is None else df.union(hot_rows.distinct())
    ).repartition(*columns(key))
    dedup_window = Window.partitionBy(*columns([*key, *df.columns])).orderBy(
        *columns(key)
    )
    return (
        partitioned.withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def repartition_for_groups(
    df: DataFrame, key: Sequence[str], groups: int
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition by ``key`` into enough partitions for the expected number of ``groups``.

    Rows with a hot key would overload one task, so any such rows are returned separately and
    unshuffled. If all groups fit in one task, the shuffle is left to Spark.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(groups / _groups_per_task(spark))
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    hot_rows = None
    if hot_keys := find_hot_keys(df, key, num_partitions):
        is_hot = hot_keys.salts(columns(key)) > 1
        df, hot_rows = df.filter(~is_hot), df.filter(is_hot)
    return (
        df.repartition(num_partitions, *columns(key)) if min_partitions > 1 else df
    ), hot_rows


def _groups_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_GROUPS_SETTING, str(DEFAULT_TASK_GROUPS)))


def _is_hash_partitionable(field: StructField) -> bool:
    """Reject maps, which are unhashable, and collated strings, which may hash apart when equal."""
    return (
        supports_equality(field.dataType)
        and " collate " not in field.dataType.simpleString()
    )
