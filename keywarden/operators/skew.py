"""Skew-aware joins using hot key detection and salting.

Invalid keys are inherently skewed: missing references tend to default to null, 0 or -1. Spark's
AQE skew handling does not split a join whose other side comes directly from an aggregation, which
is the usual case here. Hot keys are therefore detected up front and salted across multiple tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from keywarden.functions.columns import column, columns
from keywarden.functions.types import supports_equality
from keywarden.sources.scratch import stage

HOT_KEY_ROWS_SETTING = "spark.keywarden.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 40

# Number of salt buckets for each task that a hot key should be spread across.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by their number of salt buckets."""

    hashes: Mapping[int, Sequence[int]]

    def salts(self, key: Sequence[Column]) -> Column:
        """Return the number of salt buckets for a key value, or 1 if it is not hot."""
        key_hash = xxhash64(*key)
        cases = (
            when(key_hash.isin(*hashes), count) for count, hashes in self.hashes.items()
        )
        return coalesce(*cases, lit(1))


def find_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    min_partitions: int = 1,
    counted_in: str | None = None,
) -> HotKeys | None:
    """Find the values of ``key``, including null, that are too frequent for a single task.

    Runs one small job on a sample of the key columns. The result only affects partitioning, never
    the join output. The n-th most frequent value accounts for at most 1/n of the rows, so only
    eight values per shuffle partition are collected: the rest each fill under an eighth of an
    average task and need no salting. Set ``min_partitions`` if the shuffle uses more partitions
    than the session default.

    If ``rows`` has one row per value, with its count in column ``counted_in``, sampling is skipped.
    """
    conf = rows.sparkSession.conf
    hot_threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = max(int(conf.get("spark.sql.shuffle.partitions")), min_partitions)
    key_hash = xxhash64(*columns(key)).alias("hash")
    if counted_in is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
        sampled = rows.select(*columns(key)).sample(fraction, seed=0)
        counts = sampled.groupBy(key_hash).agg((F.count("*") / fraction).alias("rows"))
    else:
        counts = rows.select(key_hash, column(counted_in).alias("rows"))
    hot_keys = (
        counts.filter(col("rows") >= hot_threshold)
        .orderBy(desc("rows"))
        .take(_SALTS_PER_TASK * num_partitions)
    )
    hashes = defaultdict(list)
    for hot_key in hot_keys:
        num_tasks = min(
            2 ** math.ceil(math.log2(hot_key.rows / hot_threshold)), num_partitions
        )
        hashes[num_tasks * _SALTS_PER_TASK].append(hot_key.hash)
    return HotKeys(hashes) if hashes else None


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without executing the query."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether ``fraction`` of the estimated size is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(rows) <= threshold / fraction


def with_reliable_size(rows: DataFrame) -> DataFrame:
    """Materialize a likely small DataFrame, such as duplicate keys, for accurate size statistics.

    Spark would otherwise estimate it at the size of its input and shuffle the other side of a join
    before runtime statistics are available. Skipped if the estimate already allows a broadcast.
    """
    return rows if fits_broadcast(rows) else stage(rows).rows


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``other`` on columns with the same names.

    Equivalent to a regular inner, left, semi or anti join, with the columns of ``rows`` first. If
    ``other`` is small enough, it is broadcast to avoid a shuffle. Otherwise, rows with hot keys are
    salted and the matching rows of ``other`` are replicated per salt. The salt is a hash of the row
    and its partition id, so even exact duplicates are distributed while task retries remain
    deterministic.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same key values as
    ``like`` to sample instead. If it is pre-aggregated, pass its count column as ``counted_in``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be spread")
    key_aliases = {name: f"_partner_{i}" for i, name in enumerate(on)}
    other = other.withColumnsRenamed(key_aliases)
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in zip(columns(key_aliases), columns(key_aliases.values()))
    ]
    if fits_broadcast(other):
        other = broadcast(other)
    elif hot_keys := find_hot_keys(
        rows if like is None else like, on, counted_in=counted_in
    ):
        hash_cols = columns(
            field.name for field in rows.schema if supports_equality(field.dataType)
        )
        num_salts = hot_keys.salts(columns(on))
        row_hash = xxhash64(spark_partition_id(), *hash_cols)
        salt = when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
        # Cast to the left key types because equal numbers of different widths hash differently.
        schema = rows.schema.toNullable()
        right_key = [
            col(key_aliases[name]).try_cast(schema[name].dataType) for name in on
        ]
        max_salt = hot_keys.salts(right_key) - 1
        rows = rows.withColumn("_salt", salt.cast("int"))
        other = other.withColumn("_partner_salt", explode(sequence(lit(0), max_salt)))
        conditions.append(col("_salt") == col("_partner_salt"))
    return rows.join(other, conditions, how).drop(
        "_salt", "_partner_salt", *key_aliases.values()
    )
