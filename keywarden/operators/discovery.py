"""Infer candidate primary and foreign keys from the data for tables with no key declarations."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_join,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StringType

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.functions.rates import exceeds_threshold, percent
from keywarden.model import DEFAULT_THRESHOLD, Tables
from keywarden.operators.census import key_frequencies
from keywarden.operators.grouping import aggregate_by, repartition_for_groups
from keywarden.session import run_concurrently

TableColumn = tuple[str, str]

_DIGEST_CHARS = 64


def candidate_keys(
    df: DataFrame,
    candidates: Sequence[str],
    max_size: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate every combination of up to ``max_size`` columns in ``candidates`` as a primary key.

    A key ``passes`` if its error rate is within the threshold. A passing key ``is_minimal`` if none
    of its proper subsets passes.

    Nulls are counted in a single aggregation. To count duplicates, each key is partitioned by its
    highest-cardinality column, and keys with the same partition column share one shuffle.
    """
    keys = [
        key for size in range(1, max_size + 1) for key in combinations(candidates, size)
    ]
    row_count, null_counts, distinct_counts = df.agg(
        F.count("*"),
        array(*(count_if(any_null(key)) for key in keys)),
        array(*map(approx_count_distinct, columns(candidates))),
    ).first()
    key_groups = defaultdict(dict)
    for key_id, key in enumerate(keys):
        key_groups[max(key, key=dict(zip(candidates, distinct_counts)).get)][key_id] = (
            key
        )
    duplicate_dfs = run_concurrently(
        df.sparkSession,
        lambda group: _count_duplicates(df, row_count, *group),
        key_groups.items(),
    )
    key_ids_df = df.sparkSession.range(len(keys), numPartitions=1).selectExpr(
        "int(id) AS _set"
    )

    def lookup_by_key_id(values: Sequence, element_type: str) -> Column:
        return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), "_set")

    counts_df = (
        union_all([*duplicate_dfs, key_ids_df])
        .groupBy("_set")
        .agg(
            lookup_by_key_id(keys, "array<string>").alias("key"),
            lit(row_count).alias("row_count"),
            lookup_by_key_id(null_counts, "bigint").alias("null_rows"),
            total("_surplus").alias("surplus_rows"),
        )
    )
    error_rate = percent(col("null_rows") + col("surplus_rows"), col("row_count"))
    evaluated_df = counts_df.withColumn(
        "passes", ~exceeds_threshold(error_rate, threshold)
    )
    # There is one row per candidate key, so the list size depends on the arguments, not the data.
    collected_df = evaluated_df.agg(collect_list(struct("*")).alias("sets"))
    key = col("key")
    has_passing_subset = exists(
        "sets",
        lambda other: other.passes
        & (other.key != key)
        & (F.size(array_except(other.key, key)) == 0),
    )
    return collected_df.select("sets", inline("sets")).select(
        array_join(key, ",").alias("key_columns"),
        "null_rows",
        "surplus_rows",
        "passes",
        (col("passes") & ~has_passing_subset).alias("is_minimal"),
    )


def _count_duplicates(
    df: DataFrame, row_count: int, partition_key: str, keys: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Return ``(_set, _surplus)`` per duplicated value of ``keys``, which are indexed by key ID.

    Every key must contain ``partition_key``, and rows are shuffled by that column alone. Rows that
    are unique on it are unique on every key, so they are dropped. The rest are counted per key
    within their partition, so partitions are sized for one group per row and key. Only hot values
    of ``partition_key`` are shuffled by the full key instead.
    """
    partition_col = column(partition_key)
    cols = list(dict.fromkeys(chain([partition_key], *keys.values())))
    df = df.select(*columns(cols))

    def build_key_struct(key_id: int) -> Column:
        fields = (
            when(lit(name in keys[key_id]), column(name)).alias(name)
            for name in cols[1:]
        )
        return struct(lit(key_id).alias("_set"), *fields)

    def explode_keys(subset_df: DataFrame) -> DataFrame:
        return subset_df.select(
            partition_col, inline(array(*map(build_key_struct, keys)))
        )

    partitioned_df, hot_df = repartition_for_groups(
        df, [partition_key], row_count * len(keys)
    )
    group_size = F.count("*").over(Window.partitionBy(partition_col))
    duplicates_df = partitioned_df.withColumn("_rows", group_size).filter("_rows > 1")
    group_cols = ["_set", *cols]
    duplicate_count = (F.count("*") - 1).alias("_surplus")
    count_dfs = [
        explode_keys(duplicates_df).groupBy(*columns(group_cols)).agg(duplicate_count)
    ]
    if hot_df is not None:
        count_dfs.append(
            aggregate_by(explode_keys(hot_df), group_cols, duplicate_count)
        )
    return union_all(count_df.select("_set", "_surplus") for count_df in count_dfs)


def candidate_foreign_keys(
    tables: Tables,
    candidates: Sequence[TableColumn],
    targets: Sequence[TableColumn],
    min_percent: int = 90,
) -> DataFrame:
    """Pair candidates with same-type targets matching at least ``min_percent`` of non-null rows.

    Columns are given as ``(table, column)``. Columns of the same type share one frequency table,
    so each is scanned once regardless of the number of targets, and no joins are needed.
    """
    cols_by_type = defaultdict(list)
    for table, name in dict.fromkeys([*targets, *candidates]):
        cols_by_type[tables[table].schema[name].dataType].append((table, name))
    pairs_df = union_all(
        _containment(tables, cols, [target for target in targets if target in cols])
        for cols in cols_by_type.values()
        if cols[0] in targets
    )
    non_null_rows = col("filled_rows")
    matched_rows = col("matched_rows")
    return pairs_df.filter(
        col("child").isin([".".join(candidate) for candidate in candidates])
        & (col("child") != col("parent"))
        & (non_null_rows > 0)
        & (matched_rows * 100 >= non_null_rows * min_percent)
    ).withColumn("containment", matched_rows / non_null_rows)


def _compact_values(df: DataFrame, name: str) -> DataFrame:
    """Select non-null values, hashing long strings to digests that no short string can equal."""
    value = column(name)
    non_null_df = df.filter(value.isNotNull())
    if isinstance(df.schema[name].dataType, StringType):
        value = when(length(value) < _DIGEST_CHARS, value).otherwise(sha2(value, 256))
    return non_null_df.select(value)


def _containment(
    tables: Tables, cols: Sequence[TableColumn], targets: Sequence[TableColumn]
) -> DataFrame:
    """Count matching rows per column and target. ``cols`` share one type and include ``targets``."""
    sources = {
        f"{table}.{name}": _compact_values(tables[table], name) for table, name in cols
    }
    target_names = [".".join(target) for target in targets]
    membership = array(*(count > 0 for count in columns(target_names))).alias(
        "found_in"
    )
    membership_counts_df = (
        key_frequencies(sources, ["value"])
        .groupBy(membership)
        .agg(*(F.sum(column(name)).alias(name) for name in sources))
    )
    exploded_targets = explode(map_from_arrays(lit(target_names), "found_in"))
    return (
        membership_counts_df.unpivot("found_in", columns(sources), "child", "rows")
        .select("*", exploded_targets.alias("parent", "is_found"))
        .groupBy("child", "parent")
        .agg(
            total("rows").alias("filled_rows"),
            total("rows", col("is_found")).alias("matched_rows"),
        )
    )
