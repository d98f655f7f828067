"""Diagnose the sources, distribution and downstream impact of key violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    lit,
    min_by,
    row_number,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, IntegralType

from keywarden.functions.columns import (
    any_null,
    column,
    columns,
    count_true,
    concat_matching_names,
    total,
    union_all,
)
from keywarden.model import KeyTypeError
from keywarden.operators.census import key_frequencies
from keywarden.operators.referential import (
    Reference,
    failing_rows_by,
    reference_counts,
    reference_status,
    with_parent_counts,
)
from keywarden.sources.scratch import stage


def error_counts_by(
    child_df: DataFrame,
    key: Sequence[str],
    references: Sequence[Reference],
    group_col: str,
    row_id: str = "row_id",
) -> DataFrame:
    """Break down a table's error counts by a grouping column, such as the source system.

    For each key, the row with the lowest row ID is the original, and each duplicate is attributed
    to its own group. The per-group counts sum to the table totals.
    """
    row_counts_df = child_df.select(
        column(group_col),
        lit(1).alias("row_count"),
        (any_null(key).cast("int") + 1).alias("entity_errors"),
    )
    originals_df = (
        child_df.groupBy(*columns(key))
        .agg(min_by(column(group_col), column(row_id)).alias("_sender"))
        .select(col("_sender").alias(group_col), lit(-1).alias("entity_errors"))
    )
    fk_errors_df = reference_counts(child_df, references, [group_col]).select(
        column(group_col),
        (col("orphans") + col("ambiguous")).alias("referential_errors"),
    )
    combined_df = union_all([row_counts_df, originals_df, fk_errors_df])
    return combined_df.groupBy(column(group_col)).agg(
        *(total(name).alias(name) for name in combined_df.columns[1:]),
        lit(len(references)).alias("foreign_keys"),
    )


def failure_patterns(
    child_df: DataFrame, references: Mapping[str, Reference], row_id: str = "row_id"
) -> DataFrame:
    """Count rows per combination of statuses, with one named status column per foreign key."""
    joined_df, parent_counts = with_parent_counts(
        child_df, list(references.values()), [row_id]
    )
    statuses = [
        reference_status(column(reference.column).isNull(), parent_rows).alias(name)
        for (name, reference), parent_rows in zip(references.items(), parent_counts)
    ]
    failed_count = count_true(status != "ok" for status in columns(references))
    counts_df = joined_df.groupBy(*statuses).agg(count("*").alias("row_count"))
    return counts_df.select(
        *columns(references), failed_count.alias("failed_keys"), "row_count"
    )


def error_hotspots(
    child_df: DataFrame,
    references: Sequence[Reference],
    dimensions: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Count failing rows for every subset of ``dimensions``, identified by ``grouped_by``.

    ``lift`` is a group's failure rate divided by the overall rate, or null if no rows fail. The
    cube is built from the finest-grained groups, so the input rows are aggregated only once.
    """
    aggregates = {name: total(name) for name in ("row_count", "failing_rows")}
    base_counts = stage(
        failing_rows_by(child_df, references, dimensions, row_id), **aggregates
    )
    grouped_by = concat_matching_names(
        {name: grouping(column(name)) == 0 for name in dimensions}
    )
    cube_df = base_counts.rows.cube(*columns(dimensions)).agg(
        grouped_by.alias("grouped_by"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    overall_rate = base_counts.measures["failing_rows"] / max(
        base_counts.measures["row_count"], 1
    )
    lift = try_divide(col("failing_rows") / col("row_count"), lit(overall_rate))
    return cube_df.select(
        "grouped_by", *columns(dimensions), *aggregates, lift.alias("lift")
    )


def top_missing_parents(
    child_df: DataFrame,
    references: Sequence[Reference],
    top_n: int,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the ``top_n`` missing parent values per foreign key, ranked by child row count.

    Ties are broken by ascending string value. ``extra_aggs`` are computed over each value's rows.
    """
    sort_order = [desc("row_count"), asc("fk_value")]
    top_values_df = union_all(
        reference.child_keys(child_df, **extra_aggs)
        .filter(col("value").isNotNull())
        .join(reference.parent_keys, "value", "anti")
        .select(
            lit(reference.column).alias("fk_column"),
            col("value").cast("string").alias("fk_value"),
            col("child_rows").alias("row_count"),
            *extra_aggs,
        )
        .orderBy(*sort_order)
        .limit(top_n)
        for reference in references
    )
    rank = row_number().over(Window.partitionBy("fk_column").orderBy(*sort_order))
    return top_values_df.select(
        "fk_column", rank.alias("place"), *top_values_df.columns[1:]
    )


def _child_parent_counts(child_df: DataFrame, reference: Reference) -> DataFrame:
    """Count ``child_rows`` and ``parent_rows`` for each non-null ``value`` in either table."""
    sources = {
        "child_rows": child_df.select(reference.value_in(child_df)),
        "parent_rows": reference.parent.select(column(reference.parent_column)),
    }
    return key_frequencies(sources, ["value"]).filter(col("value").isNotNull())


def orphan_key_gaps(child_df: DataFrame, reference: Reference) -> DataFrame:
    """Find gaps in the parent's integer key sequence that are referenced by child rows.

    A gap lies between ``below_key`` and ``above_key``; a bound is null at an end of the sequence.

    To avoid a global sort, adjacent keys are first found within blocks of 65,536 values, then
    within blocks of that many blocks, and so on. Each block passes at most three open ranges to
    the next level, so window partitions do not grow with the table.
    """
    value = col("value")
    ranges_df = _child_parent_counts(child_df, reference).select(
        (col("parent_rows") > 0).alias("is_parent"),
        *(when(lit(False), value).alias(name) for name in ("below_key", "above_key")),
        value.alias("first"),
        value.alias("last"),
        lit(1).alias("orphan_keys"),
        col("child_rows").alias("orphan_rows"),
    )
    if not isinstance(ranges_df.schema["first"].dataType, IntegralType):
        raise KeyTypeError(
            f"{reference.column} is not an integer key, so it has no sequence"
        )
    range_start = col("first").cast("bigint")
    for block_id in (*(shiftright(range_start, bits) for bits in (16, 32, 48)), lit(0)):
        ranges_df = _merge_ranges(ranges_df, block_id)
    gaps_df = ranges_df.filter(~col("is_parent")).drop("is_parent")
    return gaps_df.withColumnsRenamed(
        {"first": "first_missing", "last": "last_missing"}
    )


def _merge_ranges(ranges_df: DataFrame, block_id: Column) -> DataFrame:
    """Bound each block's orphan ranges by the nearest parent keys and merge those with equal bounds.

    All parent keys in a block collapse into one range. A gap with both bounds is kept separate.
    """
    is_parent, lower_bound, upper_bound = columns(
        ["is_parent", "below_key", "above_key"]
    )
    is_bounded = lower_bound.isNotNull() & upper_bound.isNotNull()
    block_window = Window.partitionBy("block").orderBy("first")
    prev_parent_key = F.max(when(is_parent, col("last"))).over(block_window)
    next_parent_key = F.expr("lead(if(is_parent, first, NULL)) IGNORE NULLS").over(
        block_window
    )
    return (
        ranges_df.withColumn(
            "block", when(is_bounded, col("first")).otherwise(block_id)
        )
        .withColumns(
            {
                "below_key": when(~is_parent, coalesce(lower_bound, prev_parent_key)),
                "above_key": when(~is_parent, coalesce(upper_bound, next_parent_key)),
            }
        )
        .groupBy("block", is_parent, lower_bound, upper_bound)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("orphan_keys").alias("orphan_keys"),
            F.sum("orphan_rows").alias("orphan_rows"),
        )
        .drop("block")
    )


def relationship_cardinality(
    child_df: DataFrame, references: Sequence[Reference]
) -> DataFrame:
    """Profile each foreign key's observed cardinality and the row count its join would produce.

    ``kind`` is the parent-to-child cardinality, such as 'one_to_many', or 'none' if no values match.
    """
    child_rows = col("child_rows")
    parent_rows = col("parent_rows")
    is_referenced = child_rows > 0
    stats_df = union_all(
        _child_parent_counts(child_df, reference)
        .filter(parent_rows > 0)
        .agg(
            lit(reference.column).alias("fk_column"),
            count("*").alias("parent_values"),
            count_if(is_referenced).alias("linked_values"),
            zeroifnull(F.max(child_rows)).alias("max_children"),
            zeroifnull(F.max(when(is_referenced, parent_rows))).alias("max_parents"),
            total(child_rows * parent_rows).alias("join_rows"),
        )
        for reference in references
    )
    sides = [
        when(col(name) > 1, "many").otherwise("one")
        for name in ("max_parents", "max_children")
    ]
    cardinality = when(col("linked_values") == 0, "none").otherwise(
        concat_ws("_to_", *sides)
    )
    return stats_df.withColumn("kind", cardinality)


def join_impact(
    child_df: DataFrame, reference: Reference, amount_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Measure the rows and ``amount_col`` total that an inner join to the parent drops or adds.

    The row-level join is never run: each value's totals are weighted by its parent row count.
    """
    keys_df = reference.matched(
        reference.child_keys(child_df, by, _amount=F.sum(column(amount_col)))
    )
    child_rows = col("child_rows")
    amount = col("_amount")
    parent_rows = col("parent_rows")
    is_orphan = parent_rows == 0
    extra_matches = greatest(parent_rows - 1, lit(0))
    sum_type = keys_df.schema["_amount"].dataType
    if isinstance(sum_type, DecimalType):
        sum_type = DecimalType(38, sum_type.scale)
    aggregates = {
        "total": total(amount),
        "lost": total(amount, is_orphan),
        "extra": total(amount * extra_matches),
        "joined": total(amount * parent_rows),
    }
    return keys_df.groupBy(*columns(by)).agg(
        total(child_rows).alias("row_count"),
        total(child_rows, is_orphan).alias("lost_rows"),
        total(child_rows * extra_matches).alias("extra_rows"),
        *(
            expr.cast(sum_type).alias(f"{prefix}_{amount_col}")
            for prefix, expr in aggregates.items()
        ),
    )
