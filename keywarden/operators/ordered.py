"""Running sums and maxima over ordered data that is too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, struct, zeroifnull

from keywarden.functions.columns import column, columns
from keywarden.operators.skew import with_reliable_size
from keywarden.sources.scratch import stage

_PARTIALS = ("_in_earlier_ranges", "_in_own_range", "_overall")


def with_running_sums(
    df: DataFrame, value_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the group's sum over preceding rows (``sum_before``) and all rows (``sum_overall``)."""
    sum_before = zeroifnull("_in_earlier_ranges") + zeroifnull("_in_own_range")
    sums = {"sum_before": sum_before, "sum_overall": zeroifnull("_overall")}
    return (
        _with_running_aggregate(df, F.sum, value_col, order_by, by)
        .withColumns(sums)
        .drop(*_PARTIALS)
    )


def with_running_max(
    df: DataFrame, value_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``max_before``, the maximum ``value_col`` over the group's preceding rows, or null."""
    maxima = {"max_before": greatest("_in_earlier_ranges", "_in_own_range")}
    return (
        _with_running_aggregate(df, F.max, value_col, order_by, by)
        .withColumns(maxima)
        .drop(*_PARTIALS)
    )


def _with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value_col: str,
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add two partial aggregates over the group's preceding rows, and one over all its rows.

    Rows are split into range partitions of similar size, however skewed the ``by`` groups are. Each
    range is aggregated independently, and only its summary is shared with the other ranges.
    """
    partitioned = df.repartitionByRange(*columns([*by, *order_by]))
    # Range boundaries come from sampling, so materialize the partitions before using them twice.
    staged = stage(
        partitioned.withColumn("_range", spark_partition_id()), last=F.max("_range")
    )
    segments = staged.rows.withColumn("_piece", struct(*columns(by), "_range"))
    group_window = Window.partitionBy(*(col("_piece")[name] for name in by))
    agg_expr = agg_func(column(value_col))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = group_window.orderBy("_piece._range").rowsBetween(
        *preceding_frame
    )
    offsets = (
        segments.groupBy("_piece")
        .agg(agg_expr.alias(value_col))
        .select(
            "_piece",
            agg_expr.over(preceding_ranges).alias("_in_earlier_ranges"),
            agg_expr.over(group_window).alias("_overall"),
        )
    )
    with_offsets = segments.join(with_reliable_size(offsets), "_piece", "left").drop(
        "_piece"
    )
    # Hash partitioning by range ID would give some tasks several ranges and others none.
    repartitioned = with_offsets.repartitionById(
        (staged.measures["last"] or 0) + 1, "_range"
    )
    segment_window = Window.partitionBy("_range", *columns(by)).orderBy(
        *columns(order_by)
    )
    local_agg = agg_expr.over(segment_window.rowsBetween(*preceding_frame))
    return repartitioned.withColumn("_in_own_range", local_agg).drop("_range")
