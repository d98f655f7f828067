"""Temporal key checks for rows valid from a start date (inclusive) to an end date (exclusive).

A sweep line avoids comparing periods with each other or with child rows: each period contributes +1
on its start date and -1 on its end date. These deltas are summed per key and day before any window
function runs, so a key's timeline has at most one row per day, however many rows share the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline_outer, lit, struct, when

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.functions.times import to_calendar_date
from keywarden.operators.skew import with_reliable_size, skew_join


@dataclass(frozen=True)
class Periods:
    """A table of validity periods per ``key``.

    A null ``end`` means the period is open-ended. A row with a null key or start covers no dates.
    """

    rows: DataFrame
    key: Sequence[str]
    start: str
    end: str

    def changes(self) -> DataFrame:
        """Return ``(key, _day, _change)`` deltas. An empty period gives one row with a null day."""
        start = to_calendar_date(column(self.start))
        end = to_calendar_date(column(self.end))
        start_event = struct(start.alias("_day"), lit(1).alias("_change"))
        end_event = struct(end.alias("_day"), lit(-1).alias("_change"))
        changes = when(start < end, array(start_event, end_event)).when(
            start.isNotNull() & end.isNull(), array(start_event)
        )
        keyed_rows = self.rows.filter(~any_null(self.key))
        return keyed_rows.select(*columns(self.key), inline_outer(changes))

    @property
    def timeline(self) -> WindowSpec:
        return Window.partitionBy(*columns(self.key)).orderBy("_day")


def period_overlaps(periods: Periods) -> DataFrame:
    """Find each contiguous date range in which a key has two or more active rows.

    ``overlap_to`` is the exclusive end date, or null if the overlap is open-ended. ``peak_rows`` is
    the maximum number of rows active at once.
    """
    key_cols = columns(periods.key)
    active_count = col("_in_force")
    is_overlapping = active_count > 1
    was_overlapping = active_count - col("_change") > 1
    daily_counts = (
        periods.changes()
        .groupBy(*key_cols, "_day")
        .agg(F.sum("_change").alias("_change"))
        .filter(col("_change") != 0)
        .withColumn("_in_force", F.sum("_change").over(periods.timeline))
        .filter(is_overlapping | was_overlapping)
    )
    overlap_start = F.max(when(~was_overlapping, col("_day"))).over(periods.timeline)
    return (
        daily_counts.withColumn("overlap_from", overlap_start)
        .groupBy(*key_cols, "overlap_from")
        .agg(
            F.max(when(~is_overlapping, col("_day"))).alias("overlap_to"),
            F.max(active_count).alias("peak_rows"),
        )
    )


def period_fk_violations(
    child: DataFrame, timestamp_col: str, periods: Periods, row_id: str = "row_id"
) -> DataFrame:
    """Find child rows not covered by exactly one period on the date of their ``timestamp_col``.

    ``child`` must have the periods' key columns. ``status`` is 'null', 'ambiguous', 'out_of_period'
    if the key has periods but none for that date, or otherwise 'orphan'.
    """
    join_key = [*periods.key, "_day"]
    child_rows = child.select(
        *columns([row_id, *periods.key]),
        to_calendar_date(column(timestamp_col)).alias("_day"),
    )
    events = union_all(
        [
            periods.changes().withColumn("_asked", lit(False)),
            child_rows.select(*columns(join_key), lit(True).alias("_asked")),
        ]
    )
    daily_events = events.groupBy(*columns(join_key)).agg(
        total("_change").alias("_change"),
        bool_or("_asked").alias("_asked"),
        bool_or(~col("_asked")).alias("_known"),
    )
    unbounded_window = periods.timeline.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        when(any_null(join_key), "null")
        .when(col("parent_rows") > 1, "ambiguous")
        .when(col("_known"), "out_of_period")
        .otherwise("orphan")
    )
    failing_days = (
        daily_events.withColumns(
            {
                "parent_rows": F.sum("_change").over(periods.timeline),
                "_known": F.max("_known").over(unbounded_window),
            }
        )
        .filter(col("_asked") & (col("parent_rows") != 1))
        .select(*columns(join_key), "parent_rows", status.alias("status"))
    )
    violations = skew_join(
        child_rows, with_reliable_size(failing_days), join_key, "inner", null_safe=True
    )
    return violations.select(column(row_id), "parent_rows", "status")
