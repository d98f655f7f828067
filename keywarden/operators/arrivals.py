"""Key violations over time, based on the load timestamps of child and parent rows.

Rows are pre-aggregated by key and day before any window function runs, so a window partition holds
at most one row per calendar day, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.functions.times import to_calendar_date, seconds_between
from keywarden.operators.census import key_frequencies
from keywarden.operators.ordered import with_running_sums
from keywarden.operators.referential import Reference
from keywarden.operators.skew import skew_join

WAIT_PERCENTILES = {"median_wait": 50, "p95_wait": 95, "max_wait": 100}


def audit_by_day(
    child: DataFrame, key: Sequence[str], reference: Reference, loaded_at_col: str
) -> DataFrame:
    """Return point-in-time audit counts for the child at the end of each load date (``as_of``).

    Each key contributes error deltas only on the days it was loaded, and the daily deltas are then
    summed cumulatively. This costs a single audit rather than one per day.
    """
    load_date = to_calendar_date(column(loaded_at_col)).alias("as_of")
    row_deltas_df = child.select(
        load_date,
        lit(1).alias("row_count"),
        any_null(key).cast("int").alias("null_rows"),
        lit(1).alias("surplus_rows"),
    )
    first_seen_df = (
        child.groupBy(*columns(key))
        .agg(F.min(to_calendar_date(column(loaded_at_col))).alias("as_of"))
        .select("as_of", lit(-1).alias("surplus_rows"))
    )
    key_counts_df = key_frequencies(
        {
            "children": child.select(reference.value_in(child), load_date),
            "parents": reference.parent.select(
                column(reference.parent_column), load_date
            ),
        },
        ["value", "as_of"],
    )
    key_window = Window.partitionBy("value").orderBy("as_of")
    new_children = col("children")
    new_parents = when(col("value").isNull(), 0).otherwise(col("parents"))
    child_count = F.sum(new_children).over(key_window)
    parent_count = F.sum(new_parents).over(key_window)

    def compute_error_delta(is_invalid: Column, was_invalid: Column) -> Column:
        previous_errors = when(was_invalid, child_count - new_children).otherwise(0)
        return when(is_invalid, child_count).otherwise(0) - previous_errors

    fk_deltas_df = key_counts_df.select(
        "as_of",
        compute_error_delta(parent_count == 0, parent_count - new_parents == 0).alias(
            "orphans"
        ),
        compute_error_delta(parent_count > 1, parent_count - new_parents > 1).alias(
            "ambiguous"
        ),
    )
    deltas_df = union_all([row_deltas_df, first_seen_df, fk_deltas_df])
    metric_cols = deltas_df.columns[1:]
    daily_df = deltas_df.groupBy("as_of").agg(
        *(total(name).alias(name) for name in metric_cols)
    )
    date_window = Window.orderBy("as_of")
    return daily_df.withColumns(
        {name: F.sum(name).over(date_window) for name in metric_cols}
    )


def batch_counts(
    child: DataFrame,
    key: Sequence[str],
    references: Sequence[Reference],
    source_col: str,
    loaded_at_col: str,
) -> DataFrame:
    """Return error counts per batch, where a batch is one ``source_col`` value and ``load_date``.

    Each batch is audited independently against the parent rows loaded on or before its load date.
    """
    load_date = to_calendar_date(column(loaded_at_col)).alias("load_date")
    batch_cols = columns([source_col, "load_date"])
    row_count = col("row_count")
    pk_counts_df = child.groupBy(column(source_col), load_date, *columns(key)).agg(
        count("*").alias("row_count")
    )
    entity_errors = when(any_null(key), row_count).otherwise(0) + row_count - 1
    error_dfs = [
        pk_counts_df.select(
            *batch_cols, row_count, entity_errors.alias("entity_errors")
        )
    ]
    for reference in references:
        key_dfs = {
            "children": child.select(
                reference.value_in(child), load_date, column(source_col)
            ),
            "parents": reference.parent.select(
                column(reference.parent_column), load_date, lit(None)
            ),
        }
        fk_counts_df = key_frequencies(key_dfs, ["value", "load_date", source_col])
        parent_count = F.sum("parents").over(
            Window.partitionBy("value").orderBy("load_date")
        )
        fk_errors = when(col("value").isNull() | (parent_count != 1), col("children"))
        error_dfs.append(
            fk_counts_df.select(*batch_cols, fk_errors.alias("referential_errors"))
        )
    fk_errors = total("referential_errors") if references else lit(0)
    counts_df = (
        union_all(error_dfs)
        .groupBy(*batch_cols)
        .agg(
            total(row_count).alias("row_count"),
            total("entity_errors").alias("entity_errors"),
            fk_errors.alias("referential_errors"),
            lit(len(references)).alias("foreign_keys"),
        )
    )
    return counts_df.filter(row_count > 0)


def with_parent_arrival(
    child: DataFrame, reference: Reference, loaded_at_col: str
) -> DataFrame:
    """Return child rows with a non-null foreign key, adding their parent's earliest load time.

    ``parent_loaded_at`` is null if no matching parent was ever loaded.
    """
    arrivals_df = reference.parent.groupBy(
        column(reference.parent_column).alias(reference.column)
    ).agg(F.min(column(loaded_at_col)).alias("parent_loaded_at"))
    non_null_df = child.filter(column(reference.column).isNotNull())
    return skew_join(non_null_df, arrivals_df, [reference.column])


def late_parent_lag(
    child: DataFrame,
    reference: Reference,
    by: Sequence[str],
    loaded_at_col: str,
    percentiles: Mapping[str, int] = WAIT_PERCENTILES,
    row_id_col: str = "row_id",
) -> DataFrame:
    """Count rows with on-time, late-arriving or missing parents per group, with lag percentiles.

    Percentiles cover late rows only and are exact, in whole seconds. They are derived from a
    distributed running count, because Spark's exact percentile would collect all of a group's lags
    in one task. Rows with a null foreign key reference no parent and are excluded.
    """
    projected_df = child.select(
        *columns([row_id_col, reference.column, loaded_at_col, *by])
    )
    child_loaded_at = column(loaded_at_col)
    parent_loaded_at = col("parent_loaded_at")
    is_late = parent_loaded_at > child_loaded_at
    lag_counts_df = (
        with_parent_arrival(projected_df, reference, loaded_at_col)
        .groupBy(
            *columns(by),
            when(is_late, seconds_between(child_loaded_at, parent_loaded_at)).alias(
                "wait"
            ),
        )
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(parent_loaded_at.isNull()).alias("never_rows"),
        )
    )
    cumulative_df = with_running_sums(lag_counts_df, "late_rows", ["wait"], by)
    cumulative_late = col("sum_before") + col("late_rows")
    total_late = col("sum_overall")
    return cumulative_df.groupBy(*columns(by)).agg(
        *(
            F.sum(name).alias(name)
            for name in ("on_time_rows", "late_rows", "never_rows")
        ),
        *(
            F.min(
                when(cumulative_late * 100 >= total_late * percentile, col("wait"))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
