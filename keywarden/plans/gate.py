"""A data quality gate that audits each batch before publishing any of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from keywarden.functions.columns import column, columns
from keywarden.functions.times import to_calendar_date
from keywarden.model import DEFAULT_THRESHOLD, AuditError
from keywarden.operators.arrivals import batch_counts
from keywarden.operators.referential import Reference
from keywarden.operators.scoring import build_report
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore

PUBLISHED = "published"
HELD = "held"
VERDICTS = "verdicts"


def gate_batches(
    df: DataFrame,
    key: Sequence[str],
    references: Sequence[Reference],
    source_col: str,
    loaded_at_col: str,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Route each entire batch to 'published' if it passes the audit, or to 'held' if it fails.

    A batch is the rows for one source and load date. ``df`` may cover any dates, but must contain
    all rows received so far for each. A date is overwritten only if one of its audit results has
    changed, e.g. due to late-arriving rows or parents, so every row appears exactly once across the
    two tables' ``history``. Returns the current results for all dates audited so far.
    """
    batch_cols = [source_col, "load_date"]
    partition = coalesce(col("load_date").cast("string"), lit("undated"))
    dated_df = df.withColumn("load_date", to_calendar_date(column(loaded_at_col)))
    counts_df = batch_counts(dated_df, key, references, source_col, loaded_at_col)
    with scratch_scope(), store.draft() as draft:
        report_df = stage(
            build_report(counts_df, threshold, [*batch_cols, "row_count"])
        ).rows
        previous_df = (
            store.latest(VERDICTS) if VERDICTS in store else report_df.limit(0)
        )
        changed_dates = [
            date
            for (date,) in report_df.subtract(previous_df)
            .select(partition)
            .distinct()
            .collect()
        ]
        is_changed = partition.isin(changed_dates)
        _require_no_lost_rows(previous_df.filter(is_changed), report_df, batch_cols)
        draft.write(
            VERDICTS,
            report_df.filter(is_changed).unionByName(previous_df.filter(~is_changed)),
        )
        outcomes_df = report_df.select(
            *columns(batch_cols), (col("OK") == "Y").alias("_passes")
        )
        draft.route(
            skew_join(
                dated_df.filter(is_changed), outcomes_df, batch_cols, null_safe=True
            ),
            to=when(col("_passes"), PUBLISHED).otherwise(HELD),
            tables={PUBLISHED: df.columns, HELD: df.columns},
            slice_of=partition,
            slices=changed_dates,
        )
    return store.latest(VERDICTS)


def _require_no_lost_rows(
    previous_df: DataFrame, current_df: DataFrame, batch_cols: Sequence[str]
) -> None:
    counts_df = current_df.select(*columns(batch_cols), col("row_count").alias("_now"))
    joined_df = skew_join(previous_df, counts_df, batch_cols, null_safe=True)
    if incomplete_batch := joined_df.filter(
        zeroifnull("_now") < col("row_count")
    ).first():
        batch_label = ", ".join(str(incomplete_batch[name]) for name in batch_cols)
        raise AuditError(
            f"batch ({batch_label}) had {incomplete_batch.row_count} rows before; pass whole days"
        )
