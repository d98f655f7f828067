"""Running error counts and threshold verdicts for a stream. Late rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.functions.rates import percent, truncate_rate
from keywarden.functions.times import truncate_to_hour
from keywarden.model import DEFAULT_THRESHOLD, TableKeys
from keywarden.operators.referential import Reference, reference_counts
from keywarden.operators.scoring import threshold_verdict
from keywarden.plans.audit import REPORT
from keywarden.sources.store import Draft, ResultStore
from keywarden.streaming.runner import start_job, start_stateful_job

REFERENCE_COUNTS = "reference_counts"
HOURLY_VERDICTS = "hourly_verdicts"


def _add_to_stored_totals(
    batch_counts: DataFrame,
    store: ResultStore,
    table_name: str,
    key: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return the per-key sum of the batch's measures and the stored totals."""
    dfs = (
        [batch_counts, store.latest(table_name)]
        if table_name in store
        else [batch_counts]
    )
    return (
        union_all(dfs).groupBy(key).agg(*(total(name).alias(name) for name in measures))
    )


def monitor_references(
    stream: DataFrame,
    references: Sequence[Reference],
    store: ResultStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain 'reference_counts': orphans, ambiguous rows and error rate per foreign key."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        counts = _add_to_stored_totals(
            reference_counts(batch_df, references),
            store,
            REFERENCE_COUNTS,
            "fk_column",
            ["row_count", "orphans", "ambiguous"],
        )
        rate = percent(col("orphans") + col("ambiguous"), col("row_count"))
        draft.write(
            REFERENCE_COUNTS, counts.withColumn("error_rate", truncate_rate(rate))
        )

    keys_df = stream.select(*columns(reference.column for reference in references))
    return start_job(keys_df, store, process_batch, every)


def monitor_hourly_errors(
    stream: DataFrame,
    time_column: str,
    references: Sequence[Reference],
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain 'hourly_verdicts': the referential error rate per clock hour of ``time_column``.

    Each batch upserts the hours it affects, so a row updates its event-time hour no matter how late
    it arrives. No watermark is needed because the state is only one row per hour. Rows with a null
    event time are grouped under a null hour.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        is_first_reference = col("fk_column") == references[0].column
        deltas = reference_counts(batch_df, references, ["hour_start"]).select(
            "hour_start",
            when(is_first_reference, col("row_count")).alias("row_count"),
            (col("orphans") + col("ambiguous")).alias("referential_errors"),
        )
        totals = _add_to_stored_totals(
            deltas, store, HOURLY_VERDICTS, "hour_start", deltas.columns[1:]
        )
        rate = percent(col("referential_errors"), col("row_count") * len(references))
        rates_df = totals.withColumn("referentialError", rate)
        draft.write(
            HOURLY_VERDICTS,
            threshold_verdict(rates_df, threshold, ["referentialError"]),
        )

    keys_df = stream.select(
        truncate_to_hour(column(time_column)).alias("hour_start"),
        *columns(reference.column for reference in references),
    )
    return start_job(keys_df, store, process_batch, every)


def monitor_primary_key(
    stream: DataFrame,
    table: TableKeys,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the report after each batch with the cumulative entity error rate.

    Every row counts as a duplicate except one per new key. A key is new if its batch count equals
    its cumulative count, so the work per batch doesn't grow with the number of keys already seen.
    """
    keys_df = stream.select(*columns(table.primary_key))
    running_counts = keys_df.groupBy(*columns(table.primary_key)).agg(
        count("*").alias("_rows")
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame, draft: Draft) -> None:
        batch_count = col("_in_batch")
        key_counts = (
            union_all([batch_df.withColumn("_in_batch", lit(1)), state_df])
            .groupBy(*columns(table.primary_key))
            .agg(F.sum(batch_count).alias("_in_batch"), F.sum("_rows").alias("_rows"))
        )
        deltas = key_counts.select(
            batch_count.alias("row_count"),
            when(any_null(table.primary_key), batch_count).alias("null_rows"),
            (batch_count - (batch_count == col("_rows")).cast("int")).alias(
                "surplus_rows"
            ),
        )
        dfs = [deltas, store.latest(REPORT)] if REPORT in store else [deltas]
        totals = union_all(dfs).agg(
            lit(table.name).alias("tableName"),
            *(total(name).alias(name) for name in deltas.columns),
        )
        rate = percent(col("null_rows") + col("surplus_rows"), col("row_count"))
        rates_df = totals.withColumn("entityError", rate)
        draft.write(REPORT, threshold_verdict(rates_df, threshold, ["entityError"]))

    return start_stateful_job(keys_df, running_counts, store, process_batch, every)
