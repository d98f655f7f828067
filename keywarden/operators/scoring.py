"""Convert violation counts into error rates and pass/fail results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from keywarden.functions.columns import columns
from keywarden.functions.rates import (
    exceeds_threshold,
    percent,
    truncate_rate,
    pass_flag,
)
from keywarden.model import DEFAULT_THRESHOLD
from keywarden.operators.checks import CHECK_LABELS

RATES = ("entityError", "referentialError")
REPORT_COLUMNS = ("tableName", *RATES, "OK")


def error_rates(counts: DataFrame) -> DataFrame:
    """Add the untruncated entity and referential error rates.

    ``counts`` has ``row_count``, ``entity_errors``, ``referential_errors`` and ``foreign_keys``.
    The entity rate is per row and the referential rate per reference. A zero denominator gives 0.
    """
    row_count = col("row_count")
    return counts.withColumns(
        {
            "entityError": percent(col("entity_errors"), row_count),
            "referentialError": percent(
                col("referential_errors"), row_count * col("foreign_keys")
            ),
        }
    )


def threshold_verdict(
    rates: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rate_columns: Sequence[str] = RATES,
) -> DataFrame:
    """Add the ``OK`` flag based on the exact rates, then truncate them to one decimal place."""
    exact_rates = dict(zip(rate_columns, columns(rate_columns)))
    scored = rates.withColumn("OK", pass_flag(threshold, *exact_rates.values()))
    return scored.withColumns(
        {name: truncate_rate(rate) for name, rate in exact_rates.items()}
    )


def build_report(
    counts: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    leading: Sequence[str] = ("tableName",),
) -> DataFrame:
    """Build a report from error counts with the ``leading`` columns, both rates and ``OK``."""
    scored = threshold_verdict(error_rates(counts), threshold)
    return scored.withColumnRenamed("table_name", "tableName").select(
        *columns(leading), *RATES, "OK"
    )


def sweep_thresholds(counts: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Evaluate table counts against multiple thresholds and report which rates exceed each."""
    threshold = col("threshold")
    entity_failed, referential_failed = (
        exceeds_threshold(rate, threshold) for rate in columns(RATES)
    )
    failed_on = (
        when(entity_failed & referential_failed, "both")
        .when(entity_failed, "entity")
        .when(referential_failed, "referential")
        .otherwise("none")
    )
    return (
        error_rates(counts)
        .withColumn("threshold", explode(lit([float(value) for value in thresholds])))
        .select(
            col("table_name").alias("tableName"),
            "threshold",
            failed_on.alias("failed_on"),
            pass_flag(threshold, *columns(RATES)).alias("OK"),
        )
    )


def score_optional_references(
    counts: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each foreign key in ``key_counts``, ignoring nulls as a SQL constraint would."""
    null_count = col("null_rows")
    fk_counts = counts.filter(col("role") == "fk").select(
        "table_name",
        col("key_columns").alias("fk_column"),
        "null_rows",
        (col("row_count") - null_count).alias("checked_rows"),
        (col("orphans") - null_count).alias("orphans"),
        "ambiguous",
    )
    rate = percent(col("orphans") + col("ambiguous"), col("checked_rows"))
    return threshold_verdict(
        fk_counts.withColumn("error_rate", rate), threshold, ["error_rate"]
    )


def compare_checks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each check across two check logs, such as yesterday's and today's.

    ``trend`` is 'worse', 'better' or 'same' based on the violation rate, so table growth alone is
    not a regression. A check that ran in only one of the audits is 'new' or 'dropped'.
    """

    def select_metrics(log: DataFrame, suffix: str) -> DataFrame:
        return log.select(
            *CHECK_LABELS,
            col("violations").alias(f"violations_{suffix}"),
            percent(col("violations"), col("row_count")).alias(f"rate_{suffix}"),
        )

    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), list(CHECK_LABELS), "full"
    )
    rate_before = col("rate_before")
    rate_after = col("rate_after")
    trend = (
        when(rate_before.isNull(), "new")
        .when(rate_after.isNull(), "dropped")
        .when(rate_after > rate_before, "worse")
        .when(rate_after < rate_before, "better")
        .otherwise("same")
    )
    return joined.withColumn("trend", trend)
