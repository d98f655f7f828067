"""Fit a baseline failure rate for each source and flag anomalous days.

A global threshold would always fire for a dirty source and never for a clean one. Baselines use
the median and the median absolute deviation (MAD), which are robust to outliers. The input has one
row per source and day, so each window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, median, sqrt

from keywarden.functions.columns import column

# A day is always flagged as an incident if it has at least this many rows and its failure rate
# exceeds the baseline by both this factor and this absolute margin.
INCIDENT_ROWS = 100
INCIDENT_FACTOR = 3
INCIDENT_MARGIN = 0.15

# Other days are flagged at or above this score, capped at one in DAYS_PER_ANOMALY days per source.
ANOMALY_SCORE_THRESHOLD = 4.0
DAYS_PER_ANOMALY = 10

# Converts a MAD to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def _failure_rate() -> Column:
    return col("failing_rows") / col("row_count")


def fit_baselines(daily_df: DataFrame, source_col: str) -> DataFrame:
    """Compute ``expected_share`` (median), ``spread`` (scaled MAD) and ``days`` per source."""
    median_rate = median(_failure_rate()).over(Window.partitionBy(column(source_col)))
    expected_rate = col("expected_share")
    return (
        daily_df.withColumn("expected_share", median_rate)
        .groupBy(column(source_col), expected_rate)
        .agg(
            (median(F.abs(_failure_rate() - expected_rate)) * _MAD_SCALE_FACTOR).alias(
                "spread"
            ),
            count("*").alias("days"),
        )
    )


def flag_anomalies(
    daily_df: DataFrame, baselines_df: DataFrame, source_col: str
) -> DataFrame:
    """Add ``expected_share``, ``score`` and ``is_anomaly`` to rows of daily counts.

    The score is a z-score that accounts for both the source's spread and the sampling noise of
    low-volume days. A source without a baseline has an expected failure rate of zero.
    """
    lookup_df = baselines_df.select(
        column(source_col).alias("_source"), "expected_share", "spread"
    )
    joined_df = daily_df.join(
        lookup_df, column(source_col).eqNullSafe(col("_source")), "left"
    )
    rate = _failure_rate()
    expected_rate = col("expected_share")
    row_count = col("row_count")
    # Laplace smoothing keeps the standard deviation positive for a source with no failures.
    smoothed_rate = (expected_rate * row_count + 1) / (row_count + 2)
    stddev = sqrt(col("spread") ** 2 + smoothed_rate * (1 - smoothed_rate) / row_count)
    scored_df = joined_df.fillna(0, ["expected_share", "spread"]).withColumn(
        "score", (rate - expected_rate) / stddev
    )
    is_incident = (
        (row_count >= INCIDENT_ROWS)
        & (rate > INCIDENT_FACTOR * expected_rate)
        & (rate > expected_rate + INCIDENT_MARGIN)
    )
    source_window = Window.partitionBy(column(source_col))
    days_at_or_above_score = count("*").over(source_window.orderBy(desc("score")))
    is_outlier = (col("score") >= ANOMALY_SCORE_THRESHOLD) & (
        days_at_or_above_score * DAYS_PER_ANOMALY <= count("*").over(source_window)
    )
    return scored_df.withColumn("is_anomaly", is_incident | is_outlier).drop(
        "_source", "spread"
    )
