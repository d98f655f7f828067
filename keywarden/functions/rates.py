"""Error rate calculations and threshold checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, greatest, lit, when

from keywarden.functions.columns import any_of
from keywarden.model import check_threshold


def percent(errors: Column, base: Column) -> Column:
    """Return ``errors`` as a percentage of ``base``: 0 for 0 of 0, null if ``errors`` is null."""
    return errors * 100.0 / greatest(base, lit(1))


def truncate_rate(rate: Column) -> Column:
    """Truncate a rate to one decimal place without rounding: 2 of 12 gives 16.6."""
    return floor(rate * 10) / 10.0


def exceeds_threshold(rate: Column, threshold: Column | float) -> Column:
    """Return true if a percentage is strictly above a threshold given as a fraction.

    Use the untruncated rate: at a threshold of 0.01, exactly 1 passes, while 1.04 fails even
    though it is displayed as 1.0.
    """
    if not isinstance(threshold, Column):
        check_threshold(threshold)
    return coalesce(rate > threshold * 100, lit(False))


def pass_flag(threshold: Column | float, *rates: Column) -> Column:
    """Return 'N' if any rate exceeds the threshold, otherwise 'Y'. Null rates pass."""
    return when(
        any_of(exceeds_threshold(rate, threshold) for rate in rates), "N"
    ).otherwise("Y")
