"""Foreign key checks against a versioned parent, where each version is valid until the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from keywarden.functions.columns import column, columns, union_all
from keywarden.operators.ordered import with_running_max
from keywarden.operators.skew import with_reliable_size, skew_join
from keywarden.sources.scratch import stage


@dataclass(frozen=True)
class Versions:
    """A versioned parent table. For equal keys and start times, the highest ``row_id`` wins."""

    rows: DataFrame
    key: str
    starts_at: str
    row_id: str = "row_id"


def soft_deleted_parent_references(
    child_df: DataFrame,
    fk: str,
    event_time_col: str,
    parent: Versions,
    is_deleted: Column,
) -> DataFrame:
    """Return the child rows whose parent was soft-deleted as of the child's event time.

    ``is_deleted`` is a predicate on the parent's rows. The result adds the matching version's
    ``closed_row_id`` and ``closed_at``. Child rows with a null key, a null event time or no
    effective parent version are excluded.

    Only keys that were soft-deleted at some point are checked. Their versions and child rows are
    sorted into one timeline, where each child takes the latest preceding version. This avoids
    joining each child to every version of its key and spreads a hot key across many tasks.
    """
    key, time = col("_key"), col("_time")
    version = struct(
        column(parent.starts_at).alias("closed_at"),
        column(parent.row_id).alias("closed_row_id"),
        is_deleted.alias("is_closed"),
    )
    versions_df = parent.rows.select(
        column(parent.key).alias("_key"),
        column(parent.starts_at).alias("_time"),
        version.alias("_version"),
    ).dropna()
    deletes_by_key = versions_df.filter("_version.is_closed").groupBy(key)
    deleted_keys_df = with_reliable_size(
        deletes_by_key.agg(F.min(time).alias("_first_closed"))
    )
    child_events_df = child_df.withColumns(
        {"_key": column(fk), "_time": column(event_time_col)}
    )
    events_df = skew_join(
        union_all([versions_df, child_events_df]), deleted_keys_df, ["_key"], "inner"
    )
    relevant_df = events_df.filter(time >= col("_first_closed"))
    timeline_df = stage(
        relevant_df.withColumn("_is_child", col("_version").isNull())
    ).rows
    as_of_df = with_running_max(
        timeline_df, "_version", ["_time", "_is_child"], ["_key"]
    )
    return as_of_df.filter(col("_is_child") & col("max_before.is_closed")).select(
        *columns(child_df.columns), "max_before.closed_row_id", "max_before.closed_at"
    )
