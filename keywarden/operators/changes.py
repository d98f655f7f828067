"""Apply change data capture (CDC) logs and assess their impact on a table's keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from keywarden.functions.columns import column, columns, union_all
from keywarden.operators.census import key_frequencies
from keywarden.operators.referential import Reference, match_status
from keywarden.operators.skew import fits_broadcast, with_reliable_size, skew_join

LAST_CHANGE = "last_change_id"
IS_DELETED = "is_deleted"


@dataclass(frozen=True)
class ChangeLog:
    """The column layout of a CDC log.

    Only the change with the highest ``position`` applies to each row, regardless of arrival order.
    A delete removes the row; any other operation is an upsert that overwrites all ``values``
    columns, even with nulls.
    """

    values: Sequence[str]
    row_id: str = "row_id"
    position: str = "change_id"
    operation: str = "op"
    delete: str = "D"

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per row: its values, ``last_change_id`` and ``is_deleted``."""
        change_struct = struct(
            *columns(self.values),
            column(self.position).cast("bigint").alias(LAST_CHANGE),
            column(self.operation).eqNullSafe(self.delete).alias(IS_DELETED),
        )
        latest_change = max_by(change_struct, column(self.position)).alias("_change")
        return (
            changes_df.groupBy(column(self.row_id))
            .agg(latest_change)
            .select(self.row_id, "_change.*")
        )

    def merge(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes to a table, or to the result of an earlier merge.

        Deleted rows remain as tombstones (``is_deleted``), and each row stores its ``last_change_id``.
        Replayed or stale changes are therefore ignored and never restore a deleted row.
        """
        if LAST_CHANGE not in target_df.columns:
            target_df = target_df.withColumns(
                {LAST_CHANGE: lit(None).cast("bigint"), IS_DELETED: lit(False)}
            )
        update_cols = [*self.values, LAST_CHANGE, IS_DELETED]
        latest_df = self.latest(changes_df).select(
            self.row_id, struct(*columns(update_cols)).alias("_new")
        )
        incoming = col("_new")
        is_newer = coalesce(
            incoming[LAST_CHANGE] > col(LAST_CHANGE), incoming.isNotNull()
        )
        merged_df = _full_join(target_df, latest_df, self.row_id).withColumns(
            {
                name: when(is_newer, incoming[name]).otherwise(column(name))
                for name in update_cols
            }
        )
        return merged_df.select(*columns(target_df.columns))


def _full_join(
    target_df: DataFrame, changes_df: DataFrame, row_id_col: str
) -> DataFrame:
    """Perform a full outer join, without shuffling the target if the changes can be broadcast.

    Spark cannot broadcast either side of a full outer join, so new row ids are first appended as
    null-filled rows and a left join is used instead.
    """
    if not fits_broadcast(changes_df):
        return target_df.join(changes_df, row_id_col, "full")
    existing_ids_df = target_df.select(column(row_id_col)).join(
        changes_df, row_id_col, "semi"
    )
    new_ids_df = changes_df.select(column(row_id_col)).join(
        existing_ids_df, row_id_col, "anti"
    )
    return union_all([target_df, new_ids_df]).join(changes_df, row_id_col, "left")


def active_rows(merged_df: DataFrame) -> DataFrame:
    """Return a merged table without its soft-deleted rows."""
    return merged_df.filter(~col(IS_DELETED)).drop(IS_DELETED)


def status_changes(
    child: DataFrame,
    reference: Reference,
    parent_after: DataFrame,
    row_id_col: str = "row_id",
) -> DataFrame:
    """Return child rows whose foreign-key match status differs between two versions of the parent.

    ``effect`` is 'broken', 'mended' or 'still_failing'.
    """
    parent_key = column(reference.parent_column)
    versions = {
        "before": reference.parent.select(parent_key),
        "after": parent_after.select(parent_key),
    }
    status_before, status_after = (match_status(count) for count in columns(versions))
    effect = when(status_before == "ok", "broken").when(status_after == "ok", "mended")
    affected_keys_df = (
        key_frequencies(versions, [reference.column])
        .filter(status_before != status_after)
        .select(
            column(reference.column),
            status_before.alias("status_before"),
            status_after.alias("status_after"),
            effect.otherwise("still_failing").alias("effect"),
        )
    )
    child_keys_df = child.select(*columns([row_id_col, reference.column]))
    return skew_join(
        child_keys_df, with_reliable_size(affected_keys_df), [reference.column], "inner"
    )
