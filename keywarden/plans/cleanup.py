"""Write corrected copies of individual tables without modifying the inputs.

Each function publishes its outputs atomically, and a rerun replaces all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from keywarden.functions.columns import column, columns, union_all
from keywarden.operators.census import key_frequencies
from keywarden.operators.changes import ChangeLog, active_rows
from keywarden.operators.referential import Reference
from keywarden.operators.repair import (
    rank_duplicates,
    replace_values,
    with_placeholder_parents,
    with_failure_reasons,
)
from keywarden.operators.skew import skew_join
from keywarden.operators.spelling import normalized_key_matches
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
REPAIRED = "repaired"
REJECTED = "rejected"
REPAIR_LOG = "repair_log"
MERGED = "merged"
CROSSWALK = "crosswalk"


def quarantine_rows(
    df: DataFrame,
    key: Sequence[str],
    references: Mapping[str, Reference],
    store: ResultStore,
    row_id: str = "row_id",
) -> DataFrame:
    """Route rows that pass every check to 'accepted', and the rest to 'quarantine' with reasons.

    Returns the union of both stored tables, with a ``destination`` column to distinguish them.
    """
    with scratch_scope(), store.draft() as draft:
        checked_df = with_failure_reasons(df, key, references, row_id)
        draft.route(
            checked_df,
            to=when(col("reasons") == "", ACCEPTED).otherwise(QUARANTINE),
            tables={ACCEPTED: df.columns, QUARANTINE: checked_df.columns},
        )
    return union_all(
        store.latest(name).withColumn("destination", lit(name))
        for name in (ACCEPTED, QUARANTINE)
    ).fillna("", "reasons")


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    recency_cols: Sequence[str],
    store: ResultStore,
    row_id: str = "row_id",
) -> DataFrame:
    """Deduplicate by key: the latest row goes to 'repaired', the rest and null keys to 'rejected'.

    Returns the repaired table, with each key's original row count in ``copies``.
    """
    with scratch_scope(), store.draft() as draft:
        draft.route(
            rank_duplicates(df, key, recency_cols, row_id),
            to=when(col("reject_reason").isNull(), REPAIRED).otherwise(REJECTED),
            tables={
                REPAIRED: [*df.columns, "copies"],
                REJECTED: [*df.columns, "reject_reason"],
            },
        )
    return store.latest(REPAIRED)


def repair_reference_formatting(
    df: DataFrame, reference: Reference, store: ResultStore, row_id: str = "row_id"
) -> DataFrame:
    """Write a 'repaired' copy, correcting foreign keys that match a parent only once normalized.

    Returns the 'repair_log': each orphan row with its ``new_value`` and ``outcome``.
    """
    fk_col = reference.column
    matches = stage(
        normalized_key_matches(df, reference).withColumnRenamed("value", fk_col)
    )
    repair_log_df = skew_join(
        df.select(*columns([row_id, fk_col])), matches.rows, [fk_col], "inner"
    )
    repaired_df = replace_values(
        df, fk_col, matches.rows.select(column(fk_col), "new_value")
    )
    store.publish({REPAIRED: repaired_df, REPAIR_LOG: repair_log_df})
    matches.discard()
    return store.latest(REPAIR_LOG)


def remap_foreign_keys(
    children: Mapping[str, DataFrame], crosswalk_df: DataFrame, store: ResultStore
) -> DataFrame:
    """Publish a copy of each child table with old keys replaced by new ones.

    ``crosswalk_df`` has two columns: the old key, named after the children's foreign key, and the
    new key. It is also published and returned, with each child's remapped row count in
    ``NAME_rows``.
    """
    fk_col, _ = crosswalk_df.columns
    with scratch_scope():
        mapping_df = stage(crosswalk_df).rows
        child_keys = {
            f"{name}_rows": df.select(column(fk_col)) for name, df in children.items()
        }
        counts_df = mapping_df.join(
            key_frequencies(child_keys, [fk_col]), fk_col, "left"
        ).fillna(0, list(child_keys))
        remapped_tables = {
            name: replace_values(df, fk_col, mapping_df)
            for name, df in children.items()
        }
        store.publish({**remapped_tables, CROSSWALK: counts_df})
    return store.latest(CROSSWALK)


def _get_or_create_target(original_df: DataFrame, store: ResultStore) -> DataFrame:
    """Return the merge target, initializing it from the original table on first use."""
    if MERGED not in store:
        store.publish({MERGED: original_df})
    return store.latest(MERGED)


def merge_placeholders(
    parent_df: DataFrame, key: str, child_dfs: Iterable[DataFrame], store: ResultStore
) -> DataFrame:
    """Merge a placeholder row for every missing key into the stored copy of ``parent_df``."""
    store.publish(
        {
            MERGED: with_placeholder_parents(
                _get_or_create_target(parent_df, store), key, child_dfs
            )
        }
    )
    return store.latest(MERGED)


def merge_changes(
    df: DataFrame, changes_df: DataFrame, change_log: ChangeLog, store: ResultStore
) -> DataFrame:
    """Merge changes into the stored copy of ``df``, and return the active rows.

    The result is the same regardless of how the changes are batched, ordered or replayed.
    """
    store.publish(
        {MERGED: change_log.merge(_get_or_create_target(df, store), changes_df)}
    )
    return active_rows(store.latest(MERGED))
