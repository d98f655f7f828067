"""Foreign key validation against a streaming or changing parent table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from keywarden.functions.columns import column, total, union_all
from keywarden.operators.census import key_frequencies
from keywarden.operators.changes import IS_DELETED, LAST_CHANGE, ChangeLog
from keywarden.operators.referential import Reference, match_status
from keywarden.operators.skew import skew_join
from keywarden.sources.keyed_state import KeyedState
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import Draft, ResultStore
from keywarden.streaming.runner import start_job, start_stateful_job

ALERTS = "alerts"
WAITING = "waiting"
VIOLATIONS = "violations"

_PARENT_VERSIONS = "parent_versions"
_KEY_LEDGER = "key_ledger"


def monitor_late_parents(
    child_stream: DataFrame,
    reference: Reference,
    time_column: str,
    grace_period: timedelta,
    store: ResultStore,
    row_id: str = "row_id",
    every: str | None = None,
) -> StreamingQuery:
    """Append to 'alerts' each child row with no parent by its event time plus ``grace_period``.

    ``child_stream`` and ``reference.parent`` are both streams, and parents must arrive in
    ``time_column`` order. A child is buffered in 'waiting' until the parent stream advances past
    its ``deadline``, so stream lag causes no false alerts. A parent matches no matter how long
    before the child it arrived, whereas a watermarked join would evict it from state.
    """
    fk = reference.column
    event_time = column(time_column)
    children = child_stream.select(
        column(row_id), column(fk), (event_time + lit(grace_period)).alias("deadline")
    )
    parents = reference.parent.select(
        column(reference.parent_column).alias(fk), event_time.alias("_at")
    )
    # Include child keys with a null timestamp, only so that the aggregation emits their state.
    parent_times = (
        union_all([parents, children.select(column(fk))])
        .groupBy(column(fk))
        .agg(F.min("_at").alias("_first_at"), F.max("_at").alias("_last_at"))
    )
    time_type = parents.schema["_at"].dataType

    def process_batch(batch_df: DataFrame, state_df: DataFrame, draft: Draft) -> None:
        previous_max = lit(next(store.notes("parent_clock"), None)).cast(time_type)
        (max_parent_time,) = state_df.agg(
            greatest(F.max("_last_at"), previous_max).cast("string")
        ).first()
        draft.notes["parent_clock"] = max_parent_time
        pending_df = (
            batch_df.unionByName(store.latest(WAITING))
            if WAITING in store
            else batch_df
        )
        deadline = col("deadline")
        first_seen = col("_first_at")
        draft.route(
            skew_join(pending_df, state_df, [fk]).filter(
                first_seen.isNull() | (first_seen > deadline)
            ),
            to=when(deadline < lit(max_parent_time).cast(time_type), ALERTS).otherwise(
                WAITING
            ),
            tables={ALERTS: batch_df.columns, WAITING: batch_df.columns},
        )
        store.carry_history(draft, ALERTS)

    return start_stateful_job(children, parent_times, store, process_batch, every)


def flush_pending_children(store: ResultStore) -> DataFrame:
    """Move pending children to 'alerts' and return all alerts. Call after both streams end."""
    pending_df = store.latest(WAITING)
    with store.draft() as draft:
        draft.write(ALERTS, pending_df)
        draft.create(WAITING, pending_df.schema)
    return store.history(ALERTS)


def track_parent_changes(
    changes: DataFrame,
    change_log: ChangeLog,
    child_df: DataFrame,
    reference: Reference,
    store: ResultStore,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`get_open_violations` current for a static child as ``changes`` update the parent.

    State is append-only: the key history of each parent row, and a ledger of per-batch count deltas
    for each key value. A batch looks up, revalidates and upserts only the values it affects, so
    shuffle and write volume don't grow with the state.
    """
    row_id = column(change_log.row_id)
    parent_key = column(reference.parent_column)
    state_keys = {_PARENT_VERSIONS: [change_log.row_id], _KEY_LEDGER: ["value"]}

    def load_state(
        name: str, draft: Draft, merge: Callable[[DataFrame], DataFrame]
    ) -> KeyedState:
        state = KeyedState(store, state_keys[name], next(store.notes(name), ()))
        return state.compacted(draft, f"{name}_merged", merge)

    def append_state(
        name: str, state: KeyedState, draft: Draft, df: DataFrame
    ) -> DataFrame:
        part = state.write_part(draft, name, df)
        draft.notes[name] = [*state.parts, part]
        return state.read_part(part)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        versions = load_state(
            _PARENT_VERSIONS,
            draft,
            lambda df: _get_latest_versions(df, change_log.row_id),
        )
        ledger = load_state(_KEY_LEDGER, draft, _aggregate_ledger)
        new_value = when(~col(IS_DELETED), parent_key).alias("value")
        latest_df = stage(
            change_log.latest(batch_df).select(row_id, new_value, LAST_CHANGE)
        ).rows
        effective_df = stage(
            _get_effective_changes(
                latest_df, versions.matching(latest_df), change_log.row_id
            )
        ).rows
        append_state(_PARENT_VERSIONS, versions, draft, effective_df.drop("old_value"))
        deltas = append_state(
            _KEY_LEDGER, ledger, draft, _compute_ledger_deltas(effective_df)
        )
        affected_df = deltas.unionByName(ledger.matching(deltas))
        draft.write(
            VIOLATIONS,
            _classify_references(affected_df, reference.column, store.version_count()),
        )

    if VIOLATIONS not in store:
        key_dfs = {
            "parent_rows": reference.parent.select(parent_key),
            "child_rows": child_df.select(reference.value_in(child_df)),
        }
        parent_snapshot = reference.parent.select(
            row_id,
            parent_key.alias("value"),
            lit(None).cast("bigint").alias(LAST_CHANGE),
        )
        initial_state = {
            _KEY_LEDGER: key_frequencies(key_dfs, ["value"]).dropna(),
            _PARENT_VERSIONS: parent_snapshot,
        }
        with scratch_scope(), store.draft() as initial_draft:
            counts, _ = (
                append_state(
                    name, KeyedState(store, state_keys[name]), initial_draft, df
                )
                for name, df in initial_state.items()
            )
            initial_draft.write(
                VIOLATIONS,
                _classify_references(counts, reference.column, 0).filter(
                    "status != 'ok'"
                ),
            )
    return start_job(
        changes,
        store,
        process_batch,
        every,
        lambda: store.compact(VIOLATIONS, _filter_open_violations),
    )


def get_open_violations(store: ResultStore) -> DataFrame:
    """Return the non-null foreign key values that currently match zero or multiple parent rows."""
    return _filter_open_violations(store.history(VIOLATIONS)).drop("version")


def _filter_open_violations(judgements: DataFrame) -> DataFrame:
    """Return the latest validation result for each value, excluding resolved violations."""
    latest = max_by(struct("*"), "version").alias("_newest")
    latest_df = judgements.groupBy(column(judgements.columns[0])).agg(latest)
    return latest_df.select("_newest.*").filter("status != 'ok'")


def _get_latest_versions(versions: DataFrame, row_id: str) -> DataFrame:
    """Return the latest version of each parent row. ``value`` is null for deleted rows."""
    latest = F.max(struct(LAST_CHANGE, "value")).alias("_newest")
    return (
        versions.groupBy(column(row_id)).agg(latest).select(column(row_id), "_newest.*")
    )


def _get_effective_changes(
    changes: DataFrame, versions: DataFrame, row_id: str
) -> DataFrame:
    """Return changes newer than their row's stored version, with the ``old_value`` they replace."""
    current_df = _get_latest_versions(versions, row_id)
    joined_df = changes.join(
        current_df.toDF(row_id, "_old_change", "old_value"), row_id, "left"
    )
    is_newer = coalesce(col(LAST_CHANGE) > col("_old_change"), lit(True))
    return joined_df.filter(is_newer).drop("_old_change")


def _compute_ledger_deltas(effective_df: DataFrame) -> DataFrame:
    """Compute the net change in parent row count for each key value."""
    row_deltas = union_all(
        effective_df.select(col(name).alias("value"), lit(delta).alias("parent_rows"))
        for name, delta in (("value", 1), ("old_value", -1))
    )
    net_deltas = _aggregate_ledger(row_deltas.dropna().withColumn("child_rows", lit(0)))
    return net_deltas.filter(col("parent_rows") != 0)


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("value").agg(
        *(total(n).alias(n) for n in ("parent_rows", "child_rows"))
    )


def _classify_references(ledger: DataFrame, fk: str, version: int) -> DataFrame:
    referenced_df = (
        _aggregate_ledger(ledger)
        .filter(col("child_rows") > 0)
        .withColumnRenamed("value", fk)
    )
    status = match_status(col("parent_rows"))
    return referenced_df.withColumns({"status": status, "version": lit(version)})
