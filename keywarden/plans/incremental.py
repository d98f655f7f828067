"""Incremental audit that updates as loads arrive, without rescanning earlier loads.

Each load's key frequencies are persisted. A new load can only affect the errors for key values it
contains, so only those values are looked up in the stored frequencies, and the resulting deltas
are applied to the running counts. This lets late-arriving parent rows resolve orphans from earlier
loads.

State is saved after every load. When a load is redelivered with more rows, the audit rolls back to
the preceding state and recomputes the subsequent loads from their stored key frequencies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, expr, inline, lit, struct, when

from keywarden.functions.columns import total, union_all
from keywarden.model import DEFAULT_THRESHOLD, AuditError, Schema, Tables
from keywarden.operators.checks import (
    KEY_LABELS,
    KEY_MEASURES,
    KeyDomain,
    key_domains,
    table_counts,
    aggregate_key_counts,
)
from keywarden.operators.scoring import build_report
from keywarden.operators.sketches import (
    estimate_entity_errors,
    key_summaries,
    merge_key_summaries,
)
from keywarden.plans.audit import KEY_COUNTS, select_key_columns
from keywarden.plans.loads import LOAD, Load, changed_loads, single_load
from keywarden.session import run_concurrently
from keywarden.sources.keyed_state import KeyedState
from keywarden.sources.scratch import scratch_scope
from keywarden.sources.store import Draft, Part, ResultStore

REPORT_HISTORY = "report_history"
KEY_SUMMARIES = "key_summaries"

_HISTORY_SCHEMA = (
    "load_id string, tableName string, row_count bigint, "
    "entityError double, referentialError double, OK string"
)


class _LoadState(NamedTuple):
    """A load's key frequency tables by name, plus cumulative frequencies and counts up to it."""

    load_id: str
    checksum: str
    own: Mapping[str, Part]
    state: Mapping[str, Sequence[Part]] | None = None
    counts: Part | None = None


def audit_load(
    load: Tables,
    load_id: str,
    schema: Schema,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add one load to the audit in ``store`` and return the report history.

    The report for ``load_id`` matches a full audit of all data up to and including that load. State
    and report are committed atomically, so an interrupted run is safe to retry. Redelivering an
    unchanged load is a no-op; if its rows have changed, it replaces the previous version.
    """
    incoming_load = single_load(load_id, _keys(load, schema))
    if _checksums(store, load, schema).get(load_id) != incoming_load.checksum:
        _take(incoming_load, schema, store, threshold)
    return report_history(store)


def audit_loads(
    tables: Tables,
    load_id: Column,
    schema: Schema,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Incrementally audit tables that contain multiple loads, in ``load_id`` order.

    Loads that are new or have changed since the last audit are processed as in :func:`audit_load`.
    """
    with scratch_scope():
        stored_checksums = _checksums(store, tables, schema)
        for load in changed_loads(
            _keys(tables, schema, load_id.alias(LOAD)), stored_checksums
        ):
            _take(load, schema, store, threshold)
    return report_history(store)


def report_history(store: ResultStore) -> DataFrame:
    """Return the report as of each load, or an empty DataFrame if no load has been audited."""
    if REPORT_HISTORY in store:
        return store.latest(REPORT_HISTORY)
    return store.spark.createDataFrame([], _HISTORY_SCHEMA)


def _keys(tables: Tables, schema: Schema, *extra: Column) -> Tables:
    return {
        table.name: select_key_columns(tables[table.name], table, *extra)
        for table in schema
    }


def _schema_signature(tables: Tables, schema: Schema) -> list:
    key_types = [df.schema.simpleString() for df in _keys(tables, schema).values()]
    return [*(domain.labels for domain in key_domains(tables, schema)), key_types]


def _checksums(store: ResultStore, tables: Tables, schema: Schema) -> dict[str, str]:
    """Validate that keys and types match the stored audit, and return checksums by load ID."""
    signature = _schema_signature(tables, schema)
    if next(store.notes("keys"), signature) != signature:
        raise AuditError(
            f"the audit in {store.path} was started with other keys or types"
        )
    return {state.load_id: state.checksum for state in _read_load_states(store)}


def _read_load_states(store: ResultStore) -> list[_LoadState]:
    states = []
    for start, entries in reversed(list(store.notes("loads"))):
        states[start:] = [_LoadState(*entry) for entry in entries]
    return states


def _take(load: Load, schema: Schema, store: ResultStore, threshold: float) -> None:
    """Apply a load at its position in history, recompute later loads, and upsert their reports."""
    domains = {
        f"census_{i}": domain
        for i, domain in enumerate(key_domains(load.tables, schema))
    }
    states = _read_load_states(store)
    affected_ids = {load.load_id, *load.later_ids}
    start = next(
        (i for i, state in enumerate(states) if state.load_id in affected_ids),
        len(states),
    )
    later_states = [state for state in states[start:] if state.load_id != load.load_id]
    del states[start:]

    def write_frequencies(name: str) -> Part:
        keyed_state = KeyedState(store, domains[name].value_columns)
        return keyed_state.write_part(draft, name, domains[name].census(load.tables))

    with scratch_scope(), store.draft() as draft:
        load_parts = dict(
            zip(domains, run_concurrently(store.spark, write_frequencies, domains))
        )
        for state in [
            _LoadState(load.load_id, load.checksum, load_parts),
            *later_states,
        ]:
            states.append(_count_load(state, states, domains, store, draft))
        reports = [
            _build_load_report(state, store, threshold) for state in states[start:]
        ]
        if start:
            recomputed_ids = [state.load_id for state in states[start:]]
            reports.append(
                report_history(store).filter(~col("load_id").isin(recomputed_ids))
            )
        draft.write(REPORT_HISTORY, union_all(reports).coalesce(1))
        draft.notes.update(
            keys=_schema_signature(load.tables, schema), loads=[start, states[start:]]
        )


def _count_load(
    load: _LoadState,
    history: Sequence[_LoadState],
    domains: Mapping[str, KeyDomain],
    store: ResultStore,
    draft: Draft,
) -> _LoadState:
    frequencies, state = [], {}
    for name, domain in domains.items():
        prior = KeyedState(
            store, domain.value_columns, history[-1].state[name] if history else ()
        )
        prior = prior.compacted(
            draft, f"{name}_before_{len(history)}", partial(_sum_frequencies, domain)
        )
        new_df = prior.read_part(load.own[name])
        frequencies.append(
            (domain, _signed_frequencies(domain, prior, new_df) if history else new_df)
        )
        state[name] = [*prior.parts, load.own[name]]
    if history:
        counts = _apply_count_deltas(
            store.read([history[-1].counts]),
            aggregate_key_counts(frequencies, ["sign"]),
        )
    else:
        counts = aggregate_key_counts(frequencies)
    draft.write(f"{KEY_COUNTS}_{len(history)}", counts)
    return load._replace(
        state=state, counts=draft.tables[f"{KEY_COUNTS}_{len(history)}"]
    )


def _build_load_report(
    load: _LoadState, store: ResultStore, threshold: float
) -> DataFrame:
    counts = table_counts(store.read([load.counts]).coalesce(1))
    load_counts = counts.withColumn("load_id", lit(load.load_id))
    return build_report(load_counts, threshold, ["load_id", "tableName", "row_count"])


def _signed_frequencies(
    domain: KeyDomain, prior: KeyedState, new_df: DataFrame
) -> DataFrame:
    """Return frequencies of the load's key values after (``sign`` 1) and before (``sign`` -1) it."""
    key_cols = domain.value_columns
    is_new = col("is_new")

    def build_signed_counts(sign: int, condition: Column | None) -> Column:
        sums = (total(name, condition).alias(name) for name in domain.count_columns)
        return struct(lit(sign).alias("sign"), *sums)

    signed_pair = when(
        bool_or(is_new),
        array(build_signed_counts(1, None), build_signed_counts(-1, is_new.isNull())),
    )
    combined_df = union_all(
        [prior.matching(new_df), new_df.withColumn("is_new", lit(True))]
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(signed_pair.alias("both"))
        .select(*key_cols, inline("both"))
    )


def _sum_frequencies(domain: KeyDomain, censuses: DataFrame) -> DataFrame:
    """Sum unioned frequency tables into one row per key value."""
    sums = [F.sum(name).alias(name) for name in domain.count_columns]
    return censuses.groupBy(*domain.value_columns).agg(*sums)


def _apply_count_deltas(counts: DataFrame, signed_counts: DataFrame) -> DataFrame:
    sums = [expr(f"sum({name} * sign)").alias(name) for name in KEY_MEASURES]
    combined_df = signed_counts.unionByName(counts.withColumn("sign", lit(1)))
    return combined_df.groupBy(*KEY_LABELS).agg(*sums)


def estimate_load(
    load: Tables, load_id: str, schema: Schema, store: ResultStore
) -> DataFrame:
    """Merge a load into the stored key sketches and estimate entity errors across all loads.

    This is the approximate counterpart of :func:`audit_load` and stores one megabyte of state per
    table. It is also idempotent: a load that has already been processed is skipped.
    """
    if load_id not in store.notes("load_id"):
        summaries = key_summaries(load, schema)
        if KEY_SUMMARIES in store:
            summaries = merge_key_summaries(
                summaries.unionByName(store.latest(KEY_SUMMARIES))
            )
        with store.draft() as draft:
            draft.notes["load_id"] = load_id
            store.carry_notes(draft, "load_id")
            draft.write(KEY_SUMMARIES, summaries)
    return estimate_entity_errors(store.latest(KEY_SUMMARIES))
