"""Cascade parent key updates to the rows that reference them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from keywarden.functions.columns import column, total, union_all
from keywarden.model import AuditError, Tables
from keywarden.operators.census import key_frequencies
from keywarden.operators.changes import LAST_CHANGE, ChangeLog, active_rows
from keywarden.operators.repair import replace_values
from keywarden.operators.skew import with_reliable_size, skew_join
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore

KEY_UPDATES = "key_updates"


def cascade_key_updates(
    tables: Tables,
    parent: str,
    key: str,
    fk_columns: Mapping[str, str],
    changes: DataFrame,
    change_log: ChangeLog,
    store: ResultStore,
) -> DataFrame:
    """Apply a change log to ``parent`` and cascade updates of ``key`` to the referencing rows.

    ``fk_columns`` maps each referencing table to its foreign key column, and may include the
    parent. These tables and the parent are published together, after validating that every updated
    reference still matches its original parent row. All references are updated at once, so key
    swaps are supported.

    Returns one row per key update with ``old_key``, ``new_key``, the number of ``child_rows``
    referencing the old key and an ``outcome``. The outcome is 'cascaded' unless the new key is null
    ('null_key'), the old key was duplicated ('shared_old') or the new key is duplicated
    ('shared_new'). In those cases the references are left unchanged.
    """
    before = tables[parent]
    with scratch_scope(), store.draft() as draft:
        after = stage(
            active_rows(change_log.merge(before, changes)).drop(LAST_CHANGE)
        ).rows
        updated_tables = {**{name: tables[name] for name in fk_columns}, parent: after}
        updates = draft.write(
            KEY_UPDATES,
            _classify_key_updates(
                before,
                after,
                key,
                _union_references(updated_tables, fk_columns),
                change_log.row_id,
            ),
        )
        cascaded = updates.filter(col("outcome") == "cascaded")
        for name, fk in fk_columns.items():
            updated_tables[name] = replace_values(
                updated_tables[name], fk, cascaded.select("old_key", "new_key")
            )
        references_before = _union_references({**tables, parent: after}, fk_columns)
        draft.write_all(updated_tables)
        written_tables = {name: draft.read(name) for name in updated_tables}
        parent_keys = written_tables[parent].select(
            column(key), column(change_log.row_id)
        )
        _validate_cascade(
            cascaded,
            parent_keys,
            references_before,
            _union_references(written_tables, fk_columns),
        )
    return store.latest(KEY_UPDATES)


def _union_references(tables: Tables, fk_columns: Mapping[str, str]) -> DataFrame:
    return union_all(
        tables[name].select(column(fk).alias("key")) for name, fk in fk_columns.items()
    )


def _classify_key_updates(
    before: DataFrame, after: DataFrame, key: str, references: DataFrame, row_id: str
) -> DataFrame:
    old_key = col("old_key")
    new_key = col("new_key")
    key_pairs = before.select(column(row_id), column(key).alias("old_key")).join(
        after.select(column(row_id), column(key).alias("new_key")), row_id
    )
    updates = stage(
        key_pairs.filter(old_key.isNotNull() & ~old_key.eqNullSafe(new_key))
    ).rows
    affected_keys = with_reliable_size(
        updates.select(explode(array(old_key, new_key)).alias("key")).distinct()
    )
    parent_keys = {
        "before": before.select(column(key)),
        "after": after.select(column(key)),
    }
    filtered_keys = {
        name: skew_join(values.toDF("key"), affected_keys, ["key"], "semi")
        for name, values in {**parent_keys, "child_rows": references}.items()
    }
    counts = stage(key_frequencies(filtered_keys, ["key"])).rows
    old_key_counts = counts.selectExpr("key AS old_key", "before", "child_rows")
    new_key_counts = counts.selectExpr("key AS new_key", "after")
    outcome = (
        when(new_key.isNull(), "null_key")
        .when(col("before") > 1, "shared_old")
        .when(col("after") > 1, "shared_new")
        .otherwise("cascaded")
    )
    joined = skew_join(updates, old_key_counts, ["old_key"])
    joined = skew_join(joined, new_key_counts, ["new_key"], like=updates)
    return joined.select(
        column(row_id), old_key, new_key, outcome.alias("outcome"), "child_rows"
    )


def _validate_cascade(
    cascaded: DataFrame, parent_keys: DataFrame, before: DataFrame, after: DataFrame
) -> None:
    """Check that each new key matches only its own parent row and reference counts reconcile."""
    updates = cascaded.toDF("row_id", *cascaded.columns[1:])
    entries = union_all(
        [
            before.withColumn("balance", lit(1)),
            updates.selectExpr("old_key AS key", "-child_rows AS balance"),
            updates.selectExpr(
                "new_key AS key", "child_rows AS balance", "row_id AS former"
            ),
            after.withColumn("balance", lit(-1)),
            parent_keys.toDF("key", "holder"),
        ]
    )
    has_same_parent = (count("holder") == 1) & F.max("holder").eqNullSafe(
        F.max("former")
    )
    is_valid = (total("balance") == 0) & (has_same_parent | (count("former") == 0))
    if (
        violation := entries.groupBy("key")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
        .first()
    ):
        raise AuditError(
            f"the references to {violation.key} did not follow their parent row"
        )
