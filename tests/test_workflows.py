"""Tests for persisted workflow outputs, recovery after interruption, and idempotency."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, rand, struct, to_date, to_json

from keywarden import AuditError, ForeignKey, ResultStore, TableKeys, audit
from keywarden.jobs import audits, carrier, dumps, estate, hierarchies, repairs
from keywarden.plans import cleanup
from keywarden.plans.audit import REPORT, prepare
from keywarden.plans.incremental import audit_load, audit_loads
from keywarden.plans.repair_plan import plan_repairs
from keywarden.plans.resumable import resume_audit
from keywarden.sources.tables import ParquetDatabase
from tests.helpers import to_multiset, make_df

PARENT = TableKeys("parent", ("k",))
CHILD = TableKeys("child", ("id",), (ForeignKey("k", "parent", "k"),))


def make_parent_child_tables(spark, parent_rows, child_rows):
    return {
        "parent": make_df(spark, "k int", parent_rows),
        "child": make_df(spark, "id int, k int", child_rows),
    }


def fail_on_read(df):
    return df.repartition(1).filter(raise_error(rand().cast("string")).isNull())


@pytest.fixture
def database(spark, awkward_dir):
    return ParquetDatabase(spark, awkward_dir)


def test_interrupted_audit_publishes_no_report_and_resumes_from_checkpoint(
    spark, store
):
    tables = {
        "first": make_df(spark, "k int", [1, 1]),
        **make_parent_child_tables(spark, [1], [(1, 1), (2, 2)]),
    }
    schema = [TableKeys("first", ("k",)), PARENT, CHILD]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        resume_audit({**tables, "child": fail_on_read(tables["child"])}, schema, store)
    assert REPORT not in store
    with pytest.raises(AuditError, match="other declarations"):
        resume_audit(tables, [PARENT, CHILD], store)
    reopened_store = ResultStore(spark, store.path)
    report = resume_audit(
        {**tables, "first": fail_on_read(tables["first"])}, schema, reopened_store
    )
    assert to_multiset(report) == to_multiset(
        [
            ("first", 50.0, 0.0, "N", 1),
            ("parent", 0.0, 0.0, "Y", 1),
            ("child", 0.0, 50.0, "N", 2),
        ]
    )


@pytest.mark.usefixtures("any_compaction")
def test_incremental_audit_matches_full_audit_and_is_idempotent(spark, store):
    loads = {
        "orphans": ([1, None], [(1, 1), (2, 2), (None, None)]),
        "late parent": ([2], [(2, 2)]),
        "second parent": ([1, None], [(None, 3)]),
    }
    parents, children = [], []
    for load_id, (new_parents, new_children) in loads.items():
        parents = parents + new_parents
        children = children + new_children
        load = make_parent_child_tables(spark, new_parents, new_children)
        for _ in range(2):
            history = audit_load(
                load, load_id, [PARENT, CHILD], ResultStore(spark, store.path)
            )
        report = history.filter(col("load_id") == load_id).drop("load_id", "row_count")
        assert to_multiset(report) == to_multiset(
            audit(
                spark,
                make_parent_child_tables(spark, parents, children),
                [PARENT, CHILD],
            )
        )
    with pytest.raises(AuditError, match="other keys"):
        audit_load(load, "next", [PARENT], store)


def test_incremental_audit_processes_only_new_loads_and_rejects_null_load_ids(
    spark, store
):
    def run_incremental_audit(rows):
        tables = {"parent": make_df(spark, "k int, day int", rows)}
        return audit_loads(tables, col("day"), [PARENT], store).select(
            "load_id", "row_count"
        )

    assert to_multiset(run_incremental_audit([(1, 9)])) == to_multiset([("9", 1)])
    assert to_multiset(run_incremental_audit([(1, 9), (2, 10)])) == to_multiset(
        [("9", 1), ("10", 2)]
    )
    with pytest.raises(AuditError, match="belong to no load"):
        run_incremental_audit([(1, 9), (3, None)])


def test_quality_gate_routes_whole_batches_exactly_once(spark, data_root, store):
    data_dir = str(data_root / "sf0.001")
    first_result = to_multiset(audits.gate_load_batches(spark, data_dir, store.path))
    report = audits.gate_load_batches(spark, data_dir, store.path)
    assert to_multiset(report) == first_result
    for name, ok_flag in (("published", "Y"), ("held", "N")):
        batch_counts_df = (
            store.history(name).groupBy("feed", to_date("loaded_at")).count()
        )
        expected = to_multiset(
            report.filter(col("OK") == ok_flag).select("feed", "load_date", "row_count")
        )
        assert expected and to_multiset(batch_counts_df) == expected
    (parcels_df,) = carrier.read(spark, data_dir, "parcels")
    assert to_multiset(store.history("published")) + to_multiset(
        store.history("held")
    ) == to_multiset(parcels_df)


def test_quarantine_rerun_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, database, store
):
    for _ in range(2):
        repairs.quarantine_bad_rows(spark, awkward_dir, store.path)
    quarantined_df = store.latest("quarantine").drop("reasons")
    assert to_multiset(store.latest("accepted")) + to_multiset(
        quarantined_df
    ) == to_multiset(database["shipments"])


def test_deduplication_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, database, store
):
    deduplicated_df = repairs.keep_latest_per_key(spark, awkward_dir, store.path).drop(
        "copies"
    )
    rejected_df = store.latest("rejected").drop("reject_reason")
    assert to_multiset(deduplicated_df) + to_multiset(rejected_df) == to_multiset(
        database["parcels"]
    )
    rerun_df = cleanup.keep_latest(
        deduplicated_df, carrier.PARCELS.primary_key, ["loaded_at"], store
    )
    assert to_multiset(rerun_df.drop("copies")) == to_multiset(deduplicated_df)


def test_adding_placeholder_parents_is_idempotent(spark, awkward_dir, store):
    first_result = to_multiset(
        repairs.add_placeholder_parents(spark, awkward_dir, store.path)
    )
    assert (
        to_multiset(repairs.add_placeholder_parents(spark, awkward_dir, store.path))
        == first_result
    )


def test_text_fk_repair_changes_only_repaired_codes(
    spark, awkward_dir, database, store
):
    repair_log_df = repairs.repair_text_foreign_keys(spark, awkward_dir, store.path)
    repaired_codes = dict(
        repair_log_df.filter("outcome = 'repaired'")
        .select("row_id", "new_code")
        .collect()
    )
    expected = [
        {
            **scan.asDict(),
            "depot_code": repaired_codes.get(scan.row_id, scan.depot_code),
        }.values()
        for scan in database["scans"].collect()
    ]
    assert repaired_codes and to_multiset(store.latest("repaired")) == to_multiset(
        expected
    )


def test_cdc_merge_handles_split_out_of_order_and_duplicate_changes(
    spark, database, store, tmp_path
):
    accounts_df = database["accounts"]
    changes_df = database["account_changes"]
    change_log = carrier.ACCOUNT_CHANGES
    single_batch_df = cleanup.merge_changes(
        accounts_df, changes_df, change_log, ResultStore(spark, tmp_path / "once")
    )
    for predicate in ("change_id >= 25", "change_id < 10", "change_id < 30"):
        incremental_df = cleanup.merge_changes(
            accounts_df, changes_df.filter(predicate), change_log, store
        )
    assert to_multiset(incremental_df) == to_multiset(single_batch_df)


def test_rejected_inserts_and_malformed_lines_preserve_raw_text(
    spark, awkward_dir, database, store
):
    inserts_df = dumps.load_dump_tables(spark, awkward_dir, store.path)
    rejected_df = database["dump_lines"].join(
        inserts_df.filter("outcome <> 'loaded'"), "line_id", "semi"
    )
    assert to_multiset(
        store.latest("quarantine").select(*rejected_df.columns)
    ) == to_multiset(rejected_df)
    estate.parse_declarations(spark, awkward_dir, store.path)
    malformed_df = estate.find_declaration_problems(spark, awkward_dir).filter(
        "problem = 'malformed'"
    )
    assert to_multiset(store.latest("malformed_lines")) == to_multiset(
        malformed_df.drop("problem")
    )


def test_purge_retains_or_rejects_every_row(spark, awkward_dir, database, store):
    for summary in hierarchies.purge_until_consistent(
        spark, awkward_dir, store.path
    ).collect():
        retained = to_multiset(store.latest(summary.table_name))
        rejected = to_multiset(
            store.latest(f"{summary.table_name}_rejected").drop("reject_reason")
        )
        assert retained + rejected == to_multiset(database[summary.table_name])
        assert 0 < retained.total() == summary.rows_kept


def test_referential_subset_preserves_source_rows(spark, awkward_dir, database, store):
    subset_df = hierarchies.extract_referential_subset(spark, awkward_dir, store.path)
    for name in ("scans", "shipments", "accounts", "depots"):
        expected_df = database[name].join(
            subset_df.filter(col("table_name") == name), "row_id", "semi"
        )
        assert to_multiset(store.latest(name)) == to_multiset(expected_df)


def apply_plan(spark, tables, schema, actions):
    """Return each table's repaired key columns, using only the plan's action rows to apply edits."""
    repaired_tables = {}
    for table in schema:
        keys_df = tables[table.name].select(*table.key_columns)
        json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
        key_counts = Counter(
            key_json for (key_json,) in keys_df.select(json_col).collect()
        )
        actions_by_row = {}
        for action in (action for action in actions if action.table_name == table.name):
            actions_by_row.setdefault((action.row_no, action.row_key), []).append(
                action
            )
        for (_, row_key), row_actions in actions_by_row.items():
            key_counts[row_key] += 1 if row_actions[0].action == "add_parent" else -1
            assert key_counts[row_key] >= 0
            if row_actions[0].action == "correct_key":
                updates = {
                    row_action.column_name: row_action.new_value
                    for row_action in row_actions
                }
                key_counts[json.dumps(json.loads(row_key) | updates)] += 1
        records = [json.loads(key_json).values() for key_json in key_counts.elements()]
        string_rows = [
            tuple(value if value is None else str(value) for value in row)
            for row in records
        ]
        string_schema = ", ".join(f"{name} string" for name in keys_df.columns)
        cast_cols = [col(field.name).cast(field.dataType) for field in keys_df.schema]
        repaired_tables[table.name] = make_df(spark, string_schema, string_rows).select(
            *cast_cols
        )
    return repaired_tables


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_all_tables_pass_audit_after_applying_repair_plan(spark, request, data):
    data_dir = request.getfixturevalue(data)
    declarations = carrier.read_declaration_file(spark, data_dir, "current")
    tables, schema = prepare(spark, ParquetDatabase(spark, data_dir), declarations)
    actions = repairs.build_repair_plan(spark, data_dir).collect()
    assert {action.action for action in actions} == {
        "add_parent",
        "correct_key",
        "delete_row",
    }
    deletions = {
        (action.table_name, action.reason)
        for action in actions
        if action.action == "delete_row"
    }
    assert ("tariffs", "repeated_parent") not in deletions
    report = audit(spark, apply_plan(spark, tables, schema, actions), schema)
    assert [row.OK for row in report.collect()] == ["Y"] * 7


def test_repair_plan_selects_highest_impact_actions_until_threshold_is_met(spark):
    fk_values = [1] * 40 + [2] * 30 + [8] * 25 + [9] * 3 + [None] * 2
    tables = make_parent_child_tables(
        spark, [1, 2, 2, *range(100, 140)], enumerate(fk_values)
    )
    tables["keyless"] = spark.range(3)
    plan = plan_repairs(
        spark, tables, [PARENT, CHILD, TableKeys("keyless")], threshold=0.05
    )
    assert to_multiset(plan.select("table_name", "action", "row_key")) == to_multiset(
        [("parent", "delete_row", '{"k":2}'), ("parent", "add_parent", '{"k":8}')]
    )


def test_repair_plan_is_empty_for_valid_database(spark, empty_dir):
    assert repairs.build_repair_plan(spark, empty_dir).isEmpty()


def test_repair_plan_retains_partial_key_duplicates_by_default(spark):
    rates_df = make_df(spark, "k int, zone int", [(1, 1), (2, 1), (2, 2)])
    child_df = make_df(
        spark, "id int, k int", enumerate([1] * 90 + [2] * 5 + [None] * 5)
    )
    tables = {"parent": rates_df, "child": child_df}
    schema = [TableKeys("parent", ("k", "zone")), CHILD]

    def get_planned_actions(**options):
        plan = plan_repairs(spark, tables, schema, threshold=0.05, **options)
        return to_multiset(plan.select("table_name", "action", "old_value"))

    assert get_planned_actions() == {("parent", "correct_key", "2"): 1}
    assert get_planned_actions(thin_partial_keys=True) == {
        ("parent", "delete_row", None): 1
    }
    assert not get_planned_actions(optional=["child.k"])


def test_stalled_repair_plan_raises_error(spark, monkeypatch):
    monkeypatch.setattr(
        "keywarden.plans.working_copy.WorkingCopy.edit", lambda *_: None
    )
    with pytest.raises(AuditError, match="stalled"):
        plan_repairs(spark, make_parent_child_tables(spark, [1, 1], []), [PARENT])


def test_late_arriving_rows_and_loads_update_all_subsequent_reports(spark, store):
    def run_incremental_audit(rows):
        tables = {"parent": make_df(spark, "k int, day int", rows)}
        history = audit_loads(tables, col("day"), [PARENT], store)
        return to_multiset(history.select("load_id", "row_count", "entityError"))

    rows = [(1, 1), (2, 9), (3, 10)]
    assert run_incremental_audit(rows) == to_multiset(
        [("1", 1, 0.0), ("9", 2, 0.0), ("10", 3, 0.0)]
    )
    expected = to_multiset(
        [("1", 1, 0.0), ("2", 2, 0.0), ("9", 4, 25.0), ("10", 5, 40.0)]
    )
    assert run_incremental_audit([*rows, (3, 2), (1, 9)]) == expected
    version_count = store.version_count()
    assert (
        run_incremental_audit([*rows, (3, 2), (1, 9)]) == expected
        and store.version_count() == version_count
    )
