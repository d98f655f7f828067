"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from keywarden.cli import main
from keywarden.jobs.catalog import JOBS
from keywarden.jobs.primary_keys import PK_VIOLATION_ROWS_SQL
from tests.helpers import assert_matches_sql, to_multiset


@pytest.fixture
def audit_command(tmp_path, awkward_dir, store):
    def run(declarations, *options, command="audit"):
        path = tmp_path / "keys.txt"
        path.write_text(declarations)
        io_args = ["--parquet", awkward_dir, "--output", store.path]
        return main([command, str(path), *io_args, *options])

    return run


def test_exit_code_reflects_whether_all_tables_pass(audit_command, store):
    assert audit_command("Depots (depot_code(pk))") == 1
    assert audit_command("Depots (depot_code(pk))", "--threshold", "0.5") == 0
    assert to_multiset(store.latest("QM")) == to_multiset([("Depots", 40.0, 0.0, "Y")])


def test_missing_table_is_reported_on_stderr(audit_command, capsys):
    assert audit_command("pallets (pallet_no(pk))") == 2
    assert "pallets" in capsys.readouterr().err


def test_run_errors_use_different_exit_code_than_failing_tables(
    audit_command, tmp_path, store
):
    assert audit_command("depots (depot_code(pk))", "--threshold", "-1") == 2
    io_args = ["--parquet", str(tmp_path), "--output", store.path]
    assert main(["audit", str(tmp_path / "absent.txt"), *io_args]) == 2
    assert store.version_count() == 0


def test_violations_are_listed_by_key_value(audit_command, store):
    assert audit_command("Depots (depot_code(pk))", command="violations") == 0
    violations_df = store.latest("violating_keys").select(
        "check_name", "key_value", "violations"
    )
    assert to_multiset(violations_df) == to_multiset(
        [
            ("pk_null", "[null]", 2),
            ("pk_duplicate", "[null]", 1),
            ("pk_duplicate", '["TW-1"]', 1),
        ]
    )


def test_repair_plan_includes_reason_for_each_action(audit_command, store):
    assert (
        audit_command("depots (depot_code(pk))", "--threshold", "0", command="plan")
        == 0
    )
    actions_df = store.latest("repair_plan").select("action", "reason")
    assert to_multiset(actions_df) == to_multiset(
        [("delete_row", "bad_primary_key")] * 3
    )


def test_purge_validates_options_and_writes_cleaned_copy(audit_command, store):
    declaration = "depots (depot_code(pk))"
    assert audit_command(declaration, "--row-id", "absent", command="purge") == 2
    assert (
        audit_command(declaration, "--optional", "depots.zone_no", command="purge") == 2
    )
    assert audit_command(declaration, command="purge") == 0
    assert (
        store.latest("depots").count(),
        store.latest("depots_rejected").count(),
    ) == (7, 3)


def test_job_stores_its_result(awkward_dir, store):
    assert (
        main(
            ["run", "pk_violation_rows", "--data", awkward_dir, "--output", store.path]
        )
        == 0
    )
    assert_matches_sql(store.latest("result"), awkward_dir, PK_VIOLATION_ROWS_SQL)


def test_every_job_is_listed_with_its_documented_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name, description in descriptions.items()
        if f"`{name}` | {description}" not in jobs_doc
    ] == []
