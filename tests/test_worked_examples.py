"""Tests for every status and boundary of the diagnostic operators, using hand-checkable data."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from keywarden import Reference
from keywarden.operators import (
    arrivals,
    diagnosis,
    discovery,
    dumps,
    entity,
    estate,
    referential,
)
from keywarden.operators.declarations import parse_declarations
from keywarden.operators.periods import Periods, period_fk_violations, period_overlaps
from tests.helpers import to_multiset, make_df


def make_date(day):
    return day and date(2025, 1, day)


def make_timestamp(day, *time_parts):
    return day and datetime(2025, 1, day, *time_parts)


@pytest.fixture(scope="module")
def declared(spark):
    lines = [
        "P (A(pk), b(pk), gone(pk), a(pk), plain)",
        "c (x(fk:p.a), y(fk:p.plain), z(fk:p.gone), w(fk:nobody.k), lost(fk:p.a))",
        "absent (k(pk))",
        "bare (k)",
    ]
    return parse_declarations(
        make_df(spark, "db_name string, line_text string", zip("dddd", lines))
    )


@pytest.fixture(scope="module")
def catalog(spark):
    table_schemas = {
        "p": {"a": "integer", "B": "text", "plain": "TEXT"},
        "C": {"x": "bigint", "y": "uuid", "z": "text", "w": None},
        "bare": {"k": "text"},
        "unlisted": {"k": "text"},
    }
    rows = [
        ("d", table, *column)
        for table, columns in table_schemas.items()
        for column in columns.items()
    ]
    schema = "db_name string, table_name string, column_name string, data_type string"
    return make_df(spark, schema, rows * 2)


def test_key_resolution_deduplicates_and_ignores_case(declared, catalog):
    resolved_df = estate.resolve_keys(declared, catalog).select(
        "table_name", "column_name", "status"
    )
    assert to_multiset(resolved_df) == to_multiset(
        [("p", "a", "ok"), ("p", "b", "ok"), ("p", "gone", "missing_column")]
        + [("c", name, "ok") for name in "xyzw"]
        + [
            ("c", "lost", "missing_column"),
            ("absent", "k", "missing_table"),
            ("bare", None, "ok"),
        ]
    )


def test_fk_target_must_be_existing_column_of_declared_key(declared, catalog):
    validated_df = estate.validate_fk_targets(estate.resolve_keys(declared, catalog))
    assert to_multiset(
        validated_df.select("column_name", "status", "reason", "parent_key_size")
    ) == to_multiset(
        [
            ("x", "ok", None, 2),
            ("y", "invalid_target", "not_a_key", 2),
            ("z", "invalid_target", "missing_target", 2),
            ("w", "invalid_target", "undeclared_parent", 0),
        ]
    )


def test_fk_type_mismatches(declared, catalog):
    mismatches_df = estate.fk_type_mismatches(declared, catalog)
    assert to_multiset(
        mismatches_df.select("column_name", "child_type", "parent_type", "comparable")
    ) == to_multiset([("x", "bigint", "integer", True), ("y", "uuid", "text", False)])


def test_declaration_coverage(spark, declared, catalog):
    coverage_df = estate.declaration_coverage(
        declared, catalog, make_df(spark, "db_name string", "de")
    )
    assert to_multiset(coverage_df) == to_multiset(
        [("d", 4, 4, 1, 1, 1, 2), ("e", 0, 0, 0, 0, 0, 0)]
    )


def test_inserts_are_parsed_and_classified_with_database_semantics(spark):
    # Synthetic SQL dump lines, some deliberately malformed.
    cases = [
        (
            "a",
            "insert\tinto T values( 1 , -2147483648 ) ;\r",
            "t",
            1,
            -(2**31),
            "loaded",
        ),
        ("a", "INSERT INTO t VALUES (1, null);", "t", 1, None, "refused"),
        ("b", "INSERT INTO t VALUES (1, 007);", "t", 1, 7, "loaded"),
        ("a", "INSERT INTO t VALUES (NULL, 5);", "t", None, 5, "refused"),
        ("a", "INSERT INTO t VALUES (2, 2147483648);", None, None, None, "malformed"),
        ("a", "INSERT INTO t VALUES (2);", None, None, None, "malformed"),
        ("a", "INSERT INTO t VALUES (2, 3)", None, None, None, "malformed"),
        ("a", "INSERT INTO u VALUES (2, 3);", None, None, None, "malformed"),
        ("a", "INSERT INTO t VALUES (2, 3);", "t", 2, 3, "loaded"),
    ]
    rows = [
        (line_id, *case[:2])
        for line_id, case in enumerate([*cases, ("a", "-- INSERT")])
    ]
    lines_df = make_df(spark, "line_id int, dump_name string, line_text string", rows)
    layout = dumps.DumpLayout({"t": ["i", "v"]}, "i")
    classified_df = dumps.classify_inserts(
        dumps.parse_inserts(lines_df, layout), layout
    )
    assert to_multiset(classified_df.drop("line_id")) == to_multiset(cases)


@pytest.fixture(scope="module")
def periods(spark):
    intervals = [
        (1, 1, 5),
        (1, 5, 9),
        (1, 7, 12),
        (1, 8, 9),
        (1, 20, None),
        (1, 25, None),
        (2, 9, 3),
    ]
    rows = [
        (key, make_date(start), make_date(end))
        for key, start, end in intervals + [(None, 1, 9)] * 2
    ]
    return Periods(
        make_df(spark, "k int, since date, until date", rows), ["k"], "since", "until"
    )


def test_adjacent_periods_do_not_overlap(periods):
    assert to_multiset(period_overlaps(periods)) == to_multiset(
        [(1, make_date(7), make_date(9), 3), (1, make_date(25), None, 2)]
    )


def test_period_is_start_inclusive_and_end_exclusive(spark, periods):
    lookups = [(1, 1), (1, 5), (1, 8), (1, 12), (2, 5), (3, 5), (None, 5), (1, None)]
    rows = [
        (row_id, key, make_timestamp(day, 23))
        for row_id, (key, day) in enumerate(lookups)
    ]
    child_df = make_df(spark, "row_id int, k int, at timestamp_ntz", rows)
    assert to_multiset(period_fk_violations(child_df, "at", periods)) == to_multiset(
        [(2, 3, "ambiguous"), (3, 0, "out_of_period"), (4, 0, "out_of_period")]
        + [(5, 0, "orphan"), (6, 0, "null"), (7, 0, "null")]
    )


def test_daily_audit_reports_errors_as_of_each_day(spark):
    parent_df = make_df(
        spark,
        "k int, at timestamp_ntz",
        [(7, make_timestamp(2, 23)), (7, make_timestamp(4))],
    )
    rows = [
        (1, 7, make_timestamp(1)),
        (1, 7, make_timestamp(2)),
        (None, None, make_timestamp(3)),
    ]
    child_df = make_df(spark, "id int, k int, at timestamp_ntz", rows)
    assert to_multiset(
        arrivals.audit_by_day(child_df, ["id"], Reference("k", parent_df, "k"), "at")
    ) == to_multiset(
        [
            (make_date(1), 1, 0, 0, 1, 0),
            (make_date(2), 2, 0, 1, 0, 0),
            (make_date(3), 3, 1, 1, 1, 0),
            (make_date(4), 3, 1, 1, 1, 2),
        ]
    )


def test_late_parent_lag_uses_earliest_parent_row(spark):
    parent_df = make_df(
        spark,
        "k int, at timestamp_ntz",
        [(7, make_timestamp(1, 0, 0, 50)), (7, make_timestamp(9))],
    )
    child_arrivals = [(7, 50), (7, 49), (7, 40), (7, 20), (7, 0), (8, 0), (None, 0)]
    rows = [
        (i, key, make_timestamp(1, 0, 0, second), "web")
        for i, (key, second) in enumerate(child_arrivals)
    ]
    child_df = make_df(spark, "row_id int, k int, at timestamp_ntz, feed string", rows)
    percentiles = {"half": 50, "more": 51, "all": 100}
    lag_df = arrivals.late_parent_lag(
        child_df, Reference("k", parent_df, "k"), ["feed"], "at", percentiles
    )
    assert to_multiset(lag_df) == to_multiset([("web", 1, 4, 1, 10, 30, 50)])


def test_candidate_key_is_minimal_only_if_no_subset_passes(spark):
    df = make_df(
        spark, "a int, b int, c int", [(1, 1, 1), (2, 1, 2), (3, 2, None), (4, 2, None)]
    )
    assert to_multiset(
        discovery.candidate_keys(df, ["a", "b", "c"], max_size=2, threshold=0.5)
    ) == to_multiset(
        [
            ("a", 0, 0, True, True),
            ("b", 0, 2, True, True),
            ("c", 2, 1, False, False),
            ("a,b", 0, 0, True, False),
            ("a,c", 2, 0, True, False),
            ("b,c", 2, 1, False, False),
        ]
    )


def test_candidate_fk_requires_90_percent_of_non_null_rows_to_match(spark):
    values = [(1, 1, None)] * 8 + [(2, 9, None), (9, 9, None), (None, None, None)]
    tables = {
        "p": make_df(spark, "k int", [1, 2, 2]),
        "c": make_df(spark, "x int, y int, z int", values),
    }
    candidates_df = discovery.candidate_foreign_keys(
        tables, list(zip("ccc", "xyz")), [("p", "k")]
    )
    assert to_multiset(candidates_df) == to_multiset([("c.x", "p.k", 10, 9, 0.9)])


def test_composite_fk_violations(spark):
    parent_df = make_df(spark, "x int, y int", [(1, 1), (1, 2), (1, 2), (1, None)])
    keys = [(1, 1), (1, 2), (1, 3), (2, 1), (1, None), (None, None)]
    child_df = make_df(
        spark, "row_id int, a int, b int", [(i, *key) for i, key in enumerate(keys)]
    )
    violations_df = referential.composite_fk_violations(
        child_df, ["a", "b"], parent_df, ["x", "y"]
    )
    statuses = ["ambiguous", "unknown_member", "unknown_group", "partly_null", "null"]
    assert to_multiset(violations_df.select("row_id", "status")) == to_multiset(
        enumerate(statuses, 1)
    )


def test_transitive_fk_errors_report_first_failing_hop(spark):
    grandparent_df = make_df(spark, "row_id int, k int", [(20, 1), (21, 2), (22, 2)])
    parent_rows = [
        (10, 1, 1),
        (11, 2, 2),
        (12, 3, None),
        (13, 4, 9),
        (14, 5, 1),
        (15, 5, 9),
    ]
    parent_df = make_df(spark, "row_id int, k int, top int", parent_rows)
    child_df = make_df(
        spark, "row_id int, middle int", enumerate([1, 2, 3, 4, 5, 6, None])
    )
    fk_path = [
        Reference("middle", parent_df, "k"),
        Reference("top", grandparent_df, "k"),
    ]
    assert to_multiset(referential.inherited_errors(child_df, fk_path)) == to_multiset(
        [(1, 2, "ambiguous", 11), (2, 2, "null", 12), (3, 2, "missing", 13)]
        + [(4, 1, "ambiguous", 4), (5, 1, "missing", 5), (6, 1, "null", 6)]
    )


def test_duplicate_conflicts_use_null_safe_comparison(spark):
    rows = [(1, 5, None)] * 2 + [(2, 5, 1), (2, 5, None), (2, 6, 1), (3, 1, 1)]
    rows += [(None, 1, 2)] * 2
    df = make_df(
        spark,
        "row_id int, k int, a int, b int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    conflicts_df = entity.duplicate_conflicts(df, ["k"], ["a", "b"])
    assert to_multiset(conflicts_df) == to_multiset([(1, 2, 1, ""), (2, 3, 3, "a,b")])


def test_join_impact_reports_dropped_orphans_and_fan_out(spark):
    reference = Reference("k", make_df(spark, "k int", [1, 2, 2, 2, None]), "k")
    child_df = make_df(
        spark, "k int, due int", [(1, 100), (2, 10), (2, None), (3, -1), (None, 5)]
    )
    assert to_multiset(
        diagnosis.join_impact(child_df, reference, "due")
    ) == to_multiset([(5, 2, 4, 114, 4, 20, 130)])


def test_null_dimension_value_is_distinct_from_subtotal(spark):
    rows = [(1, 1, "web"), (2, 1, "web"), (3, 1, None), (4, 9, None)]
    child_df = make_df(spark, "row_id int, k int, feed string", rows)
    hotspots_df = diagnosis.error_hotspots(
        child_df, [Reference("k", spark.range(2), "id")], ["feed"]
    )
    assert to_multiset(hotspots_df) == to_multiset(
        [("", None, 4, 1, 1.0), ("feed", "web", 2, 0, 0.0), ("feed", None, 2, 1, 2.0)]
    )
