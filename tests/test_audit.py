"""Tests for how the audit counts violations and handles invalid or unresolved declarations."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from keywarden import (
    AuditError,
    ForeignKey,
    KeyTypeError,
    MissingTableError,
    TableKeys,
    audit,
    check_results,
    run_audit,
)
from keywarden.jobs.audits import list_table_columns
from keywarden.operators import entity, referential
from keywarden.plans.audit import CHECK_LOG, REPORT
from tests.helpers import to_multiset, make_df


def make_lines_df(spark, text):
    return make_df(
        spark, "line_id bigint, line_text string", enumerate(text.split("\n"), start=1)
    )


def compute_audit_scores(spark, tables, declarations, threshold=0.01):
    report_df = audit(spark, tables, make_lines_df(spark, declarations), threshold)
    return {name: tuple(scores) for name, *scores in report_df.collect()}


def make_child_df(spark, fk_values, key_type="int"):
    return make_df(spark, f"id int, ref {key_type}", enumerate(fk_values))


def test_reports_injected_violations_across_five_tables(spark, tmp_path, store):
    declarations_path = tmp_path / "keys.txt"
    declarations_path.write_text(
        "Shelves (shelf(pk), floor(pk), width)\n"
        "Slots (aisle(pk), bay (pk))\n"
        "Boxes (box(pk), shelf(fk:Shelves.shelf))\n"
        "Items (lot(pk), seq(pk), box(fk:Boxes.box), crate(fk:Boxes.crate))\n"
        "Counts (x(pk), y(pk), z(pk))\n"
    )
    slots = [*((n, n) for n in range(7)), (0, 0), (8, None), (None, 9)]
    boxes = [(box, 1) for box in [*range(13), 0, 1]]
    items = zip([*range(10), 0, 1], [1] * 12, [0, 1, 1, 98, 99, None, *range(2, 8)])
    non_null_keys = [(n % 9, 0, 0) for n in range(10)]
    keys_with_nulls = [
        (1, None, None),
        (None, 2, 2),
        (None, None, None),
        (None, 4, None),
        (5, None, 5),
    ]
    tables = {
        "shelves": make_df(spark, "shelf int", range(20)),
        "slots": make_df(spark, "aisle int, bay int", slots),
        "boxes": make_df(spark, "box int, shelf int", boxes),
        "items": make_df(spark, "lot int, seq int, box int", items),
        "counts": make_df(
            spark, "x int, y int, z int", non_null_keys + keys_with_nulls
        ),
    }
    assert to_multiset(run_audit(tables, declarations_path, store)) == to_multiset(
        [
            ("Shelves", 0.0, 0.0, "Y"),
            ("Slots", 30.0, 0.0, "N"),
            ("Boxes", 13.3, 0.0, "N"),
            ("Items", 16.6, 50.0, "N"),
            ("Counts", 40.0, 0.0, "N"),
        ]
    )
    assert to_multiset(
        store.latest(CHECK_LOG).filter("table_name = 'items'")
    ) == to_multiset(
        [
            ("items", "pk_null", "lot,seq", "", 0, 12),
            ("items", "pk_duplicate", "lot,seq", "", 2, 12),
            ("items", "fk_orphan", "box", "boxes.box", 3, 12),
            ("items", "fk_ambiguous", "box", "boxes.box", 3, 12),
        ]
    )


@pytest.mark.parametrize(
    ("key_type", "keys", "threshold", "expected"),
    [
        pytest.param(
            "int", [1, 1, 1, 2], 0.01, (50.0, "N"), id="n copies are n-1 errors"
        ),
        pytest.param(
            "int", [None, None, None, 1], 0.01, (125.0, "N"), id="nulls count twice"
        ),
        pytest.param(
            "string", ["a", "A", "a", ""], 0.01, (25.0, "N"), id="text is exact"
        ),
        pytest.param(
            "double", [0.0, -0.0, float("nan")] * 2, 1, (66.6, "Y"), id="floats"
        ),
        pytest.param(
            "array<int>", [[1], [1], [None], []], 0.01, (25.0, "N"), id="arrays"
        ),
        pytest.param(
            "int", [0, *range(99)], 0.01, (1.0, "Y"), id="the threshold itself passes"
        ),
        pytest.param(
            "int", [0, *range(95)], 0.01, (1.0, "N"), id="judged before truncation"
        ),
        pytest.param(
            "int", [0] * 29 + [*range(71)], 0.29, (29.0, "N"), id="judged in doubles"
        ),
        pytest.param("int", [], 0, (0.0, "Y"), id="an empty table passes"),
    ],
)
def test_entity_error(spark, key_type, keys, threshold, expected):
    tables = {"t": make_df(spark, f"k {key_type}", keys)}
    assert compute_audit_scores(spark, tables, "t (k(pk))", threshold) == {
        "t": (expected[0], 0.0, expected[1])
    }


@pytest.mark.parametrize(
    ("parent_keys", "values", "rate"),
    [
        pytest.param([1, None, None], [1, 2, None], 66.6, id="null matches nothing"),
        pytest.param([1, 1, 1], [1, 1], 100.0, id="an ambiguous row counts once"),
        pytest.param([], [1, 2], 100.0, id="an empty parent"),
        pytest.param([1, 2**40], [1, 1], 0.0, id="numbers of different widths"),
    ],
)
def test_referential_error(spark, parent_keys, values, rate):
    tables = {
        "p": make_df(spark, "k bigint", parent_keys),
        "c": make_child_df(spark, values),
    }
    assert (
        compute_audit_scores(spark, tables, "p (k(pk))\nc (id(pk), ref(fk:p.k))")["c"][
            1
        ]
        == rate
    )


def test_foreign_key_to_part_of_composite_key_matches_on_that_column_only(spark):
    parent_df = make_df(spark, "a int, b int", [(1, 1), (1, 2), (2, 1)])
    tables = {"p": parent_df, "c": make_child_df(spark, [1, 2])}
    assert compute_audit_scores(
        spark, tables, "p (a(pk), b(pk))\nc (id(pk), ref(fk:p.a))"
    ) == {
        "p": (0.0, 0.0, "Y"),
        "c": (0.0, 50.0, "N"),
    }


@pytest.mark.parametrize(
    ("other_key", "rate", "warning"),
    [
        ("id(fk:p.note)", 12.5, "Skipping foreign key c.id: its target p.note"),
        ("id(fk:nowhere.k)", 12.5, "Skipping foreign key c.id: its target nowhere.k"),
        ("gone(fk:p.k)", 25.0, "Ignoring key column c.gone"),
        ("REF(fk:P.K)", 25.0, ""),
    ],
)
def test_foreign_keys_counted_in_error_rate_denominator(
    spark, caplog, other_key, rate, warning
):
    tables = {
        "p": make_df(spark, "k int, note int", [(1, 1)]),
        "c": make_child_df(spark, [1, 1, 1, 2]),
    }
    declarations = f"p (k(pk), note)\nc ({other_key}, id(pk), ref(fk:p.k))"
    assert compute_audit_scores(spark, tables, declarations)["c"] == (0.0, rate, "N")
    assert warning in caplog.text


def test_entity_error_is_null_without_primary_key(spark):
    tables = {"lost": make_child_df(spark, [1, 1]), "never": make_child_df(spark, [])}
    assert compute_audit_scores(spark, tables, "lost (gone(pk))\nnever (ref)") == {
        "lost": (None, 0.0, "Y"),
        "never": (None, 0.0, "Y"),
    }


def test_many_child_tables_referencing_one_parent(spark):
    tables = {"hub": make_df(spark, "k int", [0, 1, 1])}
    tables |= {
        f"t{size}": spark.range(0, size, numPartitions=1) for size in range(1, 21)
    }
    declarations = [
        "hub (k(pk))",
        *(f"t{size} (id(pk)(fk:hub.k))" for size in range(1, 21)),
    ]
    results_df = check_results(
        spark, tables, make_lines_df(spark, "\n".join(declarations))
    )
    expected = [("hub", "pk_null", 0), ("hub", "pk_duplicate", 1)]
    for size in range(1, 21):
        counts = {"fk_orphan": max(size - 2, 0), "fk_ambiguous": int(size > 1)}
        counts |= {"pk_null": 0, "pk_duplicate": 0}
        expected += [(f"t{size}", *check) for check in counts.items()]
    assert to_multiset(
        results_df.select("table_name", "check_name", "violations")
    ) == to_multiset(expected)


def test_double_typed_foreign_key_preserves_parent_key_precision(spark):
    parent_df = make_df(spark, "k bigint", [1, 2**60, 2**60 + 1])
    tables = {"p": parent_df, "c": make_child_df(spark, [1.0, 2.0], "double")}
    scores = compute_audit_scores(spark, tables, "p (k(pk))\nc (id(pk), ref(fk:p.k))")
    assert scores == {"p": (0.0, 0.0, "Y"), "c": (0.0, 50.0, "N")}


def test_self_referencing_foreign_key(spark):
    tables = {"staff": make_df(spark, "id int, boss int", [(1, None), (2, 1), (3, 9)])}
    assert compute_audit_scores(spark, tables, "staff (id(pk), boss(fk:staff.id))") == {
        "staff": (0.0, 66.6, "N")
    }


def test_merges_declarations_under_first_spelling_and_logs_malformed_lines(
    spark, caplog
):
    tables = {"order": make_df(spark, "`select` int, b int", [(1, 1), (1, 2)])}
    declarations = (
        "\n Order(SELECT(pk))\norder (b(pk) oops)\nORDER (b (pk), select(pk))\r"
    )
    assert compute_audit_scores(spark, tables, declarations) == {
        "Order": (0.0, 0.0, "Y")
    }
    assert "line 3: 'order (b(pk) oops)'" in caplog.text


def test_identifiers_that_need_quoting(spark):
    col_name, table_name = "a.b `c`", "it's \\ odd"
    tables = {table_name: make_df(spark, "k int", [1, 1]).toDF(col_name)}
    keys = [
        TableKeys(
            table_name, (col_name,), (ForeignKey(col_name, table_name, col_name),)
        )
    ]
    assert to_multiset(audit(spark, tables, keys)) == to_multiset(
        [(table_name, 50.0, 100.0, "N")]
    )


@pytest.mark.parametrize(
    ("declarations", "error", "message"),
    [
        ("t (n(pk))\nlost (k(pk))\nGone (k)", MissingTableError, "lost, Gone"),
        (
            "t (n(pk), text(fk:t.n))",
            KeyTypeError,
            r"t\.text \(string\).*t\.n \(bigint\)",
        ),
        ("t (pairs(pk))", KeyTypeError, r"t\.pairs"),
        ("", AuditError, "no table is declared"),
    ],
)
def test_invalid_declarations_fail_before_any_scan(
    spark, store, declarations, error, message
):
    unreadable_df = spark.range(1).filter(raise_error("scanned").isNull())
    tables = {
        "t": unreadable_df.selectExpr(
            "id AS n", "string(id) AS text", "map(id, id) AS pairs"
        )
    }
    with pytest.raises(error, match=message):
        run_audit(tables, make_lines_df(spark, declarations), store)
    assert REPORT not in store


def test_failed_run_preserves_report_and_next_run_replaces_it(spark, store):
    long_name = "t" * 60
    tables = {
        "first": spark.range(2),
        "broken": spark.range(2).filter(raise_error("lost disk").isNull()),
        long_name: spark.range(2),
    }
    run_audit(tables, [TableKeys("first", ("id",))], store)
    with pytest.raises(Exception, match="lost disk"):
        run_audit(tables, [TableKeys("broken", ("id",))], store)
    assert to_multiset(store.latest(REPORT)) == to_multiset([("first", 0.0, 0.0, "Y")])
    run_audit(tables, [TableKeys(long_name, ("id",))], store)
    assert to_multiset(store.latest(REPORT)) == to_multiset(
        [(long_name, 0.0, 0.0, "Y")]
    )


small_keys = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(small_keys, small_keys), max_size=12),
    st.lists(small_keys, max_size=12),
)
def test_fused_and_individual_checks_match_python_reference(spark, parent_rows, values):
    parent_df = make_df(spark, "a int, b int", parent_rows).repartition(3)
    child_df = make_child_df(spark, values)
    match_counts = [
        sum(a is not None and a == value for a, _ in parent_rows) for value in values
    ]
    expected = {
        "pk_null": sum(None in row for row in parent_rows),
        "pk_duplicate": len(parent_rows) - len(set(parent_rows)),
        "fk_orphan": match_counts.count(0),
        "fk_ambiguous": sum(count > 1 for count in match_counts),
    }
    keys = [
        TableKeys("p", ("a", "b")),
        TableKeys("c", (), (ForeignKey("ref", "p", "a"),)),
    ]
    fused_df = check_results(spark, {"p": parent_df, "c": child_df}, keys)
    assert dict(fused_df.select("check_name", "violations").collect()) == expected
    individual_dfs = [
        entity.pk_null_count(parent_df, ["a", "b"]),
        entity.pk_duplicate_count(parent_df, ["a", "b"]),
        referential.fk_orphan_count(child_df, "ref", parent_df, "a"),
        referential.fk_ambiguous_count(child_df, "ref", parent_df, "a"),
    ]
    assert [df.first()[0] for df in individual_dfs] == list(expected.values())


def test_actual_columns_are_listed_with_declared_roles(spark, empty_dir):
    parcel_columns_df = list_table_columns(spark, empty_dir).filter(
        "table_name = 'parcels' AND ordinal < 5"
    )
    assert to_multiset(parcel_columns_df.drop("table_name")) == to_multiset(
        [
            ("row_id", 1, "bigint", False, False),
            ("shipment_no", 2, "bigint", True, True),
            ("piece_no", 3, "int", True, False),
            ("waybill", 4, "string", False, False),
        ]
    )
