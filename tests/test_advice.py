"""Tests for operators that diagnose errors or suggest repairs, using small hand-checkable inputs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from keywarden import Reference
from keywarden.operators.declarations import mentioned_columns, parse_declarations
from keywarden.operators.entity import sequence_gaps
from keywarden.operators.estate import renamed_columns, resolve_keys
from keywarden.operators.hierarchy import duplicate_clusters, survivor_key_mapping
from keywarden.operators.repair import recover_references
from keywarden.operators.scoring import compare_checks
from keywarden.plans.cleanup import remap_foreign_keys
from tests.helpers import to_multiset, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_checks_are_compared_by_violation_rate(spark):
    def make_check_log(rows):
        checks_df = make_df(
            spark, "table_name string, violations bigint, row_count bigint", rows
        )
        return checks_df.selectExpr(
            "*", "'pk_null' check_name", "'k' key_columns", "'' parent"
        )

    before_df = make_check_log(
        [("grew", 1, 10), ("rotted", 0, 0), ("mended", 5, 10), ("gone", 1, 1)]
    )
    after_df = make_check_log(
        [("grew", 2, 20), ("rotted", 1, 50), ("mended", 6, 60), ("added", 0, 1)]
    )
    trends = dict(
        compare_checks(before_df, after_df).select("table_name", "trend").collect()
    )
    assert trends == {
        "grew": "same",
        "rotted": "worse",
        "mended": "better",
        "gone": "dropped",
        "added": "new",
    }


def test_sequence_gaps_lists_only_groups_with_gaps_below_their_max(spark):
    max_int = 2**31 - 1
    sequences = {1: [1, 2, 2], 2: [2, 5, None], 3: [0, -4, 1], 4: [max_int], None: [3]}
    rows = [
        (group, number) for group, numbers in sequences.items() for number in numbers
    ]
    gaps_df = sequence_gaps(make_df(spark, "g int, n int", rows), ["g", "n"])
    assert to_multiset(gaps_df) == to_multiset(
        [(2, 2, 5, 3, 4), (4, 1, max_int, max_int - 1, max_int - 1)]
    )


def test_orphans_are_recovered_only_on_unambiguous_alternate_key_match(spark):
    parent_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (None, "c"), (4, None)]
    child_rows = [(1, 1, "b"), (2, None, "a"), (3, 9, "b"), (4, 9, "c"), (5, 9, None)]
    reference = Reference("k", make_df(spark, "k int, label string", parent_rows), "k")
    child_df = make_df(spark, "row_id int, k int, label string", child_rows)
    assert to_multiset(
        recover_references(child_df, reference, ["label"]).drop("k", "label")
    ) == to_multiset(
        [(2, 1, "recovered"), (3, None, "ambiguous")]
        + [(4, None, "unmatched"), (5, None, "unmatched")]
    )


def test_foreign_keys_are_remapped_to_lowest_unique_key_in_cluster(spark, store):
    firms = [(1, "x"), (1, "y"), (2, "x"), (3, "x"), (None, "x"), (4, "y"), (5, None)]
    parent_df = make_df(
        spark,
        "row_id int, k int, tax string",
        [(i, *firm) for i, firm in enumerate(firms)],
    )
    key_mapping_df = survivor_key_mapping(
        parent_df, "k", duplicate_clusters(parent_df, "k", [col("tax")])
    )
    child_df = make_df(spark, "k int", [1, 2, 3, 3, 4, 9, None])
    assert to_multiset(
        remap_foreign_keys({"child": child_df}, key_mapping_df, store)
    ) == to_multiset([(3, 2, 2)])
    assert to_multiset(store.latest("child")) == to_multiset(
        [k] for k in (1, 2, 2, 2, 4, 9, None)
    )


def test_missing_column_matches_undeclared_columns_with_one_extra_word(spark):
    declaration = "t (ID(pk), plan_id(fk:p.id), old_id(fk:p.id), x(pk), Tax_Id)"
    lines_df = make_df(spark, "line_text string", [declaration])
    column_names = [
        "old_id",
        "New_Plan_Id",
        "plan_id_v2",
        "a_b_plan_id",
        "id_id",
        "tax_id",
    ]
    catalog_df = make_df(
        spark,
        "table_name string, column_name string",
        [("T", name) for name in column_names],
    )
    resolved_df = resolve_keys(parse_declarations(lines_df), catalog_df, by=())
    assert to_multiset(
        renamed_columns(resolved_df, mentioned_columns(lines_df), catalog_df, by=())
    ) == to_multiset(
        [
            ("t", "id", 1, "id_id"),
            ("t", "plan_id", 2, "new_plan_id"),
            ("t", "x", 0, None),
        ]
    )
