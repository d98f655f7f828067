"""Hand-computed cases for inferred, nested, updated, soft-deleted and surrogate keys."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from keywarden import AuditError, ForeignKey, Reference, TableKeys
from keywarden.jobs import audits, carrier, sql
from keywarden.operators import skew
from keywarden.operators.changes import ChangeLog
from keywarden.operators.nested import PathKey, audit_paths
from keywarden.operators.versions import Versions, soft_deleted_parent_references
from keywarden.plans import key_updates
from keywarden.plans.inference import infer_schema
from keywarden.plans.surrogates import SurrogateLoader
from tests.helpers import assert_matches_sql, to_multiset, make_df, settings, work_done


def test_infers_carrier_keys_from_tables(spark, sample_dir, store):
    report_df = audits.audit_undeclared_database(spark, sample_dir, store.path)
    declarations = Path(next(store.notes("declarations"))).read_text()
    assert (
        "parcels (row_id, shipment_no(pk)(fk:shipments.shipment_no), piece_no(pk), "
        in declarations
    )
    assert_matches_sql(
        report_df, sample_dir, sql.report_sql(sql.counts(carrier.CARRIER_SCHEMA))
    )


def test_foreign_key_inference_requires_matching_name_and_values(spark):
    note_exprs = [
        "id % 5 AS user_id",
        "id % 5 AS stars",
        "id % 5 + 900 AS foreign_user_id",
    ]
    tables = {
        "users": spark.range(50),
        "notes": spark.range(80).selectExpr(*note_exprs),
    }
    assert infer_schema(spark, tables) == [
        TableKeys("users", ("id",)),
        TableKeys("notes", (), (ForeignKey("user_id", "users", "id"),)),
    ]


def test_audits_keys_in_nested_fields(spark):
    schema = (
        "head struct<k: int>, parts array<struct<n: int, marks: array<struct<m: int>>>>"
    )
    first = {"k": 1}, [
        {"n": 1, "marks": [{"m": 7}, {"m": 7}]},
        {"n": 1, "marks": None},
        None,
        None,
    ]
    second = None, [{"n": 1, "marks": [{"m": 7}, None]}]
    documents_df = make_df(
        spark, schema, [first, second, ({"k": 2}, []), ({"k": 3}, None)]
    )
    parent_df = make_df(spark, "k int", [1, 2, 2, 7])
    keys = [
        PathKey("parts.n", True),
        PathKey("parts.marks.m", True),
        PathKey("Parts.Marks.M"),
    ]
    references = [
        Reference(path, parent_df, "k") for path in ("head.k", "parts.marks.m")
    ]
    assert to_multiset(
        audit_paths(documents_df, keys, references, threshold=0.25)
    ) == to_multiset(
        [
            ("parts.n", "pk", 5, 4, 80.0, "N"),
            ("parts.marks.m", "pk", 4, 2, 50.0, "N"),
            ("Parts.Marks.M", "pk", 4, 3, 75.0, "N"),
            ("head.k", "fk", 4, 3, 75.0, "N"),
            ("parts.marks.m", "fk", 4, 1, 25.0, "Y"),
        ]
    )
    with pytest.raises(AuditError, match="no field x"):
        audit_paths(documents_df, [PathKey("parts.x")])


def test_soft_delete_check_uses_point_in_time_parent_version(spark, as_on_a_cluster):
    versions = [
        (1, 7, 10, "open"),
        (3, 7, 20, "closed"),
        (2, 7, 20, "open"),
        (4, 7, 90, None),
    ]
    parent = Versions(
        make_df(spark, "row_id int, k int, at int, status string", versions), "k", "at"
    )
    child_rows = [(7, ts) for ts in range(100)] + [
        (7, 20),
        (7, None),
        (None, 50),
        (8, 50),
    ]
    child_df = make_df(spark, "k int, at int", child_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = to_multiset(
            soft_deleted_parent_references(
                child_df, "k", "at", parent, col("status") == "closed"
            )
        )
    assert actual == to_multiset((7, ts, 3, 20) for ts in [20, *range(20, 90)])


def run_key_update_cascade(spark, store):
    parents = [
        (1, 10, 20),
        (2, 20, None),
        (3, 30, 10),
        (4, 30, None),
        (5, 50, None),
        (6, 60, None),
    ]
    changes = [(1, 20, 20), (2, 10, None), (3, 33, 10), (5, 30, None), (6, None, None)]
    tables = {
        "parent": make_df(spark, "row_id int, k int, owner int", parents),
        "child": make_df(
            spark, "note string, k int", zip("abcdef", [10, 10, 20, 30, 50, None])
        ),
    }
    schema = "change_id bigint, op string, row_id int, k int, owner int"
    changes_df = make_df(
        spark, schema, [(i, "U", *change) for i, change in enumerate(changes)]
    )
    fk_columns = {"parent": "owner", "child": "k"}
    return key_updates.cascade_key_updates(
        tables, "parent", "k", fk_columns, changes_df, ChangeLog(["k", "owner"]), store
    )


def test_swapped_keys_cascade_to_foreign_keys(spark, store):
    assert to_multiset(run_key_update_cascade(spark, store)) == to_multiset(
        [
            (1, 10, 20, "cascaded", 3),
            (2, 20, 10, "cascaded", 2),
            (3, 30, 33, "shared_old", 1),
            (5, 50, 30, "shared_new", 1),
            (6, 60, None, "null_key", 0),
        ]
    )
    assert to_multiset(store.latest("child")) == to_multiset(
        zip("abcdef", [20, 20, 10, 30, 50, None])
    )
    assert to_multiset(store.latest("parent").dropna()) == to_multiset(
        [(1, 20, 10), (3, 33, 20)]
    )


def test_incomplete_cascade_is_not_committed(spark, store, monkeypatch):
    monkeypatch.setattr(key_updates, "replace_values", lambda df, *_: df)
    with pytest.raises(AuditError, match="did not follow"):
        run_key_update_cascade(spark, store)
    assert store.version_count() == 0


@pytest.mark.usefixtures("any_compaction")
def test_surrogate_keys_are_stable_and_backfilled_for_early_arriving_facts(
    spark, store
):
    def run_load(load_id, parent_rows, fact_rows):
        loader = SurrogateLoader(store, "fact", {"key": ForeignKey("k", "parent", "k")})
        tables = {"parent": make_df(spark, "k int", parent_rows)}
        loader.load(
            {**tables, "fact": make_df(spark, "row_id int, k int", fact_rows)}, load_id
        )
        return to_multiset(loader.facts()), to_multiset(loader.key_table("key"))

    facts, keys = run_load("first", [50, 40, 50, None], [(1, 50), (2, 10), (3, None)])
    assert facts == to_multiset([(1, 50, 2), (2, 10, 0), (3, None, 0)])
    assert keys == to_multiset([(0, None), (1, 40), (2, 50)])
    for _ in range(2):
        facts, keys = run_load("second", [10, 40], [(4, 40), (5, 99)])
        assert facts == to_multiset(
            [(1, 50, 2), (2, 10, 3), (3, None, 0), (4, 40, 1), (5, 99, 0)]
        )
        assert keys == to_multiset([(0, None), (1, 40), (2, 50), (3, 10)])
    assert store.version_count() == 3


TWO_KEYS = {
    "a_key": ForeignKey("a", "parent", "k"),
    "b_key": ForeignKey("b", "parent", "k"),
}


def test_load_scans_facts_three_times_regardless_of_key_count(spark, store, tmp_path):
    path = str(tmp_path / "facts")
    spark.range(10_000).selectExpr(
        "id AS row_id", "id % 9 AS a", "id % 7 AS b"
    ).write.parquet(path)
    tables = {
        "parent": make_df(spark, "k bigint", range(8)),
        "fact": spark.read.parquet(path),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        SurrogateLoader(store, "fact", TWO_KEYS).load(tables, "first")
    # One scan each to compute the checksum, find the referenced keys and write the facts.
    assert metrics["scanned"] // 10_000 == 3


def test_load_with_two_surrogate_keys_handles_null_duplicate_and_missing_rows(
    spark, store, as_on_a_cluster
):
    loader = SurrogateLoader(store, "fact", TWO_KEYS)
    early_facts = [(1, None, None), (2, 5, None), (2, 5, None), (3, None, 7), (4, 7, 9)]
    loads = [
        ([], []),
        ([5, 5, None, 2**40], early_facts),
        ([7, 5], []),
        ([], [(5, 7, 5)]),
    ]
    for load_id, (parent_rows, fact_rows) in enumerate(loads):
        fact_df = make_df(spark, "row_id int, a int, b bigint", fact_rows)
        loader.load(
            {"parent": make_df(spark, "k bigint", parent_rows), "fact": fact_df},
            str(load_id),
        )
    assert to_multiset(loader.facts().drop("a", "b")) == to_multiset(
        [(1, 0, 0), (2, 1, 0), (2, 1, 0), (3, 0, 3), (4, 3, 0), (5, 3, 1)]
    )
    for name in TWO_KEYS:
        assert to_multiset(loader.key_table(name)) == to_multiset(
            [(0, None), (1, 5), (2, 2**40), (3, 7)]
        )


def test_load_salts_hot_keys_for_each_foreign_key(
    spark, store, as_on_a_cluster, monkeypatch
):
    results = []
    original_find_hot_keys = skew.find_hot_keys

    def record_hot_keys(*args, **kwargs):
        results.append(original_find_hot_keys(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(skew, "find_hot_keys", record_hot_keys)
    rows = [(1, 5, None), (2, 5, None), (3, 5, None), (4, 6, 5)]
    fact_df = make_df(spark, "row_id int, a int, b int", rows)
    tables = {"parent": make_df(spark, "k bigint", [5, 6, 6, 6]), "fact": fact_df}
    SurrogateLoader(store, "fact", TWO_KEYS).load(tables, "first")
    for name, hot_keys, value in zip("ab", results, [5, None], strict=True):
        assert to_multiset(
            fact_df.filter(hot_keys.salts([col(name)]) > 1).select(name)
        ) == to_multiset([(value,)] * 3)
