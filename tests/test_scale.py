"""Scalability tests for salted joins, range-based scans and physical query plans."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, spark_partition_id, struct, xxhash64

from keywarden import Reference
from keywarden.jobs import audits, diagnosis, foreign_keys, primary_keys
from keywarden.operators.diagnosis import orphan_key_gaps
from keywarden.operators.ordered import with_running_sums
from keywarden.operators.referential import broken_references, reference_counts
from keywarden.operators.repair import with_failed_columns
from keywarden.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, skew_join
from keywarden.sources import keyed_state
from tests.helpers import to_multiset, make_df, get_physical_plan, settings

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how, null_safe):
    keys = (
        [(1, "a")] * 20
        + [(None, "a")] * 9
        + [(2, "b")] * 8
        + [(3, "c"), (4, None), (1, "A")]
    )
    left_df = make_df(
        spark, "id int, n int, s string", [(n, *key) for n, key in enumerate(keys)]
    )
    right_rows = [
        (1, "a", 10),
        (1, "a", 11),
        (None, "a", 12),
        (3, "c", 13),
        (2**40, "a", 14),
    ]
    right_df = make_df(spark, "n bigint, s string, payload int", right_rows)
    conditions = [
        left_df[c].eqNullSafe(right_df[c]) if null_safe else left_df[c] == right_df[c]
        for c in "ns"
    ]
    salted_df = skew_join(left_df, right_df, ["n", "s"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        left_df.join(right_df, conditions, how).drop(right_df.n, right_df.s)
    )


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_skew_join_distributes_hot_key_across_partitions(spark, hot_value):
    df = spark.range(60_000).selectExpr("id", f"if(id < 20000, {hot_value}, id) AS key")
    parent_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    skew_settings = {
        HOT_KEY_ROWS_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {**NO_COALESCE_SETTINGS, **skew_settings}):
        joined_df = skew_join(df, parent_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        sizes = [
            size
            for _, size in joined_df.groupBy("task").agg(count(struct("*"))).collect()
        ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 2 * 60_000 / 16


def test_skew_join_distributes_exact_duplicates_across_partitions(spark):
    df = spark.range(0, 60_000, 1, 60).selectExpr("7L AS key")
    parent_df = spark.range(100).groupBy(col("id").alias("key")).count()
    skew_settings = {
        HOT_KEY_ROWS_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {**NO_COALESCE_SETTINGS, **skew_settings}):
        joined_df = skew_join(df, parent_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        sizes = [size for _, size in joined_df.groupBy("task").sum("count").collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 60_000 / 5


def test_salting_balances_partitions_with_many_hot_keys(spark):
    df = spark.range(1200 * 200).selectExpr("id", "id % 1200 AS key")
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": 6000}
    ):
        salt = pmod(xxhash64("id"), find_hot_keys(df, ["key"]).salts([col("key")]))
    partition_sizes_df = df.groupBy(pmod(F.hash("key", salt), 6000)).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2.5 * 1200 * 200 / 6000


def test_state_lookup_shuffles_only_lookup_keys(
    spark, store, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(keyed_state, "BUCKET_BYTES", 5000)
    state_df = spark.range(1000).selectExpr("nullif(id, 0) AS k", "id AS payload")
    with store.draft() as draft:
        part = keyed_state.KeyedState(store, ["k"]).write_part(draft, "state", state_df)
    matched_df = keyed_state.KeyedState(store, ["k"], [part]).matching(
        make_df(spark, "k int", [None, 5, -1])
    )
    assert get_physical_plan(matched_df).count("Exchange") == 1
    assert to_multiset(matched_df) == to_multiset([(None, 0), (5, 5)])
    assert not [
        table for table in spark.catalog.listTables() if "keywarden" in table.name
    ]


def test_with_failed_columns_checks_all_references_in_one_join(spark, as_on_a_cluster):
    df = make_df(
        spark, "note string, a int, b int", [("x", 1, 1), ("y", 1, 9), ("z", None, 9)]
    )
    checked_df = with_failed_columns(
        df, [Reference(name, spark.range(3), "id") for name in "ab"]
    )
    assert len(re.findall(r"\w+Join", get_physical_plan(checked_df))) == 1
    assert to_multiset(checked_df.select("note", "failed_columns")) == to_multiset(
        [("x", ""), ("y", "b"), ("z", "a,b")]
    )


def test_skew_join_respects_broadcast_threshold(spark):
    df = spark.range(1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(df, spark.range(10), ["id"], "semi")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(df, spark.range(10**12), ["id"], "semi")
    )


@pytest.mark.parametrize(
    ("limit", "joins_by"),
    [
        ("10m", "BroadcastHashJoin"),
        ("10k", "BroadcastHashJoin"),
        ("100b", "SortMergeJoin"),
    ],
    ids=["whole parent fits", "only failing values fit", "nothing fits"],
)
def test_child_table_is_shuffled_only_if_nothing_can_be_broadcast(
    spark, limit, joins_by
):
    parent_df = spark.range(20_000).union(spark.range(1, 2))
    key_expr = (
        "CASE id WHEN 5 THEN NULL WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE int(id) END AS k"
    )
    child_df = spark.range(20_000).selectExpr("id AS row_id", key_expr)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        violations_df = broken_references(child_df, [Reference("k", parent_df, "id")])
        assert re.findall(r"\w+Join", get_physical_plan(violations_df)) == [joins_by]
        assert to_multiset(violations_df.drop("fk_column")) == to_multiset(
            [(1, "1", 2), (5, None, 0), (6, "-1", 0), (7, "1", 2)]
        )


def test_small_batch_prefilters_large_parent_with_broadcast_semi_join(spark):
    reference = Reference(
        "id", spark.range(1, 5_000_000).union(spark.range(2, 3)), "id"
    )
    counts_df = reference_counts(spark.range(4), [reference])
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(counts_df))
    assert to_multiset(counts_df) == to_multiset([("id", 4, 1, 1)])


def test_skew_join_supports_struct_hot_key_with_non_nullable_field(
    spark, as_on_a_cluster
):
    df = spark.range(20).select(
        struct(xxhash64(col("id") > 0).alias("hash")).alias("k")
    )
    assert skew_join(df, df.distinct(), ["k"], "inner").count() == 20


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_state_lookup_skips_data_outside_lookup_key_ranges(
    spark, store, monkeypatch, broadcast_limit
):
    edge_case_keys = [None, -1, -(2**63), 2**63 - 1]
    keys_df = spark.range(1_000_000).select((col("id") * 7919 % 1_000_000).alias("k"))
    with store.draft() as draft:
        state_df = keys_df.union(make_df(spark, "k bigint", edge_case_keys))
        part = keyed_state.KeyedState(store, ["k"]).write_part(draft, "state", state_df)
    state = keyed_state.KeyedState(store, ["k"], [part])
    monkeypatch.setattr(keyed_state, "BUCKET_BYTES", 0)
    monkeypatch.setattr(keyed_state, "MAX_RANGES", 3)

    def count_scanned_rows(lookup_keys: list) -> int:
        matched_df = state.matching(make_df(spark, "k bigint", lookup_keys))
        assert to_multiset(matched_df) == to_multiset(zip(lookup_keys))
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    no_aqe_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, no_aqe_settings):
        assert (
            500
            < count_scanned_rows([None, -1, 400_000, *range(999_000, 1_000_000, 2)])
            < 150_000
        )
        assert (
            count_scanned_rows(edge_case_keys) < 150_000
            and count_scanned_rows([None]) < 150_000
        )
        assert count_scanned_rows(list(range(0, 1_000_000, 10_001))) > 900_000


def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    groups = ["big", "big", "big", "small", None]
    rows = [
        (rng.choice(groups), n, rng.choice([None, None, n % 17 - 8]))
        for n in range(200)
    ]
    expected = []
    for group, position, value in rows:
        group_rows = [(p, v) for g, p, v in rows if g == group and v is not None]
        sums = (
            sum(v for p, v in group_rows if p < position),
            sum(v for _, v in group_rows),
        )
        expected.append((group, position, value, *sums))
    unsorted_df = make_df(
        spark, "g string, place int, v int", rng.sample(rows, len(rows))
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        result_df = with_running_sums(unsorted_df, "v", ["place"], ["g"])
        assert to_multiset(result_df) == to_multiset(expected)
        assert "hashpartitioning(_range" not in get_physical_plan(result_df)


def test_finds_key_gaps_across_blocks_of_every_size(spark):
    rng = random.Random(1)
    boundaries = [
        sign * 2**bits
        for bits in (0, 15, 16, 17, 31, 32, 33, 48, 49, 62)
        for sign in (1, -1)
    ]
    keys = sorted(
        {boundary + offset for boundary in boundaries for offset in range(-2, 3)}
    )
    parent_keys = rng.sample(keys[3:-3], 25)
    child_keys = rng.choices(keys, k=200)
    gaps = defaultdict(list)
    for key in (key for key in child_keys if key not in parent_keys):
        lower_bound = max(
            (parent for parent in parent_keys if parent < key), default=None
        )
        upper_bound = min(
            (parent for parent in parent_keys if parent > key), default=None
        )
        gaps[lower_bound, upper_bound].append(key)
    reference = Reference("k", make_df(spark, "k bigint", [*parent_keys, None]), "k")
    assert to_multiset(
        orphan_key_gaps(make_df(spark, "k bigint", [*child_keys, None]), reference)
    ) == to_multiset(
        (*bounds, min(orphans), max(orphans), len(set(orphans)), len(orphans))
        for bounds, orphans in gaps.items()
    )


def test_audit_reads_only_key_columns_and_uses_no_joins(spark, sample_dir):
    plan = get_physical_plan(audits.audit(spark, sample_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        *("depot_code", "service_code", "zone_no", "account_no", "parent_account_no"),
        *("valid_from", "shipment_no", "piece_no", "scan_no"),
    }
    assert "Join" not in plan
    # Seven primary keys, plus one foreign key target that is only part of a composite key.
    assert plan.count("Exchange hashpartitioning(value_0") == 8


@pytest.mark.parametrize(
    "job",
    [
        audits.audit,
        diagnosis.error_rates_by_feed,
        diagnosis.fk_failure_patterns,
        diagnosis.orphan_key_gaps,
        foreign_keys.discover_foreign_keys,
        foreign_keys.period_fk_check,
        primary_keys.key_period_overlaps,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
