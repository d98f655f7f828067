"""Large aggregations scale their task count with the number of groups without changing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import combinations
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from keywarden.model import TableKeys
from keywarden.operators.census import key_frequencies
from keywarden.operators.checks import entity_error_count
from keywarden.operators.discovery import candidate_keys
from keywarden.operators.grouping import TASK_GROUPS_SETTING, aggregate_by
from keywarden.operators.skew import HOT_KEY_ROWS_SETTING
from keywarden.plans.inference import audit_undeclared
from tests.helpers import to_multiset, settings


def run_with_max_task_count(
    spark, action: Callable[[], Counter]
) -> tuple[Counter, int]:
    """Run an action and return its result and the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("hot_rows", [20_000, 10], ids=["plain leader", "hot leader"])
def test_candidate_keys_limits_groups_per_task(spark, hot_rows):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "nullif(id % 101, 0) AS a", "id % 37 AS b", "id % 3 AS c"
    )
    rows, expected = df.collect(), []
    for key in (key for size in (1, 2, 3) for key in combinations("abc", size)):
        values = [tuple(row[name] for name in key) for row in rows]
        nulls = sum(None in value for value in values)
        duplicates = len(values) - len(set(values))
        expected.append(
            (",".join(key), nulls, duplicates, len(key) == 3, len(key) == 3)
        )
    with settings(spark, {TASK_GROUPS_SETTING: 200, HOT_KEY_ROWS_SETTING: hot_rows}):
        actual, max_tasks = run_with_max_task_count(
            spark, lambda: to_multiset(candidate_keys(df, df.columns))
        )
    assert actual == to_multiset(expected)
    assert max_tasks >= (4000 + 101 * 37) / 200


@pytest.mark.parametrize(
    "key",
    [
        "if(id < 300, NULL, id % 500)",
        "struct(if(id < 300, 0, id), nullif(id % 2, 0))",
        "CASE id % 9 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN double('NaN') ELSE id END",
        "collate(CASE WHEN id = 0 THEN 'A' WHEN id < 300 THEN 'a' ELSE hex(id) END, 'UTF8_LCASE')",
        "map(1, id % 500)",
    ],
    ids=["null", "struct", "double", "collated", "map"],
)
def test_aggregate_by_matches_plain_group_by(spark, key):
    df = spark.range(1000).selectExpr("id", f"{key} AS k")
    agg_exprs = F.min("id"), F.sum("id"), count("*")
    with settings(spark, {TASK_GROUPS_SETTING: 100, HOT_KEY_ROWS_SETTING: 20}):
        actual = to_multiset(aggregate_by(df, ["k"], *agg_exprs).drop("k"))
    assert actual == to_multiset(df.groupBy("k").agg(*agg_exprs).drop("k"))


@pytest.mark.parametrize("size", [6_000, 30_000])
def test_key_frequencies_limits_groups_per_task_as_tables_grow(spark, size):
    child_df = spark.range(size).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1 END"
    )
    with settings(spark, {TASK_GROUPS_SETTING: 500, HOT_KEY_ROWS_SETTING: 200}):
        frequencies_df = key_frequencies(
            {"own": spark.range(size), "child": child_df}, ["k"]
        )
        rows = frequencies_df.withColumn("task", spark_partition_id()).collect()
    expected = [(n, 1, size // 3 if n == 1 else int(n % 3 == 0)) for n in range(size)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        [*expected, (None, 0, size // 3)]
    )
    assert max(Counter(row.task for row in rows).values()) < 1.5 * 500


def test_key_frequencies_with_hot_keys_can_be_joined_on_key(spark, as_on_a_cluster):
    df = spark.range(1000).selectExpr("greatest(id, 300) AS k")
    cores = spark.sparkContext.defaultParallelism
    with settings(
        spark, {TASK_GROUPS_SETTING: 400, "spark.sql.shuffle.partitions": cores}
    ):
        joined_df = key_frequencies({"n": df}, ["k"]).join(
            spark.range(299, 302).toDF("k"), "k"
        )
        assert to_multiset(joined_df) == to_multiset([(300, 301), (301, 1)])


def test_entity_error_count_limits_groups_per_task(spark):
    tables = {
        "t": spark.range(0, 12_000, 1, 2).selectExpr("nullif(id % 10000, 0) AS k")
    }
    with settings(spark, {TASK_GROUPS_SETTING: 200}):
        counts_df = entity_error_count(tables, [TableKeys("t", ("k",))])
        actual, max_tasks = run_with_max_task_count(
            spark, lambda: to_multiset(counts_df)
        )
    assert actual == to_multiset([("t", 12_000, 2, 2000, 2002)])
    assert max_tasks >= 0.8 * 10_000 / 200


def test_audit_undeclared_limits_groups_per_task(spark, store):
    tables = {
        "orders": spark.range(0, 2000, 1, 2).selectExpr("id AS order_no"),
        "lines": spark.range(0, 4000, 1, 2).selectExpr(
            "100 + id DIV 2 AS order_no", "id % 2 AS line_no"
        ),
    }
    with settings(spark, {TASK_GROUPS_SETTING: 200}):
        report, max_tasks = run_with_max_task_count(
            spark, lambda: to_multiset(audit_undeclared(tables, store))
        )
    assert report == to_multiset([("orders", 0.0, 0.0, "Y"), ("lines", 0.0, 5.0, "N")])
    assert max_tasks >= (2000 + 4000) / 200
