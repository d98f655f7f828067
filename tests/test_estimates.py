"""Estimates match the exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from keywarden import Reference, TableKeys
from keywarden.jobs import estimates, primary_keys, sql
from keywarden.operators import bloom, sketches
from keywarden.plans.incremental import estimate_load
from tests.helpers import to_multiset, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scan_values(data_dir):
    """Return child and parent row counts by foreign key of the scans table and value, including null."""
    query = f"SELECT fk_column, fk_value, count(*), parent_rows FROM ({sql.SCAN_REFERENCES})"
    counts_by_column = {"shipment_no": {}, "account_no": {}, "depot_code": {}}
    for fk_column, fk_value, *counts in run_sql(data_dir, f"{query} GROUP BY ALL")[1]:
        counts_by_column[fk_column][fk_value] = counts
    return counts_by_column


def test_entity_errors(spark, data_dir):
    _, exact_rows = run_sql(data_dir, primary_keys.ENTITY_ERROR_COUNTS_SQL)
    exact_counts = {name: counts for name, *counts in exact_rows}
    results = estimates.approx_entity_errors(spark, data_dir).collect()
    assert len(results) == 3
    for row in results:
        row_count, null_count, duplicate_count, _ = exact_counts[row.table_name]
        assert (row.row_count, row.null_rows) == (row_count, null_count)
        assert row.distinct_keys == pytest.approx(
            row_count - duplicate_count, rel=0.005, abs=2
        )
        assert 0 <= row.surplus_estimate == row_count - row.distinct_keys


def test_merges_sketches_across_large_loads(spark, store):
    schema = [TableKeys("t", ("id",))]
    for load_id, start in [("a", 0), ("b", 1_000_000), ("b", 1_000_000)]:
        tables = {"t": spark.range(start, start + 2_000_000)}
        merged = estimate_load(tables, load_id, schema, store).first()
    assert merged.row_count == 4_000_000
    assert merged.distinct_keys == pytest.approx(3_000_000, rel=0.005)


def test_orphan_screen(spark, data_dir, scan_values):
    detected = defaultdict(dict)
    for fk_column, fk_value, row_count in estimates.approx_orphan_screen(
        spark, data_dir
    ).collect():
        detected[fk_column][fk_value] = row_count
    for fk_column, value_counts in scan_values.items():
        orphans = {
            v: n
            for v, (n, parent_count) in value_counts.items()
            if v is not None and not parent_count
        }
        assert detected[fk_column].items() <= orphans.items()
        assert len(orphans) - len(detected[fk_column]) <= 1


@pytest.mark.parametrize("broadcast_limit", [0, bloom.MAX_BROADCAST_BLOCKS])
def test_bloom_filter_at_capacity_misses_few_orphans_and_flags_no_valid_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", broadcast_limit)
    key_filter = bloom.build_key_filter(spark.range(100_000), "id")
    child_df = spark.range(50_000, 200_000).selectExpr("int(id) AS ref")
    orphans_df = bloom.screen_missing_values(child_df, "ref", key_filter)
    min_orphan, orphan_count = orphans_df.selectExpr(
        "min(int(fk_value))", "count(*)"
    ).first()
    assert min_orphan >= 100_000 and orphan_count >= 99_900


def test_sampled_audit(spark, data_dir, scan_values):
    results = estimates.sampled_fk_audit(spark, data_dir).collect()
    assert len(results) == 3 and len({row.sample_rows for row in results}) == 1
    for row in results:
        counts = scan_values[row.fk_column].values()
        assert row.row_count == sum(n for n, _ in counts)
        expected_sample_size = 0.05 * row.row_count
        assert (
            abs(row.sample_rows - expected_sample_size)
            <= 5 * math.sqrt(expected_sample_size) + 1
        )
        if not row.sample_rows:
            assert row.error_rate is None
            continue
        exact_rate = (
            100
            * sum(n for n, parent_count in counts if parent_count != 1)
            / row.row_count
        )
        margin = (
            5 * math.sqrt(exact_rate * (100 - exact_rate) / row.sample_rows)
            + 200 / row.sample_rows
        )
        assert abs(row.error_rate - exact_rate) <= margin


def test_hot_keys(spark, data_dir, scan_values):
    results = estimates.approx_hot_keys(spark, data_dir).collect()
    for fk_column, value_counts in scan_values.items():
        total_rows = sum(n for n, _ in value_counts.values())
        hot_keys = {row.fk_value: row for row in results if row.fk_column == fk_column}
        assert {v for v, (n, _) in value_counts.items() if n >= 0.01 * total_rows} - {
            None
        } <= set(hot_keys)
        for fk_value, row in hot_keys.items():
            child_count, parent_count = value_counts[fk_value]
            assert (
                fk_value is not None
                and child_count >= 0.005 * total_rows
                and row.parent_rows == parent_count
            )
            assert abs(row.estimated_rows - child_count) <= 0.005 * total_rows


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    child_df = spark.range(500_000).selectExpr(
        "if(id BETWEEN 7000 AND 11999, -1, id) AS k"
    )
    (hot_key,) = sketches.frequent_values(
        child_df, [Reference("k", spark.range(9), "id")]
    ).collect()
    assert (hot_key.fk_value, hot_key.parent_rows) == ("-1", 0)
    assert hot_key.estimated_rows == pytest.approx(5000, abs=500)


def test_fanout_quantiles(spark, data_dir, scan_values):
    results = estimates.approx_fanout_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in results) == to_multiset(
        (c, p) for c in scan_values for p in (50, 90, 99)
    )
    for fk_column, percentile, fanout in results:
        exact_fanouts = [
            n
            for fk_value, (n, _) in scan_values[fk_column].items()
            if fk_value is not None
        ]
        assert fanout in (exact_fanouts or [None])
        assert 100 * sum(n <= fanout for n in exact_fanouts) >= (
            percentile - 0.5
        ) * len(exact_fanouts)
        assert 100 * sum(n < fanout for n in exact_fanouts) <= (percentile + 0.5) * len(
            exact_fanouts
        )


def test_key_overlap(spark, data_dir):
    results = estimates.approx_key_overlap(spark, data_dir).collect()
    assert Counter(row.key_column for row in results) == {
        "account_no": 6,
        "shipment_no": 3,
    }
    for row in results:
        left_keys, right_keys = (
            set(run_sql(data_dir, f"SELECT {row.key_column} FROM {table}")[1])
            - {(None,)}
            for table in (row.left_table, row.right_table)
        )
        assert row.left_table < row.right_table
        assert row.left_values == pytest.approx(len(left_keys), rel=0.03)
        assert row.right_values == pytest.approx(len(right_keys), rel=0.03)
        assert abs(row.shared_values - len(left_keys & right_keys)) <= 0.05 * len(
            left_keys | right_keys
        )


def test_key_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    tables = {"a": spark.range(600_000), "b": spark.range(400_000, 900_000)}
    overlap = sketches.estimate_overlaps(
        sketches.value_summaries(tables, {"id": ["a", "b"]})
    ).first()
    assert tuple(overlap[3:]) == pytest.approx((600_000, 500_000, 200_000), rel=0.03)
