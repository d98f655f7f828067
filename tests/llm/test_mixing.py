"""Test that source mixing meets its targets and samples documents without bias."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from keywarden.llm import jobs, mixing
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns


def make_sized_doc_rows(sizes_by_source):
    sizes = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes)
    ]


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == row.size * row.copies <= 2 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            r.size for r in rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = make_corpus(
        spark, make_sized_doc_rows({"B": [10], "a": [100], "é": [290], None: [600]})
    )
    plan = mixing.plan_mix(docs, (5, 2, 1), 1.5).collect()
    # B and a are capped at 20 and 200 of the 1,500-word budget. The remainder is split 1:5.
    expected = {"B": 20, "a": 200, "é": 1280 / 6, None: 1280 * 5 / 6}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    rng = random.Random(0)
    sizes = {
        "hot": rng.choices(range(20), k=3000),
        "cold": [7] * 900,
        "unweighted": [5],
    }
    docs = make_corpus(spark, make_sized_doc_rows(sizes))
    weights = make_df(
        spark, "source string, weight double", [("hot", 0.8), ("cold", 0.2), ("x", 1.0)]
    )
    plan = mixing.plan_mix(docs, weights).collect()
    assert_near_targets(plan)
    assert [row.taken for row in plan if row.source == "unweighted"] == [0]
    assert to_multiset(mixing.plan_mix(docs.repartition(7), weights)) == to_multiset(
        plan
    )


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    capacities = [10, 200, 30, 5, 80]
    masses = [1, 100, 27, 2, 20]
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            mixing.pivotal_sample(masses, capacities, rng.random(5))
            for _ in range(20_000)
        ]
    )
    assert (samples.sum(axis=1) == sum(masses)).all()
    assert (((samples > 0) & (samples < capacities)).sum(axis=1) <= 1).all()
    assert samples.mean(axis=0) / capacities == pytest.approx(
        np.divide(masses, capacities), abs=0.015
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    plan = mixing.plan_mix(docs, [1], budget_share=5)
    assert plan.count() == len(EDGE_CASE_ROWS) - 1
    assert_near_targets(plan.collect())
    mix = mixing.apply_mix(docs, plan)
    assert mix.columns == [*docs.columns, "copy_no"]
    expected = [
        (doc_id, copy_no)
        for doc_id in (903, 904, 905, 905, None, -908)
        for copy_no in (1, 2)
    ]
    assert to_multiset(mix.select("doc_id", "copy_no")) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_corpus_without_words(spark, rows):
    plan = mixing.plan_mix(make_corpus(spark, rows), (5, 2, 1))
    assert to_multiset(plan.select("size", "target", "taken")) == to_multiset(
        [(0, 0.0, 0)] * len(rows)
    )


def test_job_on_sample_data(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).collect()
    assert_near_targets(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
