"""Evaluate the models on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from statistics import mean, median

import pytest
from pyspark.sql.functions import col

from keywarden.jobs import learning
from keywarden.learning import classifier, rules, triage
from tests.helpers import assert_matches_sql, to_multiset, make_df

LEARNERS = [
    (learning.learn_key_roles, learning.KEY_ROLE_LABELS_SQL, ["predicted"]),
    (learning.learn_orphan_recovery, learning.ORPHAN_LABELS_SQL, ["probability"]),
    (learning.learn_copy_or_collision, learning.PAIR_LABELS_SQL, ["probability"]),
    (
        learning.learn_batch_anomalies,
        learning.DAILY_COUNTS_SQL,
        ["expected_share", "score", "is_anomaly"],
    ),
]


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_auc(predictions):
    negative_scores = sorted(score for label, score in predictions if not label)
    ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for label, score in predictions
        if label
    ]
    return mean(ranks) / (2 * len(negative_scores))


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "labels", "learnt"), LEARNERS, ids=[job.__name__ for job, *_ in LEARNERS]
)
def test_every_row_has_expected_label_and_a_prediction(
    spark, request, data, job, labels, learnt
):
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.dropna(subset=learnt).drop(*learnt), data_dir, labels)


def test_key_role_model_generalizes_to_held_out_tables(spark, sample_dir):
    test_df = learning.learn_key_roles(spark, sample_dir).filter("split = 'test'")
    confusion_matrix = to_multiset(test_df.select("label", "predicted"))
    role_counts = Counter(role for pair in confusion_matrix.elements() for role in pair)
    assert (
        mean(
            2 * confusion_matrix[role, role] / role_counts[role]
            for role in ("pk", "fk", "none")
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (learning.learn_orphan_recovery, "recovered"),
        (learning.learn_copy_or_collision, "same_entity"),
    ],
)
def test_held_out_auc_meets_threshold(spark, large_dir, job, outcome):
    test_df = job(spark, large_dir).filter("split = 'test'")
    assert compute_auc(test_df.select(outcome, "probability").collect()) >= 0.85


def make_examples_df(spark, rows):
    df = make_df(spark, "split string, colour string, good boolean", rows)
    return df.select("*", classifier.build_features({"colour": col("colour")}))


def test_saved_model_is_fitted_on_training_split_only(spark, store):
    train_rows = [("train", "green", True), ("train", None, False)] * 20
    flipped_test_rows = [("test", "green", False), ("test", None, True)] * 100
    triage.fit_outcome(
        make_examples_df(spark, train_rows + flipped_test_rows), "good", store
    )
    scored_df = triage.predict_outcome(
        classifier.load_model(store), make_examples_df(spark, flipped_test_rows[:2])
    )
    probabilities = dict(scored_df.select("colour", "probability").collect())
    assert probabilities["green"] > 0.9 and probabilities[None] < 0.1


def test_single_class_training_set_gives_constant_probability(spark, store):
    df = make_examples_df(
        spark, [("train", "green", True), ("train", "red", True), ("test", "x", False)]
    )
    scored_df = triage.predict_outcome(triage.fit_outcome(df, "good", store), df)
    assert to_multiset(scored_df.select("probability")) == to_multiset([[0.5]] * 3)


def test_anomaly_detection_flags_incidents_with_few_false_positives(
    spark, large_dir, store
):
    batches = learning.learn_batch_anomalies(spark, large_dir, store.path).collect()
    error_rates = defaultdict(list)
    for batch in batches:
        error_rates[batch.feed].append(batch.failing_rows / batch.row_count)
    baselines = {feed: median(rates) for feed, rates in error_rates.items()}
    assert to_multiset(
        store.latest("baselines").select("feed", "expected_share")
    ) == to_multiset(baselines.items())
    flagged_counts = Counter()
    for batch in batches:
        error_rate = batch.failing_rows / batch.row_count
        baseline = baselines[batch.feed]
        is_incident = batch.row_count >= 100 and error_rate > max(
            3 * baseline, baseline + 0.15
        )
        assert is_incident <= batch.is_anomaly <= (error_rate > baseline)
        flagged_counts[is_incident] += batch.is_anomaly
    assert flagged_counts[True] >= 5 and flagged_counts[False] <= len(batches) / 10


def test_learns_exactly_the_injected_rules_in_order(spark):
    def get_failure_count(feed, place):
        return 60 if feed == "o'ld" else 90 if (feed, place) == ("new", None) else 2

    feeds = ["o'ld", "new", "web", "app"]
    places = [None, *map(str, range(9))]
    rows = [
        (*key, 100, get_failure_count(*key[:2]))
        for key in product(feeds, places, [False, True])
    ]
    schema = (
        "feed string, place string, held boolean, row_count bigint, failing_rows bigint"
    )
    counts_df = make_df(spark, schema, rows)
    learned_rules = rules.learn_rules(counts_df.filter("NOT held"), ["feed", "place"])
    metrics_df = rules.evaluate_rules(counts_df, learned_rules, col("held"))
    assert to_multiset(
        metrics_df.select("rule_no", "rule", "row_count", "held_out_share")
    ) == to_multiset(
        [
            (1, "feed = 'o\\'ld'", 2000, 0.6),
            (2, "feed = 'new' AND place IS NULL", 200, 0.9),
            (3, "otherwise", 5800, 0.02),
        ]
    )
    assert counts_df.filter(str(learned_rules[0])).count() == 20


def test_rules_explain_most_failing_scans_and_generalize_to_held_out_rows(
    spark, large_dir
):
    *learned_rules, default_rule = (
        learning.learn_error_rules(spark, large_dir).orderBy("rule_no").collect()
    )
    assert learned_rules[-1].explained_share > 0.5
    assert sum(rule.row_count for rule in learned_rules) < default_rule.row_count
    assert all(
        rule.held_out_share > 2 * default_rule.held_out_share for rule in learned_rules
    )


def test_empty_input_produces_no_rules(spark, empty_dir):
    assert learning.learn_error_rules(spark, empty_dir).isEmpty()
