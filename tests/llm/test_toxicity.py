"""Weak supervision estimates labeling function accuracy and scores held-out texts accurately."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from keywarden.llm import jobs
from keywarden.llm.corpus import read_table
from keywarden.llm.label_model import fit_label_model
from keywarden.llm.lexicon import count_terms
from keywarden.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.25, 0.7], [0.8, 0.7, 0.75, 0.5, 0.5, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    correlated_votes = votes[:, [4, 4]] ^ (rng.random((len(y_true), 2)) < 0.02)
    votes, signs = np.hstack([votes, correlated_votes]).astype(int), np.array(
        [1, 1, 1, 1, 1, -1, 1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, signs, np.full(len(counts), np.nan))

    true_accuracies = [
        (y_true[lf_votes > 0] == (sign > 0)).mean()
        for lf_votes, sign in zip(votes.T, signs)
    ]
    assert model.accuracies(signs) == pytest.approx(true_accuracies, abs=0.05)
    assert model.correlations()[4, 6] > 0.9 and abs(model.correlations()[0, 1]) < 0.1
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.96
    assert ((votes @ signs > 0) == y_true).mean() < 0.85


def test_word_matching_multiple_terms_counts_once():
    texts = pa.array(["Fool, FOOLISH food!", ""])
    matches, _ = count_terms(texts, pa.array(["fool", "fool*", "foolis*"]))
    assert matches.counts.tolist() == [1, 2, 1]
    assert matches.hits(np.ones(3, bool)).tolist() == [2, 0]


def make_toxic_corpus(spark, make_toxic_word):
    """Build a corpus of 600 texts, every tenth with injected toxic words, plus the edge-case rows."""
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randint(20, 200)).split()
        words += [
            make_toxic_word(rng) for _ in range(0 if doc_id % 10 else rng.randint(2, 5))
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    return with_clashing_columns(
        make_corpus(spark, [*make_doc_rows(texts), *EDGE_CASE_ROWS])
    )


def assert_flags_every_tenth(docs_df, model):
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "score"]
    rows = scored_df.select("doc_id", "score").collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.7} == set(range(0, 600, 10))


def test_trains_without_labels(spark):
    docs_df = make_toxic_corpus(
        spark, lambda rng: rng.choice(["Idiot!", "scum", "moron", "vile"])
    )
    model = train_toxicity(docs_df)
    assert_flags_every_tenth(docs_df, model)
    assert model.accuracies()["insult"] > 0.95
    toxic_suffix_df = make_corpus(
        spark, make_doc_rows([f"{generate_text(1, 20_000)} stupid worthless loser"])
    )
    assert score_toxicity(toxic_suffix_df, model).first().score >= 0.7


def test_learns_unknown_stem_from_labels(spark):
    docs_df = make_toxic_corpus(
        spark, lambda rng: f"zwork{generate_text(rng.random(), 1)}"
    )
    labels = [(n, int(n % 10 == 0)) for n in range(300)] + [
        (None, 1),
        (301, None),
        (900, 0),
    ] * 2
    model = train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=250
    )
    assert_flags_every_tenth(docs_df, model)


def test_labels_override_built_in_term(spark):
    docs_df = make_toxic_corpus(spark, lambda rng: "vile")
    model = train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(300)])
    )
    assert score_toxicity(docs_df, model).filter("score > 0.1").count() == 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_are_low_without_toxic_training_examples(spark, rows):
    docs_df = make_corpus(spark, rows)
    scored_rows = score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, []))
    ).collect()
    assert len(scored_rows) == len(rows) and all(row.score < 0.1 for row in scored_rows)


def test_job_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = to_multiset(labeled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    ), confusion_matrix


@pytest.mark.parametrize("scale", [1, 1000])
def test_rare_pattern_of_positive_votes_is_classified_positive(scale):
    # Labeling functions, in order: four lexicons, five patterns, five on hit counts, two on absence of hits.
    pattern_counts = {
        "0000000000000011": 230336,
        "1100000001111100": 11936,
        "0000000001111100": 7909,
        "0000000001110100": 2233,
        "1100000001110100": 2161,
        "0100000001110100": 567,
        "1000000001110100": 526,
        "1000000001111100": 293,
        "0100000001111100": 250,
        "1100000001111000": 75,
        "0000000001111000": 68,
        "1100100001111100": 36,
        "0001000000000011": 7,
        "1000000001111000": 6,
        "0100000001111000": 3,
        "1000100001111100": 2,
        "1100100001110100": 1,
        "1101000001111100": 1,
    }
    votes = np.array([list(map(int, pattern)) for pattern in pattern_counts])
    counts = scale * np.array(list(pattern_counts.values()))
    signs = np.array([1, 1, 1, -1] + [1] * 10 + [-1, -1])
    model = fit_label_model(votes, counts, signs, np.full(len(counts), np.nan))
    assert (model.posterior(votes[votes @ signs >= 4]) > 0.9).all()
    assert (model.posterior(votes[votes @ signs < 0]) < 0.1).all()
