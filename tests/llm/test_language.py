"""Test language identification by training on labelled texts and predicting on held-out texts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, upper

from keywarden.llm import jobs, language
from keywarden.llm.corpus import read_table
from keywarden.llm.language import (
    identify_language,
    filter_by_language,
    fit_language_filters,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages with overlapping alphabets. There are too many for a one-byte bitmask.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrαβγδ一二三"[2 * i :][:5] for i in range(11)}


def make_multilingual_corpus(spark, seeds):
    rows = [
        (n, generate_text(n, 300, alphabet), lang, "web")
        for lang, alphabet in ALPHABETS.items()
        for n in seeds
    ]
    return make_corpus(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_filters(
        make_multilingual_corpus(spark, range(20)).union(
            make_corpus(spark, EDGE_CASE_ROWS[:3])
        )
    )


def test_identifies_held_out_texts_ignoring_case(spark, model):
    assert sorted(model.languages) == sorted(ALPHABETS)
    held_out = make_multilingual_corpus(spark, [100, 101]).withColumn(
        "text", upper("text")
    )
    for row in identify_language(held_out, model).collect():
        assert row.lang_pred == row.lang and 0.8 < row.score <= 1


def test_scores_are_corrected_for_filter_false_positives(spark):
    rows = [
        (1, generate_text(1, 3000, "abcdefgh"), "crowded", ""),
        (2, generate_text(2, 300, "xy"), "sparse", ""),
    ]
    small_model = fit_language_filters(
        make_corpus(spark, rows), orders=[3], slot_bits=10
    )
    assert small_model.false_positive_rates[0] > 0.5
    unknown_text = generate_text(3, 700, "ijklmnopqrstuvw")
    docs = make_corpus(
        spark,
        make_doc_rows([f"{unknown_text} {generate_text(4, 300, 'xy')}", unknown_text]),
    )
    mixed, unknown = identify_language(docs, small_model).orderBy("doc_id").collect()
    assert (mixed.lang_pred, mixed.score) == ("sparse", pytest.approx(0.3, abs=0.05))
    assert unknown.score < 0.1


def test_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *make_doc_rows(["12 + 3 = 😀́", "a"])])
    )
    result = identify_language(docs.withColumn("score", lit("old")), model)
    assert result.columns == [*docs.columns, "score", "lang_pred"]
    assert result.count() == docs.count()
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_scores_are_independent_of_chunk_size(spark, model, monkeypatch):
    docs = make_corpus(
        spark,
        make_doc_rows(
            [generate_text(1, 300), "", generate_text(2, 900, ALPHABETS["l3"] + "z")]
        ),
    )
    expected = to_multiset(identify_language(docs, model))
    monkeypatch.setattr(language, "_POINTS_AT_ONCE", 7)
    assert to_multiset(identify_language(docs, model)) == expected


def test_ties_resolve_to_most_frequent_language(spark, model):
    prediction = identify_language(
        make_corpus(spark, make_doc_rows(["жж"])), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (model.languages[0], 0)


def test_filter_keeps_only_requested_languages(spark, model):
    texts = [
        generate_text(1, 50, ALPHABETS["l0"]),
        generate_text(1, 50, ALPHABETS["l9"]),
        "жук " * 9,
        "1",
        None,
    ]
    docs = with_clashing_columns(make_corpus(spark, make_doc_rows(texts)))
    assert filter_by_language(docs, model).columns == docs.columns
    assert to_multiset(filter_by_language(docs, model).select("doc_id")) == to_multiset(
        [(0,), (1,)]
    )
    assert to_multiset(
        filter_by_language(docs, model, languages=["l9"]).select("doc_id")
    ) == to_multiset([(1,)])


def test_empty_training_set(spark):
    untrained = fit_language_filters(make_corpus(spark, []))
    assert identify_language(make_corpus(spark, []), untrained).count() == 0
    assert (
        identify_language(make_corpus(spark, make_doc_rows(["a"])), untrained)
        .first()
        .lang_pred
        == "und"
    )


def test_job_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out = (
        jobs.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    match_counts = to_multiset(held_out.select(col("lang") == col("lang_pred")))
    assert match_counts[(True,)] > max(0.97 * match_counts.total(), 150)
