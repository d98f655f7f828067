"""Test that quality metrics are exact and thresholds are computed per language and source."""

from __future__ import annotations

import re
from collections import Counter

from keywarden.llm import jobs, quality
from keywarden.llm.corpus import read_table
from tests.helpers import assert_matches_sql, to_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\nx\n \n \nx\r\nx",
        "<#> $5 & 7%",
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 400, "ab"),
        generate_text(3, 200_000),
    ]
    texts += [
        f"{generate_text(4, 20)} {generate_text(5, gap_words)} {generate_text(4, 20)}"
        for gap_words in (39, 40)
    ]
    rows = [*make_doc_rows(texts), *EDGE_CASE_ROWS]
    result = quality.evaluate_quality(with_clashing_columns(make_corpus(spark, rows)))
    expected = [
        (row[0], *(metrics := compute_expected_metrics(row[1])), not metrics[-1])
        for row in rows
    ]
    assert to_multiset(result.select("doc_id", *METRIC_COLUMNS, "kept")) == to_multiset(
        expected
    )


def generate_markup_text(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", "| ")


def make_prose_and_markup_rows():
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(200)]
    rows += [(n, generate_markup_text(n), "en", None) for n in range(200, 240)]
    outlier_groups = [("en", "news"), ("en", "tiny"), ("xx", "tiny")]
    return rows + [
        (n, generate_markup_text(n), *group)
        for n, group in enumerate(outlier_groups, 300)
    ]


def test_uses_group_thresholds_with_language_fallback(spark, as_on_a_cluster):
    docs = with_clashing_columns(make_corpus(spark, make_prose_and_markup_rows()))
    result = quality.evaluate_quality(docs)
    rejected = result.filter("NOT kept").select("doc_id", "failed_rules")
    assert to_multiset(rejected) == to_multiset([(300, "symbols"), (301, "symbols")])
    filtered_docs = quality.filter_by_quality(docs, result)
    assert (filtered_docs.columns, filtered_docs.count()) == (docs.columns, 241)


def test_merged_sketches_match_single_batch_thresholds(spark):
    counts = quality.compute_quality_counts(
        make_corpus(spark, make_prose_and_markup_rows())
    )
    sketches = [
        quality.build_sketches(counts.filter(f"doc_id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    merged = quality.compute_thresholds(sketches[0].union(sketches[1]))
    assert to_multiset(merged) == to_multiset(
        quality.compute_thresholds(quality.build_sketches(counts))
    )


def test_empty_input(spark):
    assert quality.evaluate_quality(make_corpus(spark, [])).count() == 0


def test_plan_splits_text_once_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(
        quality.compute_quality_counts(read_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1


def test_job_on_sample_data(spark, sample_dir):
    result = jobs.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result.select("doc_id", *METRIC_COLUMNS), sample_dir, jobs.QUALITY_COUNTS_SQL
    )
    labelled = result.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
