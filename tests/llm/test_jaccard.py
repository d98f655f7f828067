"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from keywarden.llm import census, jaccard, jobs
from keywarden.llm.jaccard import SimilarityConfig
from tests.helpers import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_similar_pairs(rows, similarity):
    shingle_sets = [make_shingles(row[1], similarity.shingle_words) for row in rows]
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(similarity.threshold))
    ]


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    clusters = [{i} for i in range(len(rows))]
    for left, right, _ in brute_force_similar_pairs(rows, similarity):
        for member in (merged := clusters[left] | clusters[right]):
            clusters[member] = merged
    return [
        (
            row[0],
            len(make_shingles(row[1], similarity.shingle_words)),
            min(
                (rows[member][0] for member in cluster if rows[member][0] is not None),
                default=None,
            ),
        )
        for row, cluster in zip(rows, clusters)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + length, length).split()
        for length in (3, 7, 12, 40, 60, 90)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "uvw", k=rng.randint(0, 2)
            )
        texts.append(words)
    return rng.sample(sorted({" ".join(words) for words in texts}), k=count // 2)


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(0.55, 2)])
def test_similar_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(census, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(census, "BUCKET_FINGERPRINTS", 500)
    rows = make_doc_rows(generate_near_duplicates(1, 400))
    expected = brute_force_similar_pairs(rows, similarity)
    assert len(expected) > 50
    assert to_multiset(
        jaccard.find_similar_pairs(make_corpus(spark, rows), similarity)
    ) == to_multiset(expected)


def test_clusters_match_brute_force_near_threshold(spark, as_on_a_cluster):
    rows = make_doc_rows(generate_near_duplicates(2, 600))
    assert to_multiset(
        jaccard.find_similar_groups(make_corpus(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


def test_clusters_pairs_whose_leader_varies_by_shingle(spark):
    texts = []
    for seed in range(60):
        words = generate_text(seed, 69).split()
        texts += [
            " ".join(words),
            " ".join([*words[:63], *generate_text(-seed - 99, 6).split()]),
        ]
        texts.append(" ".join([*words[6:65], *generate_text(seed + 999, 200).split()]))
    rows = make_doc_rows(texts)
    assert to_multiset(
        jaccard.find_similar_groups(make_corpus(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


def make_edge_case_rows():
    nine_words = generate_text(1, 9)
    texts = [
        nine_words,
        nine_words.rsplit(" ", 1)[0],
        "Two Words",
        "two\twords\n",
        "two words more",
        "É",
        "é",
    ]
    return [*make_doc_rows([*texts, "", generate_text(907, 70)]), *EDGE_CASE_ROWS]


def test_clusters_match_brute_force_on_edge_cases(spark):
    actual = to_multiset(
        jaccard.find_similar_groups(
            with_clashing_columns(make_corpus(spark, make_edge_case_rows()))
        )
    )
    assert actual == to_multiset(brute_force_clusters(make_edge_case_rows()))
    assert {(1, 4, 0), (3, 1, 2), (6, 1, 6), (901, 0, 901), (None, 66, 8)} <= set(
        actual
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_clashing_columns(make_corpus(spark, make_edge_case_rows()))
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [0, 2, 4, 5, 6, 7, 8, 900, 901, 902, 903, 904, 905, 905, None, -908]
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(zip(expected))


def test_empty_input(spark):
    assert jaccard.find_similar_groups(make_corpus(spark, [])).count() == 0


def test_prefix_extends_only_over_rare_shingles():
    rare, frequent = [2] * 20, [5000] * 7
    assert jaccard.choose_prefix_match_count(np.array(rare + frequent), 20, 100) == 1
    assert (
        jaccard.choose_prefix_match_count(
            np.array(rare + [2, 2] + frequent[2:]), 20, 100
        )
        == 3
    )
    assert (
        jaccard.choose_prefix_match_count(np.array(rare + [2] * 7), 20, 100)
        == jaccard.MAX_PREFIX_MATCHES
    )


def test_job_on_sample_data(spark, sample_dir):
    result = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir, jobs.NEAR_DUPLICATE_GROUPS_SQL)
