"""Test benchmark leak detection against a full dynamic programming edit distance."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keywarden.llm import jobs
from keywarden.llm.corpus import read_table
from keywarden.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    normalized,
    substring_edit_distance,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply up to ``num_edits`` random character insertions, deletions or substitutions."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
    return "".join(chars)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(0.25, shard_chars=400), MatchConfig(0.0)]
)
def test_finds_leaks_only_within_max_edit_distance(spark, matching):
    rng = random.Random(0)
    items = [
        generate_text(num_words, num_words, "abcé")
        for num_words in (5, 8, 13, 22, 40, 45)
    ]
    texts = []
    for seed in range(120):
        item = rng.choice(items)
        num_edits = rng.randint(0, int(len(item) * matching.error_rate * 2.5) + 1)
        padding = generate_text(seed, rng.choice([0, 20]), "abcé")
        texts.append(f"{padding}{add_typos(item, num_edits, rng)}{padding}")
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, normalized(text)))
        <= int(len(item) * matching.error_rate)
    ]
    docs = make_corpus(spark, make_doc_rows(texts))
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    assert 20 < len({doc_id for doc_id, *_ in expected}) < 110
    assert to_multiset(find_leaks(docs, benchmark, matching)) == to_multiset(expected)
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs, benchmark, matching).collect()
    }
    assert clean_ids == set(range(120)) - {doc_id for doc_id, *_ in expected}


def test_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 30)
    suffix = EDGE_CASE_ROWS[3][1][-150:]
    texts = [item.upper().replace(" ", " \n "), item[:80], item[80:]]
    items = [(1, item), (1, item), (None, suffix), (3, None), (4, "a"), (5, "x" * 40)]
    items.append((6, generate_text(905, 80)))
    docs = with_clashing_columns(
        make_corpus(spark, [*make_doc_rows(texts), *EDGE_CASE_ROWS])
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    expected = [(0, 1, 0), (903, None, 0), (904, 5, 0), (905, 6, 0), (905, 6, 0)]
    assert to_multiset(find_leaks(docs, benchmark)) == to_multiset(expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert (clean_docs.columns, clean_docs.count()) == (docs.columns, docs.count() - 5)


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_corpus(spark, []),
            make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 30))]),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_corpus(spark, EDGE_CASE_ROWS), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 0
    )


def test_job_on_sample_data(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir, t).collect() for t in ("documents", "benchmark")
    )
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    leaks = jobs.benchmark_leaks(spark, sample_dir).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, row.item_id) for row in leaks
    }
    texts, patterns = (
        {row[0]: normalized(row.text) for row in rows} for rows in (docs, items)
    )
    for doc_id, item_id, distance in leaks:
        assert distance == reference_edit_distance(patterns[item_id], texts[doc_id])
