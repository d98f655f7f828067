"""Test the operators on data skewed by one heavily duplicated text, using only shuffle joins."""

from __future__ import annotations

import pytest

from keywarden.llm.boilerplate import remove_boilerplate
from keywarden.llm.decontamination import find_leaks
from keywarden.llm.jaccard import drop_near_duplicates
from keywarden.llm.mixing import apply_mix, plan_mix
from keywarden.llm.quality import evaluate_quality, filter_by_quality
from keywarden.llm.repeats import remove_repeats_from_text
from keywarden.llm.secret_scan import SecretModel, redact_secrets, scan_secrets
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# This is a fake credential used only for testing.
HOT_TEXT = "sign in with token=9f3a61c07be24d58"
NUM_COPIES = 20
OTHER_TEXTS = [generate_text(seed, 60) for seed in range(20)]


@pytest.fixture
def docs(spark):
    duplicate_rows = [(None, HOT_TEXT, None, None), (7, HOT_TEXT, "en", "news")] * (
        NUM_COPIES // 2
    )
    return with_clashing_columns(
        make_corpus(spark, make_doc_rows(OTHER_TEXTS) + duplicate_rows)
    )


def assert_texts(result, *extra_texts: str) -> None:
    assert to_multiset(result.select("text")) == to_multiset(
        zip([*OTHER_TEXTS, *extra_texts])
    )


def test_boilerplate(docs):
    assert_texts(remove_boilerplate(docs, min_sites=2), *[""] * NUM_COPIES)


def test_repeats(docs):
    assert_texts(remove_repeats_from_text(docs, min_bytes=30), *[""] * NUM_COPIES)


def test_near_duplicates(docs):
    assert_texts(drop_near_duplicates(docs), HOT_TEXT)


def test_quality(docs):
    assert_texts(filter_by_quality(docs, evaluate_quality(docs)))


def test_secrets(docs):
    findings = scan_secrets(docs, SecretModel(("word",), ("1",)))
    assert_texts(
        redact_secrets(docs, findings), *["sign in with token=[SECRET]"] * NUM_COPIES
    )


def test_leaks(spark, docs):
    leaks = find_leaks(
        docs, make_df(spark, "item_id int, text string", [(1, HOT_TEXT)])
    )
    assert to_multiset(leaks) == to_multiset(
        [(None, 1, 0), (7, 1, 0)] * (NUM_COPIES // 2)
    )


def test_mixing(docs):
    assert_texts(
        apply_mix(docs, plan_mix(docs, [1], budget_share=2, max_repeats=1)),
        HOT_TEXT,
        HOT_TEXT,
    )
