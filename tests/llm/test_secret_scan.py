"""Test that the random forest separates secrets from false positives. All credentials are fake."""

from __future__ import annotations

import random
import re
import string

import pytest

from keywarden.llm import secret_scan
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)

DICTIONARY = generate_text(0, 60, string.ascii_lowercase).split()


def generate_findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings where each negative differs from a positive in one feature group."""
    rng = random.Random(seed)

    def generate_token(alphabet: str = "0123456789abcdef", length: int = 32) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def generate_finding() -> tuple:
        joined_words = "".join(
            rng.choices([word for word in DICTIONARY if len(word) > 5], k=6)
        )[:32]
        candidate, path, prefix, is_secret = rng.choice(
            [
                (generate_token(), "app/main.py", "token=", True),
                (generate_token(), "app/main.py", "commit=", False),
                (generate_token(), "tests/main.py", "token=", False),
                ("".join(sorted(generate_token())), "app/main.py", "token=", False),
                (generate_token(length=200), "app/main.py", "token=", False),
                (generate_token(string.ascii_lowercase), None, "password=", True),
                (joined_words, None, "password=", False),
            ]
        )
        return (
            candidate,
            path,
            f"{generate_text(rng.random(), 3)} {prefix}",
            " and so on",
            is_secret,
        )

    return [generate_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "a", "b", "c", True), ("abc", None, None, None, None)]
    return secret_scan.train_secret_model(
        make_df(spark, FINDINGS_SCHEMA, generate_findings(1, 1500) + invalid_rows),
        DICTIONARY,
    )


def test_classifies_held_out_findings(spark, model):
    held_out = generate_findings(2, 500)
    rows = [
        (n, f"{before}{value}{after}", "en", path)
        for n, (value, path, before, after, _) in enumerate(held_out)
    ]
    findings = secret_scan.scan_secrets(make_corpus(spark, rows), model)
    assert not re.search("Python|Arrow|UDF", get_physical_plan(findings))
    is_correct = [
        row.is_secret == held_out[row.doc_id][-1] for row in findings.collect()
    ]
    assert len(is_correct) == 500 and sum(is_correct) >= 490


def test_offsets_and_redaction_with_edge_case_rows(spark, model):
    secret = "9f3c1a7e5b2d80c4e6a1f7b39d5c2e08"
    checksum = "5d2e8a1c7f4b90e3a6d1c8f25b7e3a94"
    text = f"é😀 token={secret}\n{generate_text(1, 9000)} commit={checksum} {generate_text(2, 20)} token={secret}"
    rows = [(None, text, "en", "app"), (None, text, "en", "app"), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(make_corpus(spark, rows))
    findings = secret_scan.scan_secrets(docs, model)
    assert to_multiset(
        findings.select("start", "length", "preview", "is_secret")
    ) == to_multiset(
        [
            (9, 32, "9f3...", True),
            (text.index(checksum), 32, "5d2...", False),
            (len(text) - 32, 32, "9f3...", True),
        ]
    )
    redacted = secret_scan.redact_secrets(docs, findings)
    assert redacted.columns == docs.columns
    expected = [(row[1] and row[1].replace(secret, "[SECRET]"),) for row in rows]
    assert to_multiset(redacted.select("text")) == to_multiset(expected)


def test_candidate_extraction_rules(spark):
    text = f'a = "12345678" b=1234567 Incomprehensibilities camelCaseIdentifier {"A1" * 50_000}=='
    candidates = (
        secret_scan.find_candidates(make_corpus(spark, make_doc_rows([text])))
        .orderBy("start")
        .collect()
    )
    assert [row.candidate for row in candidates] == [
        "12345678",
        "camelCaseIdentifier",
        text[-100_002:],
    ]


def test_untrained_model_flags_all_candidates(spark):
    untrained = secret_scan.train_secret_model(make_df(spark, FINDINGS_SCHEMA, []))
    docs = make_corpus(spark, make_doc_rows(["commit=0123456789"]))
    assert to_multiset(
        secret_scan.scan_secrets(docs, untrained).select("score")
    ) == to_multiset([(1.0,)])
    assert secret_scan.scan_secrets(make_corpus(spark, []), untrained).count() == 0


def test_common_words_returns_most_frequent_whole_words(spark):
    docs = make_corpus(
        spark,
        make_doc_rows(["pear plum, plum. fig fig fig 9abcd 9abcd 9abcd kiwi", None]),
    )
    assert secret_scan.common_words(docs, 2) == ["plum", "kiwi"]
