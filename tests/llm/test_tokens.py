"""Token ledger totals match a full recount, even when batches are replayed or fail."""

from __future__ import annotations

import base64
from collections import Counter
from pathlib import Path

import pytest

from keywarden import ResultStore
from keywarden.llm.tokens import WORDS, TokenLedger, bpe_tokenizer, count_tokens
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    with_clashing_columns,
    split_words,
)


def compute_expected_token_counts(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(split_words(text))
    return to_multiset(
        (*group, "words", doc_counts[group], token_counts[group])
        for group in doc_counts
    )


@pytest.fixture
def counted(spark):
    return lambda rows: count_tokens(
        with_clashing_columns(make_corpus(spark, rows)), [WORDS]
    )


def write_tiny_vocabulary(path, *merges: bytes) -> str:
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    path.write_text("\n".join(lines))
    return str(path)


def test_inserts_deletes_and_updates_are_idempotent(spark, store, counted):
    ledger = TokenLedger(store)
    updated_row = (-908, "now in two more words", "fr", "web")
    assert ledger.commit("load", inserted=counted(EDGE_CASE_ROWS))
    assert to_multiset(ledger.totals()) == compute_expected_token_counts(EDGE_CASE_ROWS)
    changes = {
        "deleted": counted(EDGE_CASE_ROWS[:4]),
        "revised": (counted(EDGE_CASE_ROWS[-1:]), counted([updated_row])),
    }
    assert ledger.commit("edit", **changes)

    reopened = TokenLedger(ResultStore(spark, store.path))
    assert not reopened.commit("load", inserted=counted(EDGE_CASE_ROWS))
    assert not reopened.commit("edit", **changes)
    assert to_multiset(reopened.totals()) == compute_expected_token_counts(
        [*EDGE_CASE_ROWS[4:-1], updated_row]
    )
    delta_totals_df = reopened.deltas().groupBy("tokenizer").sum("n_docs", "n_tokens")
    assert (
        to_multiset(reopened.rollup())
        == to_multiset(delta_totals_df)
        == to_multiset([("words", 7, 316)])
    )


def test_failed_batch_leaves_totals_unchanged_and_can_be_retried(store, counted):
    ledger = TokenLedger(store)
    rows = make_doc_rows(["one two", "three"])
    ledger.commit("load", inserted=counted(rows))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("purge", deleted=counted(rows * 2))
    assert to_multiset(ledger.totals()) == compute_expected_token_counts(rows)
    assert ledger.commit("purge", deleted=counted(rows))
    assert ledger.totals().count() == 0


def test_detects_committed_batches_without_reading_old_manifests(
    spark, store, counted, monkeypatch
):
    monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 2)
    for batch_id in "abcd":
        TokenLedger(store).commit(
            batch_id, inserted=counted(make_doc_rows(["one two"]))
        )
    for old_manifest in sorted(Path(store.path, "published").glob("0*"))[:2]:
        old_manifest.write_text("damaged on purpose")
    reopened = TokenLedger(ResultStore(spark, store.path))
    assert not reopened.commit("a") and reopened.commit("e")
    assert to_multiset(reopened.deltas().select("batch_id", "n_tokens")) == to_multiset(
        zip("abcd", [2] * 4)
    )


def test_empty_batches(store, counted):
    ledger = TokenLedger(store)
    assert ledger.totals().count() == 0
    assert ledger.commit("nothing") and ledger.commit("no rows", inserted=counted([]))
    assert ledger.totals().count() == 0


def test_vocabularies_with_same_name_are_counted_separately(spark, tmp_path):
    path = tmp_path / "tiny.tiktoken"
    old_tokenizer = bpe_tokenizer(spark, write_tiny_vocabulary(path))
    new_tokenizer = bpe_tokenizer(spark, write_tiny_vocabulary(path, b"ab", b" ab"))
    texts = ["ab ab é", None, "<|endoftext|>", "ab" * 600_000, " " * 1_200_000]
    counts_df = count_tokens(
        make_corpus(spark, make_doc_rows(texts)), [old_tokenizer, new_tokenizer]
    )
    expected = {
        old_tokenizer: [8, 0, 13, 1_200_000, 1_200_000],
        new_tokenizer: [5, 0, 13, 600_000, 1_200_000],
    }
    assert to_multiset(
        counts_df.select("tokenizer", "doc_id", "n_tokens")
    ) == to_multiset(
        (tokenizer.version, *entry)
        for tokenizer, counts in expected.items()
        for entry in enumerate(counts)
    )
