"""Test repeated substring removal against a brute-force count of all sliding windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from keywarden.llm import census, jobs, repeats, suffix_array
from keywarden.llm.corpus import read_table
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeats(contents: list[bytes], width: int) -> list[tuple[tuple, bytes]]:
    def get_windows(content):
        return [content[i : i + width] for i in range(len(content) - width + 1)]

    window_counts = Counter(window for data in contents for window in get_windows(data))
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for i, window in enumerate(get_windows(content)):
            if window_counts[window] > 1:
                mask[i : i + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_repeated in zip(content, mask) if not is_repeated
                ),
            )
        )
    return results


def assert_matches_brute_force(docs, rows, width, **options):
    result = repeats.remove_repeats(docs, width, **options)
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    ]
    expected = brute_force_repeats([(row[1] or "").encode() for row in rows], width)
    assert to_multiset(actual) == to_multiset(
        (row[0], *values) for row, values in zip(rows, expected)
    )
    return result


def generate_overlapping_texts(seed: int, count: int, width: int) -> list[str]:
    """Generate texts over a two-letter alphabet that share substrings of about ``width`` bytes."""
    rng = random.Random(seed)
    base_text = "".join(rng.choices("aé", k=20 * width))

    def generate_segment() -> str:
        start = rng.randrange(len(base_text))
        length = rng.randint(width // 2, width)
        random_text = "".join(rng.choices("aé", k=rng.randrange(width)))
        return rng.choice(
            [
                base_text[start : start + length],
                random_text,
                random_text[:5] * (width // 4),
            ]
        )

    return [
        "".join(generate_segment() for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("width", [2, 23, 200])
def test_suffix_array_across_many_blocks(spark, monkeypatch, width):
    contents = [
        text.encode()
        for text in {*generate_overlapping_texts(1, 60, width + 8), "a" * 6000}
        if text
    ]
    total_bytes = sum(map(len, contents))
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", total_bytes // 25)
    strings = make_df(spark, "id binary, content binary", zip(contents, contents))
    masks = {content: bytearray(len(content)) for content in contents}
    for content, start, stop in suffix_array.repeated_windows(
        strings, width, total_bytes
    ).collect():
        masks[bytes(content)][start:stop] = b"\1" * (stop - start)
    actual = [
        tuple(run.span() for run in re.finditer(b"\1+", mask))
        for mask in masks.values()
    ]
    assert actual == [spans for spans, _ in brute_force_repeats(contents, width)]


def test_multiple_passes_over_small_chunks(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(repeats, "FREE_SCRATCH_BYTES", 1)
    monkeypatch.setattr(repeats, "MAX_PIECE_WINDOWS", 50)
    monkeypatch.setattr(census, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(census, "BUCKET_FINGERPRINTS", 300)
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 1500)
    rows = make_doc_rows(generate_overlapping_texts(2, 150, 40))
    assert_matches_brute_force(make_corpus(spark, rows), rows, 40, scratch_share=8)


def test_matches_brute_force_on_edge_cases(spark):
    shared = generate_text(1, 60)[:200]
    too_short = generate_text(2, 60)[:199]
    split_text = generate_text(3, 60)[:220]
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"<{too_short}>",
        f"[{too_short}]",
        "y" * 200,
        "z" * 201,
    ]
    texts += [split_text, split_text[:110], split_text[110:], "short", "short"]
    # Both leading characters end in the same UTF-8 byte, so the removed span starts mid-character.
    texts += [f"é{generate_text(4, 60)}", f"ĩ{generate_text(4, 60)}"]
    rows = [*make_doc_rows(texts), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(make_corpus(spark, rows)).withColumnRenamed(
        "lang", "kept"
    )
    assert assert_matches_brute_force(docs, rows, 200).columns == [
        *docs.columns,
        "spans",
    ]


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 100), generate_text(2, 100)]]
)
def test_input_without_repeats(spark, texts):
    assert_matches_brute_force(
        make_corpus(spark, make_doc_rows(texts)), make_doc_rows(texts), 200
    )


def test_job_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    contents = [doc.text.encode() for doc in docs]
    expected = [
        (
            doc.doc_id,
            len(original),
            len(original) - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc, original, (spans, cleaned) in zip(
            docs, contents, brute_force_repeats(contents, 200)
        )
    ]
    assert to_multiset(jobs.repeated_bytes(spark, sample_dir)) == to_multiset(expected)


def test_partially_matched_multibyte_characters_are_fully_removed(spark):
    # In UTF-8, ä and Ĥ share their last byte, and the two emoji differ only in their last byte.
    texts = ["1ä shared 😀2", "3Ĥ shared 😁", "other", None]
    docs = with_clashing_columns(make_corpus(spark, make_doc_rows(texts)))
    result = repeats.remove_repeats_from_text(docs, min_bytes=8)
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(["12", "3", "other", None])
    )
