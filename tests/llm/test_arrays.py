"""Test the NumPy helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keywarden.llm import arrays, messages
from tests.llm.corpora import split_words

quick_settings = settings(max_examples=150, deadline=None, database=None)


def hashes_match_one_to_one(hashes, values) -> bool:
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@quick_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 2**64 - 1), st.integers(0, 2**40))
    )
)
def test_radix_argsort_is_stable_and_lexicographic(rows):
    rows = rows + rows[:3]
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    assert arrays.radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@quick_settings
@given(st.text("ab\0", max_size=80), st.integers(1, 30), st.booleans())
def test_window_hashes_match_only_for_equal_windows(text, width, rough):
    hashes = arrays.window_hashes(np.frombuffer(text.encode(), np.uint8), width, rough)
    assert hashes_match_one_to_one(
        hashes, [text[i : i + width].ljust(width, "\0") for i in range(len(text))]
    )


def test_window_hashes_do_not_collide_on_thue_morse_string():
    text = bytes(i.bit_count() % 2 * 128 for i in range(8192))
    hashes = arrays.window_hashes(np.frombuffer(text, np.uint8), 2048)[:6000]
    assert hashes_match_one_to_one(hashes, [text[i : i + 2048] for i in range(6000)])


@quick_settings
@given(st.lists(st.text("aAbÄä \n\x0b\x00 ", max_size=40), min_size=1))
def test_word_hashes_match_only_for_equal_words_ignoring_ascii_case(texts):
    hashes, counts = arrays.word_hashes(pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert hashes_match_one_to_one(
        hashes, [word.replace("A", "a") for t in texts for word in split_words(t)]
    )


@quick_settings
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_sliding_min(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values))]
    assert arrays.sliding_min(np.array(values, int), width).tolist() == expected


def test_message_encoding_round_trip():
    dtype = np.dtype([("wide", "<u8"), ("narrow", "u1")])
    records = messages.build_records(dtype, np.arange(5) << 40, np.arange(5))
    encoded = [messages.encode_messages(9, np.array([1, 1, 4]), records[:3])]
    encoded += [
        messages.encode_messages(2, np.array([1, 1]), records[3:]),
        messages.encode_messages(3, np.arange(0), records[:0]),
    ]
    assert pa.concat_tables(encoded)["to"].to_pylist() == [1, 4, 1]
    senders, decoded = messages.decode_messages(pa.concat_tables(encoded), dtype)
    assert senders.tolist() == [2, 2, 9, 9, 9]
    assert decoded.tolist() == records[[3, 4, 0, 1, 2]].tolist()
