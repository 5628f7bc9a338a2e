from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import lowercase_ascii, split_on_whitespace
from tidegate.llm.arrays import pieces
from tidegate.llm.blocks import HashedWindows, rolling_hashes
from tidegate.llm.words import LOWER_CASE, VERBATIM, MergedSpans, Words


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.text("aB é\n\t\x00", max_size=12), max_size=5),
    st.integers(1, 4),
)
def test_shingles_match_regex_reference(texts, width):
    expected = [
        [
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in (split_on_whitespace(lowercase_ascii(text)) for text in texts)
    ]
    counts, shingles = Words(pa.array(texts, pa.string()), LOWER_CASE).shingles(width)
    assert counts.tolist() == list(map(len, expected))
    assert [shingle.decode() for shingle in shingles] == sum(expected, [])


def test_hashes_are_equal_iff_words_are_equal():
    distinct_words = [
        f"{'a' * length}{suffix}"
        for length in range(45)
        for suffix in ("b", "\x00", "b\x00")
    ]
    hashes = (
        Words(
            pa.array([" ".join(distinct_words), "\n".join(reversed(distinct_words))]),
            VERBATIM,
        )
        .hashes()
        .tolist()
    )
    assert hashes == hashes[::-1] and len(set(hashes)) == len(distinct_words)


def test_adjacent_spans_merge_only_within_same_text():
    words = Words(pa.array(["a b\tc  d e\nf ", "g h i", ""]), VERBATIM)
    merged_spans = MergedSpans(words, np.array([2, 1, 5, 6]), np.array([3, 2, 6, 8]))
    assert [
        [tuple(span.values()) for span in spans]
        for spans in merged_spans.spans().to_pylist()
    ] == [
        [(1, 3), (5, 6)],
        [(0, 2)],
        [],
    ]
    assert merged_spans.cut_out() == [b"a d e\n", b"i", b""]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 6))
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols, width):
    windows = (
        symbols[start : start + width] for start in range(len(symbols) - width + 1)
    )
    expected = [
        sum(symbol * 1_000_003**power for power, symbol in enumerate(window)) % 2**64
        for window in windows
    ]
    assert (
        rolling_hashes(np.array(symbols, np.uint64), width, 1_000_003).tolist()
        == expected
    )


def test_window_hashes_differing_only_in_low_bits_do_not_collide():
    symbols = np.array([3, 1, 3, 2, 1, 3], np.uint64)
    windows = HashedWindows(symbols, np.arange(6), 1, np.ones(6), np.add)
    assert windows.totals(np.array([10, 20, 30])).tolist() == [33, 12, 33, 21, 12, 33]
    assert windows.counts_within(np.array([0, 0, 0, 1, 1, 1])).tolist() == [
        2,
        1,
        2,
        1,
        1,
        1,
    ]


def test_chunk_slices_cover_every_row_exactly_once():
    assert pieces(pa.array(["abc", None, "defghijk", "l", ""]), 4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert pieces(pa.array([], pa.string()), 4) == []
