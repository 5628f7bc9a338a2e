"""Split a batch of texts into words within a task, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tidegate.llm.arrays import (
    split_at_offsets,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    build_struct_array,
)

# Translation tables for bytes.translate. Each maps its word separators to a space.
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", LOWER_CASE)

# Half-open ranges [start, end) of zero-based word indices within a text.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

SPACE = ord(" ")

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [256**length - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)
_MAX_VECTORIZED_WORD_BYTES = 32


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. Null texts have no words.

    ``first`` holds the index of each text's first word followed by the total word count, ``counts`` the word count of
    each text, and ``places`` the byte offset of each word when the texts are joined by spaces.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.text_places = counts_to_offsets([len(text) + 1 for text in self.texts])
        joined = np.frombuffer(
            b" ".join([b"", *self.texts, b""]).translate(translation_table), np.uint8
        )
        in_word = joined != SPACE
        self.places = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        self.first = np.searchsorted(self.places, self.text_places)
        self.counts = np.diff(self.first)
        self._spaced = joined[1:][in_word[1:] | in_word[:-1]]
        self._offsets = np.concatenate([[0], np.flatnonzero(self._spaced == SPACE) + 1])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_parent_indices(self.counts)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words. Return the distinct words, each with a trailing space, and every word's index."""
        dict_encoded = split_at_offsets(self._spaced, self._offsets).dictionary_encode()
        return dict_encoded.dictionary, dict_encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashing is vectorized in eight-byte lanes, except for rare very long words."""
        padded = np.append(self._spaced, np.zeros(_LANE_BYTES, np.uint8))
        lanes = np.ndarray(len(self._spaced), "<u8", padded, strides=(1,))
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets)
        hashes = _splitmix64_finalize(
            lanes[starts] & _LANE_MASKS.take(lengths, mode="clip")
        )
        pending_indices = np.flatnonzero(lengths > _LANE_BYTES)
        for bytes_read in range(_LANE_BYTES, _MAX_VECTORIZED_WORD_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending_indices] - bytes_read
            hashes[pending_indices] = _splitmix64_finalize(
                hashes[pending_indices]
                ^ lanes[starts[pending_indices] + bytes_read]
                & _LANE_MASKS.take(remaining_bytes, mode="clip")
            )
            pending_indices = pending_indices[remaining_bytes > _LANE_BYTES]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                padded[starts[word_index] : starts[word_index] + lengths[word_index]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, Iterator[bytes]]:
        """Return each text's shingle count and an iterator over all shingles of ``width`` words joined by single spaces.

        A text with at least one word but fewer than ``width`` yields a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.first[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, width), counts)
        word_buffer = self._spaced.tobytes()
        bounds = zip(self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist())
        return counts, (word_buffer[start:end] for start, end in bounds)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class MergedSpans:
    """Maximal word spans formed by merging overlapping or adjacent spans. Each input span must lie within one text."""

    def __init__(self, words: Words, starts: np.ndarray, ends: np.ndarray):
        starts, ends = np.sort(starts), np.sort(ends)
        text_indices = np.searchsorted(words.first, starts, side="right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        self._words = words
        self._owners = text_indices[is_span_start]
        self._starts = starts[is_span_start]
        self._ends = ends[np.roll(is_span_start, -1)]

    def spans(self) -> pa.ListArray:
        """Return each text's merged spans as ``SPANS_SCHEMA``."""
        first_word_indices = self._words.first[self._owners]
        spans = build_struct_array(
            start=self._starts - first_word_indices, end=self._ends - first_word_indices
        )
        return build_list_array(spans, self._owners, len(self._words.texts))

    def cut_out(self) -> list[bytes]:
        """Return each text with its spans and their trailing separators removed."""
        words = self._words
        retained_segments: list[list[bytes]] = [[] for _ in words.texts]
        cursors = [0] * len(words.texts)
        word_offsets = np.append(words.places, words.text_places[-1])
        text_offsets = words.text_places[self._owners]
        for text_index, start, end in zip(
            self._owners,
            word_offsets[self._starts] - text_offsets,
            word_offsets[self._ends] - text_offsets,
        ):
            retained_segments[text_index].append(
                words.texts[text_index][cursors[text_index] : start]
            )
            cursors[text_index] = end
        return [
            b"".join([*segments, text[cursor:]])
            for segments, text, cursor in zip(retained_segments, words.texts, cursors)
        ]
