"""Benchmark contamination detection for training documents, using word-level Wu-Manber search.

Test data that leaks into training inflates benchmark scores. Texts are tokenized into alphanumeric words with ASCII
letters lowercased, so matching ignores punctuation and whitespace. The search patterns are the word n-grams of each
benchmark item. They are broadcast, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidegate.llm.arrays import (
    apply_in_chunks,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    build_struct_array,
)
from tidegate.llm.documents import (
    doc_id,
    filter_by_verdicts,
    text_key,
    total_span_length,
    text_or_empty,
)
from tidegate.llm.words import ALPHANUMERIC, SPANS_SCHEMA, MergedSpans, Words
from tidegate.plans.scratch import Stored

WINDOW_WORDS = 10
BYTES_PER_PASS = 16 * 1024 * 1024

_MATCH_SCHEMA = f"n_words bigint, spans {SPANS_SCHEMA}, items array<string>"
_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 128
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Search each document for all ``window``-word n-grams of the benchmark's (``item_id``, ``text``) rows.

    Returns one row per document: ``doc_id``, ``text_key``, ``n_words``, the merged ``spans`` of matched words, their
    total length ``n_hit``, and the ids of the matched ``items`` as sorted strings.

    Items shorter than the window are matched in full, and items with no words are ignored. An item with a null id
    contributes to ``spans`` but not to ``items``; duplicate ids are listed once. If the patterns exceed
    ``bytes_per_pass``, they are broadcast in partitions of that size, with one pass over the documents per partition.
    """
    return _run_search_passes(
        documents, _build_search_columns(benchmark, window, bytes_per_pass)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match. Empty and null texts are always kept.

    If the benchmark fits in a single pass, this is a plain filter: the texts are read once, with no shuffle.
    """
    search_cols = _build_search_columns(benchmark, window, bytes_per_pass)
    if len(search_cols) == 1:
        return documents.filter(size(search_cols[0]["spans"]) == 0)
    return filter_by_verdicts(
        documents,
        _run_search_passes(documents, search_cols)
        .filter(col("n_hit") > 0)
        .withColumn("kept", lit(False)),
    )


def _build_search_columns(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> list[Column]:
    """Partition and broadcast the benchmark's patterns, returning one search expression per partition."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    sc = benchmark.sparkSession.sparkContext
    total_bytes = F.sum(octet_length("pattern") + zeroifnull(octet_length("item")))
    patterns = Stored(_patterns(benchmark, window), size=total_bytes)
    num_passes = max(1, math.ceil((patterns.metrics["size"] or 0) / bytes_per_pass))
    partitions = (
        patterns.df.filter(pmod(xxhash64("pattern", "item"), num_passes) == i)
        for i in range(num_passes)
    )
    search_cols = [
        apply_in_chunks(
            _BroadcastMatcher(sc.broadcast(df.toArrow())),
            _MATCH_SCHEMA,
            text_or_empty(),
        )
        for df in partitions
    ]
    patterns.release()
    return search_cols


def _run_search_passes(documents: DataFrame, search_cols: list[Column]) -> DataFrame:
    """Run each search in its own pass, so a task holds only one search's lookup tables, and merge the results."""
    search_dfs = (
        documents.select(doc_id(), text_key(), search_col.alias("found"))
        for search_col in search_cols
    )
    pass_dfs = [df.select("doc_id", "text_key", "found.*") for df in search_dfs]
    return (
        pass_dfs[0] if len(pass_dfs) == 1 else _merge_pass_results(pass_dfs)
    ).withColumn("n_hit", total_span_length("spans"))


def _patterns(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the benchmark's distinct (``item``, ``pattern``) pairs."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        counts, shingles = Words(texts, ALPHANUMERIC).shingles(window)
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), pa.array(shingles, pa.binary())
        )

    item = col("item_id").cast("string").alias("item")
    shingles_df = benchmark.select(
        item,
        apply_in_chunks(extract_shingles, "array<binary>", text_or_empty()).alias(
            "patterns"
        ),
    )
    return (
        shingles_df.select("item", explode_outer("patterns").alias("pattern"))
        .dropna(subset="pattern")
        .distinct()
    )


def _merge_pass_results(pass_dfs: list[DataFrame]) -> DataFrame:
    """Merge the matches from all passes. Grouping collapses duplicate rows, so they are restored afterwards."""
    spans = flatten(collect_set("spans"))
    aggregated_df = (
        reduce(DataFrame.union, pass_dfs)
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
            (count("*") / len(pass_dfs)).cast("int").alias("copies"),
        )
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: (i == size("ends") - 1) | (end < get("starts", i + 1))
    )
    merged_spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    expanded_df = aggregated_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return expanded_df.select(
        "doc_id", "text_key", "n_words", merged_spans.alias("spans"), "items"
    )


class WuManber:
    """Wu-Manber matcher for equal-length patterns, given as the rows of a matrix of word ids.

    The *shift* table stores how far the search window can safely advance for each block of words. A shift of zero
    means the block is a suffix of some patterns. Those patterns form a bucket, sorted by their prefix block's hash.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self._length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self._length)
        self._bits = (8 * patterns.size).bit_length()
        word_ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self._length
        last_offset = self._length - self._block
        self._shifts = np.full(
            1 << self._bits, last_offset + 1, np.min_scalar_type(last_offset + 1)
        )
        for offset in range(last_offset + 1):
            self._shifts[self._block_hashes(word_ids, starts + offset)] = (
                last_offset - offset
            )
        bucket_keys = self._bucket_keys(word_ids, starts)
        self._members = np.argsort(bucket_keys)
        self._buckets = bucket_keys[self._members]

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row of each match in ``word_ids``, including overlapping matches."""
        starts = self.candidates(word_ids)
        keys = self._bucket_keys(word_ids, starts)
        bucket_pos, bucket_end = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        matches = [np.empty((2, 0), np.int64)]
        while (pending := bucket_pos < bucket_end).any():
            starts = starts[pending]
            bucket_pos = bucket_pos[pending]
            bucket_end = bucket_end[pending]
            rows = self._members[bucket_pos]
            is_match = (
                word_ids[starts[:, None] + np.arange(self._length)]
                == self._patterns[rows]
            ).all(axis=1)
            matches.append(np.stack([starts[is_match], rows[is_match]]))
            bucket_pos = bucket_pos + 1
        return tuple(np.concatenate(matches, axis=1))

    def candidates(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the start positions with a zero shift. The scan is vectorised, with one cursor per input segment."""
        num_positions = len(word_ids) - self._length + 1
        cursors = np.arange(0, num_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, num_positions)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(word_ids, cursors + self._length - self._block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_starts)

    def _bucket_keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(
            word_ids, starts + self._length - self._block
        )
        return suffix_hashes << self._bits | self._block_hashes(word_ids, starts)

    def _block_hashes(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + word_ids[starts + offset]) * _GOLDEN_RATIO
        return hashes >> (64 - self._bits)


class _PatternSet:
    """Search index over (``item``, ``pattern``) rows. Uses one matcher per pattern length to keep shifts large."""

    def __init__(self, table: pa.Table):
        patterns = table["pattern"].combine_chunks().dictionary_encode()
        self._items = pc.unique(table["item"].drop_null()).sort()
        item_indices = pc.index_in(table["item"], self._items).fill_null(-1).to_numpy()
        pattern_ids = patterns.indices.to_numpy()[item_indices >= 0]
        item_indices = item_indices[item_indices >= 0]
        self._pattern_items = item_indices[np.argsort(pattern_ids)]
        self._item_offsets = counts_to_offsets(
            np.bincount(pattern_ids, minlength=len(patterns.dictionary))
        )

        words = Words(patterns.dictionary, ALPHANUMERIC)
        self._vocabulary, codes = words.coded()
        self._tables: dict[int, tuple[np.ndarray, WuManber]] = {}
        for length in np.unique(words.counts).tolist():
            selected_ids = np.flatnonzero(words.counts == length)
            matrix = codes[words.first[selected_ids, None] + np.arange(length)]
            self._tables[length] = selected_ids, WuManber(matrix.astype(np.uint32))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item ids for each text."""
        words = Words(texts, ALPHANUMERIC)
        distinct_words, codes = words.coded()
        vocab_ids = pc.index_in(distinct_words, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_ids.to_numpy().astype(np.uint32)[codes]
        matches = [np.empty((3, 0), np.int64)]
        for length, (pattern_ids, matcher) in self._tables.items():
            starts, rows = matcher.occurrences(word_ids)
            in_same_text = words.owners[starts] == words.owners[starts + length - 1]
            matches.append(
                np.stack([starts, starts + length, pattern_ids[rows]])[:, in_same_text]
            )
        starts, ends, matched_pattern_ids = np.concatenate(matches, axis=1)
        items = self._items_of(words.owners[starts], matched_pattern_ids, len(texts))
        return build_struct_array(
            n_words=words.counts,
            spans=MergedSpans(words, starts, ends).spans(),
            items=items,
        )

    def _items_of(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, pattern_ids = np.unique([text_indices, pattern_ids], axis=1)
        counts = self._item_offsets[pattern_ids + 1] - self._item_offsets[pattern_ids]
        item_indices = self._pattern_items[
            concat_ranges(self._item_offsets[pattern_ids], counts)
        ]
        text_indices, item_indices = np.unique(
            [np.repeat(text_indices, counts), item_indices], axis=1
        )
        return build_list_array(self._items.take(item_indices), text_indices, num_texts)


class _BroadcastMatcher:
    """Matches texts against a broadcast partition of the patterns, building the search index once per task."""

    def __init__(self, patterns: Broadcast[pa.Table]):
        self._broadcast = patterns

    @cached_property
    def _patterns(self) -> _PatternSet:
        return _PatternSet(self._broadcast.value)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._patterns.search(texts)
