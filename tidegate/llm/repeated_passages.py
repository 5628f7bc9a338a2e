"""Passage-level deduplication across documents, using Rabin-Karp hashes of sliding word windows.

Licences, templates and quotations recur in otherwise different documents, and models memorise them. Words are split on
ASCII whitespace and compared exactly. Every window of every document is hashed, and the minimum ``doc_id`` per hash is
found with the distributed lookup described in ``blocks``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from tidegate.llm.arrays import concat_ranges
from tidegate.llm.blocks import DocumentBlocks, HashedWindows
from tidegate.llm.documents import doc_id, total_span_length, text_or_empty
from tidegate.llm.words import SPANS_SCHEMA, VERBATIM, MergedSpans, Words

WINDOW_WORDS = 50

_LAST_ID = 2**63 - 1


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, the maximal contiguous spans of ``removed`` words, their
    total length ``n_removed``, and the remaining ``text`` with its original whitespace. Windows are matched against the
    input, not against the text left after removal.

    Texts shorter than the window are unchanged. Passages that repeat only within one document, or among rows with the
    same id, are also retained. Null ids sort last.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    blocks = DocumentBlocks(documents.select(doc_id(), text_or_empty()))
    min_doc_ids = blocks.ask(
        lambda rows: _PassageWindows(rows, window).windows, np.minimum
    )
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_SCHEMA}, text string"
    deduplicated_df = blocks.map(
        [min_doc_ids],
        lambda rows, lookup_results: _PassageWindows(rows, window).without_repeats(
            *lookup_results
        ),
        schema,
    )
    return deduplicated_df.withColumn("n_removed", total_span_length("removed"))


class _PassageWindows:
    """The sliding word windows of one block of documents, each tagged with its document id."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self._rows, self._width = rows, width
        self._words = Words(rows["text"], VERBATIM)
        window_counts = np.maximum(self._words.counts - width + 1, 0)
        self._starts = concat_ranges(self._words.first[:-1], window_counts)
        self._ids = np.repeat(
            rows["doc_id"].fill_null(_LAST_ID).to_numpy(), window_counts
        )
        self.windows = HashedWindows(
            self._words.hashes(), self._starts, width, self._ids, np.minimum
        )

    def without_repeats(self, min_doc_ids: np.ndarray) -> dict[str, ArrayLike]:
        duplicate_starts = self._starts[self.windows.totals(min_doc_ids) < self._ids]
        duplicate_spans = MergedSpans(
            self._words, duplicate_starts, duplicate_starts + self._width
        )
        return {
            "doc_id": self._rows["doc_id"],
            "n_words": self._words.counts,
            "removed": duplicate_spans.spans(),
            "text": pa.array(duplicate_spans.cut_out(), pa.binary()).view(pa.string()),
        }
