"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Very low-probability text is often garbled, and very high-probability text is often boilerplate. Documents are tokenized
by splitting on ASCII whitespace, lowercasing A-Z and appending one end-of-document token.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order. An
order's reliability depends on its context count, so there is one set of weights per *bucket*, defined by the longest
observed context and the log2 bin of its count. The weights are fitted by expectation-maximisation on leave-one-out
counts: each training document is excluded from the counts in turn, and its tokens are predicted from all the others.

N-grams are not pruned, and the counts stay on the cluster; see ``blocks`` for the distributed lookup. The lookup runs
once and each document is materialised with its n-gram counts, so scoring needs neither the text nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, xxhash64

from tidegate.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    pieces,
    concat_ranges,
    build_struct_array,
)
from tidegate.llm.blocks import DocumentBlocks, HashedWindows, shuffle_files_freed
from tidegate.llm.documents import doc_id, text_or_empty
from tidegate.llm.words import LOWER_CASE, Words
from tidegate.plans.scratch import Stored

MAX_ORDER = 3

_COUNT_COLUMNS = ("unigram_counts", "bigram_counts", "trigram_counts")
_HISTOGRAM_TYPE = "array<struct<cell: bigint, tokens: bigint>>"
_SCORES_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double"
)

# Readers load thousands of rows from a row group at once. Setting the page size to the row group size caps the
# group's uncompressed size.
_LONG_LIST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
_TOKENS_PER_BATCH = 100_000

# Arbitrary sentinel values for the beginning- and end-of-document tokens.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)

# No count reaches this power of two, so the last bin is reserved for zero probability.
_LOG2_BINS = 64
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the training corpus."""

    documents: int
    tokens: int
    vocabulary: int


class InterpolatedModel:
    """An n-gram model that trains on the documents where ``trains`` is true and scores all input documents.

    To score another corpus, pass the union of both. A null ``trains`` is treated as false. ``weights[n, log2_bin]``
    holds the mixture weights of the uniform distribution and of orders 1 and up, for tokens whose highest usable order
    is ``n``.
    """

    def __init__(self, documents: DataFrame, trains: Column, order: int = MAX_ORDER):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}, got {order}")
        texts_df = documents.select(
            doc_id(), trains.eqNullSafe(True).alias("trains"), text_or_empty()
        )
        blocks = DocumentBlocks(texts_df)
        # Count one order at a time so that only that order's shuffle files are on disk.
        count_tables = [
            blocks.ask(lambda rows, n=n: _TokenBlock(rows).grams(n), np.add)
            for n in range(1, order + 1)
        ]
        unigram_metrics = count_tables[0].metrics
        self.totals = CorpusTotals(
            texts_df.filter("trains").count(),
            int(unigram_metrics["sum"] or 0),
            unigram_metrics["not_zero"] or 0,
        )
        self._counted = _materialise_ngram_counts(blocks, count_tables, self.totals)
        for table in (blocks, *count_tables):
            table.release()
        self.weights = fit_mixture_weights(*self._held_out_events(order), self.totals)

    def scores(self) -> DataFrame:
        """Return one row of scores per input row. Duplicate rows are preserved, and each one counts in training.

        ``score`` is the log10 probability of the text and ``perplexity`` is its per-token perplexity. ``base_score`` is
        a unigram baseline with add-one smoothing. ``n_known`` is how many of the document's ``n_tokens`` occur in the
        training corpus, which has ``train_tokens`` tokens. An empty text is a single end-of-document token. With no
        training documents, every score is 0.
        """
        totals, weights = self.totals, self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in pieces(batch["unigram_counts"], _TOKENS_PER_BATCH):
                    yield pa.record_batch(_compute_scores(batch[rows], totals, weights))

        scored_df = self._counted.drop("histogram").mapInArrow(
            score_batches, _SCORES_SCHEMA
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _held_out_events(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect a histogram of all training tokens by bucket and held-out estimates, rounded to powers of two.

        The cell count is bounded by the number of log2 bins, not by the corpus size, and stays below three million.
        """
        events_df = self._counted.select(inline("histogram"))
        with shuffle_files_freed(events_df.sparkSession):
            cell_totals = Stored(
                events_df.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
            )
        histogram = cell_totals.df.toArrow().sort_by("cell")
        cells = np.unravel_index(histogram["cell"].to_numpy(), _cell_shape(order))
        return np.array(cells), histogram["tokens"].to_numpy()


def fit_mixture_weights(
    cells: np.ndarray, token_counts: np.ndarray, totals: CorpusTotals
) -> np.ndarray:
    """Fit the mixture weights by expectation-maximisation until the held-out log-likelihood converges.

    Each column of ``cells`` is a bucket followed by the log2 bins of the estimates. Every usable order gets a
    pseudocount of one, so none has zero weight and an empty bucket has uniform weights.
    """
    buckets, log2_bins = cells[0], cells[1:]
    num_components = len(cells)
    uniform = np.full((1, len(buckets)), 1 / (totals.vocabulary + 1))
    estimates = np.concatenate(
        [uniform, np.where(log2_bins == _LOG2_BINS - 1, 0, 0.5**log2_bins)]
    )
    usable_mask = np.triu(np.ones((num_components, num_components))).repeat(
        _LOG2_BINS, axis=1
    )
    weights = usable_mask / usable_mask.sum(axis=0)
    log_likelihood = -np.inf
    while True:
        weighted_probs = weights[:, buckets] * estimates
        mixture_probs = weighted_probs.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = (token_counts * np.log(mixture_probs)).sum()
        if (
            log_likelihood - prev_log_likelihood
            <= _CONVERGENCE_TOLERANCE * token_counts.sum()
        ):
            return weights.T.reshape(num_components, _LOG2_BINS, num_components)
        expected_counts = usable_mask + [
            np.bincount(buckets, counts, usable_mask.shape[1])
            for counts in weighted_probs * (token_counts / mixture_probs)
        ]
        weights = expected_counts / expected_counts.sum(axis=0)


def _cell_shape(order: int) -> tuple[int, ...]:
    return (order + 1) * _LOG2_BINS, *[_LOG2_BINS] * order


def _materialise_ngram_counts(
    blocks: DocumentBlocks, count_tables: Sequence[Stored], totals: CorpusTotals
) -> DataFrame:
    """Join the blocks with their n-gram counts and materialise the output of :meth:`_TokenBlock.counted`."""
    count_fields = ", ".join(
        f"{name} array<bigint>" for name in _COUNT_COLUMNS[: len(count_tables)]
    )
    schema = (
        f"doc_id bigint, trains boolean, {count_fields}, histogram {_HISTOGRAM_TYPE}"
    )

    def materialise_blocks(predicate: Column) -> DataFrame:
        counts_df = blocks.map(
            count_tables,
            lambda rows, lookup_results: _TokenBlock(rows).counted(
                lookup_results, totals
            ),
            schema,
            predicate,
        )
        with shuffle_files_freed(counts_df.sparkSession):
            return Stored(counts_df, options=_LONG_LIST_WRITE_OPTIONS).df

    # Process half of the blocks at a time so that the full shuffle is never on disk alongside its input and output.
    in_first_half = xxhash64("block") < 0
    return materialise_blocks(in_first_half).union(materialise_blocks(~in_first_half))


class _TokenBlock:
    """The tokens of one block of documents."""

    def __init__(self, rows: pa.RecordBatch):
        words = Words(rows["text"], LOWER_CASE)
        self._rows = rows
        self._lengths = words.counts + 1
        self._first = counts_to_offsets(self._lengths)[:-1]
        self._trains = np.repeat(
            rows["trains"].to_numpy(zero_copy_only=False), self._lengths
        )

        padded_offsets = counts_to_offsets(self._lengths + MAX_ORDER - 1)
        starts = padded_offsets[:-1] + MAX_ORDER - 1
        self._places = concat_ranges(starts, self._lengths)
        self._symbols = np.full(padded_offsets[-1], _BEGIN)
        self._symbols[concat_ranges(starts, words.counts)] = words.hashes()
        self._symbols[padded_offsets[1:] - 1] = _END

    def grams(self, n: int) -> HashedWindows:
        """Return the hashed n-gram ending at each token. Only training documents contribute to the counts."""
        return HashedWindows(
            self._symbols, self._places - n + 1, n, self._trains, np.add
        )

    def counted(
        self, lookup_results: Sequence[np.ndarray], totals: CorpusTotals
    ) -> dict[str, ArrayLike]:
        """Return each document with the counts of the n-grams ending at its tokens.

        The first row also holds the held-out ``histogram`` for the whole block.
        """
        doc_indices = counts_to_parent_indices(self._lengths)
        offsets = counts_to_offsets(self._lengths)
        columns = {"doc_id": self._rows["doc_id"], "trains": self._rows["trains"]}
        held_out_counts = []
        for n, (name, lookup_result) in enumerate(
            zip(_COUNT_COLUMNS, lookup_results), 1
        ):
            ngrams = self.grams(n)
            counts = ngrams.totals(lookup_result)
            columns[name] = pa.ListArray.from_arrays(offsets, counts)
            held_out_counts.append(
                counts - ngrams.counts_within(doc_indices) * self._trains
            )
        cells = build_struct_array(**self.deleted(held_out_counts, totals))
        return columns | {
            "histogram": build_list_array(
                cells, np.zeros(len(cells), np.int64), len(self._first)
            )
        }

    def deleted(
        self, held_out_counts: Sequence[np.ndarray], totals: CorpusTotals
    ) -> dict[str, ArrayLike]:
        """Build the histogram of training tokens from counts that exclude each token's own document."""
        other_doc_tokens = (
            totals.tokens - np.repeat(self._lengths, self._lengths) * self._trains
        )
        buckets, estimates = _estimate_probabilities(
            held_out_counts, self._first, totals.documents - 1, other_doc_tokens
        )
        min_prob = 0.5 ** (_LOG2_BINS - 1)
        log2_bins = (
            np.rint(-np.log2(np.maximum(probs[self._trains], min_prob))).astype(
                np.int64
            )
            for probs in estimates
        )
        cells = np.ravel_multi_index(
            [buckets[self._trains], *log2_bins], _cell_shape(len(held_out_counts))
        )
        return dict(zip(("cell", "tokens"), np.unique(cells, return_counts=True)))


def _compute_scores(
    documents: pa.RecordBatch, totals: CorpusTotals, weights: np.ndarray
) -> dict[str, ArrayLike]:
    lengths = documents["unigram_counts"].value_lengths().cast(pa.int64()).to_numpy()
    doc_starts = counts_to_offsets(lengths)[:-1]
    counts = [
        documents[name].flatten().to_numpy()
        for name in _COUNT_COLUMNS
        if name in documents.column_names
    ]
    buckets, estimates = _estimate_probabilities(
        counts, doc_starts, totals.documents, totals.tokens
    )
    component_weights = weights.reshape(-1, len(counts) + 1).T
    mixture_probs = sum(
        weight[buckets] * probs
        for weight, probs in zip(
            component_weights, [1 / (totals.vocabulary + 1), *estimates]
        )
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    return {
        "doc_id": documents["doc_id"],
        "trains": documents["trains"],
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), totals.tokens),
        "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
        "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
    }


def _estimate_probabilities(
    counts: Sequence[np.ndarray],
    doc_starts: np.ndarray,
    documents: int,
    total_tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate at each order.

    ``doc_starts`` holds the offset of each document's first token. Every word is followed by another token, so a
    context's count equals the count of the lower-order n-gram ending one token earlier.
    """
    num_tokens = len(counts[0])
    context_counts = [np.broadcast_to(total_tokens, num_tokens)]
    for lower_order_counts in counts[:-1]:
        context_counts.append(np.roll(lower_order_counts, 1))
        context_counts[-1][doc_starts] = documents
    highest_order = np.zeros(num_tokens, np.int64)
    longest_context_count = np.ones(num_tokens)
    for context_count in context_counts:
        highest_order += context_count > 0
        longest_context_count = np.where(
            context_count > 0, context_count, longest_context_count
        )
    estimates = [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]
    return (
        highest_order * _LOG2_BINS + np.frexp(longest_context_count)[1] - 1,
        estimates,
    )
