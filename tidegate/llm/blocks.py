"""Corpus-wide aggregates, such as counts, for every word n-gram, without shuffling one row per word.

Documents are packed into compressed *blocks*. Each block pre-aggregates its n-grams and partitions their hashes into
*buckets*, emitting one request row per bucket. Each bucket aggregates its requests and returns one response row for
each. Responses preserve the order of the request's hashes, so they need no keys. They are then cogrouped with their block.

Even a hot n-gram that makes up a third of the corpus costs only one entry per block. There are at least as many buckets
as blocks, so a task holds about one block's worth of entries at any scale. As the corpus grows, each row carries fewer
hashes. Larger blocks (``spark.tidegate.llm.blockBytes``) offset this, but need about 40 times their size in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate.llm.arrays import split_at_offsets, counts_to_offsets, pieces
from tidegate.plans.scratch import Stored
from tidegate.session import shuffle_partitions

BLOCK_BYTES_CONF = "spark.tidegate.llm.blockBytes"

_DEFAULT_BLOCK_BYTES = 4 * 1024 * 1024
_BUCKETS_PER_PARTITION = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Multi-megabyte rows need small row groups, since the Parquet reader loads thousands of a group's rows at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

# Two unrelated bases, both odd so that they are invertible modulo 2 ** 64.
_HASH_BASES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F)


def rolling_hashes(symbols: np.ndarray, ngram_size: int, base: int) -> np.ndarray:
    """Return the Rabin-Karp hash of every n-gram in ``symbols``: the sum of ``ngram[i] * base ** i`` modulo 2 ** 64.

    Each hash is derived from the difference of two prefix sums, so the cost does not depend on ``ngram_size``.
    """
    count = max(len(symbols) - ngram_size + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.full(len(symbols), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (
        prefix_sums[ngram_size : ngram_size + count] - prefix_sums[:count]
    ) * np.full(count, pow(base, -1, 2**64), np.uint64).cumprod()


class _HashGroups:
    """Groups equal 64-bit hashes. ``order`` is their stable argsort, and ``firsts`` holds each group's offset in it."""

    def __init__(self, keys: np.ndarray):
        # np.sort is much faster than np.argsort, so pack each key's index into its low bits.
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        self.order = (
            np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        keys = keys[self.order]
        if (keys[1:] < keys[:-1]).any():
            corrected_order = np.argsort(keys, kind="stable")
            self.order = self.order[corrected_order]
            keys = keys[corrected_order]
        self.is_first = _run_start_mask(keys)
        self.firsts = np.flatnonzero(self.is_first)
        self.distinct = keys[self.firsts]

    def to_members(self, values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        """Scatter per-group ``values`` back to the original key order. Groups begin at ``group_starts``."""
        result = np.empty(len(self.order), np.int64)
        result[self.order] = np.repeat(
            values, np.diff(group_starts, append=len(result))
        )
        return result


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones_like(values[:1], bool), values[1:] != values[:-1]])


class HashedWindows:
    """The hashed n-grams that begin at ``starts`` in one block, each with an associated value.

    ``combine`` aggregates the values of identical n-grams. One hash selects an n-gram's bucket and a second is its key
    within the bucket, so two n-grams collide only if they share both a 64-bit hash and a bucket. The collision
    probability for a given n-gram is about 1 in 10 ** 13, regardless of corpus size.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ngram_size: int,
        values: np.ndarray,
        combine: np.ufunc,
    ):
        self._symbols = symbols
        self._starts = starts
        self._width = ngram_size
        self._equal = _HashGroups(
            rolling_hashes(symbols, ngram_size, _HASH_BASES[0])[starts]
        )
        self._values = combine.reduceat(
            values[self._equal.order].astype(np.int64), self._equal.firsts
        )

    def questions(self, num_buckets: int) -> dict[str, ArrayLike]:
        """Build one request row per non-empty ``bucket``, with its n-gram ``keys`` and block-local ``values``.

        The number of buckets grows with the corpus, so no work is done for empty ones.
        """
        groups = self._equal
        bucket_ids = np.minimum(
            groups.distinct // np.uint64((2**64 - 1) // num_buckets),
            np.uint64(num_buckets - 1),
        )
        bucket_starts = np.flatnonzero(_run_start_mask(bucket_ids))
        target_buckets = bucket_ids[bucket_starts].astype(np.int64)
        offsets = np.append(bucket_starts, len(bucket_ids))
        keys = rolling_hashes(self._symbols, self._width, _HASH_BASES[1])[self._starts][
            groups.order[groups.firsts]
        ]
        return {
            "bucket": target_buckets,
            "keys": split_at_offsets(keys, offsets),
            "values": split_at_offsets(self._values, offsets),
        }

    def totals(self, deltas: np.ndarray) -> np.ndarray:
        """Return each n-gram's corpus-wide aggregate by adding ``deltas`` to the block-local values."""
        return self._equal.to_members(self._values + deltas, self._equal.firsts)

    def counts_within(self, parent_indices: np.ndarray) -> np.ndarray:
        """Count each n-gram's occurrences within its parent row. The n-grams of each parent must be contiguous."""
        group_starts = np.flatnonzero(
            self._equal.is_first | _run_start_mask(parent_indices[self._equal.order])
        )
        return self._equal.to_members(
            np.diff(group_starts, append=len(parent_indices)), group_starts
        )


class DocumentBlocks:
    """Rows with a ``text`` column, packed into blocks and materialised so that task retries see the same blocks."""

    def __init__(self, documents: DataFrame):
        self._spark = documents.sparkSession
        block_bytes = int(
            self._spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES))
        )
        blocks_df = documents.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), "rows binary"
        )
        self._table = Stored(
            blocks_df.withColumn("block", monotonically_increasing_id()),
            options=_LARGE_ROW_WRITE_OPTIONS,
        )

    def ask(
        self,
        extract_ngrams: Callable[[pa.RecordBatch], HashedWindows],
        combine: np.ufunc,
    ) -> Stored:
        """Aggregate the values of identical n-grams across all blocks and materialise the responses for :meth:`map`.

        The result's ``metrics`` are ``not_zero``, the number of distinct n-grams with a non-zero aggregate, and
        ``sum``, the sum of all aggregates.
        """
        num_buckets = max(
            self._table.rows, _BUCKETS_PER_PARTITION * shuffle_partitions(self._spark)
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                    requests = extract_ngrams(_deserialise_block(payload)).questions(
                        num_buckets
                    )
                    yield pa.record_batch(
                        {
                            "block": np.full(len(requests["bucket"]), block_id),
                            **requests,
                        }
                    )

        requests_df = self._table.df.mapInArrow(
            build_requests, "block bigint, bucket bigint, keys binary, values binary"
        )
        schema = (
            "block bigint, bucket bigint, answers binary, not_zero bigint, sum double"
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            lambda requests: _compute_bucket_deltas(requests, combine), schema
        )
        with shuffle_files_freed(self._spark):
            return Stored(
                responses_df,
                options=_LARGE_ROW_WRITE_OPTIONS,
                not_zero=F.sum("not_zero"),
                sum=F.sum("sum"),
            )

    def map(
        self,
        response_tables: Sequence[Stored],
        function: Callable[[pa.RecordBatch, list[np.ndarray]], Mapping[str, ArrayLike]],
        schema: str,
        block_filter: Column | str = "true",
    ) -> DataFrame:
        """Apply ``function`` to each block's rows and its deltas from each of the ``response_tables``.

        ``block_filter`` is a predicate on the ``block`` ID column that selects which blocks to process.
        """
        num_rounds = len(response_tables)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses_by_round = (
                responses.filter(pc.field("round") == round_id).sort_by("bucket")
                for round_id in range(num_rounds)
            )
            deltas = [
                _decode_int64(round_responses["answers"])
                for round_responses in responses_by_round
            ]
            return pa.table(
                function(_deserialise_block(block["rows"][0]), deltas), arrow_schema
            )

        response_dfs = (
            table.df.select("block", "bucket", "answers", lit(round_id).alias("round"))
            for round_id, table in enumerate(response_tables)
        )
        grouped_blocks, grouped_responses = (
            df.where(block_filter).groupBy("block")
            for df in (self._table.df, reduce(DataFrame.union, response_dfs))
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )

    def release(self) -> None:
        """Free the blocks' storage early. Call this only when they will not be read again."""
        self._table.release()


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffered_chunks: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk_slice in pieces(batch["text"], max(size // 8, 1)):
            buffered_chunks.append(batch[chunk_slice])
            if sum(chunk.nbytes for chunk in buffered_chunks) >= size:
                yield _serialise_block(buffered_chunks)
                buffered_chunks = []
    if buffered_chunks:
        yield _serialise_block(buffered_chunks)


def _serialise_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunks[0].schema, options=options) as writer:
        writer.write_batch(pa.concat_batches(chunks))
    return pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialise_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _decode_int64(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.int64)


def _compute_bucket_deltas(requests: pa.Table, combine: np.ufunc) -> pa.Table:
    """Aggregate a bucket's requests and return each total as a delta from the block-local value (usually zero)."""
    groups = _HashGroups(_decode_int64(requests["keys"]).view(np.uint64))
    values = _decode_int64(requests["values"])
    totals = combine.reduceat(values[groups.order], groups.firsts)
    deltas = groups.to_members(totals, groups.firsts) - values
    offsets = counts_to_offsets(
        pc.binary_length(requests["values"]).to_numpy() // values.itemsize
    )
    is_first_row = np.arange(requests.num_rows) == 0
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "answers": split_at_offsets(deltas, offsets).cast(pa.binary()),
            "not_zero": is_first_row * np.count_nonzero(totals),
            "sum": is_first_row * totals.sum(dtype=np.float64),
        }
    )


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it completes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
