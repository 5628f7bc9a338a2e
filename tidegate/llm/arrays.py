"""Task-local helpers for ragged arrays, and a wrapper that runs array functions as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_CHUNK_SIZE = 2 * 1024 * 1024


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. The values must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), values
    )


def build_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy binary array."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pieces(values: pa.Array, chunk_size: int) -> list[slice]:
    """Return slices that split a string or list array into chunks of about ``chunk_size`` bytes or list elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = counts_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def apply_in_chunks(
    function: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF. The first column must contain strings or lists.

    Input is passed in chunks of a few megabytes, so memory usage depends on the longest value, not on the batch size.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark does not wrap a single input column in a tuple.
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in pieces(arrays[0], _CHUNK_SIZE):
                yield function(*(array[chunk_slice] for array in arrays))

    return arrow_udf(process_batches, return_type)(*columns)
