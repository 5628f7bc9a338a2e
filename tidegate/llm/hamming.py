"""Hamming-distance similarity join on 64-bit fingerprints, implemented as a binary trie self-join.

The join traverses pairs of nodes. A pair's distance grows by one whenever its nodes take different branches, and the
pair is pruned once it exceeds the maximum distance.

Starting from the root of a single trie would leave thousands of pairs per node in the upper levels. However, if the
bits are split into ``max_distance + 1`` bands, two matching fingerprints must agree on at least one whole band. Each
band therefore gets its own trie, with the bits rotated so that the band is the prefix, and only the subtrees below
that prefix are self-joined. These subtrees are the units of work.

A node pair that is too large for one task, as in a large cluster of near duplicates, is split further in Spark until
its descendants fit. No results are truncated, and two fingerprints are only compared if the traversal reaches them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    every,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    some,
    struct,
    xxhash64,
)

from tidegate.plans.scratch import SizedTable, Stored, compact_partitions
from tidegate.plans.skew import lookup_join
from tidegate.session import rows_per_task, shuffle_partitions

BITS = 64

# Identifies a node pair: its trie's rotation, the smaller of the two paths from the root, and the XOR of the paths.
_PAIR_KEY = ("turn", "path", "difference")
_LEVELS_PER_SHUFFLE = 4
_BINS_PER_PARTITION = 4
_PAIRS_PER_STEP = 65_536


def find_spanning_edges(fingerprints: SizedTable, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct values of the ``bits`` column.

    The connected components match those of the graph of all pairs within Hamming distance ``max_distance``. Each task
    reduces its matching pairs to a spanning forest, so a cluster yields about as many edges as it has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"the distance must be from 0 to {BITS - 1}, got {max_distance}"
        )
    spark = fingerprints.df.sparkSession
    depth = BITS // (max_distance + 1)
    rotations = (
        struct(lit(shift).alias("turn"), _rotate_left("bits", shift).alias("turned"))
        for shift in range(0, depth * (max_distance + 1), depth)
    )
    rotated_df = fingerprints.df.select(
        "bits", inline(array(*rotations)), lit(0).cast("long").alias("difference")
    )
    members = SizedTable(rotated_df, fingerprints.rows * (max_distance + 1))
    edge_dfs = []
    while True:
        paths_df = _with_paths(members.df, depth)
        oversized_pairs = _find_oversized_pairs(members.view(paths_df))
        num_bins = max(
            members.rows // rows_per_task(spark),
            _BINS_PER_PARTITION * shuffle_partitions(spark),
        )
        if oversized_pairs is None:
            last_edges_df = compact_partitions(
                _join_within_bins(paths_df, depth, max_distance, num_bins), members.rows
            )
            return reduce(DataFrame.union, edge_dfs, last_edges_df)
        flagged_df = lookup_join(members.view(paths_df), oversized_pairs, _PAIR_KEY)
        within_limit_df = flagged_df.filter(isnull("both_nodes"))
        edge_dfs.append(
            compact_partitions(
                _join_within_bins(within_limit_df, depth, max_distance, num_bins),
                members.rows,
            )
        )
        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        depth += levels
        members = Stored(
            _descend_levels(
                flagged_df.filter("both_nodes"), depth, levels, max_distance
            )
        )


def _rotate_left(column: str, shift: int) -> Column:
    return (
        shiftleft(column, shift).bitwiseOR(shiftrightunsigned(column, BITS - shift))
        if shift
        else col(column)
    )


def _with_paths(members: DataFrame, depth: int) -> DataFrame:
    """Add the ``path`` of each member's node pair, and a ``second`` flag for members under the pair's second node."""
    prefix = col("turned").bitwiseAND(lit(-1 << (BITS - depth)).cast("long"))
    path = least(prefix, prefix.bitwiseXOR(col("difference")))
    return members.withColumns({"path": path, "second": prefix != path})


def _find_oversized_pairs(members: SizedTable) -> SizedTable | None:
    """Return the node pairs too large for one task, flagging whether ``both_nodes`` exist, or ``None`` if all fit."""
    if members.fits_one_task:
        return None
    has_both_nodes = (col("difference") == 0) | (some("second") & ~every("second"))
    pairs_df = members.df.groupBy(*_PAIR_KEY).agg(
        count("*").alias("size"), has_both_nodes.alias("both_nodes")
    )
    oversized = members.store(
        pairs_df.filter(
            col("size") > max(rows_per_task(members.df.sparkSession), 2)
        ).drop("size")
    )
    return oversized if oversized.rows else None


def _descend_levels(
    members: DataFrame, depth: int, levels: int, max_distance: int
) -> DataFrame:
    """Descend by ``levels`` to ``depth``, emitting each member once per descendant pair within ``max_distance``."""
    flip_masks = array(
        *(
            shiftleft(lit(mask).cast("long"), BITS - depth)
            for mask in range(1 << levels)
        )
    )
    difference = col("difference").bitwiseOR(col("flip")).alias("difference")
    expanded_df = members.withColumn("flip", explode(flip_masks)).select(
        "bits", "turn", "turned", difference
    )
    return expanded_df.filter(bit_count("difference") <= max_distance).hint(
        "rebalance", "bits"
    )


def _join_within_bins(
    members: DataFrame, depth: int, max_distance: int, num_bins: int
) -> DataFrame:
    """Finish the traversal below each node pair. Pairs are hashed into bins so that each UDF call handles many."""

    def find_edges(table: pa.Table) -> pa.Table:
        pair_keys = np.array([table[name].to_numpy() for name in _PAIR_KEY])
        is_second = table["second"].to_numpy()
        rotated = table["turned"].to_numpy().view(np.uint64)
        order = np.lexsort([rotated, is_second, *pair_keys])
        roots = _root_pairs(pair_keys[:, order], is_second[order])
        parents = np.arange(len(order))
        for left, right in Trie(rotated[order]).close_leaves(
            roots, depth, max_distance
        ):
            parents = _union_trees(parents, left, right)
        bits = table["bits"].to_numpy()[order]
        is_edge = bits != bits[parents]
        return pa.table({"one": bits[is_edge], "other": bits[parents[is_edge]]})

    binned_df = members.select(
        pmod(xxhash64(*_PAIR_KEY), num_bins).alias("bin"),
        *_PAIR_KEY,
        "second",
        "turned",
        "bits",
    )
    return binned_df.groupBy("bin").applyInArrow(find_edges, "one bigint, other bigint")


def _root_pairs(pair_keys: np.ndarray, is_second: np.ndarray) -> np.ndarray:
    """Convert the sorted members' pair keys to the node-pair format that :class:`Trie` expects."""
    starts = np.flatnonzero(
        np.append(True, (pair_keys[:, 1:] != pair_keys[:, :-1]).any(axis=0))
    )
    ends = np.append(starts[1:], len(is_second))
    splits = ends - np.add.reduceat(is_second, starts, dtype=np.int64)
    distances = np.bitwise_count(pair_keys[-1, starts].view(np.uint64)).astype(np.int64)
    return np.array(
        [starts, splits, np.where(distances, splits, starts), ends, distances]
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (``left``, ``right``) pair and return the root of every element."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class Trie:
    """Binary tries over sorted runs of ``leaves``. Each node is represented by the index range of its leaves.

    A node pair is a column of five values: the start and end of each range, and the Hamming distance so far.
    """

    def __init__(self, leaves: np.ndarray):
        self._leaves = leaves
        self._ones_before: dict[int, np.ndarray] = {}

    def close_leaves(
        self, pairs: np.ndarray, depth: int, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of leaf pairs within ``max_distance``, one leaf from each node of a pair at ``depth``.

        The traversal is depth-first and processes a limited number of pairs at a time to bound memory usage.
        """
        stack = [(depth, pairs)]
        while stack:
            depth, pairs = stack.pop()
            left_start, left_end, right_start, right_end, distances = pairs
            is_active = (
                (distances <= max_distance)
                & (left_start < left_end)
                & (right_start < right_end)
            )
            # If both nodes hold a single leaf, the remaining bits can be compared in one step.
            is_leaf_pair = (
                is_active
                & (left_end - left_start == 1)
                & (right_end - right_start == 1)
            )
            left = left_start[is_leaf_pair]
            right = right_start[is_leaf_pair]
            is_match = (left != right) & (
                np.bitwise_count(self._leaves[left] ^ self._leaves[right])
                <= max_distance
            )
            yield left[is_match], right[is_match]
            if (is_internal := is_active & ~is_leaf_pair).any():
                children = self._children(pairs[:, is_internal], depth)
                offsets = range(0, children.shape[1], _PAIRS_PER_STEP)
                stack += [
                    (depth + 1, children[:, offset : offset + _PAIRS_PER_STEP])
                    for offset in offsets
                ]

    def _children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        left_start, left_end, right_start, right_end, distances = pairs
        left_split = self._first_one(left_start, left_end, depth)
        right_split = self._first_one(right_start, right_end, depth)
        zero_zero = [left_start, left_split, right_start, right_split, distances]
        one_one = [left_split, left_end, right_split, right_end, distances]
        zero_one = [left_start, left_split, right_split, right_end, distances + 1]
        # Skip nodes paired with themselves, where this would duplicate zero_one.
        one_zero = np.array(
            [left_split, left_end, right_start, right_split, distances + 1]
        )[:, left_start != right_start]
        return np.concatenate([zero_zero, one_one, zero_one, one_zero], axis=1)

    def _first_one(self, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        """Return the leaf index that splits each node at ``depth`` into its 0 branch and its 1 branch."""
        if depth not in self._ones_before:
            ones = (self._leaves >> (BITS - 1 - depth) & 1).astype(np.int32)
            self._ones_before[depth] = np.insert(ones.cumsum(dtype=np.int32), 0, 0)
        return end - (self._ones_before[depth][end] - self._ones_before[depth][start])
