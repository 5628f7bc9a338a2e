"""Assign documents to size-balanced shards using longest-processing-time (LPT) scheduling.

A training job reads its shards in parallel, so the largest shard is the bottleneck. Groups that must stay together are
processed in descending order of size, and each is assigned to the least loaded shard.

The algorithm is sequential, but groups of equal size are interchangeable. The heap therefore runs over the histogram of
sizes to decide how many groups of each size a shard receives, and the groups are then assigned in parallel. The loads
are identical to those from assigning the groups one by one. A corpus of n bytes has at most sqrt(2n) distinct sizes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    desc,
    get,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    to_json,
    unhex,
    xxhash64,
)

from tidegate.llm.documents import doc_id, text_or_empty
from tidegate.plans.scratch import (
    SizedTable,
    Stored,
    compact_partitions,
    short_lived_storage,
)
from tidegate.plans.skew import lookup_join

DEFAULT_NUM_SHARDS = 16

# Rows with the same weight or shard are split into this many hash buckets, which are numbered independently.
_NUM_HASH_BUCKETS = 1024

_SLOT_ORDER = ("doc_id", "text_crc32", "size")


def assign_shards(
    documents: DataFrame, shards: int = DEFAULT_NUM_SHARDS, group: Column | None = None
) -> DataFrame:
    """Return one row per document with its ``shard`` and ``slot``, its zero-based position in the shard in hash order.

    ``size`` is the text's UTF-8 byte length plus one for a separator, and ``text_crc32`` lets readers verify the text.
    Rows with the same ``group`` value, including null, share a shard. By default rows are grouped by text, so no text
    leaks between shards. Ties go to the lower shard. Duplicate rows each get a slot. The result does not depend on how
    the input is partitioned.
    """
    _validate_shard_count(shards)
    rows = Stored(documents.select(*_sharding_columns(group)))
    groups = _compute_group_weights(rows)
    sharded = rows.store(
        _join_shard_assignments(rows, _assign_groups_to_shards(groups, shards))
    )
    groups.release()
    rows.release()
    return compact_partitions(
        _add_row_numbers(sharded.df, "shard", _SLOT_ORDER, "slot"), sharded.rows
    )


@short_lived_storage()
def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = DEFAULT_NUM_SHARDS,
    group: Column | None = None,
) -> DataFrame:
    """Write the rows of :func:`assign_shards`, each with its ``text``, to a new directory, and return that table.

    Each non-empty shard is a ``shard=N`` partition of Parquet files, each sorted by slot. Multiple tasks write each shard,
    so neither a shard nor a group has to fit in one task. A null text is written as empty. Fails if ``path`` exists.
    """
    _validate_shard_count(shards)
    texts = documents.select(*_sharding_columns(group), text_or_empty())
    rows = Stored(texts.drop("text"))
    assignments = rows.store(
        _assign_groups_to_shards(_compute_group_weights(rows), shards)
    )
    with_slots = _add_row_numbers(
        _join_shard_assignments(rows.view(texts), assignments),
        "shard",
        _SLOT_ORDER,
        "slot",
        narrow=_join_shard_assignments(rows, assignments),
    )
    output_df = with_slots.select(
        "doc_id", "size", "text_crc32", "slot", "text", "shard"
    )
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(output_df.schema).parquet(path)


class ShardLoadHeap:
    """A min-heap of shards, ordered by the number of bytes assigned to each."""

    def __init__(self, shards: int):
        self._heap = [(0, shard) for shard in range(shards)]

    def deal(self, weight: int, num_groups: int) -> Counter[int]:
        """Assign groups of equal weight, each to the least loaded shard, and return the group count per shard."""
        group_counts = (
            self._level_up(weight, num_groups)
            if num_groups > 32 * len(self._heap)
            else Counter()
        )
        for _ in range(num_groups - group_counts.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + weight, shard))
            group_counts[shard] += 1
        return group_counts

    def _level_up(self, weight: int, num_groups: int) -> Counter[int]:
        """Bulk-assign groups to raise the shards to the highest minimum load reachable with ``num_groups`` groups."""

        def count_groups_needed(target_load: int) -> Counter[int]:
            return Counter(
                {
                    shard: -((load - target_load) // weight)
                    for load, shard in self._heap
                    if load < target_load
                }
            )

        candidate_loads = range(self._heap[0][0] + weight * num_groups + 1)
        group_counts = count_groups_needed(
            bisect_right(
                candidate_loads,
                num_groups,
                key=lambda target_load: count_groups_needed(target_load).total(),
            )
            - 1
        )
        self._heap = sorted(
            (load + weight * group_counts[shard], shard) for load, shard in self._heap
        )
        return group_counts


def _validate_shard_count(shards: int) -> None:
    if shards < 1:
        raise ValueError(f"there must be at least one shard, got {shards}")


def _sharding_columns(group: Column | None) -> list[Column]:
    """Return the columns needed to assign a document a shard and a slot."""
    key = text_or_empty() if group is None else to_json(array(group))
    return [
        doc_id(),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        unhex(sha2(key, 256)).alias("group"),
    ]


def _compute_group_weights(rows: SizedTable) -> Stored:
    """Return each ``group`` with its ``weight``, the total size of its rows in bytes."""
    return rows.store(rows.df.groupBy("group").agg(F.sum("size").alias("weight")))


def _assign_groups_to_shards(groups: SizedTable, shards: int) -> DataFrame:
    """Assign each ``group`` a ``shard`` based on its rank among groups of the same weight."""
    ranked = groups.view(_add_row_numbers(groups.df, "weight", ["group"], "rank"))
    schedule_index = size(
        F.filter("through", lambda cumulative_count: cumulative_count <= col("rank"))
    )
    scheduled = lookup_join(
        ranked, Stored(_build_shard_schedule(groups.df, shards)), ["weight"], "inner"
    )
    return scheduled.select("group", get("takers", schedule_index).alias("shard"))


def _join_shard_assignments(
    rows: SizedTable, assignments: DataFrame | SizedTable
) -> DataFrame:
    """Replace each row's ``group`` with its assigned ``shard``."""
    return lookup_join(rows, assignments, ["group"], "inner").drop("group")


def _build_shard_schedule(groups: DataFrame, shards: int) -> DataFrame:
    """Return, per ``weight``, the shards assigned such groups (``takers``) and the cumulative group counts (``through``)."""

    def schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_heap = ShardLoadHeap(shards)
        for batch in batches:
            allocations = list(
                map(
                    load_heap.deal,
                    batch["weight"].to_pylist(),
                    batch["count"].to_pylist(),
                )
            )
            shard_ids = pa.array(map(list, allocations), pa.list_(pa.int32()))
            cumulative_counts = pa.array(
                (
                    list(accumulate(group_counts.values()))
                    for group_counts in allocations
                ),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {
                    "weight": batch["weight"],
                    "takers": shard_ids,
                    "through": cumulative_counts,
                }
            )

    histogram = (
        groups.groupBy("weight")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("weight"))
    )
    return histogram.mapInArrow(
        schedule_batches, "weight bigint, takers array<int>, through array<bigint>"
    )


def _add_row_numbers(
    df: DataFrame,
    key: str,
    order_columns: Sequence[str],
    output_column: str,
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows from 0 by splitting them into hash buckets, each offset by the rows in earlier buckets.

    If given, ``narrow`` is a cheaper projection of the same rows, used to count the rows per bucket.
    """
    bucket = pmod(xxhash64(*order_columns), _NUM_HASH_BUCKETS).alias("part")
    bucketed = df.select("*", bucket)
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("part")) - col("count")
    bucket_counts = (df if narrow is None else narrow).groupBy(key, bucket).count()
    bucket_offsets = bucket_counts.select(key, "part", offset.alias("before"))
    bucket_row_number = row_number().over(
        Window.partitionBy(key, "part").orderBy(
            xxhash64(*order_columns), *order_columns
        )
    )
    return bucketed.join(bucket_offsets, [key, "part"]).select(
        *df.columns, (col("before") + bucket_row_number - 1).alias(output_column)
    )
