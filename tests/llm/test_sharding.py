from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, table
from tidegate.llm.sharding import ShardLoadHeap, assign_shards, write_shards


def compute_reference_loads(weights, num_shards):
    loads = [0] * num_shards
    for weight in sorted(weights, reverse=True):
        loads[loads.index(min(loads))] += weight
    return loads


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 5000), st.integers(1, 400), max_size=6),
    st.integers(1, 5),
)
def test_bulk_assignment_of_equal_weight_groups_matches_sequential(
    histogram, num_shards
):
    heap = ShardLoadHeap(num_shards)
    loads = [0] * num_shards
    for weight in sorted(histogram, reverse=True):
        for shard, num_groups in heap.deal(weight, histogram[weight]).items():
            loads[shard] += weight * num_groups
    assert loads == compute_reference_loads(Counter(histogram).elements(), num_shards)


def test_shard_loads_match_greedy_reference_and_slots_are_contiguous(any_scale):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + seed, generate_text(seed, seed % 40)) for seed in range(150)),
        *((300 + index, f"same size {index:03}") for index in range(200)),
        *((600 + index, "a flood") for index in range(150)),
    ]
    result = rows(assign_shards(table(any_scale, documents), 5))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert [row[:3] for row in result] == sort_rows(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded
    )

    text_counts = Counter(text for _, text in encoded)
    rows_by_shard = [[row for row in result if row[3] == shard] for shard in range(5)]
    weights = ((len(text) + 1) * count for text, count in text_counts.items())
    assert [
        sum(row[1] for row in shard) for shard in rows_by_shard
    ] == compute_reference_loads(weights, 5)
    assert len({row[1:4] for row in result}) == len(text_counts)
    assert all(
        sorted(row[4] for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )


def test_custom_groups_are_colocated_regardless_of_input_partitioning(awkward):
    single_partition, multi_partition = (
        rows(assign_shards(awkward.repartition(n), 16, col("doc_id") % 2 == 0))
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert (
        len({(row[0] and row[0] % 2, row[3]) for row in single_partition})
        == len({row[3] for row in single_partition})
        == 3
    )


def test_shard_files_match_planned_assignments(any_scale, tmp_path):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + index, "a flood") for index in range(60)),
    ]
    write_shards(table(any_scale, documents), f"{tmp_path}/shards", 3)
    written_df = any_scale.read.parquet(f"{tmp_path}/shards")
    assignments_df = assign_shards(table(any_scale, documents), 3)
    assert rows(written_df.select(*assignments_df.columns)) == rows(assignments_df)
    assert rows(written_df.select("doc_id", "text")) == sort_rows(
        (doc_id, text or "") for doc_id, text in documents
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["slot"] == sorted(columns["slot"])
        assert columns["text_crc32"] == [
            zlib.crc32(text.encode()) for text in columns["text"]
        ]


def test_assign_shards_handles_empty_table(no_documents):
    assert assign_shards(no_documents).collect() == []


def test_empty_table_writes_no_shards_and_output_is_not_overwritten(
    no_documents, tmp_path
):
    assert write_shards(no_documents, f"{tmp_path}/shards").collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_documents, f"{tmp_path}/shards")
