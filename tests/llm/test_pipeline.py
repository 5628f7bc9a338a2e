from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, table
from tidegate.llm import queries


def write_tables(spark, data_dir, documents, labels, benchmark):
    table(spark, documents).coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def collect_ids_by_stage(spark, data_dir):
    """Run the pipeline and yield the document IDs remaining after each stage."""
    documents_df = queries.read_table(spark, data_dir, "documents")
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        stage(spark, documents_df, data_dir).write.parquet(f"{data_dir}/{name}")
        documents_df = spark.read.parquet(f"{data_dir}/{name}")
        yield [doc_id for (doc_id,) in rows(documents_df.select("doc_id"))]


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean = [(seed, generate_text(seed, 300 + 20 * seed)) for seed in range(40)]
    low_quality = [
        (100 + seed, f"{generate_text(seed, 1)}!!! " * (300 + 20 * seed))
        for seed in range(40)
    ]
    duplicate = (-1, clean[3][1].replace("Lo", "lo", 3))
    near_duplicate = (200, f"{clean[39][1]} ka1")
    contaminated = (
        201,
        f"{generate_text(50, 200)} {generate_text(51, 12)} {generate_text(52, 200)}",
    )
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean + low_quality if doc_id % 4
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, *low_quality, duplicate, near_duplicate, contaminated],
        labels,
        [(1, generate_text(51, 30))],
    )
    ids = list(range(40))
    assert list(collect_ids_by_stage(spark, data_dir)) == [
        [-1, *ids, 200, 201],
        [*ids, 200, 201],
        [*ids, 201],
        ids,
        ids,
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        EDGE_CASE_DOCUMENTS,
        [(None, None)],
        [(None, None), (1, "two words")],
    )
    result = rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "parity", "round_trip")
    )
    # The 55-word document with a null ID is a near-duplicate of its 52-word prefix (Hamming distance 3).
    assert [row[0] for row in result] == [
        -(2**62),
        2,
        3,
        4,
        6,
        8,
        10,
        11,
        12,
        13,
        14,
        15,
    ]
    assert all(parity and round_trip for _, parity, round_trip in result)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        list(collect_ids_by_stage(spark, write_tables(spark, tmp_path, [], [], [])))
        == [[]] * 5
    )


@pytest.mark.parametrize(
    "name",
    [
        name.removesuffix("_SQL").lower()
        for name in vars(queries)
        if name.endswith("_SQL")
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        sample_dir,
    )
