"""Preprocess a corpus: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``. All
stages except the last filter rows and leave the columns unchanged. Null text is treated as empty, ids may be null or
duplicated, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.decontamination import drop_contaminated
from tidegate.llm.exact_duplicates import drop_exact_duplicates
from tidegate.llm.near_duplicates import drop_near_duplicates
from tidegate.llm.quality import drop_low_quality
from tidegate.llm.queries import quality_classifier, read_table, repartition_small_table
from tidegate.llm.tokenizing import PieceCodec, tokenize_documents
from tidegate.plans.scratch import create_scratch_folder, short_lived_storage
from tidegate.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop low-quality rows. Keep all rows if none are labelled."""
    return drop_low_quality(
        repartition_small_table(docs), quality_classifier(spark, docs, sf_dir)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHashes within Hamming distance 3."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire shorter benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, validated against the model's own library and by round-trip decoding."""
    return tokenize_documents(docs, PieceCodec(spark))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in a shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with short_lived_storage():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
