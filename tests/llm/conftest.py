from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table
from tidegate.llm.blocks import BLOCK_BYTES_CONF


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    table(spark, EDGE_CASE_DOCUMENTS).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    table(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[SparkSession]:
    """Session with a block size that fits only one or two documents."""
    spark.conf.set(BLOCK_BYTES_CONF, "400")
    yield spark
    spark.conf.unset(BLOCK_BYTES_CONF)
