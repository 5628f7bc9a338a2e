"""Streaming text sources that add a wall-clock ingestion timestamp to each line.

These streams have a sortable ``position`` instead of ``seq``. Jobs use it to assign sequence numbers in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    regexp_replace,
    struct,
    unix_micros,
)


def read_text_folder_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the files in a landing directory, oldest file first.

    Lines are split on line feeds, and one trailing carriage return is stripped. They are otherwise unchanged.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    position = struct(
        unix_micros("_metadata.file_modification_time").alias("landed"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )
    return reader.text(landing_dir).select(
        position.alias("position"),
        current_timestamp().alias("arrival_time"),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Use only for testing, since a socket cannot be replayed after a failure."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return lines.select(
        struct(lit(0).alias("connection")).alias("position"),
        current_timestamp().alias("arrival_time"),
        col("value").alias("raw_line"),
    )
