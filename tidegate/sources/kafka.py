"""Kafka source. Requires Spark's Kafka connector, ``spark-sql-kafka-0-10``, on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_micros

from tidegate.session import get_conf_by_prefix

DEFAULT_TOPIC = "user_behavior"

_OPTION_PREFIX = "spark.tidegate.topic."


def build_topic_options(
    spark: SparkSession, servers: str, topic: str = ""
) -> dict[str, str]:
    """Build the Kafka connector options to subscribe to a topic from its earliest offset.

    Set ``spark.tidegate.topic.<option>`` in the session config to pass extra options, such as ``maxOffsetsPerTrigger``
    or ``kafka.security.protocol``.
    """
    subscription = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic or DEFAULT_TOPIC,
    }
    return {
        "startingOffsets": "earliest",
        **get_conf_by_prefix(spark, _OPTION_PREFIX),
        **subscription,
    }


def read_topic_stream(spark: SparkSession, servers: str, topic: str = "") -> DataFrame:
    """Read a Kafka topic as a stream, using the column names of the stored topic feed."""
    return to_topic_feed(
        spark.readStream.format("kafka")
        .options(**build_topic_options(spark, servers, topic))
        .load()
    )


def to_topic_feed(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the stored topic feed.

    Kafka has no ordering across partitions, so records are interleaved by timestamp. Jobs use ``position`` to assign
    sequence numbers in each batch, preserving offset order within a partition.
    """
    return kafka_df.select(
        struct(unix_micros("timestamp").alias("appended"), "partition", "offset").alias(
            "position"
        ),
        col("timestamp").alias("arrival_time"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("payload"),
    )
