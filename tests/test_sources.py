"""Tests for the text file and Kafka sources."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from tests.awkward_feeds import TOPIC_SCHEMA, as_table
from tests.comparing import at, rows
from tests.landing import LandingZone
from tidegate.jobs.event_counts import count_user_activity
from tidegate.jobs.ingestion import collect_lines
from tidegate.sources.feeds import BEHAVIOR_TOPIC
from tidegate.sources.kafka import to_topic_feed, build_topic_options
from tidegate.streaming.runs import Run


def test_text_source_reads_each_file_once_and_strips_only_line_endings(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    long_line = "长" * 100_000
    (input_dir / "first").write_bytes(f" a \r\n\nb\rc\r\r\n{long_line}\n".encode())
    expected = [" a ", "", "b\rc\r", long_line]
    assert rows(collect_lines(spark, str(input_dir), str(tmp_path / "out"))) == sorted(
        zip(expected)
    )

    (input_dir / "second").write_bytes(b"\nlast")
    assert rows(collect_lines(spark, str(input_dir), str(tmp_path / "out"))) == sorted(
        zip([*expected, "", "last"])
    )


def test_topic_options_subscribe_from_earliest_offset(spark):
    session = spark.newSession()
    session.conf.set("spark.tidegate.topic.maxOffsetsPerTrigger", "5")
    assert build_topic_options(session, "broker.invalid:9092") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "user_behavior",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


@pytest.mark.parametrize("until", ["end", "idle"])
def test_partitions_are_merged_by_timestamp_preserving_offset_order(
    spark, tmp_path, until
):
    # partition, offset, timestamp, user, event time
    first_batch = [(0, 0, "12:00", "early", "10:00:00")]
    second_batch = [
        (0, 1, "11:00", "closer", "10:31:00"),
        (1, 0, "13:00", "late", "10:00:00"),
        (1, 1, "09:00", "later", "10:00:00"),
    ]
    landing = LandingZone(tmp_path / "in")
    records = BEHAVIOR_TOPIC.read_stream(spark, landing.path).select(
        col("record_key").cast("binary").alias("key"),
        col("payload").alias("value"),
        col("topic_partition").alias("partition"),
        col("topic_offset").alias("offset"),
        col("arrival_time").alias("timestamp"),
    )

    def deliver(messages):
        for partition, offset, timestamp, user_id, event_time in messages:
            payload = json.dumps(
                {"user_id": user_id, "ts": f"2020-03-02T{event_time}Z"}
            ).encode()
            landing.deliver(
                as_table(
                    [(0, at(timestamp), partition, offset, None, payload)], TOPIC_SCHEMA
                )
            )

    deliver(first_batch)
    if until == "idle":
        count_user_activity(
            spark, to_topic_feed(records), str(tmp_path / "out"), run=Run(until)
        )
    deliver(second_batch)
    counts = count_user_activity(spark, to_topic_feed(records), str(tmp_path / "out"))
    assert rows(counts.select("user_id", "cnt")) == [("closer", 1), ("early", 1)]
