"""Tests for exactly-once JDBC appends, using an in-process embedded Derby database."""

from __future__ import annotations

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import rows
from tidegate.sinks.jdbc import (
    Database,
    JdbcAppender,
    StagingMismatchError,
    get_session_database,
)
from tidegate.sources.feeds import PAY_CARD_FEED


@pytest.fixture
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def batch(spark):
    return spark.sql(
        "VALUES (1, TIMESTAMP '2020-03-02 10:00:59.000001'), (2, NULL) AS t(n, time)"
    )


def list_tables(spark, database):
    tables_df = spark.read.jdbc(
        database.url,
        "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') AS user_tables",
    )
    return [name for (name,) in rows(tables_df)]


@pytest.mark.parametrize("retried_loads", [1, 99])
def test_duplicates_staged_by_task_retries_are_not_committed(
    spark, database, batch, monkeypatch, retried_loads
):
    appender = JdbcAppender(spark, database, "target")
    appender.prepare(batch)
    original_append = Database.append
    duplicated_batches = [batch.union(batch)] * retried_loads

    def append_with_retries(self, df, table):
        original_append(
            self, duplicated_batches.pop() if duplicated_batches else df, table
        )

    monkeypatch.setattr(Database, "append", append_with_retries)
    if retried_loads == 1:
        appender.append(batch, uuid.uuid4(), 1)
    else:
        with pytest.raises(StagingMismatchError):
            appender.append(batch, uuid.uuid4(), 1)
    assert rows(database.read(spark, "target", "time")) == (
        rows(batch) if retried_loads == 1 else []
    )


def test_append_matches_columns_by_name_and_propagates_errors(spark, database, batch):
    with database.transaction(spark) as statement:
        statement.execute(
            'CREATE TABLE target ("time" TIMESTAMP NOT NULL, "n" INTEGER)'
        )
    appender = JdbcAppender(spark, database, "target")
    stream_id = uuid.uuid4()
    appender.prepare(batch)
    with pytest.raises(Py4JJavaError, match="NULL"):
        appender.append(batch, stream_id, 1)
    appender.append(batch.dropna(), stream_id, 1)
    assert rows(database.read(spark, "target", "time").select("n", "time")) == rows(
        batch.dropna()
    )


def test_timestamps_round_trip_across_dst_transitions_in_jvm_time_zone(spark, database):
    times = [
        "2024-11-03 05:30:00",
        "2024-11-03 06:30:00.000001",
        "2024-03-10 02:30:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    raw_df = spark.createDataFrame(zip(times), "time string")
    batch = raw_df.select(raw_df.time.cast("timestamp"))
    time_zone_cls = spark.sparkContext._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    try:
        appender = JdbcAppender(spark, database, "target")
        appender.prepare(batch)
        appender.append(batch, uuid.uuid4(), 1)
        assert rows(database.read(spark, "target", "time")) == rows(batch)
    finally:
        time_zone_cls.setDefault(original_zone)
    assert rows(database.read(spark, "target", "time")) == rows(batch)


def test_large_batch_uses_bounded_transactions_and_resumes_after_failure(
    spark, database, monkeypatch
):
    batch = spark.range(90).selectExpr("id", "timestamp_seconds(id * 20000) AS time")
    stream_id = uuid.uuid4()
    appender = JdbcAppender(spark, database, "target", rows_per_transaction=30)
    original_load = JdbcAppender._load
    appender.prepare(batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            JdbcAppender, "_load", lambda *args: original_load(*args) or 1 / 0
        )
        appender.append(batch, stream_id, 1)
    appender.append(batch, stream_id, 1)
    assert rows(database.read(spark, "target", "time")) == rows(batch)
    transaction_sizes = rows(
        spark.read.jdbc(database.url, "target_batches").select("row_count")
    )
    assert len(transaction_sizes) == 3 and max(transaction_sizes) < (45,)


def test_table_name_is_validated_and_repr_hides_credentials(spark):
    # Dummy password, used only in this test.
    database = Database("jdbc:example", {"password": "not-a-secret"})
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError):
        JdbcAppender(spark, database, "t; DROP TABLE t")
