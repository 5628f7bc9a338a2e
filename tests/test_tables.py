"""Tests for versioned tables: read visibility after each write mode, and deletion safeguards."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, when

from tests.comparing import rows
from tidegate.files import FileSystemClient
from tidegate.plans.scratch import Stored, create_scratch_folder, get_checkpoint_folder
from tidegate.sinks.tables import (
    PartitionedTable,
    SnapshotTable,
    SplitTables,
    Table,
    UpsertTable,
    newest_wins,
    values_add_up,
)
from tidegate.sinks.text import TextExport


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(2), batch=1)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(64).filter(assert_true(col("id") < 63).isNull()), batch=2
        )
    reopened = Table(spark, str(tmp_path))
    assert reopened.last_batch == 1
    assert (
        rows(reopened.read())
        == rows(spark.read.parquet(str(tmp_path)).select("id"))
        == [(0,), (1,)]
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.write(spark.range(1))
    with pytest.raises(OSError, match="second writer"):
        second_writer.write(spark.range(1))


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_rejects_column_that_collides_with_version_partition(spark, tmp_path):
    with pytest.raises(ValueError, match="rename the column"):
        Table(spark, str(tmp_path)).write(spark.range(1).toDF("Version"))


def test_snapshot_supports_overwrite_and_append(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(5))
    table.write(spark.range(10, 11))
    table.extend(spark.range(20, 21))
    table.extend(spark.range(30, 31))
    assert rows(table.read()) == [(10,), (20,), (30,)]
    table.write(table.read().filter("id > 10"))
    assert rows(SnapshotTable(spark, str(tmp_path)).read()) == [(20,), (30,)]


def test_text_export_overwrites_previous_output(spark, tmp_path):
    for row_count in (3, 1):
        TextExport(spark, str(tmp_path)).write(spark.range(row_count))
    assert rows(TextExport(spark, str(tmp_path)).read()) == [("(0)",)]


def test_only_written_or_cleared_partitions_change(spark, tmp_path):
    day1, day2, day3 = (date(2020, 1, day) for day in (1, 2, 3))
    schema = "day date, n int"
    PartitionedTable(spark, str(tmp_path), "day").write(
        spark.createDataFrame([(day1, 1), (day2, 1), (day3, 1), (None, 1)], schema)
    )
    table = PartitionedTable(spark, str(tmp_path), "day")
    table.write(spark.createDataFrame([(day1, 2)], schema), clear=[day1, day2])
    assert rows(table.read()) == [(None, 1), (day1, 2), (day3, 1)]
    assert rows(table.read([None, day2])) == [(None, 1)]
    assert rows(table.read([day2])) == []


@pytest.mark.parametrize(("rule", "expected"), [(values_add_up, 55), (newest_wins, 10)])
def test_upserts_survive_compaction(spark, tmp_path, rule, expected):
    table = UpsertTable(spark, str(tmp_path), rule("key"))
    for n in range(1, 11):
        table.write(spark.sql(f"VALUES (NULL, {n}), ({n}, 0) AS t(key, n)").coalesce(1))
    reopened = UpsertTable(spark, str(tmp_path), rule("key"))
    assert rows(reopened.read()) == [(None, expected), *((n, 0) for n in range(1, 11))]
    assert len(list(tmp_path.iterdir())) == len(table.live_folders()) == 3
    assert rows(reopened.read(previous=True).select("key")) == [
        (None,),
        *zip(range(1, 10)),
    ]

    merged_rows = rows(reopened.read())
    reopened.consolidate()
    assert rows(spark.read.parquet(str(tmp_path)).drop("version")) == merged_rows


def test_versions_from_previous_runs_are_never_deleted(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(1))
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.write(spark.range(1))
    table.forget(table.versions)
    assert Table(spark, str(tmp_path)).versions == [1, 3]
    with pytest.raises(PermissionError):
        FileSystemClient(spark, str(tmp_path)).remove(str(tmp_path))


def test_split_write_creates_all_tables_including_empty_ones(spark, tmp_path):
    tables = SplitTables(spark, str(tmp_path), ["even", "odd", "neither"])
    route = when(col("id") % 2 == 0, "even").otherwise("odd")
    for _ in range(2):
        tables.write(spark.range(3), route, batch=1)
    assert [rows(tables[name].read()) for name in ("even", "odd", "neither")] == [
        [(0,), (2,)],
        [(1,)],
        [],
    ]


def test_intermediate_results_are_written_to_checkpoint_directory(spark):
    table = Stored(spark.range(4), top=F.max("id"))
    assert (table.rows, table.metrics) == (4, {"top": 3})
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in [*table.df.inputFiles(), create_scratch_folder(spark)]
    )
