"""Tests for batch job output and rerun behavior."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, current_date, date_add

from tests.comparing import assert_matches_sql, at, rows
from tests.killing import SimulatedCrash, killed_after_every_commit, restart_until_done
from tidegate.jobs import ingestion, loads, summaries
from tidegate.operators.ingest import BadRecordError
from tidegate.queries.ingestion import BAD_RECORDS_SQL, REPAIRED_TIMES_SQL
from tidegate.queries.windows import LOADED_ACTIVITY_SQL
from tidegate.sinks.tables import PartitionedTable
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    PAY_CARD_FEED,
)

LEAP_DAY = date(2024, 2, 29)
MARCH_FIRST = date(2024, 3, 1)


@pytest.fixture
def topic(awkward_dir):
    return BEHAVIOR_TOPIC.path(awkward_dir)


def read_snapshot(spark, path):
    """Read an output directory as plain Parquet, as an external consumer would."""
    return spark.read.parquet(str(path)).drop("version")


def assert_folder_matches(path, expected_df):
    assert rows(
        read_snapshot(expected_df.sparkSession, path).select(*expected_df.columns)
    ) == rows(expected_df)


def collect_seqs(*dfs):
    return sorted(seq for df in dfs for (seq,) in rows(df.select("seq")))


def test_typed_and_quarantined_rows_reconcile_with_input_before_and_after_repair(
    spark, awkward_dir, topic, tmp_path
):
    input_seqs = collect_seqs(BEHAVIOR_TOPIC.read(spark, topic))
    typed_df = ingestion.load_feed(spark, BEHAVIOR_TOPIC.name, topic, str(tmp_path))
    assert (
        collect_seqs(typed_df, read_snapshot(spark, tmp_path / "quarantine"))
        == input_seqs
    )
    valid_seqs = collect_seqs(typed_df)

    for _ in range(2):
        repaired_df = ingestion.repair_quarantined_actions(spark, str(tmp_path))
        assert_matches_sql(repaired_df, REPAIRED_TIMES_SQL, awkward_dir)
        assert collect_seqs(read_snapshot(spark, tmp_path / "typed")) == sorted(
            valid_seqs + collect_seqs(repaired_df)
        )
        assert (
            collect_seqs(
                read_snapshot(spark, tmp_path / "typed"),
                read_snapshot(spark, tmp_path / "quarantine"),
            )
            == input_seqs
        )


def test_fail_policy_commits_nothing_on_bad_record(spark, topic, tmp_path):
    for job in (loads.backfill_user_activity, loads.load_user_activity):
        with pytest.raises(BadRecordError):
            job(spark, topic, str(tmp_path), on_error="fail")
    with pytest.raises(BadRecordError):
        ingestion.load_feed(
            spark, BEHAVIOR_TOPIC.name, topic, str(tmp_path), on_error="fail"
        )
    assert list(tmp_path.iterdir()) == []


def test_strict_load_keeps_rows_before_first_bad_record(spark, awkward_dir, tmp_path):
    report_df = ingestion.load_feeds_strictly(spark, awkward_dir, str(tmp_path))
    failure = report_df.filter(col("feed") == BEHAVIOR_LINES.name).first()
    lines_df = BEHAVIOR_LINES.read(spark, BEHAVIOR_LINES.path(awkward_dir))
    assert failure.reason == "too_few_fields"
    assert (
        failure.raw_text
        == lines_df.filter(col("seq") == failure.first_bad_seq).first().raw_line
    )
    assert collect_seqs(
        read_snapshot(spark, tmp_path / BEHAVIOR_LINES.name)
    ) == collect_seqs(lines_df.filter(col("seq") < failure.first_bad_seq))


def test_quarantine_feeds_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.quarantine_feeds(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        ingestion.quarantine_feeds(spark, awkward_dir, str(tmp_path)),
        BAD_RECORDS_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("job", "feed", "folder"),
    [
        (ingestion.export_events, NAMED_EVENT_LINES, "lines"),
        (ingestion.quarantine_feeds, None, "quarantine"),
        (loads.backfill_user_activity, BEHAVIOR_TOPIC, "counts"),
    ],
)
def test_external_reader_sees_each_row_once_after_crash_and_rerun(
    spark, awkward_dir, tmp_path, job, feed, folder
):
    paths = feed.path(awkward_dir) if feed else awkward_dir, str(tmp_path)
    first_run_rows = rows(job(spark, *paths))
    with killed_after_every_commit(), pytest.raises(SimulatedCrash):
        job(spark, *paths)
    result_df = job(spark, *paths)
    assert rows(result_df) == first_run_rows
    if folder == "lines":
        assert (
            rows(spark.read.text(str(tmp_path / folder)).drop("version"))
            == first_run_rows
        )
    else:
        assert_folder_matches(tmp_path / folder, result_df)


def test_date_range_backfill_preserves_other_partitions(spark, topic, tmp_path):
    all_rows = rows(loads.backfill_user_activity(spark, topic, str(tmp_path)))
    assert rows(loads.backfill_user_activity(spark, topic, str(tmp_path))) == all_rows

    null_payload_df = BEHAVIOR_TOPIC.read(spark, topic).filter("payload IS NULL")
    remaining_rows = rows(
        loads.backfill_user_activity(
            spark,
            null_payload_df,
            str(tmp_path),
            first_date=LEAP_DAY,
            last_date=LEAP_DAY,
        )
    )
    assert remaining_rows == [row for row in all_rows if row[0] != LEAP_DAY] != all_rows


def test_daily_loads_apply_exactly_once_across_crashes(
    spark, awkward_dir, topic, tmp_path
):
    first_load_df = loads.load_user_activity(
        spark, topic, str(tmp_path), last_date=LEAP_DAY
    )
    assert rows(first_load_df.select("last_load").distinct()) == [(LEAP_DAY,)]
    with killed_after_every_commit():
        result_df = restart_until_done(
            lambda: loads.load_user_activity(spark, topic, str(tmp_path))
        )
    assert_matches_sql(result_df, LOADED_ACTIVITY_SQL, awkward_dir)
    assert_folder_matches(tmp_path / "counts", result_df)
    counts_table = PartitionedTable(spark, str(tmp_path / "counts"), "event_date")
    assert counts_table.notes()["loads"] == [str(LEAP_DAY), str(MARCH_FIRST)]


def test_daily_load_skips_incomplete_day(spark, topic, tmp_path):
    tomorrow = date_add(current_date(), 1).cast("timestamp")
    incomplete_day_df = BEHAVIOR_TOPIC.read(spark, topic).withColumn(
        "arrival_time", tomorrow
    )
    assert loads.load_user_activity(spark, incomplete_day_df, str(tmp_path)).isEmpty()


def test_rollup_rejects_window_sizes_that_are_not_multiples(spark, tmp_path):
    with pytest.raises(ValueError, match="multiple"):
        summaries.roll_up_events(spark, "unused", str(tmp_path), minutes=[2, 5])
