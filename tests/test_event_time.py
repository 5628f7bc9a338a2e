"""Tests for watermarks and late data, using an event trace small enough to verify by hand."""

from __future__ import annotations

import json
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_feeds import LINES, TOPIC_SCHEMA, as_table
from tests.comparing import at, query_duckdb, rows
from tests.landing import LandingZone, split_feed, read_output_lines
from tidegate.jobs import event_counts, late_data
from tidegate.operators.ingest import BadRecordError
from tidegate.operators.lateness import (
    WindowRule,
    compute_window_firings,
    with_assigned_window,
    with_lateness_status,
    with_watermark,
)
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.sql_fragments import ACTION_CTES
from tidegate.queries.windows import USER_WINDOW_COUNTS_SQL
from tidegate.sources.feeds import BEHAVIOR_TOPIC
from tidegate.streaming.results import WindowResults
from tidegate.streaming.runs import Run

RULE = WindowRule("1 minute", "10 seconds", "15 seconds")
RUN_UNTIL_IDLE = Run(until="idle")

# name, event time, watermark on arrival, status
TRACE = [
    ("a", "10:00:05", None, "on_time"),
    ("b", "10:00:30", "09:59:55", "on_time"),
    ("a", "10:01:00", "10:00:20", "on_time"),
    ("a", "10:00:45", "10:00:50", "on_time"),
    ("b", "10:01:10", "10:00:50", "on_time"),
    ("a", "10:00:50", "10:01:00", "late"),
    ("c", "10:00:55", "10:01:00", "late"),
    ("a", "10:01:25", "10:01:00", "on_time"),
    ("b", "10:00:59", "10:01:15", "dropped"),
    ("a", "10:02:30", "10:01:15", "on_time"),
]
TRACE_LINES = [
    ("10:03:00", json.dumps({"name": name, "time": str(at(event_time))}))
    for name, event_time, _, _ in TRACE
]


def minute(start: int) -> str:
    return f"2020-03-02 10:0{start}:00,2020-03-02 10:0{start + 1}:00"


@pytest.fixture
def trace(spark):
    records = [
        (seq, name, str(at(event_time)))
        for seq, (name, event_time, _, _) in enumerate(TRACE, 1)
    ]
    events = spark.createDataFrame(
        records[::-1], "seq bigint, name string, event_time string"
    )
    return events.withColumn("event_time", events.event_time.cast("timestamp"))


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "in")


def test_watermark_is_max_prior_event_time_minus_delay(trace):
    watermarks = rows(with_watermark(trace, "10 seconds").select("seq", "watermark"))
    assert [watermark for _, watermark in watermarks] == [
        watermark and at(watermark) for _, _, watermark, _ in TRACE
    ]


def test_lateness_is_relative_to_window_end(any_scale, trace):
    statuses = rows(with_lateness_status(trace, RULE).select("seq", "status"))
    assert [status for _, status in statuses] == [status for *_, status in TRACE]


def test_each_late_record_refires_its_window(trace):
    firings = (
        compute_window_firings(with_lateness_status(trace, RULE), ["name"])
        .filter("minute(window_start) = 0")
        .drop("window_start")
    )
    assert rows(firings) == [
        ("a", 0, None, 2),
        ("a", 1, 6, 3),
        ("b", 0, None, 1),
        ("c", 1, 7, 1),
    ]


def test_counts_and_late_updates_are_emitted_incrementally(spark, landing, tmp_path):
    emitted: Counter[str] = Counter()

    def run_and_get_new_output(lines, run_config=RUN_UNTIL_IDLE):
        landing.deliver_lines(*lines)
        event_counts.count_names(
            spark, landing.path, str(tmp_path / "out"), run=run_config
        )
        new_lines = Counter(read_output_lines(tmp_path / "out" / "lines")) - emitted
        emitted.update(new_lines)
        return sorted(new_lines.elements())

    assert run_and_get_new_output(TRACE_LINES[:4]) == []
    assert run_and_get_new_output(TRACE_LINES[4:5]) == [
        f"({minute(0)},a,2)",
        f"({minute(0)},b,1)",
    ]
    assert run_and_get_new_output(TRACE_LINES[5:8]) == [
        f"({minute(0)},a,3)",
        f"({minute(0)},c,1)",
    ]
    assert run_and_get_new_output(TRACE_LINES[8:]) == [
        f"({minute(1)},a,2)",
        f"({minute(1)},b,1)",
    ]
    assert run_and_get_new_output([], Run()) == [f"({minute(2)},a,1)"]


def test_cumulative_counts_never_reset(spark, landing, tmp_path):
    landing.deliver_lines(*TRACE_LINES)
    result = event_counts.count_names_cumulatively(
        spark, landing.path, str(tmp_path / "out")
    )
    totals = rows(result.select("cnt", "name"))
    assert totals == [
        (1, "(a)"),
        (2, "(b)"),
        (6, "(a)"),
        (8, "(b)"),
        (9, "(c)"),
        (10, "(a)"),
    ]
    assert rows(result)[0][:2] == (
        "Mon Mar 02 10:00:00 UTC 2020",
        "Mon Mar 02 10:01:00 UTC 2020",
    )


def test_text_source_preserves_line_order(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, batch, run_config in (
        ("b.txt", TRACE_LINES[:6], RUN_UNTIL_IDLE),
        ("a.txt", TRACE_LINES[6:], Run()),
    ):
        (input_dir / name).write_text("".join(f"{line}\r\n" for _, line in batch))
        result = event_counts.count_all_events(
            spark, f"text:{input_dir}", str(tmp_path / "out"), run=run_config
        )
    assert [cnt for *_, cnt in rows(result)] == [3, 3, 1]


def test_bad_records_are_quarantined_or_fail_the_job(spark, landing, tmp_path):
    landing.deliver_lines(*TRACE_LINES, ("10:03:00", "oops"))
    with pytest.raises(BadRecordError, match="seq 11: not_json_object"):
        event_counts.count_all_events(
            spark, landing.path, str(tmp_path / "out"), on_error="fail"
        )
    assert read_output_lines(tmp_path / "out") == []

    event_counts.count_all_events(spark, landing.path, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine.select("seq", "reason", "raw_text")) == [
        (11, "not_json_object", "oops")
    ]
    assert len(read_output_lines(tmp_path / "out")) == 3


def test_out_of_order_record_arriving_after_publish_is_quarantined(
    spark, landing, tmp_path
):
    for seqs, run_config in (([2], RUN_UNTIL_IDLE), ([1, 3], Run())):
        landing.deliver(
            as_table([(seq, at("10:00:00"), TRACE_LINES[0][1]) for seq in seqs], LINES)
        )
        result = event_counts.count_all_events(
            spark, landing.path, str(tmp_path / "out"), run=run_config
        )
    assert [cnt for *_, cnt in rows(result)] == [2]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine.select("seq", "reason")) == [(1, "out_of_order")]


def test_window_assignment_does_not_window_sort_or_shuffle_input_records(trace, capsys):
    assigned = with_assigned_window(trace, "1 minute")
    assert [
        start.minute for _, start in rows(assigned.select("seq", "window_start"))
    ] == [0, 0, *[1] * 7, 2]
    assigned.explain()
    expensive_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if re.search(r"- (Window|Sort|Exchange) ", line)
    ]
    assert expensive_nodes and not any(
        "seq#" in line or "name#" in line for line in expensive_nodes
    )


def test_closed_window_rows_are_evicted_from_state(spark, landing, tmp_path):
    for batch in (TRACE_LINES[:2], TRACE_LINES[2:9], TRACE_LINES[9:]):
        landing.deliver_lines(*batch)
    event_counts.count_all_events(
        spark, landing.path, str(tmp_path / "out"), run=Run("idle", files_per_batch=1)
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "accepted")).select("seq")
    ) == [(10,)]


def test_running_job_publishes_as_files_arrive_and_cleans_up_scratch(
    spark, landing, tmp_path
):
    scratch_dir = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    initial_entries = set(scratch_dir.iterdir())
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        run_config = Run("stopped", trigger_every="100 milliseconds")
        job = pool.submit(
            event_counts.count_all_events,
            spark,
            landing.path,
            str(tmp_path / "out"),
            run=run_config,
        )
        try:
            for closed_windows, batch in enumerate(
                (TRACE_LINES[:5], TRACE_LINES[5:]), 1
            ):
                landing.deliver_lines(*batch)
                while (
                    len(list((tmp_path / "out" / "lines").glob("version=*")))
                    < closed_windows
                ):
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [cnt for *_, cnt in rows(job.result())] == [3, 3]
    assert set(scratch_dir.iterdir()) == initial_entries


def test_future_dated_records_are_routed_to_side_output(spark, landing, tmp_path):
    times = ["10:00:00", "11:00:00", "10:00:01"]
    landing.deliver_lines(
        *(
            ("10:00:02", json.dumps({"time": str(at(event_time))}))
            for event_time in times
        )
    )
    counts = late_data.count_events_guarded(spark, landing.path, str(tmp_path / "out"))
    assert rows(counts) == [(at("10:00:00"), 2, 0, 0), (at("11:00:00"), 0, 0, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "out" / "ahead")).select("seq")) == [
        (2,)
    ]


def test_reconciliation_backfills_published_counts_idempotently(
    spark, awkward_dir, tmp_path
):
    topic = BEHAVIOR_TOPIC.path(awkward_dir)
    output = str(tmp_path)
    expected = rows(
        query_duckdb(USER_WINDOW_COUNTS_SQL, awkward_dir).drop_columns("window_end")
    )
    event_counts.count_user_activity(spark, topic, output)
    assert rows(WindowResults(spark, f"{output}/results").read()) != expected

    reports = []
    for _ in range(2):
        reports.append(rows(late_data.reconcile_user_activity(spark, topic, output)))
        assert rows(WindowResults(spark, f"{output}/results").read()) == expected
        assert rows(spark.read.parquet(f"{output}/counts").drop("version")) == expected
    assert reports[0] == reports[1]


def test_periodic_watermark_drops_no_more_than_strict_watermark(
    spark, awkward_dir, landing, tmp_path
):
    for batch in split_feed(BEHAVIOR_TOPIC.path(awkward_dir), 3):
        landing.deliver(batch)
        result = event_counts.count_user_activity_periodically(
            spark, landing.path, str(tmp_path / "out")
        )
    counts = {(user, start): cnt for user, start, _, cnt in rows(result)}
    sql = f"WITH {ACTION_CTES} SELECT user_id, w, count(*) FILTER (kept), count(*) FROM half_hours GROUP BY ALL"
    bounds = {
        (user, start): (lower, upper)
        for user, start, lower, upper in rows(query_duckdb(sql, awkward_dir))
    }
    assert len(counts) == result.count() and counts.keys() <= bounds.keys()
    assert all(
        lower <= counts.get(key, 0) <= upper for key, (lower, upper) in bounds.items()
    )
    assert sum(counts.values()) < sum(upper for _, upper in bounds.values())


def test_periodic_watermark_accepts_pre_epoch_events(spark, landing, tmp_path):
    landing.deliver(
        as_table(
            [(1, at("10:00:00"), 0, 0, None, b'{"ts":"1969-12-31T10:10:00Z"}')],
            TOPIC_SCHEMA,
        )
    )
    result = event_counts.count_user_activity_periodically(
        spark, landing.path, str(tmp_path / "out")
    )
    assert rows(result) == [(None, at("1969-12-31 10:00"), at("1969-12-31 10:30"), 1)]


def test_periodic_watermark_respects_allowed_lateness(spark, landing, tmp_path):
    for batch in (TRACE_LINES[:5], TRACE_LINES[5:8], TRACE_LINES[8:]):
        landing.deliver_lines(*batch)
        result = event_counts.count_names_periodically(
            spark, landing.path, str(tmp_path / "out")
        )
    assert rows(result.filter("minute(window_start) = 0").select("name", "cnt")) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
