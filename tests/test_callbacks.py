"""Tests for the callback operators, which accept any function with a declared output schema."""

from __future__ import annotations

import uuid
import weakref
from collections import Counter
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from operator import itemgetter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    date_trunc,
    length,
    timestamp_micros,
    timestamp_seconds,
)

from tests.comparing import at, rows
from tests.landing import LandingZone
from tidegate.analytics import row_functions
from tidegate.functions.text import comma_fields
from tidegate.operators.callbacks import (
    Aggregate,
    SlicedWindowFunction,
    apply_cogroups,
    apply_windows,
    apply_with_matches,
    flat_map_rows,
    fold_windows,
    map_batches,
    map_rows,
)
from tidegate.plans.scratch import Stored
from tidegate.queries import callbacks as queries
from tidegate.queries.inputs import read_named_events, read_raw_feed, read_shop_actions
from tidegate.sinks import custom
from tidegate.sinks.custom import (
    JsonLinesWriter,
    read_json_sessions,
    write_in_sessions,
    write_rows,
)
from tidegate.sinks.tables import Table
from tidegate.sources.feeds import PAY_CARD_FEED, TOKEN_LINES
from tidegate.streaming.runs import Run, append_to_folder

FIRST = at("1970-01-01 00:00")
SECOND = at("1970-01-01 00:01")


@pytest.fixture
def events(spark):
    """Return events at seconds 0 to 64 for a hot key, plus two with a null key and one with a null timestamp."""
    records = [("hot", n) for n in reversed(range(65))] + [
        (None, 3),
        (None, 61),
        ("untimed", None),
    ]
    return spark.createDataFrame(records, "key string, n bigint").withColumn(
        "event_time", timestamp_seconds("n")
    )


def test_values_round_trip_through_python_unchanged(spark):
    schema = "a bigint, b double, c string, d decimal(5,2), e date, f array<int>, g binary, h boolean"
    non_null_row = (
        2**62 + 1,
        0.5,
        "é",
        Decimal("1.25"),
        date(1969, 1, 2),
        [1, 2],
        b"\xff",
        True,
    )
    df = spark.createDataFrame([non_null_row, (None,) * 8], schema).coalesce(1)
    df = df.withColumn("i", timestamp_micros(-length("c")))
    assert rows(map_rows(df, tuple, f"{schema}, i timestamp")) == rows(df)


def test_map_rows_raises_on_column_count_mismatch(spark):
    with pytest.raises(PySparkException, match="zip"):
        map_rows(spark.range(1), lambda row: (1, 2), "one bigint").collect()


def test_row_functions_work_on_streams(spark, tmp_path):
    landing_zone = LandingZone(tmp_path / "in")
    landing_zone.deliver_lines(("10:00:00", "ab"), ("10:00:01", ""))
    lines_df = TOKEN_LINES.read_stream(spark, landing_zone.path)
    letters_df = flat_map_rows(
        lines_df, lambda line: zip(line.raw_line), "letter string"
    )
    uppercase_df = map_rows(
        letters_df, lambda row: (row.letter.upper(),), "capital string"
    )
    assert rows(
        append_to_folder(
            Run(), uppercase_df, str(tmp_path / "out"), str(tmp_path / "state")
        )
    ) == [("A",), ("B",)]


def test_aggregate_supports_arbitrary_state_type(any_scale, events):
    count_residues = Aggregate(
        set, lambda acc, row: acc | {row.n % 7}, set.union, lambda acc: (len(acc),)
    )
    aggregated_df = fold_windows(
        events.repartition(5), ["key"], "1 minute", count_residues, "residues int"
    )
    assert rows(aggregated_df) == [
        (None, FIRST, 1),
        (None, SECOND, 1),
        ("hot", FIRST, 7),
        ("hot", SECOND, 5),
    ]


def test_partial_states_are_flushed_when_task_exceeds_limit(cramped, events):
    count_rows = Aggregate(
        int, lambda acc, row: acc + 1, int.__add__, lambda acc: (acc,)
    )
    keyed_df = events.coalesce(1).withColumn("key", col("n") % 20)
    expected_df = (
        keyed_df.dropna(subset="n")
        .groupBy("key", date_trunc("minute", "event_time"))
        .count()
    )
    assert rows(
        fold_windows(keyed_df, ["key"], "1 minute", count_rows, "cnt bigint")
    ) == rows(expected_df)


def test_task_keeps_one_state_in_memory_and_emits_one_per_group(any_scale):
    state_refs = []

    def create_state():
        state = Counter(
            states=1,
            others_held=sum(state_ref() is not None for state_ref in state_refs),
        )
        state_refs.append(weakref.ref(state))
        return state

    def update_state(state, row):
        state["cnt"] += 1
        return state

    aggregate = Aggregate(
        create_state,
        update_state,
        Counter.__add__,
        itemgetter("cnt", "states", "others_held"),
    )
    interleaved_df = any_scale.range(600, numPartitions=2).selectExpr(
        "id % 100 AS key", "timestamp_millis(id) AS event_time"
    )
    aggregated_df = fold_windows(
        interleaved_df,
        ["key"],
        "1 minute",
        aggregate,
        "cnt int, states int, others_held int",
    )
    assert rows(aggregated_df) == [(key, FIRST, 6, 2, 0) for key in range(100)]


def test_window_function_receives_key_window_and_ordered_rows(events):
    def describe_window(key, window, window_rows):
        yield repr(key), window.end, [row.n for row in window_rows]

    schema = "seen_key string, window_end timestamp, ns array<int>"
    result_df = apply_windows(
        events, ["key"], "1 minute", describe_window, schema, order=["n"]
    )
    assert rows(result_df)[1:3] == [
        (None, SECOND, "(None,)", at("1970-01-01 00:02"), [61]),
        ("hot", FIRST, "('hot',)", SECOND, list(range(60))),
    ]


def test_only_skewed_windows_are_sliced_and_slices_stay_ordered(cramped, events):
    def combine_slices(key, window, summaries):
        slices = list(summaries)
        yield len(slices) > 1, [n for numbers in slices for n in numbers]

    sliced_function = SlicedWindowFunction(
        lambda slice_rows: [row.n for row in slice_rows], combine_slices
    )
    schema = "sliced boolean, ns array<int>"
    result_df = apply_windows(
        events, ["key"], "1 minute", sliced_function, schema, order=["n"]
    )
    assert rows(result_df)[2:] == [
        ("hot", FIRST, True, list(range(60))),
        ("hot", SECOND, False, list(range(60, 65))),
    ]


def test_cogroup_function_receives_complete_groups_and_allows_empty_sides(
    any_scale, events
):
    def count_group_rows(left, right):
        yield len(left), len(right)

    def count_matches(row, right):
        yield row.n, len(right)

    cogroup_args = (
        events.filter("key = 'hot'"),
        events.filter("n = 3"),
        ["key"],
        "1 minute",
    )
    group_sizes_df = apply_cogroups(
        *cogroup_args,
        count_group_rows,
        "left_rows int, right_rows int",
        time="event_time",
    )
    assert rows(group_sizes_df) == [
        (None, FIRST, 0, 1),
        ("hot", FIRST, 60, 1),
        ("hot", SECOND, 5, 0),
    ]
    match_counts_df = apply_with_matches(
        *cogroup_args, count_matches, "n int, right_rows int", time="event_time"
    )
    assert rows(match_counts_df) == [
        ("hot", FIRST if n < 60 else SECOND, n, int(n < 60)) for n in range(65)
    ]


def test_row_functions_match_batch_and_column_implementations(spark, awkward_dir):
    events_df = read_named_events(spark, awkward_dir, "name")
    actions_df = read_shop_actions(spark, awkward_dir, "user_id")
    lines_df = read_raw_feed(spark, awkward_dir, TOKEN_LINES).withColumn(
        "tokens", comma_fields(col("raw_line"))
    )
    normalised_df = map_rows(
        events_df, row_functions.normalise_name, row_functions.NORMALISED_SCHEMA
    )
    assert rows(normalised_df) == rows(queries.normalised_names(spark, awkward_dir))
    token_counts_df = flat_map_rows(
        lines_df, row_functions.tally_tokens, row_functions.TALLY_SCHEMA
    )
    assert rows(token_counts_df) == rows(queries.line_tallies(spark, awkward_dir))
    spans_df = fold_windows(
        actions_df,
        ["user_id"],
        "30 minutes",
        row_functions.TIME_SPAN,
        row_functions.SPAN_SCHEMA,
    )
    assert rows(spans_df) == rows(queries.activity_spans(spark, awkward_dir))
    with pytest.raises(PySparkException, match="exactly one row"):
        map_batches(spark.range(1), lambda batch: {"n": [1, 2]}, "n int").collect()


def store_session(output_dir, session_id, values, error=None):
    writer = JsonLinesWriter(str(output_dir))
    assert writer.open(session_id)
    for value in values:
        writer.write({"id": value})
    writer.close(error)


def test_session_counts_are_read_without_scanning_data_rows(
    spark, tmp_path, monkeypatch
):
    store_session(tmp_path, "a", [None, "", "x", "x"])
    store_session(tmp_path, "b", [None])
    store_session(tmp_path, "empty", [])
    store_session(tmp_path, "failed", ["y"], OSError())
    scanned_line_counts = []

    def store_and_record_scan(df):
        scanned_line_counts.append(spark.read.text(df.inputFiles()).count())
        return Stored(df)

    monkeypatch.setattr(custom, "Stored", store_and_record_scan)
    sessions_df = read_json_sessions(spark, str(tmp_path), "id string")
    assert rows(sessions_df) == [
        (None, "a", 4),
        (None, "b", 1),
        ("", "a", 4),
        ("x", "a", 4),
        ("x", "a", 4),
    ]
    assert scanned_line_counts == [3]


def test_retry_commits_session_that_crashed_after_writing_count(
    spark, tmp_path, monkeypatch
):
    original_store_count = JsonLinesWriter._store_count
    store_session(tmp_path, "a", ["x"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            JsonLinesWriter,
            "_store_count",
            lambda writer: (original_store_count(writer), 1 / 0),
        )
        store_session(tmp_path, "b", ["y", "z"])
    assert rows(read_json_sessions(spark, str(tmp_path), "id string")) == [
        ("x", "a", 1)
    ]
    store_session(tmp_path, "b", ["y", "z"])
    assert rows(read_json_sessions(spark, str(tmp_path), "id string")) == [
        ("x", "a", 1),
        ("y", "b", 2),
        ("z", "b", 2),
    ]


def test_session_count_falls_back_to_data_file_when_sidecar_is_missing(spark, tmp_path):
    lines = (
        '{"session_id": "a", "row": {"id": "x"}}',
        '{"session_id": "a", "session_rows": 1}',
    )
    (tmp_path / "a.json").write_text("\n".join(lines))
    store_session(tmp_path, "b", ["y", "z"])
    assert rows(read_json_sessions(spark, str(tmp_path), "id string")) == [
        ("x", "a", 1),
        ("y", "b", 2),
        ("z", "b", 2),
    ]


def test_write_failure_closes_writer_and_propagates_error(spark, tmp_path):
    class FailingWriter:
        def open(self, session_id):
            pass

        def write(self, row):
            raise OSError("the store is full")

        def close(self, error):
            (tmp_path / "closed").write_text(str(error))

    with pytest.raises(PySparkException, match="the store is full"):
        write_in_sessions(spark.range(3), FailingWriter(), "batch").collect()
    assert (tmp_path / "closed").read_text() == "the store is full"


def test_custom_writer_opens_and_closes_once_per_non_empty_partition(spark, tmp_path):
    @contextmanager
    def open_writer():
        written_ids = []
        yield lambda row: written_ids.append(str(row.id))
        (tmp_path / uuid.uuid4().hex).write_text(",".join(written_ids))

    write_rows(spark.range(6, numPartitions=3).filter("id >= 2"), open_writer)
    assert sorted(file.read_text() for file in tmp_path.iterdir()) == ["2,3", "4,5"]
