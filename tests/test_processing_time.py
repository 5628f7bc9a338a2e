"""Tests for closing processing-time windows and handling out-of-order arrival times."""

from __future__ import annotations

import json
import time

import pytest

from tests.awkward_feeds import TOPIC_SCHEMA, as_table
from tests.comparing import at, rows
from tests.landing import LandingZone, read_output_lines
from tidegate.jobs import carts, profiles, tokens, wall_clock
from tidegate.streaming.runs import Run

RUN_UNTIL_IDLE = Run(until="idle")


def format_total_line(start: str, end: str, total: int) -> str:
    return f"(窗口开始时间：2020-03-02 {start}:00,窗口结束时间：2020-03-02 {end}:00,{total})"


def test_window_tolerates_small_clock_rollback_and_emits_correction_for_large_one(
    spark, tmp_path
):
    landing = LandingZone(tmp_path / "in")
    output = tmp_path / "out"

    def deliver_and_run(*lines):
        landing.deliver_lines(*lines)
        result = tokens.total_tokens(
            spark, landing.path, str(output), run=RUN_UNTIL_IDLE
        )
        return [total for *_, total in rows(result)], read_output_lines(
            output / "lines"
        )

    initial_line = format_total_line("10:00", "10:03", 3)
    corrected_line = format_total_line("10:00", "10:03", 4)
    assert deliver_and_run(("10:00:00", "a,b,,"), ("10:03:30", "c")) == ([], [])
    assert deliver_and_run(("10:02:59", ""), ("10:04:00", ",,")) == (
        [3],
        [initial_line],
    )
    assert deliver_and_run(("10:01:00", "d")) == ([4], [initial_line])
    assert read_output_lines(output / "corrected_lines") == [corrected_line]


def test_late_row_corrects_only_affected_group(spark, tmp_path):
    behaviors = LandingZone(tmp_path / "behaviors")
    infos = LandingZone(tmp_path / "infos")
    output = tmp_path / "out"
    infos.deliver_lines(("11:00:00", "w,gold,,north"))
    first_batch = [
        ("10:00:00", "u,view"),
        ("10:00:00", "v,view"),
        ("10:30:00", "u,view"),
        ("11:00:00", "u,view"),
    ]
    for lines in (first_batch, [("10:01:00", "u,buy")]):
        behaviors.deliver_lines(*lines)
        result = profiles.cogroup_users(
            spark, behaviors.path, infos.path, str(output), run=RUN_UNTIL_IDLE
        )
    assert rows(result.select("user_id", "behaviors")) == [
        ("u", "buy,view"),
        ("u", "view"),
        ("v", "view"),
    ]
    assert spark.read.parquet(str(output / "results")).count() == 3
    corrections = spark.read.parquet(str(output / "corrections")).select(
        "user_id", "behaviors", "change"
    )
    assert rows(corrections) == [("u", "buy,view", 1), ("u", "view", -1)]


def test_retention_purges_old_input_and_quarantines_expired_rows_only_after_publish(
    spark, tmp_path
):
    landing = LandingZone(tmp_path / "in")
    output = tmp_path / "out"

    def deliver_and_run(*arrivals):
        for seq, arrival, item in arrivals:
            action = {
                "user_id": "u",
                "item_id": item,
                "behavior": "cart",
                "ts": "2020-03-02T10:00:00Z",
            }
            landing.deliver(
                as_table(
                    [(seq, at(arrival), 0, seq, None, json.dumps(action).encode())],
                    TOPIC_SCHEMA,
                )
            )
        run_config = Run(files_per_batch=1, retention="1 hour")
        return rows(
            carts.alert_abandoned_carts(
                spark, landing.path, str(output), run=run_config
            ).select("item_id")
        )

    assert deliver_and_run(
        (1, "01:00", "a"), (2, "10:00", "b"), (3, "02:00", "old")
    ) == [("a",), ("b",), ("old",)]
    assert deliver_and_run((4, "09:00", "c"), (5, "08:59", "d")) == [
        ("a",),
        ("b",),
        ("c",),
        ("old",),
    ]
    assert rows(spark.read.parquet(str(output / "accepted")).select("item_id")) == [
        ("b",),
        ("c",),
        ("old",),
    ]
    [(reason, text)] = rows(
        spark.read.parquet(str(output / "quarantine")).select("reason", "raw_text")
    )
    assert (reason, json.loads(text)["item_id"]) == ("beyond_retention", "d")


def test_cogroup_waits_for_slower_feed(spark, tmp_path):
    behaviors = LandingZone(tmp_path / "behaviors")
    infos = LandingZone(tmp_path / "infos")

    def run_cogroup():
        result = profiles.cogroup_users(
            spark, behaviors.path, infos.path, str(tmp_path / "out"), run=RUN_UNTIL_IDLE
        )
        return rows(result.select("user_id", "behaviors", "infos"))

    behaviors.deliver_lines(("10:00:10", "u,view"), ("10:00:20", "u,buy"))
    behaviors.deliver_lines(("10:00:30", "u,view"), ("11:00:00", "u,fav"))
    assert run_cogroup() == []
    infos.deliver_lines(
        ("10:01:00", "u,gold,47,north"),
        ("10:01:01", "v,basic,,south"),
        ("10:03:00", "u,gold,47,east"),
    )
    assert run_cogroup() == [
        ("u", "buy,view,view", "gold,north"),
        ("v", "", "basic,south"),
    ]


def test_idle_feed_delays_windows_up_to_max_lag_and_backlog_emits_corrections(
    spark, tmp_path
):
    behaviors = LandingZone(tmp_path / "behaviors")
    infos = LandingZone(tmp_path / "infos")
    output = tmp_path / "out"
    run_config = Run(until="idle", max_lag="10 minutes")

    def run_cogroup():
        result = profiles.cogroup_users(
            spark, behaviors.path, infos.path, str(output), run=run_config
        )
        return rows(result.select("user_id", "behaviors", "infos"))

    behaviors.deliver_lines(
        ("10:00:10", "u,view"), ("10:02:00", "v,buy"), ("10:13:00", "u,fav")
    )
    assert run_cogroup() == [("u", "view", "")]
    infos.deliver_lines(("10:01:00", "u,gold,47,north"))
    assert run_cogroup() == [("u", "view", "gold,north")]
    corrections = spark.read.parquet(str(output / "corrections")).select(
        "infos", "change"
    )
    assert rows(corrections) == [("", -1), ("gold,north", 1)]


def test_max_lag_and_retention_are_mutually_exclusive():
    with pytest.raises(ValueError, match="retention"):
        Run(max_lag="10 minutes", retention="1 day")


@pytest.mark.parametrize(
    ("how", "users"),
    [("inner", ["both"]), ("left", ["acts", "both"]), ("right", ["both", "tells"])],
)
def test_window_join_types(spark, tmp_path, how, users):
    behaviors = LandingZone(tmp_path / "behaviors")
    infos = LandingZone(tmp_path / "infos")
    behaviors.deliver_lines(("10:00:00", "both,view"), ("10:00:00", "acts,view"))
    infos.deliver_lines(
        ("10:01:59", "both,gold,,north"), ("10:00:00", "tells,gold,,north")
    )
    joined = profiles.join_in_windows(
        spark, behaviors.path, infos.path, str(tmp_path / "out"), how=how
    )
    assert rows(joined.select("user_id")) == [(user,) for user in users]


def test_pending_cart_state_survives_restart(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")

    def deliver_and_run(*actions):
        records = []
        for seq, arrival, item, behavior in actions:
            action = {
                "user_id": "u",
                "item_id": item,
                "behavior": behavior,
                "ts": "2020-03-02T10:00:00Z",
            }
            records.append(
                (seq, at(arrival), 0, seq, None, json.dumps(action).encode())
            )
        landing.deliver(as_table(records, TOPIC_SCHEMA))
        return rows(
            carts.alert_abandoned_carts(
                spark, landing.path, str(tmp_path / "out"), run=RUN_UNTIL_IDLE
            )
        )

    assert (
        deliver_and_run(
            (1, "10:00:00", "bought", "cart"), (2, "10:00:00", "left", "cart")
        )
        == []
    )
    assert deliver_and_run(
        (3, "10:30:00", "bought", "buy"), (4, "10:40:00", "left", "buy")
    ) == [(2, "u", "left", at("10:30:00"))]


def test_wall_clock_closes_windows_while_feeds_are_idle(spark, tmp_path):
    feed_contents = {
        "tokens": "a,b,,\n,,\nc\n",
        "behaviors": "u,view\nu,buy\nshort\n",
        "infos": "u,gold,47,north\n",
    }
    for name, text in feed_contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines").write_text(text)
    output = tmp_path / "out"
    deadline = time.monotonic() + 120

    def both_jobs_have_output(queries) -> bool:
        assert time.monotonic() < deadline
        jobs = ("token_volume", "behavior_cogroup")
        return all(not spark.read.text(str(output / job)).isEmpty() for job in jobs)

    result = wall_clock.run_on_wall_clock(
        spark,
        *(f"text:{tmp_path / name}" for name in feed_contents),
        str(output),
        token_size="1 second",
        cogroup_size="1 second",
        trigger_every="100 milliseconds",
        finished=both_jobs_have_output,
    )
    [(_, cogroup_line), (_, volume_line)] = rows(result)
    assert cogroup_line.startswith("(u,") and cogroup_line.endswith(
        ",2,1,buy,view,gold,north)"
    )
    assert volume_line.startswith("(窗口开始时间：") and volume_line.endswith(",3)")
    quarantine = spark.read.parquet(str(output / "quarantine")).drop("arrival_time")
    assert rows(quarantine) == [("behavior_lines", "too_few_fields", "short")]
