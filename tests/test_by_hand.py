"""Test reports against hand-computed results for a small set of synthetic boundary cases."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_feeds import FARES_SCHEMA, LINES, TOPIC_SCHEMA, as_table
from tests.comparing import at, rows
from tidegate.queries import lateness

DAY = date(2020, 3, 2)

# arrival time, event time
EVENTS = [
    ("10:00:00", "10:00:10"),
    ("10:00:30", "10:01:10"),
    ("10:00:59", "10:00:59"),
    ("10:01:20", "10:01:25"),
    ("10:02:20", "10:00:00"),
]

# partition, offset, user, behavior, event time
ACTIONS = [
    (0, 62, "u", "view", "10:00:00"),
    (0, 63, "u", "cart", "10:00:00"),
    (0, 64, "u", "buy", "10:30:10"),
    (1, 5, "v", "cart", "10:00:00"),
    (1, 5, "v", "view", "10:00:00"),
    (1, 8, "v", "buy", "10:30:10"),
    (0, 200, None, "view", "10:29:59"),
]
BEHAVIORS = [
    ("10:02:00", "u,view"),
    ("10:02:00", "u,view"),
    ("10:03:59.999999", "v,buy"),
]
INFOS = [
    ("09:59:59.999999", "u,basic,,north"),
    ("10:00:00", "u,basic,,north"),
    ("10:02:00", "u,gold,,north"),
    ("10:02:00", "u,basic,,north"),
    ("10:04:00", "v,gold,,south"),
]

# id, card number, transaction type, line name, amount, tap time, upload time
TAPS = [
    ("a", "1", "ride", "red", 2, "10:00:00", "10:00:00"),
    ("c", "1", "ride", "green", 2, "10:59:59", "11:00:00"),
    ("b", "1", "ride", "blue", 3, "10:59:59", "11:00:00"),
    ("d", "1", "ride", "red", 2, "11:59:59", "12:00:00"),
    ("e", "1", "refund", None, -3, "10:10:00", "11:00:00"),
    ("f", "1", "refund", None, -3, "10:10:00", "11:00:01"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def build_lines_table(records):
        return as_table(
            [
                (seq, at(arrival_time), line)
                for seq, (arrival_time, line) in enumerate(records, 1)
            ],
            LINES,
        )

    def build_message(seq, partition, offset, user_id, behavior, event_time):
        action = {
            "user_id": user_id,
            "item_id": "i",
            "behavior": behavior,
            "ts": f"{DAY}T{event_time}Z",
        }
        return seq, at("11:00"), partition, offset, None, json.dumps(action).encode()

    def build_fare_record(
        txn_id, card_no, txn_type, line_name, amount, tap_time, upload_time
    ):
        values = (
            txn_id,
            card_no,
            txn_type,
            line_name,
            Decimal(amount),
            at(tap_time),
            at(upload_time),
        )
        return dict(
            zip(
                [
                    "id",
                    "card_no",
                    "txn_type",
                    "line_name",
                    "txn_amount",
                    "txn_date",
                    "create_time",
                ],
                values,
            )
        )

    tables = {
        "named_event_lines": build_lines_table(
            (arrival_time, json.dumps({"time": str(at(event_time))}))
            for arrival_time, event_time in EVENTS
        ),
        "behavior_topic": as_table(
            [build_message(seq, *action) for seq, action in enumerate(ACTIONS, 1)],
            TOPIC_SCHEMA,
        ),
        "token_lines": build_lines_table([("10:00:00", "a"), ("10:01:00.000001", "b")]),
        "behavior_lines": build_lines_table(BEHAVIORS),
        "user_info_lines": build_lines_table(INFOS),
        "pay_card_feed": pa.Table.from_pylist(
            [build_fare_record(*tap) for tap in TAPS], FARES_SCHEMA
        ),
    }
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_reports_data_loss_per_watermark_delay_and_allowed_lateness(spark, folder):
    assert rows(
        lateness.delay_choices(spark, folder).filter("delay_seconds IN (10, 30)")
    ) == [
        (10, 0, 3, 0, 2),
        (10, 15, 3, 1, 1),
        (10, 60, 3, 2, 0),
        (30, 0, 5, 0, 0),
        (30, 15, 5, 0, 0),
        (30, 60, 5, 0, 0),
    ]
