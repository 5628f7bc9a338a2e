"""Generate small feeds covering the edge cases allowed in production feeds.

All data is synthetic, including the deliberately malformed lines. A third of the rows share one hot key, timestamps
cluster on window boundaries, arrival times can tie or go backwards, and rows are written in random order.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MONEY_TYPE = pa.decimal128(12, 2)
LINES = pa.schema(
    [("seq", pa.int64()), ("arrival_time", TIMESTAMP_TYPE), ("raw_line", pa.string())]
)
TOPIC_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("arrival_time", TIMESTAMP_TYPE),
        ("topic_partition", pa.int32()),
        ("topic_offset", pa.int64()),
        ("record_key", pa.string()),
        ("payload", pa.binary()),
    ]
)
FARES_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("id", "line_name", "bus_no", "card_no", "card_kind")
        ),
        *(
            (name, MONEY_TYPE)
            for name in ("discount_amount", "txn_amount", "txn_price")
        ),
        ("txn_date", TIMESTAMP_TYPE),
        ("txn_type", pa.string()),
        ("txn_kind", pa.string()),
        ("run_date", pa.date32()),
        ("create_time", TIMESTAMP_TYPE),
        ("modify_time", TIMESTAMP_TYPE),
        ("org_name", pa.string()),
        ("parent_org_name", pa.string()),
    ]
)
EVENTS_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("event_type", pa.string()),
        ("value", pa.float64()),
    ]
)

_START = datetime(2024, 2, 29, 23, 40)
_CLOCK_RESET_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(1582, 10, 10, 1, 2, 3),
]
_KEYS = [
    "a",
    "A",
    " a",
    "",
    "null",
    "é",
    "e\u0301",
    "￮",
    "😀",
    "7",
    'q"uote',
    "two\nlines",
    "b",
    7,
    True,
    None,
]
_CSV_KEYS = ["a", "A", " a", "", "null", "é", "￮", "😀", '"b']
_MALFORMED_LINES = [
    "",
    "  ",
    "ping",
    "null",
    "[]",
    "12",
    '{"name":',
    '[{"ts":"x"}]',
    '"{}"',
    "{} {}",
    "{'a':1}",
]


def write_edge_case_feeds(output_dir: Path, rows: int = 600, seed: int = 1) -> None:
    """Write every feed to ``output_dir`` as NAME.parquet."""
    rng = random.Random(seed)
    tables = {
        "behavior_topic": (TOPIC_SCHEMA, _generate_topic_records(rng, rows)),
        "named_event_lines": (LINES, _generate_named_events(rng, rows)),
        "token_lines": (LINES, _generate_csv_lines(rng, rows, [_CSV_KEYS] * 6)),
        "behavior_lines": (
            LINES,
            _generate_csv_lines(rng, rows, [["view", "buy", "View", ""], ["", "web"]]),
        ),
        "user_info_lines": (
            LINES,
            _generate_csv_lines(
                rng, rows // 2, [["gold", "gold ", ""], ["1"], ["n", "s"], [""]]
            ),
        ),
        "pay_card_feed": (FARES_SCHEMA, _generate_fares(rng, rows)),
        "events": (EVENTS_SCHEMA, _generate_events(rng, rows)),
    }
    for name, (schema, record_iter) in tables.items():
        records = list(record_iter)
        rng.shuffle(records)
        pq.write_table(as_table(records, schema), output_dir / f"{name}.parquet")


def as_table(records: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def _choose_skewed_key(rng: random.Random, values: Sequence) -> object:
    return "hot" if rng.random() < 1 / 3 else rng.choice(values)


def _generate_arrivals(
    rng: random.Random, rows: int, step_seconds: int
) -> Iterator[tuple[int, datetime]]:
    seq, clock = -(10**12), _START
    for _ in range(rows):
        seq += rng.choice([1, 1, 2, 1000, 10**11])
        clock += timedelta(
            seconds=step_seconds * rng.choices([0, 1, 2, 12, 40], [40, 40, 17, 2, 1])[0]
        )
        jitter_us = rng.choices(
            [0, 1, 1500, -1, -30 * 10**6, -step_seconds * 90 * 10**6],
            [70, 8, 8, 8, 4, 2],
        )[0]
        yield seq, clock + timedelta(microseconds=jitter_us)


def _make_json_line(
    rng: random.Random,
    record: dict,
    time_field: str,
    arrival: datetime,
    step_seconds: int,
    iso: bool,
) -> str:
    offset = rng.choices(
        [0, -5, -10, -15, -25, -step_seconds * 14, 10, 11, step_seconds * 20],
        [40, 10, 10, 10, 10, 15, 2, 2, 1],
    )[0]
    event_time = arrival.replace(microsecond=0) + timedelta(seconds=offset)
    if rng.random() < 0.03:
        event_time = rng.choice(_CLOCK_RESET_TIMES)
    time_str = f"{event_time.isoformat()}Z" if iso else event_time.isoformat(" ")
    invalid_times = [
        None,
        f"{time_str} ",
        "2023-02-29 10:00:00",
        "2024/03/01 01:02:03",
        "2024-03-01T01:02:03.999Z",
        1709254923999,
    ]
    record[time_field] = time_str if rng.random() < 0.93 else rng.choice(invalid_times)
    format_draw = rng.random()
    if format_draw < 0.03:
        return rng.choice(_MALFORMED_LINES)
    if format_draw < 0.15:
        fields = [
            *record.items(),
            ("extra", rng.choice([{time_field: "x"}, [1], 1.5, False, None])),
        ]
        return f" {json.dumps(dict(rng.sample(fields, len(fields) - 1)))}\t"
    return json.dumps(record, separators=(",", ":"), ensure_ascii=False)


def _generate_topic_records(rng: random.Random, rows: int) -> Iterator[tuple]:
    offsets, delivered_offsets = [-70, 0, 2**40], []
    for seq, arrival in _generate_arrivals(rng, rows, 60):
        event = {
            "user_id": _choose_skewed_key(rng, _KEYS),
            "item_id": _choose_skewed_key(
                rng,
                ["1", "2", "10", "", None, *(str(rng.randrange(40)) for _ in range(4))],
            ),
            "category_id": _choose_skewed_key(rng, ["c", "c", "c", None]),
            "behavior": rng.choice(
                ["view"] * 6 + ["cart"] * 3 + ["buy", "buy", "fav", "View", None]
            ),
        }
        payload = _make_json_line(rng, event, "ts", arrival, 60, iso=True).encode()
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choices([1, 2, 64, 200], [90, 6, 2, 2])[0]
        is_redelivery = delivered_offsets and rng.random() < 0.1
        delivered_offsets.append(
            rng.choice(delivered_offsets)
            if is_redelivery
            else (partition, offsets[partition])
        )
        yield seq, arrival, *delivered_offsets[-1], None, rng.choices(
            [payload, None, b"\xff1\xfe"], [98, 1, 1]
        )[0]


def _generate_named_events(rng: random.Random, rows: int) -> Iterator[tuple]:
    for seq, arrival in _generate_arrivals(rng, rows, 5):
        event = {
            "name": _choose_skewed_key(rng, _KEYS),
            "behavior": rng.choice(["click", "click", "view", None]),
        }
        yield seq, arrival, _make_json_line(rng, event, "time", arrival, 5, iso=False)


def _generate_csv_lines(
    rng: random.Random, rows: int, field_choices: Sequence[Sequence[str]]
) -> Iterator[tuple]:
    for seq, arrival in _generate_arrivals(rng, rows, 1200 // max(rows, 1) or 1):
        fields = [_choose_skewed_key(rng, _CSV_KEYS), *map(rng.choice, field_choices)]
        line = ",".join(
            fields if rng.random() < 0.9 else fields[: rng.randrange(len(fields))]
        )
        yield seq, arrival, rng.choices([line, f"{line},,", ",,"], [90, 8, 2])[0]


def _generate_fares(rng: random.Random, rows: int) -> Iterator[tuple]:
    record = None
    for _ in range(rows):
        if record is None or rng.random() > 0.05:
            txn_time = _START + timedelta(
                minutes=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, -1])
            )
            price = Decimal(rng.choice(["2.00", "2.00", "-2.00", "9999999999.99"]))
            values = (
                (
                    f"t{rng.randrange(rows)}"
                    if rng.random() < 0.9
                    else rng.choice(["hot", "", "T1"])
                ),
                rng.choice(["1", "1", "2", " 1", "", "线" * 300]),
                "bus",
                _choose_skewed_key(rng, ["001", "01", "002", "003", "004", ""]),
                rng.choice(["standard"] * 8 + ["cash", "Cash"]),
                Decimal(rng.choice(["0.00", "0.00", "0.50"])),
                price,
                price,
                rng.choices([txn_time, datetime(1969, 12, 31, 23, 59)], [98, 2])[0],
                rng.choice(["ride"] * 8 + ["refund", "topup", "Ride"]),
                "online",
                rng.choice([txn_time.date(), date(1970, 1, 1)]),
                txn_time + timedelta(minutes=rng.choice([5, 5, 0, -5])),
                _START + timedelta(days=rng.randrange(2)),
                rng.choice(["north", "south", ""]),
                rng.choice(["city", "county"]),
            )
            record = tuple(None if rng.random() < 0.03 else value for value in values)
        yield record


def _generate_events(rng: random.Random, rows: int) -> Iterator[tuple]:
    for _, arrival in _generate_arrivals(rng, rows, 5):
        event_time = rng.choices(
            [arrival, None, datetime(1969, 12, 31, 23, 59, 1)], [94, 3, 3]
        )[0]
        value = rng.choice(
            [1.5, -0.25, 3.0, None, float("nan"), float("inf"), float("-inf")]
        )
        yield rng.randrange(rows), event_time, rng.choice(["a", "A", "", None]), value
