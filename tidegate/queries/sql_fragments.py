"""Shared SQL fragments for the DuckDB reference queries.

They favour clarity over scalability and give the tests an independent implementation to compare Spark results against.
``ACTION_CTES``, ``NAMED_EVENT_CTES``, ``TOKEN_CTES`` and ``PROFILE_CTES`` are lists of common table
expressions that parse a feed. In all of them, ``w`` is the start of a record's window.
"""

from __future__ import annotations

PLAIN_FORMAT = "'%Y-%m-%d %H:%M:%S'"
ISO_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"
LONG_FORMAT = "'%a %b %d %H:%M:%S UTC %Y'"


def window_start_sql(time_expr: str, minutes: int | str) -> str:
    """Build SQL for the start of an epoch-aligned window."""
    return f"time_bucket(to_minutes({minutes}), {time_expr}, TIMESTAMP '1970-01-01')"


def window_labels_sql(minutes: int, time_format: str = PLAIN_FORMAT) -> str:
    """Build SQL that formats the bounds of the window starting at ``w`` as strings."""
    end_expr = f"w + INTERVAL {minutes} MINUTE"
    return f"strftime(w, {time_format}) AS window_start, strftime({end_expr}, {time_format}) AS window_end"


def strict_timestamp_sql(text_expr: str, time_format: str) -> str:
    """Build SQL that parses a timestamp, yielding NULL unless it round-trips to the original string."""
    parsed = f"try_strptime({text_expr}, {time_format})"
    return f"CASE WHEN strftime({parsed}, {time_format}) = {text_expr} AND year({parsed}) > 0 THEN {parsed} END"


def elapsed_millis_sql(start: str, end: str) -> str:
    """Build SQL for the milliseconds from ``start`` to ``end``, rounded down."""
    elapsed_micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({elapsed_micros} - ({elapsed_micros} % 1000 + 1000) % 1000) // 1000"


_ARRIVAL_TIME_SQL = "make_timestamp(epoch_us(arrival_time)) AS arrival_time"


def _json_feed_ctes(
    name: str, table: str, text_expr: str, fields: list[str], time_format: str
) -> str:
    select_list = ", ".join(f"object ->> '{field}' AS {field}" for field in fields)
    time_field = fields[-1]
    return rf"""
{name}_texts AS (SELECT * REPLACE ({_ARRIVAL_TIME_SQL}), {text_expr} AS raw_text FROM {table}),
{name}_objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*[{{]') THEN raw_text END AS object
    FROM {name}_texts),
{name}_parsed AS (
    SELECT *, {strict_timestamp_sql(time_field, time_format)} AS event_time,
        CASE WHEN raw_text IS NULL THEN 'null_payload' WHEN object IS NULL THEN 'not_json_object'
             WHEN {time_field} IS NULL THEN 'missing_time' WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, {select_list} FROM {name}_objects)),
{name} AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_seen,
        time_seen - INTERVAL 10 SECOND AS watermark
    FROM {name}_parsed WHERE reason IS NULL)"""


def _comma_feed_ctes(name: str, table: str) -> str:
    return f"""
{name}_fields AS (
    SELECT seq, {_ARRIVAL_TIME_SQL}, raw_line AS raw_text,
        CASE WHEN regexp_full_match(raw_line, ',+') THEN [] ELSE string_split(rtrim(raw_line, ','), ',') END AS fields
    FROM {table})"""


# DuckDB replaces each invalid UTF-8 byte with "?". This matches U+FFFD replacement as long as such bytes are isolated.
_PAYLOAD_TEXT_SQL = "coalesce(try(decode(payload)), replace(decode(payload, 'replace'), '?', chr(65533)))"
_ACTION_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]

ACTION_CTES = f"""{_json_feed_ctes("actions", "behavior_topic", _PAYLOAD_TEXT_SQL, _ACTION_FIELDS, ISO_FORMAT)},
half_hours AS (
    SELECT *, {window_start_sql("event_time", 30)} AS w, coalesce(watermark < w + INTERVAL 30 MINUTE, true) AS kept
    FROM actions)"""

NAMED_EVENT_CTES = f"""{_json_feed_ctes("named", "named_event_lines", "raw_line", ["name", "behavior", "time"], PLAIN_FORMAT)},
minutes AS (
    SELECT *, {window_start_sql("event_time", 1)} AS w,
        CASE WHEN watermark >= w + INTERVAL 75 SECOND THEN 'dropped'
             WHEN watermark >= w + INTERVAL 60 SECOND THEN 'late' ELSE 'on_time' END AS status
    FROM named)"""

TOKEN_CTES = f"""{_comma_feed_ctes("token", "token_lines")},
tokens AS (
    SELECT seq, arrival_time, {window_start_sql("arrival_time", 3)} AS w, unnest(fields) AS token,
        CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS token_index
    FROM token_fields)"""

PROFILE_CTES = f"""{_comma_feed_ctes("behavior", "behavior_lines")}, {_comma_feed_ctes("info", "user_info_lines")},
behaviors AS (
    SELECT seq, arrival_time, {window_start_sql("arrival_time", 2)} AS w, fields[1] AS user_id, fields[2] AS behavior
    FROM behavior_fields WHERE len(fields) >= 2),
infos AS (
    SELECT seq, arrival_time, {window_start_sql("arrival_time", 2)} AS w,
        fields[1] AS user_id, fields[2] AS info_1, fields[4] AS info_3
    FROM info_fields WHERE len(fields) >= 4)"""
