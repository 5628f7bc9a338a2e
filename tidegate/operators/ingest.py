"""Parsers that convert raw feeds to typed rows, for both batch and streaming DataFrames.

Parsers never drop rows. They add the typed columns plus ``reason`` and ``raw_text``, which are populated only for
bad records, so the caller can either quarantine bad records or fail on the first one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    date_trunc,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    timestamp_millis,
    when,
)

from tidegate.functions.json_text import (
    extract_compact_field,
    is_compact_object,
    parse_json_object,
)
from tidegate.functions.text import comma_fields, decode_utf8
from tidegate.functions.times import ISO_PATTERN, PLAIN_PATTERN, parse_time

ERROR_POLICIES = ("quarantine", "fail")

# Alternative timestamp formats that producers are known to use.
KNOWN_TIME_PATTERNS = (
    PLAIN_PATTERN,
    "yyyy/MM/dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
)
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"


class BadRecordError(ValueError):
    """Raised when a record cannot be parsed and the job is configured to fail on bad records."""

    def __init__(self, seq: int, reason: str):
        super().__init__(f"bad record at seq {seq}: {reason}")
        self.seq = seq
        self.reason = reason


@dataclass(frozen=True)
class JsonFormat:
    """A JSON record layout: its string fields in their usual order, and its event time field and pattern."""

    fields: tuple[str, ...]
    time_field: str
    time_pattern: str


SHOP_ACTION = JsonFormat(
    ("user_id", "item_id", "category_id", "behavior", "ts"), "ts", ISO_PATTERN
)
NAMED_EVENT = JsonFormat(("name", "behavior", "time"), "time", PLAIN_PATTERN)


def decode_payloads(topic: DataFrame) -> DataFrame:
    """Replace a topic's binary ``payload`` with a UTF-8 decoded ``raw_line`` column."""
    return topic.withColumn("raw_line", decode_utf8(col("payload"))).drop("payload")


def parse_json_lines(
    lines: DataFrame, json_format: JsonFormat, fields: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` and ``event_time`` from the JSON object in ``raw_line``.

    The line may contain malformed UTF-8. Only the retained parts are checked for encoding errors.
    """
    raw_line = col("raw_line")
    is_compact = col("_compact")
    json_object = col("_object")
    required_fields = list(dict.fromkeys([*fields, json_format.time_field]))

    def extract_field(name: str) -> Column:
        raw_value = extract_compact_field(raw_line, json_format.fields, name)
        return when(
            is_compact, decode_utf8(raw_value) if name in fields else raw_value
        ).otherwise(json_object[name])

    reason = (
        when(raw_line.isNull(), "null_payload")
        .when(~is_compact & json_object.isNull(), "not_json_object")
        .when(col(json_format.time_field).isNull(), "missing_time")
        .when(col("event_time").isNull(), "bad_time")
    )
    typed_df = (
        lines.withColumn("_compact", is_compact_object(raw_line, json_format.fields))
        .withColumn(
            "_object",
            when(
                ~is_compact, parse_json_object(decode_utf8(raw_line), required_fields)
            ),
        )
        .withColumns({name: extract_field(name) for name in required_fields})
        .withColumn(
            "event_time", parse_time(json_format.time_field, json_format.time_pattern)
        )
    )
    return _project_with_pushdown_barrier(
        typed_df, lines.columns, [*fields, "event_time"], reason
    )


def parse_shop_actions(
    topic: DataFrame, fields: Sequence[str] = SHOP_ACTION.fields
) -> DataFrame:
    """Parse shop actions from a topic's payloads. Request only the ``fields`` you need to reduce parsing cost."""
    lines = topic.withColumn("raw_line", col("payload").cast("string")).drop("payload")
    return parse_json_lines(lines, SHOP_ACTION, fields)


def parse_named_events(
    lines: DataFrame, fields: Sequence[str] = ("name", "behavior")
) -> DataFrame:
    """Parse named events from JSON lines. Request only the ``fields`` you need to reduce parsing cost."""
    return parse_json_lines(lines, NAMED_EVENT, fields)


def parse_comma_lines(lines: DataFrame, field_indices: Mapping[str, int]) -> DataFrame:
    """Extract named columns by zero-based index from the comma-separated ``raw_line``."""
    split_df = lines.withColumn("_fields", comma_fields(col("raw_line")))
    parsed_cols = [
        get("_fields", index).alias(name) for name, index in field_indices.items()
    ]
    reason = when(size("_fields") <= max(field_indices.values()), "too_few_fields")
    return _project_with_pushdown_barrier(split_df, lines.columns, parsed_cols, reason)


def parse_behaviors(lines: DataFrame) -> DataFrame:
    """Parse ``user_id,behavior`` lines."""
    return parse_comma_lines(lines, {"user_id": 0, "behavior": 1})


def parse_user_infos(lines: DataFrame) -> DataFrame:
    """Parse ``user_id,info_1,_,info_3`` profile lines, ignoring the third field."""
    return parse_comma_lines(lines, {"user_id": 0, "info_1": 1, "info_3": 3})


def _project_with_pushdown_barrier(
    df: DataFrame,
    raw_cols: Sequence[str],
    parsed_cols: Sequence[Column | str],
    reason: Column,
) -> DataFrame:
    """Project the parsed columns through a generator to block predicate pushdown.

    Spark pushes filters through projections, which would re-parse each line for every column the filter references.
    It does not push those filters through a generator.
    """
    record = inline(array(struct(*parsed_cols, reason.alias("reason"))))
    raw_text = when(col("reason").isNotNull(), decode_utf8(col("raw_line")))
    return (
        df.select(*raw_cols, record).withColumn("raw_text", raw_text).drop("raw_line")
    )


def explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode ``raw_line`` into one row per comma-separated token, with its ``token_index`` and a ``weight`` of 1."""
    tokens = posexplode(comma_fields(col("raw_line"))).alias("token_index", "token")
    return with_unit_weight(lines.select("*", tokens).drop("raw_line"))


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 to every row, so that summing weights gives the row count."""
    return df.withColumn("weight", lit(1).cast("long"))


def mark_all_valid(df: DataFrame) -> DataFrame:
    """Add null ``reason`` and ``raw_text`` columns so that known-valid rows match the parser output schema."""
    return df.withColumns(
        {name: lit(None).cast("string") for name in ("reason", "raw_text")}
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from a parser's output."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "raw_text")


def get_bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``seq``, ``reason`` and ``raw_text`` of each bad record in a parser's output."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "seq", "reason", "raw_text"
    )


def filter_json_objects(parsed_df: DataFrame) -> DataFrame:
    """Keep records that parsed as JSON objects, even if their timestamp is missing or invalid."""
    return parsed_df.filter(
        col("reason").isNull() | col("reason").isin("missing_time", "bad_time")
    )


class ErrorPolicy:
    """Policy for handling bad records: ``"quarantine"`` them, or ``"fail"`` before committing anything."""

    def __init__(self, on_error: str):
        if on_error not in ERROR_POLICIES:
            raise ValueError(
                f"on_error must be one of {ERROR_POLICIES}, got {on_error!r}"
            )
        self._fails = on_error == "fail"

    def metrics(self) -> dict[str, Column]:
        """Return aggregate expressions that find the first bad record in a parser's output, if the policy is to fail."""
        if not self._fails:
            return {}
        bad_seq = when(col("reason").isNotNull(), col("seq"))
        return {
            "first_bad_seq": F.min(bad_seq),
            "first_bad_reason": min_by("reason", bad_seq),
        }

    def enforce(self, observed_metrics: Mapping[str, object]) -> None:
        """Raise :class:`BadRecordError` if the policy is to fail and the observed :meth:`metrics` show a bad record."""
        if self._fails and observed_metrics["first_bad_seq"] is not None:
            raise BadRecordError(
                observed_metrics["first_bad_seq"], observed_metrics["first_bad_reason"]
            )


def repair_times(quarantined_df: DataFrame, json_format: JsonFormat) -> DataFrame:
    """Recover quarantined records whose timestamp uses another known format or epoch milliseconds, as typed rows.

    The time field is normalised to ``json_format.time_pattern``, and its original value is preserved in ``old_time``.
    """
    lines = quarantined_df.filter(col("reason") == "bad_time").select(
        "seq", col("raw_text").alias("raw_line")
    )
    raw_time = col(json_format.time_field)
    time_from_millis = when(
        raw_time.rlike(_EPOCH_MILLIS_PATTERN),
        timestamp_millis(raw_time.try_cast("long")),
    )
    parsed_time = coalesce(
        *(parse_time(raw_time, pattern) for pattern in KNOWN_TIME_PATTERNS),
        time_from_millis,
    )
    return (
        parse_json_lines(lines, json_format, json_format.fields)
        .withColumns(
            {"old_time": raw_time, "event_time": date_trunc("second", parsed_time)}
        )
        .filter(col("event_time").isNotNull())
        .withColumn(
            json_format.time_field, date_format("event_time", json_format.time_pattern)
        )
        .drop("reason", "raw_text")
    )
