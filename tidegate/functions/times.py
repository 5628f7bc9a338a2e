"""Strict timestamp parsing, formatting and window arithmetic. The session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_millis,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
    year,
)

from tidegate.functions.durations import Duration, to_micros, window_size_micros

# Datetime patterns used by the input feeds and text output.
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LONG_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"

# Strings matching these regexes can be cast, which is several times cheaper than parsing with a formatter.
_CASTABLE_REGEXES = {
    PLAIN_PATTERN: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    ISO_PATTERN: r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z",
}
_DATETIME_LENGTH = len(PLAIN_PATTERN)


def parse_time(text: Column | str, pattern: str) -> Column:
    """Parse text as a timestamp, returning null unless it matches ``pattern`` exactly and falls in years 1 to 9999."""
    text = col(text) if isinstance(text, str) else text
    if pattern in _CASTABLE_REGEXES:
        datetime_text = substring(text, 1, _DATETIME_LENGTH)
        return when(
            text.rlike(_CASTABLE_REGEXES[pattern]), datetime_text.try_cast("timestamp")
        )
    parsed = try_to_timestamp(text, lit(pattern))
    return when(
        (date_format(parsed, pattern) == text) & year(parsed).between(1, 9999), parsed
    )


def parse_millis(text: Column | str, pattern: str) -> Column:
    """Parse text into epoch milliseconds, with the same validation as :func:`parse_time`."""
    return unix_millis(parse_time(text, pattern))


def format_millis(millis: Column | str, pattern: str = LONG_PATTERN) -> Column:
    """Render epoch milliseconds, by default like ``Mon Mar 02 10:00:05 UTC 2020``."""
    return date_format(timestamp_millis(millis), pattern)


def reformat_time(text: Column | str, from_pattern: str, to_pattern: str) -> Column:
    """Convert a timestamp string to ``to_pattern``, returning null if it does not match ``from_pattern``."""
    return date_format(parse_time(text, from_pattern), to_pattern)


def add_duration(timestamp: Column | str, duration: Duration) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def subtract_duration(timestamp: Column | str, duration: Duration) -> Column:
    """Subtract ``duration`` from ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) - to_micros(duration))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal for ``epoch_micros``, or a null timestamp for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down even for negative dividends, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def window_index(timestamp: Column | str, size: Duration) -> Column:
    """Return the index of the tumbling window containing ``timestamp``. Window 0 starts at the epoch."""
    return floor_div(unix_micros(timestamp), window_size_micros(size))


def window_start(timestamp: Column | str, size: Duration) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(window_size_micros(size)))
    )
