"""Helpers for durations given as a ``timedelta`` or a string such as ``"30 minutes"``."""

from __future__ import annotations

import re
from datetime import timedelta

Duration = str | timedelta

_DURATION_PATTERN = re.compile(
    r"(\d+) *(microsecond|millisecond|second|minute|hour|day)s?"
)


def to_micros(duration: Duration) -> int:
    """Convert a duration to microseconds, raising ``ValueError`` if it is malformed or negative."""
    if isinstance(duration, str):
        match = _DURATION_PATTERN.fullmatch(duration.strip())
        if not match:
            raise ValueError(
                f"expected a duration such as '10 seconds' or '30 minutes', got {duration!r}"
            )
        duration = timedelta(**{f"{match[2]}s": int(match[1])})
    if duration < timedelta(0):
        raise ValueError(f"a duration cannot be negative, got {duration!r}")
    return duration // timedelta(microseconds=1)


def window_size_micros(size: Duration) -> int:
    """Convert a window size to microseconds. The size must be positive."""
    micros = to_micros(size)
    if not micros:
        raise ValueError("a window cannot have length zero")
    return micros


def format_interval(duration: Duration) -> str:
    """Format a duration as an interval string accepted by ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"
