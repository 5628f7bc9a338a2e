"""Built-in Python functions for the callback operators, with their output schemas."""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, unix_micros

from tidegate.operators.arrow_rows import register_pickle_by_value
from tidegate.operators.callbacks import (
    Aggregate,
    ColumnAggregate,
    SlicedWindowFunction,
    TimeWindow,
)

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)

NORMALISED_SCHEMA = "seq bigint, name_key string, event_ms bigint, weight bigint"


def _normalise_name(name: str | None) -> str | None:
    return None if name is None else unicodedata.normalize("NFC", name).lower()


def normalise_name(event: Any) -> tuple:
    """Map an event to a row with an NFC-normalised, lowercase name key and a weight of 1."""
    return (
        event.seq,
        _normalise_name(event.name),
        (event.event_time - _EPOCH) // _MILLISECOND,
        1,
    )


def normalise_names(events: pa.RecordBatch) -> dict[str, Any]:
    """Vectorised :func:`normalise_name` that normalises each distinct name once per batch."""
    names = events["name"].dictionary_encode()
    keys = pa.array(
        map(_normalise_name, names.dictionary.to_pylist()), pa.string()
    ).take(names.indices)
    millis = events["event_time"].cast(pa.int64()).to_numpy() // 1000
    return {
        "seq": events["seq"],
        "name_key": keys,
        "event_ms": millis,
        "weight": np.ones_like(millis),
    }


TALLY_SCHEMA = "seq bigint, token string, first_index int, weight bigint"


def tally_tokens(line: Any) -> Iterator[tuple]:
    """Return each distinct value in a line's ``tokens`` with its first index and occurrence count."""
    token_stats: dict[str, list[int]] = {}
    for index, token in enumerate(line.tokens):
        token_stats.setdefault(token, [index, 0])[1] += 1
    return (
        (line.seq, token, first_index, weight)
        for token, (first_index, weight) in token_stats.items()
    )


def tally_lines(lines: pa.RecordBatch) -> dict[str, Any]:
    """Vectorised :func:`tally_tokens` for an Arrow batch."""
    tokens = lines["tokens"].flatten()
    line_indices = pc.list_parent_indices(lines["tokens"]).to_numpy()
    line_token_keys = (
        line_indices * len(tokens) + tokens.dictionary_encode().indices.to_numpy()
    )
    _, first_indices, weights = np.unique(
        line_token_keys, return_index=True, return_counts=True
    )
    return {
        "seq": lines["seq"].take(line_indices[first_indices]),
        "token": tokens.take(first_indices),
        "first_index": first_indices
        - np.searchsorted(line_indices, line_indices[first_indices]),
        "weight": weights,
    }


SPAN_SCHEMA = (
    "cnt bigint, first_time timestamp, last_time timestamp, mean_gap_seconds double"
)


def _finalise_span(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], min(one[1], other[1]), max(one[2], other[2])


def _finish_span(span: tuple) -> tuple:
    count, first, last = span
    return (
        count,
        first,
        last,
        (last - first).total_seconds() / (count - 1) if count > 1 else None,
    )


TIME_SPAN = Aggregate(
    create=lambda: (0, datetime.max, datetime.min),
    add=lambda span, event: _finalise_span(
        span, (1, event.event_time, event.event_time)
    ),
    merge=_finalise_span,
    finish=_finish_span,
)


def time_span_columns() -> ColumnAggregate:
    """Return the ``TIME_SPAN`` aggregate as column expressions."""
    seconds = (unix_micros("last") - unix_micros("first")) / 1e6
    return ColumnAggregate(
        create={"count": 0},
        add={"count": lit(1), "first": col("event_time"), "last": col("event_time")},
        merge={"count": F.sum, "first": F.min, "last": F.max},
        finish=["count", "first", "last", try_divide(seconds, col("count") - 1)],
    )


FIRST_LAST_ITEM_SCHEMA = "cnt bigint, first_item string, last_item string"


def _merge_first_last(one: tuple, other: tuple) -> tuple:
    return _finalise_span(one, other) if one and other else one or other


def _update_first_last(ends: tuple, action: Any) -> tuple:
    sortable_item = action.event_time, action.seq, action.item_id
    return _merge_first_last(ends, (1, sortable_item, sortable_item))


# Counts actions and returns the first and last item, ordered by event time and then seq.
FIRST_LAST_ITEM = Aggregate(
    create=tuple,
    add=_update_first_last,
    merge=_merge_first_last,
    finish=lambda ends: (ends[0], ends[1][-1], ends[2][-1]),
)

RUNS_SCHEMA = "cnt bigint, runs bigint, longest_run bigint, longest_behavior string"


class _RunSummary(NamedTuple):
    """Run-length summary of consecutive events. ``first``, ``longest`` and ``last`` are (length, behavior) pairs."""

    events: int
    runs: int
    first: tuple
    longest: tuple
    last: tuple


def _merge_run_summaries(head: _RunSummary, tail: _RunSummary) -> _RunSummary:
    first = head.first
    last = tail.last
    candidates = [head.longest, tail.longest]
    spans_boundary = head.last[1] == tail.first[1]
    if spans_boundary:
        merged_run = head.last[0] + tail.first[0], head.last[1]
        candidates.insert(1, merged_run)
        first = merged_run if head.runs == 1 else first
        last = merged_run if tail.runs == 1 else last
    longest = max(candidates, key=lambda run: run[0])
    return _RunSummary(
        head.events + tail.events,
        head.runs + tail.runs - spans_boundary,
        first,
        longest,
        last,
    )


def _summarise_runs(events: Iterable[Any]) -> tuple:
    runs = (
        (sum(1 for _ in run), behavior)
        for behavior, run in groupby(event.behavior for event in events)
    )
    return tuple(
        reduce(
            _merge_run_summaries,
            (_RunSummary(run[0], 1, run, run, run) for run in runs),
        )
    )


def _combine_runs(
    key: tuple, window: TimeWindow, summaries: Iterable[tuple]
) -> Iterator[tuple]:
    merged = reduce(_merge_run_summaries, map(_RunSummary._make, summaries))
    yield merged.events, merged.runs, *merged.longest


# Counts a window's ordered events and their runs of equal ``behavior``, and finds the first longest run.
SLICED_RUNS = SlicedWindowFunction(_summarise_runs, _combine_runs)

CONCENTRATION_SCHEMA = (
    "cnt bigint, name_cnt bigint, top_name string, top_cnt bigint, entropy_bits double"
)


def _merge_shares(one: tuple, other: tuple) -> tuple:
    return (
        one[0] + other[0],
        one[1] + other[1],
        one[2] + other[2],
        min(one[3], other[3]),
    )


def _summarise_shares(names: Iterable[Any]) -> tuple:
    """Return the record count, name count, sum of n * log2(n), and sort key of the most frequent name."""
    return reduce(
        _merge_shares,
        (
            (
                row.cnt,
                1,
                row.cnt * math.log2(row.cnt),
                (-row.cnt, row.name is not None, row.name),
            )
            for row in names
        ),
    )


def _combine_shares(
    key: tuple, window: TimeWindow, summaries: Iterable[tuple]
) -> Iterator[tuple]:
    record_count, name_count, weighted_log_sum, (neg_top_count, _, top_name) = reduce(
        _merge_shares, summaries
    )
    entropy = (
        math.log2(record_count) - weighted_log_sum / record_count
        if name_count > 1
        else 0.0
    )
    yield record_count, name_count, top_name, -neg_top_count, entropy


# Reduces a window's (``name``, ``cnt``) rows to its record count, name count, most frequent name and Shannon entropy.
SLICED_CONCENTRATION = SlicedWindowFunction(_summarise_shares, _combine_shares)

NEAREST_SCHEMA = "behavior_seq bigint, behavior string, info_seq bigint, info_1 string, info_3 string"


def nearest_profile(behaviors: list, infos: list) -> Iterator[tuple]:
    """Join each action to the profile nearest in arrival time, breaking ties by lowest seq.

    If there are no actions, emit only the profile with the highest seq.
    """
    if not behaviors:
        latest = max(infos, key=lambda info: info.seq)
        yield None, None, latest.seq, latest.info_1, latest.info_3
        return
    first_info_by_time = {
        info.arrival_time: info
        for info in sorted(infos, key=lambda info: info.seq, reverse=True)
    }
    times = sorted(first_info_by_time)
    for action in behaviors:
        if not times:
            yield action.seq, action.behavior, None, None, None
            continue
        index = bisect_left(times, action.arrival_time)
        neighbours = (
            first_info_by_time[time] for time in times[max(index - 1, 0) : index + 1]
        )
        info = min(
            neighbours,
            key=lambda info: (abs(info.arrival_time - action.arrival_time), info.seq),
        )
        yield action.seq, action.behavior, info.seq, info.info_1, info.info_3


register_pickle_by_value(__name__)
