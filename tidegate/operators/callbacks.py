"""Apply user-defined Python functions to rows, windows and co-grouped windows.

Use these operators for logic that cannot be written as column expressions. Spark partitions, shuffles and sorts the
rows, then transfers them to Python in Arrow batches. A function receives rows as named tuples and returns tuples in
the field order of its declared schema. Where applicable, the Arrow batch and column-based variants are several times
faster. For streaming windows, apply the same operators through ``streaming.publishing``.

The semantics of each operator are independent of data size. Splitting a hot group across tasks is opt-in, through
mergeable aggregates, :class:`SlicedWindowFunction` and :func:`apply_with_matches`.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tidegate.functions.durations import Duration, window_size_micros
from tidegate.functions.times import window_start
from tidegate.operators.arrow_rows import map_partition_rows, register_pickle_by_value
from tidegate.plans.ranges import RANGE_COLUMN, RangePartitioner
from tidegate.plans.scratch import SizedTable, Stored
from tidegate.plans.skew import (
    SALT_COLUMNS,
    find_hot_keys,
    replicate_across_salts,
    salt_rows,
    with_slice_count,
)

_PICKLED_SCHEMA = StructType([StructField("_pickled", BinaryType())])


class TimeWindow(NamedTuple):
    """A time window with an inclusive start and an exclusive end."""

    start: datetime
    length: timedelta

    @property
    def end(self) -> datetime:
        return self.start + self.length


WindowFunction = Callable[[tuple, TimeWindow, Iterator[Any]], Iterable[tuple]]
CoGroupFunction = Callable[[list, list], Iterable[tuple]]
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]
_GroupFunction = Callable[[tuple, Iterator[Any]], Iterable[tuple]]


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate that runs in Python.

    ``create()``, ``add(state, row)`` and ``merge(a, b)`` each return a state. ``finish`` converts a state to a tuple.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]


@dataclass(frozen=True)
class ColumnAggregate:
    """A mergeable aggregate that runs in the JVM. Its state consists of named fields.

    For each field, ``add`` is a row's contribution, ``merge`` is the aggregate function that combines contributions,
    and ``create`` is the default when all of them are null. ``finish`` computes the output columns from the state.
    """

    create: Mapping[str, Any]
    add: Mapping[str, Column]
    merge: Mapping[str, Callable[[Column], Column]]
    finish: Sequence[Column | str]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can process slices of a window in parallel.

    ``summarise`` reduces a contiguous slice of the window's rows to any picklable value. ``combine`` is a window
    function that receives those summaries, in order, instead of the rows. A small window is a single slice.
    """

    summarise: Callable[[Iterator[Any]], Any]
    combine: WindowFunction


def map_rows(df: DataFrame, func: Callable[[Any], tuple], schema: str) -> DataFrame:
    """Map each input row to exactly one output row. Supports batch and streaming DataFrames."""
    make_row = _make_row_factory(df.columns)
    return map_partition_rows(
        df, lambda rows: map(func, map(make_row, rows)), StructType.fromDDL(schema)
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[Any], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each input row to zero or more output rows. Supports batch and streaming DataFrames."""
    make_row = _make_row_factory(df.columns)

    def transform(rows: Iterator[tuple]) -> Iterator[tuple]:
        return chain.from_iterable(map(func, map(make_row, rows)))

    return map_partition_rows(df, transform, StructType.fromDDL(schema))


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Like :func:`map_rows`, but ``func`` takes an Arrow batch and returns output columns keyed by name."""

    def apply_and_validate(batch: pa.RecordBatch) -> Mapping[str, Any]:
        columns = func(batch)
        if any(len(column) != len(batch) for column in columns.values()):
            raise ValueError(
                "the function must return exactly one row for each that it is given"
            )
        return columns

    return flat_map_batches(df, apply_and_validate, schema)


def flat_map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch), schema=arrow_schema) for batch in batches
        ),
        schema,
    )


def fold_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: Duration,
    aggregate: Aggregate | ColumnAggregate,
    schema: str,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate by key and window, prepending the keys and ``window_start`` to each result.

    Each task pre-aggregates its rows, so only partial states are shuffled and a hot key costs one state per task.
    Spark first sorts each partition by key and window, so Python holds one active state regardless of the group count.
    """
    windowed_df, group_cols, _ = _prepend_group_columns(df, keys, size, time)
    if isinstance(aggregate, ColumnAggregate):
        state_exprs = (
            coalesce(
                aggregate.merge[name](input_expr), lit(aggregate.create.get(name))
            ).alias(name)
            for name, input_expr in aggregate.add.items()
        )
        result = (
            struct(*aggregate.finish).cast(StructType.fromDDL(schema)).alias("_result")
        )
        return (
            windowed_df.groupBy(*group_cols)
            .agg(*state_exprs)
            .select(*group_cols, result)
            .select(*group_cols, "_result.*")
        )

    def aggregate_partial(key: tuple, rows: Iterator[Any]) -> Iterator[tuple]:
        yield (pickle.dumps(reduce(aggregate.add, rows, aggregate.create())),)

    def aggregate_final(key: tuple, states: Iterator[Any]) -> Iterator[tuple]:
        yield aggregate.finish(reduce(aggregate.merge, states))

    partial_states_df = _apply_per_group_in_partition(
        windowed_df, group_cols, aggregate_partial, _PICKLED_SCHEMA
    )
    return _apply_per_group(
        partial_states_df,
        group_cols,
        aggregate_final,
        StructType.fromDDL(schema),
        read=_unpickle_last_field,
    )


def apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: Duration,
    func: WindowFunction | SlicedWindowFunction,
    schema: str,
    *,
    order: Sequence[str] = (),
    time: str = "event_time",
) -> DataFrame:
    """Call ``func(key, window, rows)`` once per key and window, or once per window if there are no keys.

    ``rows`` iterates over the whole window, sorted by ``order``, without loading it into memory. The keys and
    ``window_start`` are prepended to each output tuple. Each call runs in a single task, so pass a
    :class:`SlicedWindowFunction` if a window may be very large.
    """
    windowed_df, group_cols, _ = _prepend_group_columns(df, keys, size, time)
    window_length = timedelta(microseconds=window_size_micros(size))
    output_schema = StructType.fromDDL(schema)

    def to_group_func(window_func: WindowFunction) -> _GroupFunction:
        return lambda key, rows: window_func(
            key[:-1], TimeWindow(key[-1], window_length), rows
        )

    if not isinstance(func, SlicedWindowFunction):
        return _apply_per_group(
            windowed_df, group_cols, to_group_func(func), output_schema, order
        )

    def apply_single_slice(key: tuple, rows: Iterator[Any]) -> Iterable[tuple]:
        return to_group_func(func.combine)(key, iter([func.summarise(rows)]))

    table = Stored(windowed_df)
    if (hot_keys := find_hot_keys(table, group_cols)) is None:
        return _apply_per_group(
            table.df, group_cols, apply_single_slice, output_schema, order
        )
    non_skewed_df, skewed_df = _split_hot_groups(table.df, hot_keys, group_cols)
    summaries_df = _summarise_slices(skewed_df, group_cols, order, func.summarise)
    combined_df = _apply_per_group(
        summaries_df,
        group_cols,
        to_group_func(func.combine),
        output_schema,
        [RANGE_COLUMN],
        read=_unpickle_last_field,
    )
    return _apply_per_group(
        non_skewed_df, group_cols, apply_single_slice, output_schema, order
    ).unionByName(combined_df)


def apply_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: Duration,
    func: CoGroupFunction,
    schema: str,
    *,
    time: str = "arrival_time",
) -> DataFrame:
    """Call ``func(left_rows, right_rows)`` once per key and window with all its rows; either list may be empty.

    The keys and ``window_start`` are prepended to each output tuple. Each group must fit in memory. If ``func``
    processes left rows independently, use :func:`apply_with_matches`, which buffers only the right rows.
    """
    left, group_cols, _ = _prepend_group_columns(left, keys, size, time)
    right, _, _ = _prepend_group_columns(right, keys, size, time)
    return _apply_per_cogroup(
        left,
        right,
        group_cols,
        lambda left_rows, right_rows: func(list(left_rows), right_rows),
        schema,
    )


def apply_with_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: Duration,
    func: Callable[[Any, list], Iterable[tuple]],
    schema: str,
    *,
    time: str = "arrival_time",
) -> DataFrame:
    """Call ``func(left_row, right_rows)`` once per left row, with all right rows that match its key and window.

    Hot groups are salted to spread their left rows across tasks, and only the right rows are held in memory.
    """
    left, group_cols, _ = _prepend_group_columns(left, keys, size, time)
    right, _, _ = _prepend_group_columns(right, keys, size, time)
    hot_keys = find_hot_keys(left, group_cols)

    def apply_per_left_row(
        left_rows: Iterator[Any], right_rows: list
    ) -> Iterator[tuple]:
        return chain.from_iterable(func(row, right_rows) for row in left_rows)

    salted_dfs = salt_rows(left, hot_keys, group_cols), replicate_across_salts(
        right, hot_keys, group_cols
    )
    return _apply_per_cogroup(
        *salted_dfs, [*group_cols, *SALT_COLUMNS], apply_per_left_row, schema
    ).drop(*SALT_COLUMNS)


def _apply_per_cogroup(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[Iterator[Any], list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` per group with an iterator over its left rows and a list of its right rows."""
    left_cols, right_cols = (df.drop(*group_cols).columns for df in (left, right))
    make_left_row = _make_row_factory(left_cols)
    make_right_row = _make_row_factory(right_cols)
    right_offset = 1 + len(left_cols)

    def tag_side(df: DataFrame, side: str, values: Sequence[str]) -> DataFrame:
        prefixed_cols = (col(name).alias(f"_{side}_{name}") for name in values)
        return df.select(
            *group_cols, lit(side == "left").alias("_is_left"), *prefixed_cols
        )

    def process_cogroup(key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        right_rows = []
        for is_left, side_rows in groupby(rows, itemgetter(0)):
            if is_left:
                return func(
                    (make_left_row(row[1:right_offset]) for row in side_rows),
                    right_rows,
                )
            right_rows = [make_right_row(row[right_offset:]) for row in side_rows]
        return func(iter(()), right_rows)

    union_df = tag_side(left, "left", left_cols).unionByName(
        tag_side(right, "right", right_cols), allowMissingColumns=True
    )
    return _apply_per_group(
        union_df,
        group_cols,
        process_cogroup,
        StructType.fromDDL(schema),
        ["_is_left"],
        read=tuple,
    )


def _apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    func: _GroupFunction,
    schema: StructType,
    order: Sequence[str] = (),
    read: Callable[[tuple], Any] | None = None,
) -> DataFrame:
    """Call ``func(key, rows)`` per group and prepend the key to each result.

    ``group_cols`` must be the leading columns of ``df``. Spark shuffles and sorts the rows, then transfers many groups
    to Python in each batch, which is far cheaper than ``applyInPandas`` for small groups. ``read`` builds a row from
    the remaining columns and defaults to a named tuple factory.
    """
    return _apply_per_group_in_partition(
        df.repartition(*group_cols), group_cols, func, schema, order, read
    )


def _apply_per_group_in_partition(
    df: DataFrame,
    group_cols: Sequence[str],
    func: _GroupFunction,
    schema: StructType,
    order: Sequence[str] = (),
    read: Callable[[tuple], Any] | None = None,
) -> DataFrame:
    """Like :func:`_apply_per_group`, but without the shuffle: call ``func`` once per group within each partition."""
    num_keys = len(group_cols)
    read = read or _make_row_factory(df.columns[num_keys:])
    get_key = itemgetter(slice(num_keys))
    get_values = itemgetter(slice(num_keys, None))

    def transform(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(rows, get_key):
            for result in func(key, map(read, map(get_values, group_rows))):
                yield *key, *result

    sorted_df = df.sortWithinPartitions(*group_cols, *order)
    return map_partition_rows(
        sorted_df, transform, StructType([*df.schema[:num_keys], *schema])
    )


def _summarise_slices(
    windowed_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    summarise: Callable[[Iterator[Any]], Any],
) -> DataFrame:
    """Range-partition each window and return one pickled summary per window and ``RANGE_COLUMN`` value."""
    value_cols = windowed_df.columns[len(group_cols) :]
    # Break sort ties with a hash so that a window can be split even when no ordering is specified.
    table = Stored(windowed_df.withColumn("_tie", xxhash64(*value_cols)))
    sliced_df = (
        RangePartitioner(table, group_cols, [*order, "_tie"])
        .numbered(table.df)
        .select(*group_cols, RANGE_COLUMN, *value_cols)
    )
    return _apply_per_group(
        sliced_df,
        [*group_cols, RANGE_COLUMN],
        lambda _, rows: [(pickle.dumps(summarise(rows)),)],
        _PICKLED_SCHEMA,
        order,
    )


def _prepend_group_columns(
    df: DataFrame, keys: Sequence[str], size: Duration, time: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Drop rows with a null timestamp and make the keys and ``window_start`` the leading columns.

    Returns the DataFrame, the grouping column names and the remaining column names.
    """
    start = window_start(time, size).alias("window_start")
    value_cols = df.drop(*keys, "window_start").columns
    return (
        df.where(col(time).isNotNull()).select(*keys, start, *value_cols),
        [*keys, "window_start"],
        value_cols,
    )


def _split_hot_groups(
    df: DataFrame, hot_keys: SizedTable, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from non-skewed groups and rows from hot groups."""
    tagged_df = with_slice_count(df, hot_keys, group_cols, "_slices")
    is_hot = col("_slices") > 1
    return tagged_df.where(~is_hot).drop("_slices"), tagged_df.where(is_hot).drop(
        "_slices"
    )


def _make_row_factory(columns: Sequence[str]) -> Callable[[tuple], Any]:
    """Return a function that converts a plain tuple to a named tuple with ``columns`` as its fields."""
    return namedtuple("Row", columns, rename=True)._make


def _unpickle_last_field(values: tuple) -> Any:
    return pickle.loads(values[-1])


register_pickle_by_value(__name__)
