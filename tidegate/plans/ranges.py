"""Order-preserving salting: split the rows of a hot key into contiguous ranges of roughly equal size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from tidegate.functions.constants import array_literal
from tidegate.plans.scratch import SizedTable
from tidegate.session import rows_per_task

RANGE_COLUMN = "_range"

_MAX_RANGES = 65_536
_RANGES_PER_CORE = 4
_MIN_ROWS_PER_RANGE = 1000
_SAMPLES_PER_RANGE = 20


class RangePartitioner:
    """Range-partition a table's hot keys by ``order``. Without ``keys``, the whole table is treated as one key.

    Boundaries are sample quantiles, so sampling affects only how work is distributed. The sample size and boundary
    count are both capped. Boundaries are literals in the query plan, so a retried task computes the same ranges.
    """

    def __init__(self, table: SizedTable, keys: Sequence[str], order: Sequence[str]):
        self._key_hash = xxhash64(*keys) if keys else lit(0)
        leading_column, *other_columns = (
            _as_json_safe(table.df, name) for name in order
        )
        tie_breakers = (
            column.alias(f"tie_break_{index}")
            for index, column in enumerate(other_columns)
        )
        self._position = struct(
            self._key_hash.alias("key"), leading_column.alias("leading"), *tie_breakers
        )

        rows_per_range = _rows_per_range(table)
        samples_per_range = min(_SAMPLES_PER_RANGE, rows_per_range)
        sample_df = table.df.sample(samples_per_range / rows_per_range, seed=0).select(
            self._position.alias("position")
        )
        self._cuts_type = ArrayType(sample_df.schema["position"].dataType)
        self._cuts = _select_range_boundaries(sample_df, samples_per_range)

    @property
    def divides_any_key(self) -> bool:
        """Whether any hot key was detected."""
        return bool(self._cuts)

    def is_divided(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._key_hash.isin({boundary["key"] for boundary in self._cuts})

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_COLUMN``, a range ID that is non-decreasing in sort order within a hot key and null otherwise."""
        return (
            self._by_leading_column(df)
            if self._leading_column_suffices()
            else self._by_whole_position(df)
        )

    def _leading_column_suffices(self) -> bool:
        """Check whether the leading sort column is an integer that distinguishes each key's boundaries.

        All hot keys then share all boundaries, so the product of their counts must not exceed ``_MAX_RANGES``.
        """
        leading_boundaries = {
            (boundary["key"], float(boundary["leading"]))
            for boundary in self._cuts
            if isinstance(boundary.get("leading"), int)
        }
        hot_keys = {key for key, _ in leading_boundaries}
        return (
            0 < len(leading_boundaries) == len(self._cuts)
            and len(hot_keys) * len(leading_boundaries) <= _MAX_RANGES
        )

    def _by_leading_column(self, df: DataFrame) -> DataFrame:
        splits = [
            -math.inf,
            *sorted({float(boundary["leading"]) for boundary in self._cuts}),
            math.inf,
        ]
        input_df = df.withColumn(
            "_leading",
            when(self.is_divided(), self._position["leading"].cast("double")),
        )
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_leading", outputCol=RANGE_COLUMN
        ).transform(input_df)
        return bucketed_df.select(*df.columns, col(RANGE_COLUMN).cast("int"))

    def _by_whole_position(self, df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row, using a binary search with one projection per level."""
        df = df.withColumn("_position", when(self.is_divided(), self._position))
        df = df.withColumn(RANGE_COLUMN, when(col("_position").isNotNull(), 0))
        for depth in reversed(range(len(self._cuts).bit_length())):
            level_boundaries = array_literal(
                self._cuts[2**depth - 1 :: 2 ** (depth + 1)], self._cuts_type
            )
            in_upper_half = when(
                get(level_boundaries, RANGE_COLUMN) <= col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(RANGE_COLUMN, col(RANGE_COLUMN) * 2 + in_upper_half)
        return df.drop("_position")


def _as_json_safe(df: DataFrame, name: str) -> Column:
    """Return the column in a form that preserves sort order and serializes to JSON without losing precision."""
    return (
        unix_micros(name)
        if isinstance(df.select(name).schema[0].dataType, TimestampType)
        else col(name)
    )


def _rows_per_range(table: SizedTable) -> int:
    """Choose a range size that uses every core and fits in one task, increasing it if needed to cap the range count."""
    spark = table.df.sparkSession
    balanced_rows = table.rows / (
        _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    target_rows = min(max(balanced_rows, _MIN_ROWS_PER_RANGE), rows_per_task(spark))
    return math.ceil(max(target_rows, table.rows / _MAX_RANGES))


def _select_range_boundaries(sample_df: DataFrame, step: int) -> list[dict]:
    """Return every ``step``-th sampled position, sorted and JSON-decoded, for keys with ``2 * step`` samples or more."""
    positions_df = sample_df.groupBy("position.key").agg(
        sort_array(collect_list("position")).alias("positions")
    )
    boundaries = F.filter(
        "positions", lambda _, index: (index > 0) & (index % step == 0)
    )
    hot_keys_df = positions_df.filter(size("positions") >= 2 * step).select(
        "key", to_json(boundaries)
    )
    return [
        boundary
        for _, boundaries_json in sorted(hot_keys_df.collect())
        for boundary in json.loads(boundaries_json)
    ]
