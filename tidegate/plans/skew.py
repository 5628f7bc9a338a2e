"""Skew-resistant joins that spread each hot key across tasks without changing the result.

Adaptive query execution also splits skewed partitions, but not for full outer joins or when the next step relies on
the join's output partitioning. These joins therefore salt their hot keys: each row on the skewed side is assigned to
one salt bucket, and matching rows on the other side are replicated to every bucket of that key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidegate.plans.scratch import SizedTable, Stored, ensure_sized
from tidegate.plans.threads import run_concurrently
from tidegate.session import rows_per_task

JOIN_TYPES = ("inner", "left", "right", "full")
SALT_COLUMNS = ("_salt", "_salt_slices")

_SAMPLES_PER_SLICE = 100


def find_hot_keys(
    table: DataFrame | SizedTable, keys: Sequence[str]
) -> SizedTable | None:
    """Return the keys that exceed the per-task row limit with their salt bucket count (``slices``); ``None`` if none.

    Row counts are estimated from a sample, which affects only how work is distributed.
    """
    if isinstance(table, SizedTable) and table.fits_one_task:
        return None
    df = table.df if isinstance(table, SizedTable) else table
    task_rows = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE / task_rows)
    num_buckets = ceil(count("*") / fraction / task_rows)
    return _filter_hot_keys(
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_buckets.cast("int").alias("slices"))
    )


def _find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> SizedTable | None:
    """Like :func:`find_hot_keys`, using exact join cardinality. ``_more_on_left`` flags each key's larger side."""
    task_rows = rows_per_task(left.sparkSession)
    union_df = left.select(*keys, lit(True).alias("_on_left")).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if("_on_left")
    right_count = count_if(~col("_on_left"))
    salted_count = greatest(left_count, right_count)
    replicated_count = greatest(least(left_count, right_count), lit(1))
    # Each salt bucket replicates the smaller side, so enforce a minimum bucket size to amortize that cost.
    rows_per_bucket = greatest(task_rows / replicated_count, lit(math.sqrt(task_rows)))
    num_buckets = ceil(salted_count / rows_per_bucket).cast("int").alias("slices")
    return _filter_hot_keys(
        union_df.dropna()
        .groupBy(*keys)
        .agg((left_count >= right_count).alias("_more_on_left"), num_buckets)
    )


def _filter_hot_keys(key_stats_df: DataFrame) -> SizedTable | None:
    hot_keys = Stored(key_stats_df.filter(col("slices") > 1))
    return hot_keys if hot_keys.rows else None


def null_safe_left_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a table with at most one row per key. Null keys match each other."""
    other, join_condition, temp_columns = _prepare_null_safe_join(other, keys)
    return df.join(other, join_condition, "left").drop(*temp_columns)


def with_slice_count(
    df: DataFrame, hot_keys: SizedTable | None, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Add ``count_column``, the number of salt buckets for each row's key; it is 1 unless the key is hot."""
    if hot_keys is None:
        return df.withColumn(count_column, lit(1))
    joined_df = null_safe_left_join(
        df, hot_keys.hinted().withColumnRenamed("slices", count_column), keys
    )
    return joined_df.withColumn(count_column, coalesce(count_column, lit(1)))


def salt_rows(
    df: DataFrame,
    hot_keys: SizedTable | None,
    keys: Sequence[str],
    salt_column: str = "_salt",
) -> DataFrame:
    """Add ``salt_column`` and its bucket count, ``<salt_column>_slices``. Salts are row hashes, so stable on retry."""
    count_column = f"{salt_column}_slices"
    salt = (
        lit(0)
        if hot_keys is None
        else pmod(xxhash64(*df.columns), col(count_column)).cast("int")
    )
    return with_slice_count(df, hot_keys, keys, count_column).withColumn(
        salt_column, salt
    )


def replicate_across_salts(
    df: DataFrame,
    hot_keys: SizedTable | None,
    keys: Sequence[str],
    salt_column: str = "_salt",
) -> DataFrame:
    """Replicate each row to every salt bucket of its key, adding the same columns as :func:`salt_rows`."""
    count_column = f"{salt_column}_slices"
    salt = (
        lit(0) if hot_keys is None else explode(sequence(lit(0), col(count_column) - 1))
    )
    return with_slice_count(df, hot_keys, keys, count_column).withColumn(
        salt_column, salt
    )


def skew_join(
    left: DataFrame | SizedTable,
    right: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, spreading join keys with many output rows across tasks.

    Keys are counted first, so unsized inputs are materialized. For each hot key, the larger side is salted and the
    smaller side is replicated. Every replicated row has a match in at least one salt bucket, so its unmatched
    replicas are dropped to keep outer joins correct.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"the join kind must be one of {JOIN_TYPES}, got {how!r}")
    spark = (left.df if isinstance(left, SizedTable) else left).sparkSession
    left, right = (
        side.df
        for side in run_concurrently(
            spark, lambda: ensure_sized(left), lambda: ensure_sized(right)
        )
    )
    unsalted_df = left.join(right, list(keys), how)
    hot_keys = _find_hot_join_keys(left, right, keys)
    if hot_keys is None:
        return unsalted_df

    side_conditions = (col("_more_on_left"), ~col("_more_on_left"))
    left_hot_keys, right_hot_keys = (
        hot_keys.view(hot_keys.df.filter(condition).drop("_more_on_left"))
        for condition in side_conditions
    )
    left, right = left.withColumn("_has_left", lit(True)), right.withColumn(
        "_has_right", lit(True)
    )
    left = replicate_across_salts(
        salt_rows(left, left_hot_keys, keys, "_left"), right_hot_keys, keys, "_right"
    )
    right = replicate_across_salts(
        salt_rows(right, right_hot_keys, keys, "_right"), left_hot_keys, keys, "_left"
    )
    joined_df = left.join(
        right, [*keys, "_left", "_left_slices", "_right", "_right_slices"], how
    )
    for side in ("left", "right"):
        joined_df = joined_df.filter(
            col(f"_has_{side}").isNotNull() | (col(f"_{side}_slices") == 1)
        )
    return joined_df.select(*unsalted_df.columns)


def lookup_join(
    table: DataFrame | SizedTable,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a table to a lookup table with at most one row per key; ``how`` is ``left`` or ``inner``.

    ``lookup`` is broadcast if it is known to be small enough. Otherwise the hot keys of ``table`` are salted.
    """
    df = table.df if isinstance(table, SizedTable) else table
    if isinstance(lookup, SizedTable):
        if lookup.can_broadcast:
            return df.join(broadcast(lookup.df), list(keys), how)
        lookup = lookup.df
    hot_keys = find_hot_keys(table, keys)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    return (
        salt_rows(df, hot_keys, keys)
        .join(
            replicate_across_salts(lookup, hot_keys, keys), [*keys, *SALT_COLUMNS], how
        )
        .drop(*SALT_COLUMNS)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose keys appear in ``keys_df``; null keys match each other.

    A min/max filter on the keys enables data skipping, and a small key set is broadcast to avoid a shuffle.
    """
    key_bounds = {
        key: array(F.min(key), F.max(key)).cast("array<string>") for key in keys
    }
    distinct_keys = Stored(keys_df.select(*keys).distinct(), **key_bounds)
    for key in keys:
        lower_bound, upper_bound = (
            lit(bound).cast(df.schema[key].dataType)
            for bound in distinct_keys.metrics[key]
        )
        df = df.filter(col(key).between(lower_bound, upper_bound) | isnull(key))
    keys_df, join_condition, _ = _prepare_null_safe_join(distinct_keys.hinted(), keys)
    return df.join(keys_df, join_condition, "semi")


def _prepare_null_safe_join(
    other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, list[str]]:
    """Return ``other`` with its join keys renamed, the null-safe join condition, and the new column names."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return (
        other.withColumnsRenamed(key_aliases),
        join_condition,
        list(key_aliases.values()),
    )
