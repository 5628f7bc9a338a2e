"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from tidegate.functions.durations import Duration
from tidegate.functions.times import window_start
from tidegate.operators.windows import aggregate_windows

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with n counters has a count error of at most 3.5 / n of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5


def build_user_sketches(actions: DataFrame, size: Duration) -> DataFrame:
    """Return each window's record count and a HyperLogLog ``sketch`` of its users, excluding null user ids."""
    # Hash the id because the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS).alias("sketch")
    valid = actions.dropna(subset="user_id")
    return aggregate_windows(valid, [], size, count("*").alias("records"), sketch).drop(
        "window_end"
    )


def estimate_distinct_users(sketches: DataFrame, size: Duration) -> DataFrame:
    """Estimate distinct users per window. ``size`` must be a multiple of the sketches' window size."""
    return sketches.groupBy(
        window_start("window_start", size).alias("window_start")
    ).agg(
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
    )


def find_heavy_hitters(tokens: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every token with at least ``min_share`` of an arrival hour's tokens, and none with under half that share.

    The sketch is sized to keep its error below a quarter of ``min_share``, and the threshold is set midway between
    the two bounds.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (0.25 * min_share))
    top_tokens = call_function(
        "approx_top_k", col("token"), lit(num_candidates), lit(num_counters)
    )
    return (
        tokens.groupBy(window_start("arrival_time", "1 hour").alias("hour_start"))
        .agg(count("*").alias("hour_total"), top_tokens.alias("frequent"))
        .select(
            "hour_start", inline("frequent").alias("token", "approx_cnt"), "hour_total"
        )
        .filter(col("approx_cnt") >= threshold * col("hour_total"))
    )
