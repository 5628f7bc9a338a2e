"""Watermark tuning diagnostics: dropped records, result latency, and the records that cause them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tidegate.functions.durations import Duration, to_micros, window_size_micros
from tidegate.functions.times import (
    floor_div,
    millis_between,
    subtract_duration,
    add_duration,
    window_index,
    window_start,
)
from tidegate.operators.lateness import (
    WindowRule,
    find_window_closing_records,
    with_prior_max_event_time,
)
from tidegate.operators.running import max_before, min_before, with_running_columns
from tidegate.plans.scratch import SizedTable, Stored
from tidegate.plans.skew import lookup_join

_MAX_LONG = (1 << 63) - 1


def sweep_watermark_delays(
    events: DataFrame, size: Duration, delays: Sequence[int], latenesses: Sequence[int]
) -> DataFrame:
    """Count on-time, late and dropped records for each pair of watermark delay and allowed lateness, in seconds.

    Each pair closes a window at some margin past its end. The closing records for all margins are computed together,
    so the whole sweep scans the records twice and never shuffles them.
    """
    margins = sorted(
        {delay + lateness for delay, lateness in product(delays, [0, *latenesses])}
    )
    projected = Stored(events.select("seq", "event_time")).df
    closing_records = find_window_closing_records(
        projected,
        size,
        {f"closer_{margin}": to_micros(f"{margin} seconds") for margin in margins},
    )
    windowed = projected.withColumn("window_start", window_start("event_time", size))
    totals = lookup_join(windowed, closing_records, ["window_start"]).agg(
        count("*").alias("records"),
        *(
            count_if(col("seq") > col(f"closer_{margin}")).alias(f"past_{margin}")
            for margin in margins
        ),
    )
    result_structs = [
        struct(
            lit(delay).alias("delay_seconds"),
            lit(lateness).alias("lateness_seconds"),
            (col("records") - col(f"past_{delay}")).alias("on_time"),
            (col(f"past_{delay}") - col(f"past_{delay + lateness}")).alias("late"),
            col(f"past_{delay + lateness}").alias("dropped"),
        )
        for delay, lateness in product(delays, latenesses)
    ]
    return totals.select(inline(array(*result_structs)))


def detect_watermark_jumps(
    events: DataFrame, rule: WindowRule, tolerance: Duration = "10 seconds"
) -> DataFrame:
    """Find records that advance the maximum event time and are dated more than ``tolerance`` after their arrival.

    ``followers`` counts the records that arrived while the jump's event time was still the maximum, and ``dropped``
    counts the followers whose window the jump had closed.
    """
    is_future = col("event_time") > add_duration("arrival_time", tolerance)
    details = struct(
        "seq",
        "name",
        "event_time",
        millis_between("arrival_time", "event_time").alias("lead_ms"),
    )
    with_max = with_prior_max_event_time(
        events.select("seq", "event_time", when(is_future, details).alias("ahead"))
    )
    is_new_max = col("time_seen").isNull() | (col("event_time") > col("time_seen"))
    is_dropped = add_duration(
        window_start("event_time", rule.size), rule.size
    ) <= subtract_duration("time_seen", rule.delay)
    stats_by_max_time = with_max.groupBy(greatest("event_time", "time_seen")).agg(
        F.max(when(is_new_max, col("ahead"))).alias("jump"),
        (count("*") - 1).alias("followers"),
        count_if(is_dropped).alias("dropped"),
    )
    return stats_by_max_time.filter(col("jump").isNotNull()).select(
        "jump.*", "followers", "dropped"
    )


def compute_trigger_latency(events: DataFrame, rule: WindowRule) -> DataFrame:
    """Return the records that fired and expired each window, and the latency from window end to firing."""
    fire_time = col("fired_by.arrival_time")
    return find_window_closing_records(
        events, rule.size, rule.margins, ["arrival_time"]
    ).df.select(
        "window_start",
        col("fired_by.seq").alias("fire_seq"),
        fire_time.alias("fire_time"),
        millis_between(add_duration("window_start", rule.size), fire_time).alias(
            "latency_ms"
        ),
        col("expired_by.seq").alias("final_seq"),
    )


def compare_partition_watermarks(events: DataFrame, rule: WindowRule) -> DataFrame:
    """Count dropped records per window under a global watermark and under the slowest topic partition's watermark."""
    projected = Stored(events.select("seq", "topic_partition", "event_time")).df
    indexed = projected.withColumn("slot", window_index("event_time", rule.size))
    return (
        lookup_join(indexed, _find_window_closing_seqs(indexed, rule), ["slot"])
        .groupBy(window_start("event_time", rule.size).alias("window_start"))
        .agg(
            count("*").alias("records"),
            count_if(col("seq") > col("closed_by_any")).alias("dropped_global"),
            count_if(col("seq") > col("closed_by_all")).alias("dropped_aligned"),
        )
    )


def _find_window_closing_seqs(indexed: DataFrame, rule: WindowRule) -> SizedTable:
    """For each window ``slot``, find the seqs at which the first and the last partition watermark pass it.

    A record that advances the watermark to a slot closes every earlier window. A partition cannot close that slot or
    any later one until its first record that advances the watermark further, whose seq is stored as ``need``. The
    running maximum of ``need`` up to a window is therefore the seq at which all partitions have passed it. This
    avoids a cross join of windows and partitions.
    """
    watermark_slot = floor_div(
        unix_micros("event_time") - rule.expires_after, window_size_micros(rule.size)
    )
    min_seqs = Stored(
        indexed.groupBy("topic_partition", "slot", watermark_slot.alias("reach")).agg(
            F.min("seq").alias("seq")
        )
    )
    progress = min_seqs.df.groupBy(
        "topic_partition", (-col("reach")).alias("back")
    ).agg(F.min("seq").alias("seq"))
    closing_seqs = with_running_columns(
        min_seqs.view(progress), ["topic_partition"], ["back"], need=min_before("seq")
    )
    sentinels = min_seqs.df.groupBy("topic_partition").agg(
        lit(_MAX_LONG).alias("back"), F.min("seq").alias("need")
    )
    timeline = Stored(
        closing_seqs.withColumn("need", coalesce("need", lit(_MAX_LONG)))
        .unionByName(sentinels, allowMissingColumns=True)
        .unionByName(
            min_seqs.df.select((-col("slot")).alias("back")), allowMissingColumns=True
        )
        .groupBy("back")
        .agg(F.min("seq").alias("seq"), F.max("need").alias("need"))
        .withColumn("slot", -col("back"))
    )
    global_seqs = timeline.view(
        with_running_columns(timeline, [], ["back"], closed_by_any=min_before("seq"))
    )
    aligned_seqs = with_running_columns(
        global_seqs, [], ["slot"], needed=max_before("need")
    )
    return timeline.view(
        aligned_seqs.select(
            "slot", "closed_by_any", greatest("need", "needed").alias("closed_by_all")
        )
    )
