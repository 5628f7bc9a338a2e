"""Feed health checks for completeness, latency and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    count,
    count_if,
    inline,
    instr,
    lag,
    length,
    lit,
    percentile_approx,
    posexplode,
    reverse,
    shiftleft,
    struct,
    when,
)

from tidegate.functions.durations import Duration
from tidegate.functions.json_text import (
    infer_field_types,
    is_compact_object,
    parse_json_object,
)
from tidegate.functions.times import (
    millis_between,
    add_duration,
    window_index,
    window_start,
)
from tidegate.operators.changes import build_offset_bitmaps
from tidegate.operators.ingest import JsonFormat
from tidegate.operators.windows import aggregate_windows, with_trailing_sum

_DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def profile_json_fields(lines: DataFrame, json_format: JsonFormat) -> DataFrame:
    """Return the record count and the first and last arrival times per top-level field and JSON type."""
    raw_line = col("raw_line")
    expected_fields = array(
        *(
            struct(lit(name).alias("field_name"), lit("string").alias("json_type"))
            for name in json_format.fields
        )
    )
    is_object = parse_json_object(raw_line, [json_format.time_field]).isNotNull()
    schema_stats = (
        lines.withColumn("compact", is_compact_object(raw_line, json_format.fields))
        .groupBy(
            "compact",
            when(~col("compact") & is_object, infer_field_types(raw_line)).alias(
                "fields"
            ),
        )
        .agg(
            count("*").alias("records"),
            F.min("arrival_time").alias("first"),
            F.max("arrival_time").alias("last"),
        )
    )
    return (
        schema_stats.select(
            "*", inline(when(col("compact"), expected_fields).otherwise(col("fields")))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def audit_partition_offsets(messages: DataFrame) -> DataFrame:
    """Report deliveries, offset range, redeliveries, missing offsets and offset gaps per topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle, and no sort is needed. Runs of consecutive offsets
    are counted within each word, then one is subtracted for every word boundary that a run crosses.
    """
    bits = col("bits")
    base_offset = shiftleft("word", 6)
    bit_string = F.bin(bits)
    word_stats = build_offset_bitmaps(messages).select(
        "topic_partition",
        "word",
        "deliveries",
        bit_count(bits).alias("present"),
        bit_count(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))).alias("runs"),
        (base_offset + (instr(reverse(bit_string), "1") - 1)).alias("first"),
        (base_offset + (length(bit_string) - 1)).alias("last"),
        posexplode(array(bits.bitwiseAND(1) == 1, bits < 0)).alias("upper", "touches"),
    )
    is_lower_boundary = col("upper") == 0
    boundary_stats = word_stats.groupBy(
        "topic_partition", col("word") + col("upper")
    ).agg(
        *(
            F.sum(when(is_lower_boundary, col(name))).alias(name)
            for name in ("deliveries", "present", "runs")
        ),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (count_if("touches") == 2).alias("crossed"),
    )
    return boundary_stats.groupBy("topic_partition").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.sum("deliveries") - F.sum("present")).alias("redeliveries"),
        (F.max("last") - F.min("first") - F.sum("present") + 1).alias(
            "missing_offsets"
        ),
        (F.sum("runs") - count_if("crossed") - 1).alias("holes"),
    )


def detect_idle_gaps(
    arrivals: DataFrame, threshold: Duration = "60 seconds"
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive ``arrival_time`` values in each ``feed``.

    Such a gap cannot fit in a ``threshold``-sized bucket, so only each bucket's first and last arrivals are compared.
    """
    buckets = arrivals.groupBy(
        "feed", window_index("arrival_time", threshold).alias("bucket")
    ).agg(F.min("arrival_time").alias("gap_end"), F.max("arrival_time").alias("last"))
    return (
        buckets.withColumn(
            "gap_start", lag("last").over(Window.partitionBy("feed").orderBy("bucket"))
        )
        .filter(col("gap_end") > add_duration("gap_start", threshold))
        .select(
            "feed",
            "gap_start",
            "gap_end",
            millis_between("gap_start", "gap_end").alias("gap_ms"),
        )
    )


def compute_delay_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute event-to-arrival delay percentiles per arrival hour. Relative rank error is at most 1/``accuracy``."""
    delay_ms = millis_between("event_time", "arrival_time")
    hourly_stats = events.groupBy(
        window_start("arrival_time", "1 hour").alias("hour_start")
    ).agg(
        count("*").alias("records"),
        percentile_approx(delay_ms, list(_DELAY_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max(delay_ms).alias("max_ms"),
    )
    quantiles = (
        col("quantiles")[i].alias(name) for i, name in enumerate(_DELAY_QUANTILES)
    )
    return hourly_stats.select("hour_start", "records", *quantiles, "max_ms")


def compare_event_and_arrival_counts(
    events: DataFrame, size: Duration = "1 minute"
) -> DataFrame:
    """Count the records that fall in each window by event time, by arrival time, and by both."""
    window_pair_counts = events.groupBy(
        window_start("event_time", size).alias("by_event_time"),
        window_start("arrival_time", size).alias("by_arrival_time"),
    ).agg(count("*").alias("cnt"))
    window_cols = ["by_event_time", "by_arrival_time"]
    conditions = {name: col("clock") == name for name in window_cols}
    conditions["in_both"] = col("agree") & conditions["by_event_time"]
    return (
        window_pair_counts.withColumn(
            "agree", col("by_event_time") == col("by_arrival_time")
        )
        .unpivot(["cnt", "agree"], window_cols, "clock", "window_start")
        .groupBy("window_start")
        .agg(
            *(
                F.sum(when(cond, col("cnt")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def detect_volume_spikes(
    events: DataFrame, size: Duration = "1 minute", lookback: int = 60, factor: int = 3
) -> DataFrame:
    """Flag windows whose count exceeds ``factor`` times the baseline, the mean of the previous ``lookback`` windows."""
    counts = with_trailing_sum(aggregate_windows(events, [], size), size, lookback)
    trailing_sum = col("trailing")
    is_spike = (trailing_sum > 0) & (col("cnt") * lookback > trailing_sum * factor)
    return counts.select(
        "window_start",
        "cnt",
        (trailing_sum / lookback).alias("baseline"),
        is_spike.alias("is_spike"),
    )
