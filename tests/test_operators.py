"""Tests comparing distributed operators with naive reference implementations on skewed and edge-case data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    last,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from tests.comparing import assert_same_rows, rows
from tidegate.operators import running
from tidegate.operators.changes import split_by_key_uniqueness
from tidegate.operators.graph import page_rank, find_connected_components
from tidegate.operators.sessions import capped_sessions, gap_sessions
from tidegate.operators.windows import count_sliding_windows, with_trailing_sum
from tidegate.plans.ranges import RANGE_COLUMN, RangePartitioner
from tidegate.plans.scratch import Stored
from tidegate.plans.skew import (
    JOIN_TYPES,
    semi_join,
    find_hot_keys,
    lookup_join,
    skew_join,
)
from tidegate.plans.threads import run_concurrently
from tidegate.session import BROADCAST_ROWS_KEY


def create_skewed_df(spark, num_rows, seed, hot="hot", value="value"):
    rng = random.Random(seed)
    records = []
    for sort_key in rng.sample(range(-(10**9), 10**9), num_rows):
        key = rng.choice([hot, hot, "warm", None, f"k{rng.randrange(60)}", f"s{seed}"])
        records.append((key, sort_key, rng.randrange(-9, 9)))
    df = spark.createDataFrame(
        records, f"key string, {value}_place bigint, {value} bigint"
    )
    return df.withColumn(value, when(col(value) % 3 != 0, col(value)))


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "order", [["value_place"], ["value", "value_place"]], ids=["distinct", "tied"]
)
def test_running_columns_match_native_window_functions(cramped, keys, order):
    df = create_skewed_df(cramped, 900, seed=1)
    window_spec = Window.partitionBy(*keys).orderBy(*order)
    preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = when(col("value") == 8, col("value_place"))
    pairs = {
        "most": (running.max_before("value"), F.max("value").over(preceding_frame)),
        "least": (
            running.min_before(-sparse_col),
            F.min(-sparse_col).over(preceding_frame),
        ),
        "total": (
            running.sum_before("value"),
            zeroifnull(F.sum("value").over(preceding_frame)),
        ),
        "latest": (
            running.last_before(sparse_col),
            last(sparse_col, ignorenulls=True).over(preceding_frame),
        ),
        "following": (
            running.next_value("value_place"),
            lead("value_place").over(window_spec),
        ),
    }
    actual = running.with_running_columns(
        df, keys, order, **{name: pair[0] for name, pair in pairs.items()}
    )
    assert rows(actual) == rows(
        df.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


@pytest.mark.parametrize(
    "leading", ["id", "0", "id + 9000000000000000000", "lpad(id, 5, '0')"]
)
def test_range_partitioner_splits_hot_key_and_preserves_order(spark, leading):
    df = spark.range(30_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key"), "id"
    )
    df = df.withColumn("leading", expr(leading))
    partitioned_df = RangePartitioner(Stored(df), ["key"], ["leading", "id"]).numbered(
        df
    )
    assert (
        partitioned_df.groupBy("key", RANGE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 3
    )
    id_ranges = rows(
        partitioned_df.filter("key = -1")
        .groupBy(RANGE_COLUMN)
        .agg(F.min("id"), F.max("id"))
    )
    bounds = [bound for _, *id_range in id_ranges for bound in id_range]
    assert len(id_ranges) > 1 and bounds == sorted(bounds)


def test_range_partitioner_does_not_split_uniform_keys(spark):
    df = spark.range(30_000).withColumn("key", col("id") % 500)
    assert not RangePartitioner(Stored(df), ["key"], ["id"]).divides_any_key


def test_semi_join_matches_null_keys_and_extreme_timestamps(any_scale):
    times = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59.999999",
        "2020-03-02 10:00:00",
        "9999-12-31 23:59:59",
        None,
    ]
    records = [(key, time) for key in ("", "a", "😀", None) for time in times]

    def create_df(data):
        df = any_scale.createDataFrame(data, "key string, time string")
        return df.withColumn("time", col("time").cast("timestamp"))

    for subset in (records[1::3], records[:2], []):
        assert rows(
            semi_join(create_df(records), create_df(subset), ["key", "time"])
        ) == rows(create_df(subset))


def test_concurrent_actions_all_complete_and_inherit_job_group(spark):
    sc, job_groups = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: job_groups.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]


def test_find_hot_keys_returns_only_hot_keys(cramped):
    df = cramped.createDataFrame(
        [("hot",)] * 40 + [(None,)] * 20 + [("cold",)] * 12, "key string"
    )
    assert rows(find_hot_keys(df, ["key"]).df) == [(None, 2), ("hot", 4)]
    assert find_hot_keys(df.filter("key = 'cold'"), ["key"]) is None


def test_find_hot_keys_does_not_truncate_results(cramped):
    df = cramped.range(25_000 * 13).select((col("id") % 25_000).alias("key"))
    hot_keys = find_hot_keys(df.union(cramped.range(60_000).select(lit(-1))), ["key"])
    assert (hot_keys.rows, hot_keys.df.agg(F.max("slices")).first()[0]) == (
        25_001,
        5_000,
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_native_join(cramped, how):
    left = create_skewed_df(cramped, 200, seed=2)
    right = create_skewed_df(cramped, 150, seed=3, hot="k1", value="other")
    assert rows(skew_join(left, right, ["key"], how)) == rows(
        left.join(right, "key", how)
    )


def test_skew_join_splits_small_key_with_high_fanout(cramped):
    left, right = (
        cramped.range(n).select((col("id") < n).alias("key"), "id") for n in (12, 11)
    )
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = skew_join(left, right.withColumnRenamed("id", "other"), ["key"])
        partition_sizes = [
            size for _, size in rows(joined.groupBy(spark_partition_id()).count())
        ]
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 12 * 11 and len(partition_sizes) > 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(any_scale, how):
    facts = create_skewed_df(any_scale, 200, seed=4)
    lookup = any_scale.createDataFrame(
        [("hot", 1), ("k5", 2), (None, 3)], "key string, found int"
    )
    assert rows(lookup_join(facts, Stored(lookup), ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_lookup_join_does_not_broadcast_above_threshold(cramped, capsys):
    lookup_join(cramped.range(5), Stored(cramped.range(5)), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("operator", "belongs"),
    [
        (gap_sessions, lambda session, ts: ts - session[-1] <= 10),
        (capped_sessions, lambda session, ts: ts - session[0] < 10),
    ],
)
def test_sessionization_matches_reference(any_scale, operator, belongs):
    rng = random.Random(5)
    times_by_key = {
        "hot": [rng.randrange(-60, 60) for _ in range(90)],
        "edge": [0, 10, 20, 29, 40],
        "single": [-3],
    }
    expected = []
    for key, times in times_by_key.items():
        sessions = []
        for ts in sorted(times):
            if not (sessions and belongs(sessions[-1], ts)):
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]

    df = any_scale.createDataFrame(
        [(key, t) for key, times in times_by_key.items() for t in times],
        "key string, t bigint",
    )
    actual = operator(
        df.withColumn("t", timestamp_seconds("t")),
        "key",
        "t",
        "10 seconds",
        {"n": lit(1)},
    )
    assert_same_rows(
        rows(
            actual.select(
                "key", *map(unix_seconds, ["session_start", "session_end"]), "n"
            )
        ),
        expected,
    )


def test_trailing_sum_spans_block_boundaries(spark):
    counts = {
        minute: abs(minute) % 7 + 1
        for minute in [*range(-70, 70, 3), *range(4030, 4170, 2)]
    }
    df = spark.createDataFrame(
        [(minute * 60, cnt) for minute, cnt in counts.items()],
        "second bigint, cnt bigint",
    )
    actual = with_trailing_sum(
        df.withColumn("window_start", timestamp_seconds("second")), "1 minute", 60
    )
    expected = [
        (minute * 60, sum(counts.get(prior, 0) for prior in range(minute - 60, minute)))
        for minute in counts
    ]
    assert_same_rows(rows(actual.select("second", "trailing")), expected)


@pytest.mark.parametrize(
    ("words", "least", "most"), [(1, 0, 0), (8, 1, 999), (1_000_000, 1000, 1000)]
)
def test_unique_split_excludes_duplicate_keys_at_any_bitmap_saturation(
    cramped, words, least, most
):
    cramped.conf.set(BROADCAST_ROWS_KEY, words)
    keys = [
        *(f"single{n}" for n in range(1000)),
        *(f"twice{n // 2}" for n in range(400)),
        *["hot"] * 300,
        None,
    ]
    df = cramped.createDataFrame(list(enumerate(keys)), "n int, key string")
    unique_df, remaining_df = split_by_key_uniqueness(df, "key")
    assert rows(unique_df.union(remaining_df)) == rows(df)
    unique_keys = [key for _, key in rows(unique_df)]
    assert least <= len(unique_keys) <= most and set(unique_keys) <= set(keys[:1000])


def test_sliding_window_counts_match_native_windows(spark):
    df = create_skewed_df(spark, 300, seed=6).withColumn(
        "event_time", timestamp_millis(col("value_place") % 100_000)
    )
    expected = df.groupBy(
        "key", window("event_time", "30 seconds", "10 seconds").start
    ).count()
    assert rows(count_sliding_windows(df, ["key"], "30 seconds", "10 seconds")) == rows(
        expected
    )
    with pytest.raises(ValueError, match="multiple"):
        count_sliding_windows(df, ["key"], "30 seconds", "7 seconds")


def test_page_rank_handles_dangling_and_isolated_nodes(any_scale):
    edges = [(0, target, target) for target in range(1, 20)] + [
        (1, 0, 2),
        (2, 1, 1),
        (None, 99, 1),
    ]
    nodes = {target for _, target, _ in edges}
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges[:-1]:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    df = any_scale.createDataFrame(edges, "source int, target int, weight bigint")
    assert_same_rows(rows(page_rank(df, iterations=7)), scores.items())


def test_long_chains_and_cycles_each_form_one_connected_component(any_scale):
    chain = {node: node + 1 for node in range(40)} | {40: 40}
    cycle = {100 + node: 100 + (node + 1) % 16 for node in range(16)} | {
        50: 107,
        51: 50,
    }
    star = {200 + node: 201 for node in range(30)} | {201: 200}
    edges = any_scale.createDataFrame(
        list((chain | cycle | star | {300: 300}).items()), "node int, successor int"
    )
    components = (
        find_connected_components(edges)
        .df.groupBy("label")
        .agg(sort_array(collect_list("node")))
    )
    assert [members for _, members in rows(components)] == [
        sorted(chain),
        sorted(cycle),
        sorted(star),
        [300],
    ]
