"""Tests that sketches stay within their error bounds and models beat naive baselines on held-out data."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from tests.awkward_feeds import TOPIC_SCHEMA, as_table
from tests.comparing import assert_matches_sql, at, query_duckdb, rows
from tidegate.analytics import segments, sketches
from tidegate.jobs import models
from tidegate.queries import feed_health, shop, tokens
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    TOKEN_CTES,
    window_start_sql,
    elapsed_millis_sql,
)
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.feeds import BEHAVIOR_TOPIC

IS_TEST_SQL = "(rank() OVER (ORDER BY w) - 1) * 5 >= count(*) OVER () * 4 AS is_test"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    sql = f"""WITH {ACTION_CTES}
        SELECT size, {window_start_sql("event_time", "size")}, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([30, 1440]) AS size FROM actions WHERE user_id IS NOT NULL) GROUP BY ALL"""
    estimates = rows(shop.active_users(spark, data_dir))
    for estimated, exact in zip(
        estimates, rows(query_duckdb(sql, data_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.03)


def test_daily_rollup_deduplicates_users_across_half_hour_sketches(spark):
    actions = spark.range(600_000).select(
        (col("id") % 200_000).cast("string").alias("user_id"),
        timestamp_seconds(col("id") / 10).alias("event_time"),
    )
    [(_, record_count, user_count)] = rows(
        sketches.estimate_distinct_users(
            sketches.build_user_sketches(actions, "30 minutes"), "1 day"
        )
    )
    assert (record_count, user_count) == (600_000, pytest.approx(200_000, rel=0.03))


def test_heavy_tokens(spark, data_dir):
    heavy_hitters = {
        (hour, token): counts
        for hour, token, *counts in rows(tokens.heavy_tokens(spark, data_dir))
    }
    sql = f"""WITH {TOKEN_CTES}
        SELECT hour, token, count(*), CAST(sum(count(*)) OVER (PARTITION BY hour) AS BIGINT)
        FROM (SELECT token, date_trunc('hour', arrival_time) AS hour FROM tokens) GROUP BY hour, token"""
    for hour, token, exact, total in rows(query_duckdb(sql, data_dir)):
        if (hour, token) in heavy_hitters:
            assert exact >= 0.005 * total
            assert heavy_hitters[hour, token] == [
                pytest.approx(exact, abs=0.005 * total),
                total,
            ]
        else:
            assert exact < 0.01 * total


def test_finds_heavy_hitter_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    token = (
        when(bucket < 10, "heavy")
        .when(bucket < 14, "light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(400_000).select(
        token.alias("token"), timestamp_seconds(lit(0)).alias("arrival_time")
    )
    [(_, heavy_hitter, estimate, total)] = rows(sketches.find_heavy_hitters(df))
    assert (heavy_hitter, estimate, total) == (
        "heavy",
        pytest.approx(4000, abs=1000),
        400_000,
    )


def test_delay_percentiles(spark, data_dir):
    sql = f"""WITH {ACTION_CTES}
        SELECT date_trunc('hour', arrival_time), list_sort(list({elapsed_millis_sql("event_time", "arrival_time")}))
        FROM actions GROUP BY ALL"""
    estimates = rows(feed_health.delay_percentiles(spark, data_dir))
    exact = rows(query_duckdb(sql, data_dir))
    for (hour, record_count, *quantiles, max_delay), (exact_hour, delays) in zip(
        estimates, exact, strict=True
    ):
        assert (hour, record_count, max_delay) == (exact_hour, len(delays), delays[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - probability * record_count) <= 0.001 * record_count + 1
                for rank in ranks
            )


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_purchase_model(spark, sample_dir, tmp_path):
    topic = BEHAVIOR_TOPIC.path(sample_dir)
    scored = models.train_model(spark, "purchases", topic, str(tmp_path))
    held_out = scored.where("is_test").toArrow().to_pandas()
    auc, baseline = (
        compute_auc(held_out.label, held_out[name]) for name in ("score", "cart_cnt")
    )
    assert auc > baseline and held_out.score.between(0, 1).all()
    assert rows(SnapshotTable(spark, str(tmp_path / "quality")).read()) == [
        pytest.approx((auc, baseline), abs=1e-3)
    ]
    assert rows(models.apply_model(spark, topic, str(tmp_path))) == rows(
        scored.drop("label", "is_test")
    )


def test_purchase_features_and_labels_match_sql(spark, awkward_dir):
    sql = f"""WITH {ACTION_CTES},
        counts AS (
            SELECT user_id, w, count(*) FILTER (behavior = 'view') AS view_cnt,
                count(*) FILTER (behavior = 'cart') AS cart_cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt
            FROM half_hours WHERE user_id IS NOT NULL GROUP BY ALL),
        next_buys AS (SELECT user_id, w - INTERVAL 30 MINUTE AS w, 1 AS bought FROM counts WHERE buy_cnt > 0)
        SELECT user_id, w AS window_start, view_cnt, cart_cnt, buy_cnt, ifnull(bought, 0) AS label, {IS_TEST_SQL}
        FROM counts LEFT JOIN next_buys USING (user_id, w)"""
    assert_matches_sql(
        shop.purchase_propensity(spark, awkward_dir).drop("score"), sql, awkward_dir
    )


def test_volume_model(spark, sample_dir, tmp_path):
    forecasts = models.train_model(
        spark, "volumes", BEHAVIOR_TOPIC.path(sample_dir), str(tmp_path)
    )
    held_out = forecasts.where("is_test").toArrow().to_pandas()
    rmse, baseline = (
        np.sqrt(((held_out[name] - held_out.next_cnt) ** 2).mean())
        for name in ("forecast", "cnt")
    )
    assert rmse < baseline and (held_out.forecast >= 0).all()
    assert rows(SnapshotTable(spark, str(tmp_path / "quality")).read()) == [
        pytest.approx((rmse, baseline))
    ]


def create_topic_df(spark, actions):
    """Build a topic DataFrame from (minute offset, fields) pairs, plus a few synthetic bad payloads."""
    start = at("1969-12-31 00:00")
    texts = (
        json.dumps({**fields, "ts": f"{(start + timedelta(minutes=m)).isoformat()}Z"})
        for m, fields in actions
    )
    payloads = [
        *(text.encode() for text in texts),
        None,
        b"\xff",
        b'{"ts":"1970-01-01T00:00:00Z"}',
    ]
    records = [
        (seq, start, 0, seq, None, payload) for seq, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(as_table(records, TOPIC_SCHEMA))


def test_purchase_model_learns_signal_missed_by_cart_baseline(spark, tmp_path):
    rng, actions = random.Random(1), []
    for user in range(900):
        minute = rng.randrange(3000)
        first_behavior = rng.choice(["view", "cart", "fav", None])
        actions.append((minute, {"user_id": user, "behavior": first_behavior}))
        if rng.random() < (0.9 if first_behavior == "fav" else 0.05):
            actions.append((minute + 30, {"user_id": user, "behavior": "buy"}))
    scored = models.train_model(
        spark, "purchases", create_topic_df(spark, actions), str(tmp_path)
    )
    held_out = scored.where("is_test").toArrow().to_pandas()
    assert (
        compute_auc(held_out.label, held_out.score)
        > 0.85
        > compute_auc(held_out.label, held_out.cart_cnt)
    )


def test_volume_model_is_robust_to_duplicate_spike_and_has_no_test_leakage(
    spark, tmp_path
):
    rng = random.Random(2)
    normal_actions = [
        (rng.randrange(6000), {"category_id": size})
        for size in (1, 2, 4, 8)
        for _ in range(600 * size)
    ]
    spike = [(2009, {"category_id": 8})] * (len(normal_actions) // 2)
    extra_test_actions = [action for action in normal_actions if action[0] >= 5400]

    def fit_predict(actions):
        predictions = models.train_model(
            spark, "volumes", create_topic_df(spark, actions), str(tmp_path)
        )
        return predictions.orderBy("category_id", "window_start").toArrow().to_pandas()

    with_spike = fit_predict(normal_actions + spike)
    perturbed = fit_predict(normal_actions + spike + extra_test_actions)
    held_out = with_spike[with_spike.is_test]
    rmse, baseline = (
        np.sqrt(((held_out[name] - held_out.next_cnt) ** 2).mean())
        for name in ("forecast", "cnt")
    )
    assert rmse < 0.9 * baseline
    train_mask = ~with_spike.is_test
    assert perturbed.forecast[train_mask].tolist() == pytest.approx(
        with_spike.forecast[train_mask].tolist()
    )


def test_forecasts_scale_linearly_with_volume(spark, tmp_path):
    rng = random.Random(3)
    topic = create_topic_df(
        spark, [(rng.randrange(6000), {"category_id": n % 3 % 2}) for n in range(1500)]
    )
    unscaled, scaled = (
        models.train_model(spark, "volumes", source, str(tmp_path))
        .orderBy("category_id", "window_start")
        .toArrow()
        for source in (
            topic,
            topic.withColumn("copy", explode(sequence(lit(1), lit(100)))),
        )
    )
    np.testing.assert_allclose(
        scaled["forecast"], 100 * unscaled["forecast"].to_numpy(), rtol=0.01
    )


def test_volume_features_and_labels_match_sql(spark, awkward_dir):
    sql = f"""WITH {ACTION_CTES},
        counts AS (SELECT category_id, w, count(*) AS cnt FROM half_hours WHERE category_id IS NOT NULL GROUP BY ALL),
        next_counts AS (SELECT category_id, w - INTERVAL 30 MINUTE AS w, cnt AS following_cnt FROM counts)
        SELECT category_id, w AS window_start, cnt, ifnull(following_cnt, 0) AS next_cnt, {IS_TEST_SQL}
        FROM counts LEFT JOIN next_counts USING (category_id, w)"""
    assert_matches_sql(
        shop.volume_forecast(spark, awkward_dir).drop("forecast"), sql, awkward_dir
    )


def test_clusters_converge_with_inertia_at_most_daypart_baseline(
    spark, data_dir, tmp_path
):
    sql = f"WITH {ACTION_CTES} SELECT user_id, hour(event_time) AS hour FROM actions WHERE user_id IS NOT NULL"
    actions = query_duckdb(sql, data_dir).to_pandas()
    counts = pd.crosstab(actions.user_id, actions.hour).reindex(
        columns=range(24), fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = models.segment_users(spark, BEHAVIOR_TOPIC.path(data_dir), str(tmp_path))
    users = result.toArrow().to_pandas().set_index("user_id").sort_index()
    assert users.records.to_dict() == counts.sum(axis=1).to_dict()
    assert users.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    centroids = profiles.groupby(users.cluster_id).mean()
    distances = pd.DataFrame(
        {
            i: np.linalg.norm(profiles - centroid, axis=1)
            for i, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert users.distance.to_numpy() == pytest.approx(
        distances.to_numpy()[range(len(users)), users.cluster_id]
    )
    assert (distances.idxmin(axis=1).to_numpy() == users.cluster_id).mean() >= 0.98
    daypart_residuals = profiles - profiles.groupby(users.peak_hour // 6).transform(
        "mean"
    )
    assert (users.distance**2).sum() <= (daypart_residuals**2).sum().sum()
    saved_centroids = rows(SnapshotTable(spark, str(tmp_path / "clusters")).read())
    assert np.array([shares for _, shares in saved_centroids]) == pytest.approx(
        centroids.to_numpy()
    )


@pytest.mark.parametrize(("hours", "clusters"), [([0, 1, 2, 3, 3], 4), ([5, 5, 5], 1)])
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours, clusters):
    actions = spark.createDataFrame(list(enumerate(hours)), "user_id int, hour int")
    profiles = segments.build_hourly_profiles(
        actions.withColumn("event_time", timestamp_seconds(col("hour") * 3600))
    )
    users, _ = segments.cluster_profiles(profiles)
    assert rows(users.agg(count_distinct("cluster_id"), F.max("distance"))) == [
        (clusters, 0.0)
    ]


@pytest.mark.parametrize(
    "query",
    [
        shop.active_users,
        shop.purchase_propensity,
        shop.volume_forecast,
        shop.user_clusters,
        tokens.heavy_tokens,
        feed_health.delay_percentiles,
    ],
)
def test_empty_feeds_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
