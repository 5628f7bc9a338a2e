"""Reports, alerts and models built on shop actions from the behavior topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.analytics import shop
from tidegate.jobs import carts, models, summaries
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.inputs import read_shop_actions
from tidegate.queries.sql_fragments import ACTION_CTES, window_start_sql
from tidegate.sources.feeds import BEHAVIOR_TOPIC


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per 30-minute window, sliding every 5 minutes.

    Used for trending item lists. Ties are broken by the lowest ``item_id``, so ranks are deterministic.
    """
    return shop.get_top_items(read_shop_actions(spark, data_dir, "item_id", "behavior"))


TOP_ITEMS_SQL = f"""WITH {ACTION_CTES},
views AS (
    SELECT item_id, {window_start_sql("event_time", 5)} - to_minutes(unnest(range(0, 30, 5))) AS window_start
    FROM actions WHERE behavior = 'view' AND item_id IS NOT NULL)
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id) AS INTEGER) AS item_rank,
    item_id, count(*) AS view_cnt
FROM views GROUP BY window_start, item_id QUALIFY item_rank <= 5"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions with a 30-minute inactivity gap.

    Unlike tumbling windows, sessions do not split a visit at a fixed boundary. A gap of exactly 30 minutes
    continues the session.
    """
    return shop.sessionize_actions(
        read_shop_actions(spark, data_dir, "user_id", "behavior")
    )


USER_SESSIONS_SQL = f"""WITH {ACTION_CTES},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM actions WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS session
    FROM paused)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt
FROM numbered GROUP BY user_id, session"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, cart and purchase conversion funnel per day and category.

    Shows where users drop off in each category. Each user-item pair counts at most once per day and step, and the
    steps must occur in order.
    """
    return shop.compute_funnel(
        read_shop_actions(
            spark, data_dir, "user_id", "item_id", "category_id", "behavior"
        )
    )


PURCHASE_FUNNEL_SQL = f"""WITH {ACTION_CTES},
paths AS (
    SELECT CAST(event_time AS DATE) AS event_date, category_id,
        string_agg(behavior, ' ' ORDER BY event_time, seq) AS steps
    FROM actions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IN ('view', 'cart', 'buy')
    GROUP BY event_date, category_id, user_id, item_id)
SELECT event_date, category_id, count(*) AS viewed, count(*) FILTER (steps LIKE '%view%cart%') AS carted,
    count(*) FILTER (steps LIKE '%view%cart%buy%') AS bought
FROM paths WHERE steps LIKE '%view%' GROUP BY ALL"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for cart actions not followed by a purchase within 30 minutes.

    An alert can trigger a reminder at its ``deadline``. Only a purchase of the same item by the same user prevents it.
    """
    return carts.alert_abandoned_carts(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


ABANDONED_CARTS_SQL = f"""WITH {ACTION_CTES}
SELECT seq, user_id, item_id, arrival_time + INTERVAL 30 MINUTE AS deadline
FROM actions AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM actions AS buy
    WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.arrival_time BETWEEN cart.arrival_time AND cart.arrival_time + INTERVAL 30 MINUTE)"""

_TRANSITION_CTES = f"""{ACTION_CTES},
views AS (
    SELECT item_id, lag(item_id) OVER (PARTITION BY user_id, w ORDER BY event_time, seq) AS previous
    FROM half_hours WHERE behavior = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL),
items AS MATERIALIZED (SELECT DISTINCT item_id FROM views),
moves AS MATERIALIZED (
    SELECT previous AS source, item_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY previous) AS share
    FROM views WHERE previous <> item_id GROUP BY previous, item_id)"""


def item_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over the view transition graph.

    Edges connect items that a user viewed consecutively within a 30-minute window. Unlike a view count, the score
    favours the items that browsing leads to. Scores sum to 1.
    """
    return shop.compute_item_pagerank(
        read_shop_actions(spark, data_dir, "user_id", "item_id", "behavior")
    )


ITEM_RANKS_SQL = f"""WITH RECURSIVE {_TRANSITION_CTES},
scores(iteration, item_id, score) AS (
    SELECT 0, item_id, 1 / count(*) OVER () FROM items
    UNION ALL
    SELECT iteration + 1, item_id, 0.85 * received + (1 - 0.85 * sum(received) OVER ()) / count(*) OVER ()
    FROM (
        SELECT iteration, item_id, sum(passed) AS received
        FROM (
            SELECT iteration, unnest([item_id, ifnull(target, item_id)]) AS item_id,
                unnest([0, score * ifnull(share, 0)]) AS passed
            FROM scores LEFT JOIN moves ON source = item_id WHERE iteration < 20)
        GROUP BY iteration, item_id))
SELECT item_id, score FROM scores WHERE iteration = 20"""


def browse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that users browse together.

    Each item is linked to the one most often viewed next. Each connected component forms a group, identified by its
    lowest item ID. The groups can be used to recommend related items.
    """
    return shop.compute_browse_groups(
        read_shop_actions(spark, data_dir, "user_id", "item_id", "behavior")
    )


BROWSE_GROUPS_SQL = f"""WITH RECURSIVE {_TRANSITION_CTES},
links AS MATERIALIZED (SELECT source, first(target ORDER BY share DESC, target) AS target FROM moves GROUP BY source),
reaches(item_id, reached) AS (
    SELECT item_id, ifnull(target, item_id) FROM items LEFT JOIN links ON source = item_id
    UNION
    SELECT item_id, ifnull(target, reached) FROM reaches LEFT JOIN links ON source = reached),
rooted AS (
    SELECT item_id, min(reached) AS root FROM reaches
    WHERE reached IN (SELECT item_id FROM reaches WHERE item_id = reached) GROUP BY item_id)
SELECT item_id, min(item_id) OVER (PARTITION BY root) AS group_id, count(*) OVER (PARTITION BY root) AS group_size
FROM rooted"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per 30-minute window and per day from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so daily estimates need no second scan. The
    standard error is 0.8%.
    """
    return summaries.estimate_active_users(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a purchase in the next window, per user and 30-minute window.

    ``score`` ranks users for offers. ``label`` indicates whether a purchase occurred, and ``is_test`` marks the latest
    20% of rows, which are held out from training.
    """
    return models.train_model(
        spark, "purchases", BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next window's action count, per category and 30-minute window.

    ``forecast`` supports capacity planning. ``next_cnt`` is the actual count, and ``is_test`` marks the latest 20% of
    rows, which are held out from training.
    """
    return models.train_model(
        spark, "volumes", BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their hour-of-day activity.

    The segments indicate when to contact each user. ``distance`` is measured from a user's vector of 24 hourly
    activity shares to the cluster centroid.
    """
    return models.segment_users(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )
