"""Shopper behavior analytics: sessions, funnels, top items and item transitions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    struct,
    to_date,
    unix_micros,
    when,
)

from tidegate.functions.durations import Duration
from tidegate.functions.times import add_duration, window_index, window_start
from tidegate.operators.graph import page_rank, find_connected_components
from tidegate.operators.joins import find_unanswered_requests
from tidegate.operators.running import last_before, with_running_columns
from tidegate.operators.sessions import gap_sessions
from tidegate.operators.windows import count_sliding_windows, top_per_window
from tidegate.plans.scratch import Stored
from tidegate.plans.skew import lookup_join

ACTIVITY_WINDOW = "30 minutes"
BEHAVIORS = ("view", "fav", "cart", "buy")


def is_behavior(behavior: str) -> Column:
    """Return a null-safe predicate matching actions with the given behavior."""
    return col("behavior").eqNullSafe(behavior)


def behavior_counts() -> list[Column]:
    """Return the aggregate expressions ``view_cnt``, ``fav_cnt``, ``cart_cnt`` and ``buy_cnt``."""
    return [
        count_if(is_behavior(behavior)).alias(f"{behavior}_cnt")
        for behavior in BEHAVIORS
    ]


def category_counts(windowed: DataFrame) -> DataFrame:
    """Return action counts by behavior and the exact distinct user count per category and ``window_start``."""
    is_known = col("behavior").isin(*BEHAVIORS).eqNullSafe(True)
    return windowed.groupBy("category_id", "window_start").agg(
        *behavior_counts(),
        count_if(~is_known).alias("other_cnt"),
        count_distinct("user_id").alias("user_cnt"),
    )


def get_top_items(
    actions: DataFrame,
    top_n: int = 5,
    size: Duration = ACTIVITY_WINDOW,
    slide: Duration = "5 minutes",
) -> DataFrame:
    """Return the most viewed items per sliding window, breaking ties by lowest item id."""
    views = actions.filter(is_behavior("view") & col("item_id").isNotNull())
    ranked = top_per_window(
        count_sliding_windows(views, ["item_id"], size, slide),
        top_n,
        desc("cnt"),
        "item_id",
    )
    return ranked.select(
        "window_start",
        col("rank").alias("item_rank"),
        "item_id",
        col("cnt").alias("view_cnt"),
    )


def sessionize_actions(actions: DataFrame, gap: Duration = "30 minutes") -> DataFrame:
    """Group each non-null user's actions into sessions, with action and purchase counts."""
    sums = {"cnt": lit(1), "buy_cnt": is_behavior("buy").cast("int")}
    return gap_sessions(
        actions.dropna(subset="user_id"), "user_id", "event_time", gap, sums
    )


def day_to_date_users(actions: DataFrame) -> DataFrame:
    """Return day-to-date counts of actions, distinct users and distinct buyers as of the end of each window.

    Each user is counted only in their first window of the day, so distinct counts are running sums of first-seen users.
    """
    dated = actions.withColumn("event_date", to_date("window_start"))
    first_buy = F.min(when(is_behavior("buy"), col("window_start")))
    first_seen = dated.dropna(subset="user_id").groupBy("event_date", "user_id")
    first_seen = first_seen.agg(
        F.min("window_start").alias("users"), first_buy.alias("buyers")
    )
    new_users = first_seen.unpivot(
        "event_date", ["users", "buyers"], "figure", "window_start"
    ).dropna()
    increments = new_users.unionByName(
        dated.select("event_date", lit("actions").alias("figure"), "window_start")
    )
    metrics = ("actions", "users", "buyers")
    count_exprs = (count_if(col("figure") == name).alias(name) for name in metrics)
    running_window = Window.partitionBy("event_date").orderBy("window_start")
    window_counts = increments.groupBy("event_date", "window_start").agg(*count_exprs)
    return window_counts.withColumns(
        {name: F.sum(name).over(running_window) for name in metrics}
    )


def carts_left_unbought(
    actions: DataFrame, wait: Duration = "30 minutes", size: Duration = "1 minute"
) -> DataFrame:
    """Return abandoned carts: those with no purchase for the same user and item within ``wait`` of processing time.

    Each row includes its ``deadline`` and the start of its arrival-time window of length ``size``.
    """
    keys = ["user_id", "item_id"]
    valid = actions.dropna(subset=keys)
    return find_unanswered_requests(
        valid.filter(is_behavior("cart")), valid.filter(is_behavior("buy")), keys, wait
    ).select(
        "seq",
        *keys,
        add_duration("arrival_time", wait).alias("deadline"),
        window_start("arrival_time", size).alias("window_start"),
    )


def compute_funnel(actions: DataFrame) -> DataFrame:
    """Count the (user, item) paths reaching each stage of the view -> cart -> buy funnel, per day and category.

    A path converts if any cart event falls between its first view and last buy. Checking the first and last cart
    resolves nearly all paths. Only the unresolved ones are joined back to their cart events, so no path is sorted.
    """
    group_keys = ["event_date", "category_id"]
    path_keys = [*group_keys, "user_id", "item_id"]
    path = struct(*path_keys).alias("path")
    steps = _extract_funnel_steps(actions)

    def sort_key_for(behavior: str) -> Column:
        return when(is_behavior(behavior), col("moment"))

    def is_converted(cart_col: str) -> Column:
        return col(cart_col).between(col("first_view"), col("last_buy"))

    paths = steps.groupBy(*path_keys).agg(
        F.min(sort_key_for("view")).alias("first_view"),
        F.min(sort_key_for("cart")).alias("first_cart"),
        F.max(sort_key_for("cart")).alias("last_cart"),
        F.max(sort_key_for("buy")).alias("last_buy"),
    )
    is_unresolved = (col("first_cart") < col("first_view")) & (
        col("last_buy") < col("last_cart")
    )
    unresolved = when(is_unresolved, struct(path, "first_view", "last_buy")).alias(
        "unsettled"
    )
    stage_counts = Stored(
        paths.filter(col("first_view").isNotNull())
        .groupBy(*group_keys, unresolved)
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") > col("first_view")).alias("carted"),
            count_if(is_converted("first_cart") | is_converted("last_cart")).alias(
                "bought"
            ),
        )
    )
    unresolved_paths = stage_counts.view(
        stage_counts.df.filter(col("unsettled").isNotNull()).select("unsettled.*")
    )
    additional_conversions = (
        lookup_join(
            steps.filter(is_behavior("cart")).select(path, "moment"),
            unresolved_paths,
            ["path"],
            "inner",
        )
        .filter(is_converted("moment"))
        .select("path.*")
        .distinct()
        .select(*group_keys, lit(1).alias("bought"))
    )
    return (
        stage_counts.df.unionByName(additional_conversions, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*(F.sum(stage).alias(stage) for stage in ("viewed", "carted", "bought")))
    )


def _extract_funnel_steps(actions: DataFrame) -> DataFrame:
    """Return view, cart and buy actions with non-null user and item ids, adding ``event_date`` and ``moment``.

    ``moment`` packs event time and ``seq`` into one numeric sort key. Spark can compute its minimum with a hash
    aggregate, whereas a struct would require a sort aggregate.
    """
    steps = actions.dropna(subset=["user_id", "item_id"]).filter(
        col("behavior").isin("view", "cart", "buy")
    )
    stored = Stored(
        steps.select(
            "category_id", "user_id", "item_id", "behavior", "event_time", "seq"
        )
    )
    sort_key = unix_micros("event_time").cast("decimal(18,0)") * lit(
        Decimal(2**64)
    ) + col("seq")
    return stored.df.withColumns(
        {"event_date": to_date("event_time"), "moment": sort_key}
    )


def count_item_transitions(
    actions: DataFrame, size: Duration = ACTIVITY_WINDOW
) -> DataFrame:
    """Count, as ``weight``, the ``source`` -> ``target`` transitions between a user's consecutive views in a window.

    First views and consecutive views of the same item have a null source, so every viewed item appears as a target.
    """
    views = (
        actions.filter(is_behavior("view"))
        .dropna(subset=["user_id", "item_id"])
        .select(
            "user_id",
            window_index("event_time", size).alias("window"),
            "event_time",
            "seq",
            "item_id",
        )
    )
    lagged = with_running_columns(
        views,
        ["user_id", "window"],
        ["event_time", "seq"],
        previous=last_before("item_id"),
    )
    return lagged.groupBy(
        nullif("previous", "item_id").alias("source"), col("item_id").alias("target")
    ).agg(count("*").alias("weight"))


def compute_item_pagerank(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each viewed item's PageRank score over the item transition graph."""
    return page_rank(count_item_transitions(actions), iterations).withColumnRenamed(
        "node", "item_id"
    )


def compute_browse_groups(actions: DataFrame) -> DataFrame:
    """Group items into connected components by linking each item to its most frequent successor."""
    item = col("node")
    successor_sort_key = struct((-col("weight")).alias("rarity"), "target")
    edges = (
        count_item_transitions(actions)
        .select("*", explode(array_compact(array("source", "target"))).alias("node"))
        .groupBy("node")
        .agg(
            coalesce(
                F.min(when(item == col("source"), successor_sort_key))["target"], item
            ).alias("successor")
        )
    )
    labels = find_connected_components(edges)
    groups = labels.df.groupBy("label").agg(
        F.min(item).alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(labels.df, labels.view(groups), ["label"])
    return grouped.select(item.alias("item_id"), "group_id", "group_size")
