"""Joins and aggregations of user actions and profile records. Both inputs are parsed and use arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from tidegate.functions.durations import Duration
from tidegate.functions.times import window_start
from tidegate.operators.joins import (
    CoGroupInput,
    as_of_join,
    cogroup_value_counts,
    cogroup_windows,
    interval_join,
    side_size,
    format_side,
    window_join,
)
from tidegate.operators.windows import aggregate_windows

PROFILE_WINDOW = "2 minutes"
PROFILE_FIELDS = ("info_1", "info_3")


def _disambiguate_seq_columns(
    behaviors: DataFrame, infos: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return behaviors.withColumnRenamed("seq", "behavior_seq"), infos.withColumnRenamed(
        "seq", "info_seq"
    )


def _build_user_join_sides(
    behaviors: DataFrame, infos: DataFrame
) -> tuple[CoGroupInput, CoGroupInput]:
    return CoGroupInput(behaviors, ["user_id"], ["behavior"]), CoGroupInput(
        infos, ["user_id"], PROFILE_FIELDS
    )


def count_user_records(
    behaviors: DataFrame, infos: DataFrame, size: Duration = PROFILE_WINDOW
) -> DataFrame:
    """Count occurrences (``copies``) of each distinct behavior and each distinct profile per user and window."""
    value_counts = cogroup_value_counts(*_build_user_join_sides(behaviors, infos), size)
    return value_counts.select("user_id", "window_start", "left.*", "right.*", "copies")


def user_groups(
    behaviors: DataFrame, infos: DataFrame, size: Duration = PROFILE_WINDOW
) -> DataFrame:
    """Cogroup by user and window, returning each side's record count and its sorted values as a delimited string."""
    groups = cogroup_windows(*_build_user_join_sides(behaviors, infos), size)
    return groups.select(
        "user_id",
        "window_start",
        side_size("left").alias("n_behaviors"),
        side_size("right").alias("n_infos"),
        format_side("left", ["behavior"], ",").alias("behaviors"),
        format_side("right", PROFILE_FIELDS, ";").alias("infos"),
    )


def pairs_in_window(
    behaviors: DataFrame,
    infos: DataFrame,
    size: Duration = PROFILE_WINDOW,
    how: str = "inner",
) -> DataFrame:
    """Join actions to profile records on user and window."""
    return window_join(
        *_disambiguate_seq_columns(behaviors, infos), ["user_id"], size, how
    ).select(
        "behavior_seq",
        "info_seq",
        "user_id",
        "window_start",
        "behavior",
        *PROFILE_FIELDS,
    )


def pairs_nearby(
    behaviors: DataFrame,
    infos: DataFrame,
    within: Duration = PROFILE_WINDOW,
    size: Duration = PROFILE_WINDOW,
) -> DataFrame:
    """Interval-join actions to the user's profile records at most ``within`` apart, flagging same-window pairs."""
    start = window_start("arrival_time", size)
    same_window = (start == window_start("right_time", size)).alias("same_window")
    return interval_join(
        *_disambiguate_seq_columns(behaviors, infos), ["user_id"], within
    ).select(
        "behavior_seq",
        "info_seq",
        "user_id",
        "behavior",
        *PROFILE_FIELDS,
        same_window,
        start.alias("window_start"),
    )


def with_latest_profile(behaviors: DataFrame, infos: DataFrame) -> DataFrame:
    """Enrich each action with the user's latest profile as of that action, with no lookback limit."""
    return as_of_join(
        *_disambiguate_seq_columns(behaviors, infos), ["user_id"], "info_seq"
    ).select("behavior_seq", "user_id", "behavior", "info_seq", *PROFILE_FIELDS)


def count_by_segment(
    behaviors: DataFrame, infos: DataFrame, size: Duration = PROFILE_WINDOW
) -> DataFrame:
    """Count actions and distinct users per window, behavior and segment (from the user's latest profile in the window).

    Both sides are pre-aggregated, so the join matches each of a user's distinct behaviors to at most one profile.
    """
    action_counts = aggregate_windows(
        behaviors, ["user_id", "behavior"], size, time="arrival_time"
    )
    latest_profile = max_by(struct(*PROFILE_FIELDS), "seq").alias("profile")
    segments = aggregate_windows(
        infos, ["user_id"], size, latest_profile, time="arrival_time"
    )
    return (
        action_counts.join(
            segments.select("user_id", "window_start", "profile.*"),
            ["user_id", "window_start"],
            "left",
        )
        .groupBy("window_start", *PROFILE_FIELDS, "behavior")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("user_cnt"))
    )


def compute_join_coverage(
    behaviors: DataFrame, infos: DataFrame, size: Duration = PROFILE_WINDOW
) -> DataFrame:
    """Compute matched and unmatched user counts and join cardinality per window, without running the join."""
    records = behaviors.withColumn("is_action", lit(True)).unionByName(
        infos.withColumn("is_action", lit(False)), allowMissingColumns=True
    )
    count_exprs = count_if("is_action").alias("actions"), count_if(
        ~col("is_action")
    ).alias("profiles")
    per_user_counts = aggregate_windows(
        records, ["user_id"], size, *count_exprs, time="arrival_time"
    )
    has_actions = col("actions") > 0
    has_profile = col("profiles") > 0
    return per_user_counts.groupBy("window_start").agg(
        count_if(has_actions & has_profile).alias("both_users"),
        count_if(~has_profile).alias("behavior_only_users"),
        count_if(~has_actions).alias("info_only_users"),
        F.sum(when(has_profile, 0).otherwise(col("actions"))).alias(
            "unmatched_behaviors"
        ),
        F.sum(col("actions") * col("profiles")).alias("joined_pairs"),
    )
