"""Queries that cogroup, join and enrich user actions with profile records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.analytics import profiles
from tidegate.jobs.profiles import (
    cogroup_users,
    join_in_windows,
    join_nearby,
    keep_profile_history,
)
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.inputs import read_behaviors_and_infos
from tidegate.queries.sql_fragments import PROFILE_CTES, window_labels_sql
from tidegate.sources.feeds import BEHAVIOR_LINES, USER_INFO_LINES


def get_feed_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the action feed and the profile feed under ``data_dir``."""
    return BEHAVIOR_LINES.path(data_dir), USER_INFO_LINES.path(data_dir)


def stored_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and profile records per user and 2-minute window from the stored feeds.

    Each row holds one distinct behavior or profile, its count in ``copies``, and nulls for the other feed's columns.
    This layout supports groups of any size.
    """
    return profiles.count_user_records(*read_behaviors_and_infos(spark, data_dir))


STORED_USER_GROUPS_SQL = f"""WITH {PROFILE_CTES}
SELECT user_id, w AS window_start, behavior, info_1, info_3, count(*) AS copies
FROM (FROM behaviors UNION ALL BY NAME FROM infos) GROUP BY ALL"""

_COGROUPS_SQL = f"""WITH {PROFILE_CTES},
acted AS (
    SELECT user_id, w, count(*) AS n, string_agg(behavior, ',' ORDER BY behavior) AS text FROM behaviors GROUP BY ALL),
described AS (
    SELECT user_id, w, count(*) AS n, string_agg(info_1 || ',' || info_3, ';' ORDER BY info_1, info_3) AS text
    FROM infos GROUP BY ALL)
SELECT user_id, w AS window_start, ifnull(acted.n, 0) AS n_behaviors, ifnull(described.n, 0) AS n_infos,
    ifnull(acted.text, '') AS behaviors, ifnull(described.text, '') AS infos
FROM acted FULL JOIN described USING (user_id, w)"""


def streamed_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the action and profile streams by user and 2-minute window.

    Unlike a join, this collects a user's actions and profile records into one row, even if one side is empty.
    The values match those of :func:`stored_user_groups`.
    """
    return cogroup_users(spark, *get_feed_paths(data_dir), create_scratch_folder(spark))


STREAMED_USER_GROUPS_SQL = f"""
SELECT user_id, {window_labels_sql(2)}, n_behaviors, n_infos, behaviors, infos
FROM (SELECT * RENAME (window_start AS w) FROM ({_COGROUPS_SQL}))"""

_PAIRS_SELECT_SQL = f"""WITH {PROFILE_CTES}
SELECT behaviors.seq AS behavior_seq, infos.seq AS info_seq, user_id, w AS window_start, behavior, info_1, info_3"""


def window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join actions to profile records on user and 2-minute window.

    Records with no match in their own window are dropped; :func:`nearby_pairs` also matches across window boundaries.
    """
    return profiles.pairs_in_window(*read_behaviors_and_infos(spark, data_dir))


WINDOW_PAIRS_SQL = f"{_PAIRS_SELECT_SQL} FROM behaviors JOIN infos USING (user_id, w)"


def streamed_window_pairs(
    spark: SparkSession, data_dir: str, how: str = "full"
) -> DataFrame:
    """Join the action and profile streams on user and 2-minute window, using a full outer join by default.

    A window is joined only once both streams have passed it, so a record is never both matched and unmatched.
    """
    return join_in_windows(
        spark, *get_feed_paths(data_dir), create_scratch_folder(spark), how=how
    )


STREAMED_WINDOW_PAIRS_SQL = (
    f"{_PAIRS_SELECT_SQL} FROM behaviors FULL JOIN infos USING (user_id, w)"
)


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join each streamed action to the user's profile records from up to 2 minutes before or after.

    ``same_window`` is false for the matches that a tumbling window join would miss.
    """
    return join_nearby(spark, *get_feed_paths(data_dir), create_scratch_folder(spark))


NEARBY_PAIRS_SQL = f"""WITH {PROFILE_CTES}
SELECT b.seq AS behavior_seq, i.seq AS info_seq, user_id, behavior, info_1, info_3, b.w = i.w AS same_window
FROM behaviors AS b JOIN infos AS i USING (user_id)
WHERE abs(epoch_us(b.arrival_time) - epoch_us(i.arrival_time)) <= 120000000"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and distinct users per 2-minute window, profile segment and behavior.

    Shows how behavior differs across tiers and areas. Each action is joined to the user's latest profile record in the
    window, or to nulls if there is none, so it is counted exactly once.
    """
    return profiles.count_by_segment(*read_behaviors_and_infos(spark, data_dir))


SEGMENT_COUNTS_SQL = f"""WITH {PROFILE_CTES},
latest AS (SELECT * FROM infos QUALIFY seq = max(seq) OVER (PARTITION BY user_id, w))
SELECT w AS window_start, info_1, info_3, behavior, count(*) AS cnt, count(DISTINCT user_id) AS user_cnt
FROM behaviors LEFT JOIN latest USING (user_id, w) GROUP BY ALL"""


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute join coverage between the action and profile feeds per 2-minute window.

    Many unmatched users indicate that a feed is lagging or has lost records. ``joined_pairs`` gives the join's row
    count without running the join.
    """
    return profiles.compute_join_coverage(*read_behaviors_and_infos(spark, data_dir))


FEED_COVERAGE_SQL = f"""
SELECT window_start,
    count(DISTINCT user_id) FILTER (behavior_seq IS NOT NULL AND info_seq IS NOT NULL) AS both_users,
    count(DISTINCT user_id) FILTER (info_seq IS NULL) AS behavior_only_users,
    count(DISTINCT user_id) FILTER (behavior_seq IS NULL) AS info_only_users,
    count(*) FILTER (info_seq IS NULL) AS unmatched_behaviors,
    count(*) FILTER (behavior_seq IS NOT NULL AND info_seq IS NOT NULL) AS joined_pairs
FROM ({STREAMED_WINDOW_PAIRS_SQL}) GROUP BY window_start"""


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each action with the user's latest profile at its arrival time (an as-of join).

    Profile updates are rare, so most actions have none in their own window. A later profile record never changes an
    earlier row.
    """
    return profiles.with_latest_profile(*read_behaviors_and_infos(spark, data_dir))


LATEST_PROFILES_SQL = f"""WITH {PROFILE_CTES},
latest AS (SELECT * FROM infos QUALIFY seq = max(seq) OVER (PARTITION BY user_id, arrival_time))
SELECT b.seq AS behavior_seq, b.user_id, behavior, i.seq AS info_seq, info_1, info_3
FROM behaviors AS b ASOF LEFT JOIN latest AS i ON b.user_id = i.user_id AND b.arrival_time >= i.arrival_time"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user profiles from the profile stream.

    A record with unchanged values creates no new version. ``valid_to`` is null for the current version, so facts from
    any date can be matched to a profile with a point-in-time join.
    """
    return keep_profile_history(
        spark, USER_INFO_LINES.path(data_dir), create_scratch_folder(spark)
    )


PROFILE_HISTORY_SQL = f"""WITH {PROFILE_CTES},
changes AS (
    SELECT * FROM infos
    QUALIFY [info_1, info_3] IS DISTINCT FROM
        lag([info_1, info_3]) OVER (PARTITION BY user_id ORDER BY arrival_time, seq))
SELECT user_id, row_number() OVER timeline AS version_no, info_1, info_3,
    arrival_time AS valid_from, lead(arrival_time) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY arrival_time, seq)"""
