"""Example queries that run the callback operators with the built-in Python functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate.analytics import row_functions
from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.text import comma_fields
from tidegate.jobs.event_counts import (
    EVENT_WINDOW,
    aggregate_user_activity,
    process_event_windows,
)
from tidegate.jobs.profiles import apply_to_cogroups
from tidegate.operators.callbacks import (
    apply_windows,
    flat_map_batches,
    fold_windows,
    map_batches,
)
from tidegate.operators.windows import aggregate_windows
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.inputs import read_named_events, read_raw_feed, read_shop_actions
from tidegate.queries.profiles import get_feed_paths
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    NAMED_EVENT_CTES,
    PROFILE_CTES,
    TOKEN_CTES,
)
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES, TOKEN_LINES


def normalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named event with a Unicode- and case-normalised name, epoch milliseconds and a weight.

    ``name_key`` groups the different spellings that producers use for the same name. Demonstrates ``map_batches``.
    """
    events = read_named_events(spark, data_dir, "name").select(
        "seq", "name", "event_time"
    )
    return map_batches(
        events, row_functions.normalise_names, row_functions.NORMALISED_SCHEMA
    )


NORMALISED_NAMES_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT seq, lower(nfc_normalize(name)) AS name_key, epoch_ms(event_time) AS event_ms, CAST(1 AS BIGINT) AS weight
FROM named"""


def line_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tokens of each line with their first index and count.

    Pre-aggregating per line reduces the input to downstream word counts. Demonstrates ``flat_map_batches``.
    """
    lines = read_raw_feed(spark, data_dir, TOKEN_LINES).select(
        "seq", comma_fields(col("raw_line")).alias("tokens")
    )
    return flat_map_batches(
        lines, row_functions.tally_lines, row_functions.TALLY_SCHEMA
    )


LINE_TALLIES_SQL = f"""WITH {TOKEN_CTES}
SELECT seq, token, min(token_index) AS first_index, count(*) AS weight FROM tokens GROUP BY ALL"""


def activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the action count, time span and mean gap per user and 30-minute window with a mergeable aggregate.

    A very small ``mean_gap_seconds`` suggests bot traffic; it is null for a single action. Demonstrates
    ``fold_windows``.
    """
    actions = read_shop_actions(spark, data_dir, "user_id").select(
        "user_id", "event_time"
    )
    span_aggregate = row_functions.time_span_columns()
    return fold_windows(
        actions, ["user_id"], ACTIVITY_WINDOW, span_aggregate, row_functions.SPAN_SCHEMA
    )


ACTIVITY_SPANS_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, w AS window_start, count(*) AS cnt, min(event_time) AS first_time, max(event_time) AS last_time,
    date_diff('second', first_time, last_time) / nullif(cnt - 1, 0) AS mean_gap_seconds
FROM half_hours GROUP BY user_id, w"""


def first_and_last_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the action count and first and last item per user and 30-minute window on the stream.

    The items mark a visit's entry and exit points. Late records for closed windows are dropped. Demonstrates a Python
    aggregate in ``aggregate_user_activity``.
    """
    paths = BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    aggregate = row_functions.FIRST_LAST_ITEM
    schema = row_functions.FIRST_LAST_ITEM_SCHEMA
    return aggregate_user_activity(spark, *paths, aggregate, schema, fields=["item_id"])


FIRST_AND_LAST_ITEMS_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, w AS window_start, count(*) AS cnt, first(item_id ORDER BY event_time, seq) AS first_item,
    last(item_id ORDER BY event_time, seq) AS last_item
FROM half_hours WHERE kept GROUP BY user_id, w"""


def measure_runs(events: DataFrame) -> DataFrame:
    """Compute run-length statistics for consecutive identical behaviors per name and minute."""
    return apply_windows(
        events.select("name", "behavior", "event_time", "seq"),
        ["name"],
        EVENT_WINDOW,
        row_functions.SLICED_RUNS,
        row_functions.RUNS_SCHEMA,
        order=["event_time", "seq"],
    )


_EVENT_RUNS_SQL = """
placed AS (
    SELECT name, w, behavior, row_number() OVER (PARTITION BY name, w ORDER BY event_time, seq) AS place,
        place - row_number() OVER (PARTITION BY name, w, behavior ORDER BY event_time, seq) AS others_before
    FROM counted_events),
stretches AS (
    SELECT name, w, behavior, count(*) AS length, min(place) AS place
    FROM placed GROUP BY name, w, behavior, others_before)
SELECT name, w AS window_start, CAST(sum(length) AS BIGINT) AS cnt, count(*) AS runs, max(length) AS longest_run,
    first(behavior ORDER BY length DESC, place) AS longest_behavior
FROM stretches GROUP BY name, w"""


def behavior_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavior run-length statistics per name and minute from the stored feed.

    Long runs reveal retry loops and stuck clients. Events are ordered by time and then by ``seq``, and ties for the
    longest run go to the earliest. Demonstrates ``apply_windows`` with a grouping key.
    """
    return measure_runs(read_named_events(spark, data_dir, "name", "behavior"))


BEHAVIOR_RUNS_SQL = (
    f"WITH {NAMED_EVENT_CTES}, counted_events AS (FROM minutes), {_EVENT_RUNS_SQL}"
)


def streamed_behavior_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavior run-length statistics per name and minute on the stream.

    Uses the same callback as :func:`behavior_runs`, called once per window after the watermark closes it. Late records
    for closed windows are dropped.
    """
    return process_event_windows(
        spark,
        NAMED_EVENT_LINES.path(data_dir),
        create_scratch_folder(spark),
        measure_runs,
    )


STREAMED_BEHAVIOR_RUNS_SQL = f"""WITH {NAMED_EVENT_CTES},
counted_events AS (FROM minutes WHERE status = 'on_time'), {_EVENT_RUNS_SQL}"""


def name_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each minute's events across names. The callback receives pre-aggregated counts per name.

    ``entropy_bits`` is low when one name dominates the minute. Demonstrates ``apply_windows`` without a grouping key.
    """
    counts = aggregate_windows(
        read_named_events(spark, data_dir, "name"), ["name"], EVENT_WINDOW
    ).drop("window_end")
    return apply_windows(
        counts,
        [],
        EVENT_WINDOW,
        row_functions.SLICED_CONCENTRATION,
        row_functions.CONCENTRATION_SCHEMA,
        time="window_start",
    )


NAME_CONCENTRATION_SQL = f"""WITH {NAMED_EVENT_CTES},
shares AS (SELECT w, name, count(*) AS n, n / sum(n) OVER (PARTITION BY w) AS share FROM minutes GROUP BY w, name)
SELECT w AS window_start, CAST(sum(n) AS BIGINT) AS cnt, count(*) AS name_cnt,
    first(name ORDER BY n DESC, name NULLS FIRST) AS top_name, max(n) AS top_cnt,
    sum(share * log2(1 / share)) AS entropy_bits
FROM shares GROUP BY w"""


def nearest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed action to the profile record nearest in time for the same user and window.

    Unmatched actions get null profile columns, and a user with only profile records yields one row with the latest
    one. Demonstrates ``apply_cogroups`` on complete groups, regardless of batch boundaries.
    """
    return apply_to_cogroups(
        spark,
        *get_feed_paths(data_dir),
        create_scratch_folder(spark),
        row_functions.nearest_profile,
        row_functions.NEAREST_SCHEMA,
    )


NEAREST_PROFILES_SQL = f"""WITH {PROFILE_CTES}
SELECT user_id, w AS window_start, b.seq AS behavior_seq, behavior, i.seq AS info_seq, info_1, info_3
FROM behaviors AS b FULL JOIN infos AS i USING (user_id, w)
QUALIFY row_number() OVER (
    PARTITION BY user_id, w, b.seq
    ORDER BY abs(epoch_us(b.arrival_time) - epoch_us(i.arrival_time)), if(b.seq IS NULL, -i.seq, i.seq)) = 1"""
