"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tidegate.plans.scratch import SizedTable
from tidegate.queries import feed_health, lateness, profiles, shop, tokens, windows
from tidegate.session import rows_per_task


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the keys of each hash shuffle, excluding the repartition that parallelizes a small input file."""
    matches = re.findall(r"hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize(
    "query",
    [
        tokens.token_rows,
        feed_health.json_fields,
        profiles.stored_user_groups,
        shop.user_sessions,
    ],
)
def test_built_in_operators_avoid_python_udfs_single_partitions_and_cross_joins(
    plan_of, query
):
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan_of(query)
    )


def test_window_counts_use_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of(windows.user_window_counts)
    assert "partial_count" in plan and len(get_shuffle_keys(plan)) == 1


def test_late_record_filter_does_not_shuffle_records(plan_of):
    assert get_shuffle_keys(plan_of(lateness.kept_events)) == []


def test_per_record_watermarks_shuffle_only_by_range(plan_of):
    assert set(get_shuffle_keys(plan_of(lateness.event_watermarks))) == {"_range"}


def test_top_items_limit_is_pushed_below_final_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(shop.top_items))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (feed_health.topic_offsets, "topic_partition:int,topic_offset:bigint"),
        (feed_health.idle_gaps, "arrival_time:timestamp"),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))) == {columns}


def test_window_join_does_not_reparse_raw_lines(plan_of):
    assert "raw_line" not in plan_of(profiles.window_pairs)


def test_stored_file_count_depends_on_row_count_not_input_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    repartitioned_df = spark.range(100 * cores).repartition(5 * cores)
    small, large = (
        SizedTable(repartitioned_df, row_count).store(repartitioned_df)
        for row_count in (100 * cores, 2 * cores * rows_per_task(spark))
    )
    assert (len(small.df.inputFiles()), len(large.df.inputFiles())) == (
        cores,
        2 * cores,
    )
    assert small.rows == large.rows == 100 * cores
