"""Queries that explode and aggregate comma-separated tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.analytics import sketches
from tidegate.jobs.tokens import (
    END_PREFIX,
    START_PREFIX,
    TOKEN_WINDOW,
    count_tokens,
    total_tokens,
)
from tidegate.operators.ingest import explode_tokens
from tidegate.operators.windows import sum_windows
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.inputs import read_raw_feed
from tidegate.queries.sql_fragments import TOKEN_CTES, window_labels_sql
from tidegate.sources.feeds import TOKEN_LINES


def _read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(read_raw_feed(spark, data_dir, TOKEN_LINES))


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one weighted row per token.

    Summing ``weight`` gives the token count. Only trailing empty tokens are dropped: ``a,,b,`` produces three rows.
    """
    return _read_tokens(spark, data_dir).select("seq", "token_index", "token", "weight")


TOKEN_ROWS_SQL = f"WITH {TOKEN_CTES} SELECT seq, token_index, token, CAST(1 AS BIGINT) AS weight FROM tokens"


def token_weight_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights of all stored tokens per 3-minute arrival-time window, with no grouping key."""
    return sum_windows(
        _read_tokens(spark, data_dir), [], TOKEN_WINDOW, time="arrival_time"
    ).drop("cnt")


TOKEN_WEIGHT_SUMS_SQL = f"""WITH {TOKEN_CTES}
SELECT w AS window_start, w + INTERVAL 3 MINUTE AS window_end, count(*) AS total FROM tokens GROUP BY w"""


def token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tokens in the stream per 3-minute processing-time window, with labelled window bounds.

    This measures feed throughput as one total over all tokens; see :func:`token_counts` for per-token counts.
    """
    return total_tokens(spark, TOKEN_LINES.path(data_dir), create_scratch_folder(spark))


TOKEN_VOLUME_SQL = f"""WITH {TOKEN_CTES}
SELECT '{START_PREFIX}' || window_start AS start_label, '{END_PREFIX}' || window_end AS end_label, total
FROM (SELECT {window_labels_sql(3)}, count(*) AS total FROM tokens GROUP BY w)"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token in the stream per 3-minute processing-time window.

    This is a windowed word count. Tokens are matched exactly, and empty tokens are included.
    """
    return count_tokens(spark, TOKEN_LINES.path(data_dir), create_scratch_folder(spark))


TOKEN_COUNTS_SQL = f"WITH {TOKEN_CTES} SELECT w AS window_start, token, count(*) AS cnt FROM tokens GROUP BY ALL"


def heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (about 1% or more of an hour's tokens) using bounded memory.

    An exact count would shuffle every rare token to find a few frequent ones. ``hour_total`` is exact, and
    the error in ``approx_cnt`` is less than 0.25% of that total.
    """
    return sketches.find_heavy_hitters(_read_tokens(spark, data_dir))
