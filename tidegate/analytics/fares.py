"""Bus fare-card analytics: validation, settlement, ridership, transfers and journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    least,
    lit,
    nullif,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tidegate.functions.durations import Duration, to_micros
from tidegate.functions.times import window_start
from tidegate.operators.changes import get_latest_rows
from tidegate.operators.joins import CoGroupInput, cogroup_windows, side_size
from tidegate.operators.lateness import DROPPED, WindowRule, with_lateness_status
from tidegate.operators.running import last_before, with_running_columns
from tidegate.operators.sessions import capped_sessions

MONEY_TYPE = "decimal(22,2)"
RIDERSHIP_KEY = ("line_name", "window_start")


def _amount_or_zero(col_name: str) -> Column:
    return coalesce(col_name, lit(0))


def get_latest_fares(fares: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, dropping rows with a null id."""
    return get_latest_rows(fares.dropna(subset="id"), "id", "modify_time")


def with_rule_violations(fares: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules a row fails, or null for a valid row."""
    rules = {
        "missing_id": col("id").isNull(),
        "missing_card": col("card_no").isNull(),
        "missing_time": col("txn_date").isNull(),
        "missing_amount": col("txn_amount").isNull() | col("txn_price").isNull(),
        "amount_mismatch": col("txn_amount")
        != col("txn_price") - _amount_or_zero("discount_amount"),
        "future_tap": col("txn_date") > col("create_time"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return fares.withColumn("reasons", nullif(reasons, lit("")))


def match_refunds(latest_fares: DataFrame, size: Duration = "1 day") -> DataFrame:
    """Count rides, refunds and refunds with no matching ride per card, amount and window."""
    valid_fares = latest_fares.dropna(subset=["card_no", "txn_amount", "txn_date"])

    def build_input(txn_type: str, amount: Column) -> CoGroupInput:
        return CoGroupInput(
            valid_fares.filter(col("txn_type") == txn_type),
            ["card_no", amount.alias("amount")],
            time="txn_date",
        )

    groups = cogroup_windows(
        build_input("ride", col("txn_amount")),
        build_input("refund", -col("txn_amount")),
        size,
    )
    rides = side_size("left")
    refunds = side_size("right")
    unmatched = greatest(refunds - rides, lit(0)).alias("unmatched_refunds")
    return groups.select(
        "card_no",
        "amount",
        "window_start",
        rides.alias("rides"),
        refunds.alias("refunds"),
        unmatched,
    )


def compute_late_upload_losses(
    latest_fares: DataFrame, rule: WindowRule = WindowRule("30 minutes")
) -> DataFrame:
    """Summarize, per depot and window, the fares a job would keep or drop as late if processed in upload order.

    Transaction times later than the upload time are clamped to the upload time.
    """
    time_cols = ["txn_date", "create_time"]
    valid_fares = latest_fares.dropna(subset=time_cols).select(
        "org_name", "txn_amount", *time_cols
    )
    classified_fares = with_lateness_status(
        valid_fares, rule, time=least(*time_cols), order="create_time"
    )
    is_dropped = col("status") == DROPPED
    return classified_fares.groupBy("org_name", "window_start").agg(
        count_if(~is_dropped).alias("kept"),
        count_if(is_dropped).alias("dropped"),
        zeroifnull(F.sum(when(is_dropped, col("txn_amount"))))
        .cast(MONEY_TYPE)
        .alias("dropped_amount"),
    )


def compute_settlement(latest_fares: DataFrame) -> DataFrame:
    """Aggregate rides and refunds per operating day and depot, with subtotals per company and per day."""
    group_cols = ["run_date", "parent_org_name", "org_name"]
    amount_cols = {
        "gross": "txn_price",
        "discount": "discount_amount",
        "net": "txn_amount",
    }
    depot_totals = (
        latest_fares.filter(col("txn_type").isin("ride", "refund"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("txns"),
            *(
                F.sum(_amount_or_zero(source)).alias(name)
                for name, source in amount_cols.items()
            ),
        )
    )
    rollup_level = (
        when(grouping("parent_org_name") == 1, "day")
        .when(grouping("org_name") == 1, "company")
        .otherwise("depot")
    )
    totals = depot_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        rollup_level.alias("total_level"),
        F.sum("txns").alias("txns"),
        *(F.sum(name).cast(MONEY_TYPE).alias(name) for name in amount_cols),
    )
    return totals.select("total_level", *group_cols, "txns", *amount_cols)


def aggregate_card_ridership(weighted_fares: DataFrame, size: Duration) -> DataFrame:
    """Sum rides and revenue per line, window and card. A ``weight`` of 1 adds a ride and -1 retracts one."""
    rides = weighted_fares.filter(
        (col("txn_type") == "ride") & col("txn_date").isNotNull()
    )
    return rides.groupBy(
        "line_name", window_start("txn_date", size).alias("window_start"), "card_no"
    ).agg(
        F.sum("weight").alias("rides"),
        F.sum(col("weight") * _amount_or_zero("txn_amount"))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    )


def aggregate_line_ridership(card_ridership: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_card_ridership` output to rides, distinct cards and revenue per line and window."""
    return card_ridership.groupBy(*RIDERSHIP_KEY).agg(
        F.sum("rides").alias("rides"),
        count_if(col("card_no").isNotNull() & (col("rides") > 0)).alias("cards"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )


def _filter_identifiable_rides(latest_fares: DataFrame) -> DataFrame:
    """Return rides attributable to a single rider. Cash fares are excluded because they share a card."""
    is_cash = col("card_kind").eqNullSafe("cash")
    return latest_fares.filter((col("txn_type") == "ride") & ~is_cash).dropna(
        subset=["card_no", "txn_date"]
    )


def count_line_transfers(
    latest_fares: DataFrame, within: Duration = "60 minutes"
) -> DataFrame:
    """Count transfers per line pair: a card's consecutive rides on different lines, less than ``within`` apart."""
    rides = (
        _filter_identifiable_rides(latest_fares)
        .dropna(subset="line_name")
        .select("card_no", "txn_date", "id", "line_name")
    )
    with_previous = with_running_columns(
        rides,
        ["card_no"],
        ["txn_date", "id"],
        previous=last_before(struct("line_name", "txn_date")),
    )
    gap_micros = unix_micros("txn_date") - unix_micros("previous.txn_date")
    total_gap_micros = F.sum(gap_micros.cast("decimal(20,0)")).cast("double")
    return (
        with_previous.filter(
            (col("previous.line_name") != col("line_name"))
            & (gap_micros < to_micros(within))
        )
        .groupBy(
            col("previous.line_name").alias("from_line"),
            col("line_name").alias("to_line"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct("card_no").alias("cards"),
            (total_gap_micros / count("*") / to_micros("1 second")).alias(
                "mean_gap_seconds"
            ),
        )
    )


def sessionize_journeys(
    latest_fares: DataFrame, max_duration: Duration = "60 minutes"
) -> DataFrame:
    """Sessionize each card's rides into journeys lasting less than ``max_duration`` from the first tap."""
    sum_exprs = {"rides": lit(1), "paid": _amount_or_zero("txn_amount")}
    return capped_sessions(
        _filter_identifiable_rides(latest_fares),
        "card_no",
        "txn_date",
        max_duration,
        sum_exprs,
    ).select(
        "card_no",
        col("session_start").alias("first_tap"),
        col("session_end").alias("last_tap"),
        "rides",
        col("paid").cast(MONEY_TYPE).alias("paid"),
    )
