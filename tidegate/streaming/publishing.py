"""Publish each window of a stream once it closes, by applying a batch operator to its rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.durations import Duration
from tidegate.operators.lateness import WindowRule, drop_late
from tidegate.sinks.text import TextLog
from tidegate.streaming.closing import WindowClosePolicy
from tidegate.streaming.intake import Ingestor, run_ingestors
from tidegate.streaming.results import ClosedWindows, WindowResults
from tidegate.streaming.runs import Run
from tidegate.streaming.settings import pin_durations

CLOCK_SKEW_TOLERANCE = "1 minute"


def publish_windows(
    spark: SparkSession,
    output_dir: str,
    ingestors: Sequence[Ingestor],
    policy: WindowClosePolicy,
    compute: Callable[[ClosedWindows], DataFrame],
    run: Run,
    printed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run the ingestors, publish closed windows to ``<output_dir>/results``, and return that table.

    ``printed`` is an optional formatter. If given, the formatted results are written to ``<output_dir>/lines`` and
    returned instead, and rows added by corrections are formatted and written to ``<output_dir>/corrected_lines``.
    """
    pin_durations(
        spark, output_dir, size=policy.size, wait=policy.wait, reach=policy.reach
    )
    results = WindowResults(spark, f"{output_dir}/results")
    results_log = TextLog(spark, f"{output_dir}/lines", echo=run.echo)
    corrections_log = TextLog(spark, f"{output_dir}/corrected_lines", echo=run.echo)

    def publish(end_of_input: bool) -> None:
        results.advance(ingestors, policy, compute, end_of_input)
        if printed:
            results_log.follow(results, printed)
            corrections_log.follow(
                results.corrections,
                lambda changes_df: printed(changes_df.filter("change > 0")),
            )

    run_ingestors(run, ingestors, publish)
    return printed(results.read()) if printed else results.read()


def publish_by_event_time(
    spark: SparkSession,
    output_dir: str,
    ingestor: Ingestor,
    operator: Callable[[DataFrame], DataFrame],
    *,
    size: Duration,
    delay: Duration,
    run: Run,
    history: Duration = "0 seconds",
    printed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``operator`` to event-time windows and publish the results.

    The operator receives the on-time records with their ``window_start``, including a lookback of ``history``.
    """

    def compute(closed_windows: ClosedWindows) -> DataFrame:
        [events] = closed_windows.rows
        in_range = closed_windows.span.widened(history, "0 seconds").holds("event_time")
        return operator(drop_late(events, WindowRule(size, delay)).filter(in_range))

    return publish_windows(
        spark,
        output_dir,
        [ingestor],
        WindowClosePolicy(size, delay, history=history),
        compute,
        run,
        printed,
    )


def publish_by_processing_time(
    spark: SparkSession,
    output_dir: str,
    ingestors: Sequence[Ingestor],
    operator: Callable[..., DataFrame],
    *,
    size: Duration,
    clock_slack: Duration,
    run: Run,
    reach: Duration = "0 seconds",
    history: Duration = "0 seconds",
    printed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``operator`` to processing-time windows and publish the results. No rows are dropped as late.

    Windows stay open for an extra ``clock_slack`` in case a reader's clock moves backward. Larger jumps trigger
    corrections to the affected windows. The operator receives one DataFrame per ingestor, including a lookback of
    ``history`` and a lookahead of ``reach``.
    """

    def compute(closed_windows: ClosedWindows) -> DataFrame:
        in_range = closed_windows.span.widened(history, reach).holds("arrival_time")
        return operator(*(table.df.filter(in_range) for table in closed_windows.rows))

    policy = WindowClosePolicy(
        size, clock_slack, reach, history, reopens=True, max_lag=run.max_lag
    )
    return publish_windows(spark, output_dir, ingestors, policy, compute, run, printed)
