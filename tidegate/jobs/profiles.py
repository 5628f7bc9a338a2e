"""Processing-time streaming jobs over user actions and profile records.

Jobs that read both feeds ingest each in its own query, and a window closes once the slower feed has passed its end.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tidegate.analytics.profiles import (
    PROFILE_FIELDS,
    PROFILE_WINDOW,
    pairs_in_window,
    pairs_nearby,
    user_groups,
)
from tidegate.functions.durations import Duration, to_micros
from tidegate.functions.times import timestamp_literal
from tidegate.operators.callbacks import CoGroupFunction, apply_cogroups
from tidegate.operators.changes import build_scd2_history
from tidegate.operators.ingest import parse_behaviors, parse_user_infos
from tidegate.operators.windows import window_labels
from tidegate.plans.skew import semi_join
from tidegate.sinks.tables import UpsertTable, newest_wins
from tidegate.sources.feeds import BEHAVIOR_LINES, USER_INFO_LINES, Source
from tidegate.streaming.intake import Ingestor, run_ingestors
from tidegate.streaming.publishing import (
    CLOCK_SKEW_TOLERANCE,
    publish_by_processing_time,
)
from tidegate.streaming.runs import Run


def _create_info_intake(
    spark: SparkSession, infos: Source, output_dir: str, on_error: str, run: Run
) -> Ingestor:
    parsed = parse_user_infos(
        USER_INFO_LINES.read_stream(spark, infos, run.files_per_batch)
    )
    return Ingestor(
        parsed,
        output_dir,
        "arrival_time",
        ["user_id", *PROFILE_FIELDS],
        on_error,
        retention=run.retention,
    )


def _create_intakes(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    on_error: str,
    run: Run,
) -> list[Ingestor]:
    parsed = parse_behaviors(
        BEHAVIOR_LINES.read_stream(spark, behaviors, run.files_per_batch)
    )
    columns = ["user_id", "behavior"]
    return [
        Ingestor(
            parsed,
            f"{output}/behaviors",
            "arrival_time",
            columns,
            on_error,
            retention=run.retention,
        ),
        _create_info_intake(spark, infos, f"{output}/infos", on_error, run),
    ]


def format_cogroups(cogroups: DataFrame, size: Duration) -> DataFrame:
    """Select the cogroup output columns, with the window bounds formatted as strings."""
    return cogroups.select(
        "user_id", *window_labels(size), "n_behaviors", "n_infos", "behaviors", "infos"
    )


def cogroup_users(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    *,
    size: Duration = PROFILE_WINDOW,
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Cogroup actions and profile records by user and window, and write each complete group once.

    A group is complete when both feeds have passed the end of its window; either side may be empty. Groups go to
    ``<output>/results``, and invalid records to ``quarantine`` under ``<output>/behaviors`` and ``<output>/infos``.
    """
    ingestors = _create_intakes(spark, behaviors, infos, output, on_error, run)
    operator = partial(user_groups, size=size)
    cogroups = publish_by_processing_time(
        spark, output, ingestors, operator, size=size, clock_slack=clock_slack, run=run
    )
    return format_cogroups(cogroups, size)


def join_in_windows(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    *,
    how: str = "full",
    size: Duration = PROFILE_WINDOW,
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Join actions and profile records on user and window; ``how`` is inner, left, right or full.

    A window is joined and written to ``<output>/results`` once both feeds have passed its end, so no record is emitted
    as unmatched while a match could still arrive.
    """
    ingestors = _create_intakes(spark, behaviors, infos, output, on_error, run)
    operator = partial(pairs_in_window, size=size, how=how)
    return publish_by_processing_time(
        spark, output, ingestors, operator, size=size, clock_slack=clock_slack, run=run
    )


def join_nearby(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    *,
    within: Duration = PROFILE_WINDOW,
    size: Duration = PROFILE_WINDOW,
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Interval-join actions to profile records up to ``within`` before or after them, across window boundaries.

    Matches are written to ``<output>/results``. The ``same_window`` column flags those that a join on tumbling windows
    of ``size`` would also produce.
    """
    ingestors = _create_intakes(spark, behaviors, infos, output, on_error, run)
    operator = partial(pairs_nearby, within=within, size=size)
    return publish_by_processing_time(
        spark,
        output,
        ingestors,
        operator,
        size=size,
        clock_slack=clock_slack,
        run=run,
        reach=within,
        history=within,
    ).drop("window_start")


def apply_to_cogroups(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    function: CoGroupFunction,
    schema: str,
    *,
    size: Duration = PROFILE_WINDOW,
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Apply ``function`` to each user's complete window of actions and profile records, across micro-batches.

    See ``apply_cogroups`` for the callback contract.
    """

    def operator(*input_dfs: DataFrame) -> DataFrame:
        return apply_cogroups(*input_dfs, ["user_id"], size, function, schema)

    ingestors = _create_intakes(spark, behaviors, infos, output, on_error, run)
    return publish_by_processing_time(
        spark, output, ingestors, operator, size=size, clock_slack=clock_slack, run=run
    )


def keep_profile_history(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Maintain an SCD Type 2 history of user profiles in ``<output>/history``.

    New records are applied on top of the version in effect just before the earliest of them. If the reader's clock
    moved backwards, all records since that time are reprocessed, so the history does not depend on batch boundaries.
    """
    ingestor = _create_info_intake(spark, source, output, on_error, run)
    # Adding a record never reduces a user's version count, so an upsert leaves no stale rows.
    history = UpsertTable(
        spark, f"{output}/history", newest_wins("user_id", "version_no")
    )

    def update_history(end_of_input: bool) -> None:
        progress = ingestor.progress()
        if not history.versions:
            updates = ingestor.rows(ingestor.batches_after(0, progress)).df
            base_versions = None
        elif (
            earliest := ingestor.earliest_since(history.notes()["seen"], progress)
        ) is not None:
            updates = ingestor.rows(
                ingestor.batches_from(earliest, progress)
            ).df.filter(col("arrival_time") >= timestamp_literal(earliest))
            base_versions = _get_versions_before(
                history, updates, timestamp_literal(earliest)
            )
        else:
            return
        history.write(
            build_scd2_history(updates, "user_id", PROFILE_FIELDS, base_versions),
            seen=progress.version,
        )
        if run.retention is not None and progress.clock is not None:
            ingestor.forget_before(progress.clock - to_micros(run.retention))

    run_ingestors(run, [ingestor], update_history)
    return run.finish(history)


def _get_versions_before(
    history: UpsertTable, updates: DataFrame, cutoff: Column
) -> DataFrame:
    """Return the version in effect just before ``cutoff`` for each user in ``updates``."""
    user_versions = history.read(
        lambda versions: semi_join(versions, updates, ["user_id"])
    )
    return user_versions.filter(
        (col("valid_from") < cutoff) & (coalesce("valid_to", cutoff) >= cutoff)
    )
