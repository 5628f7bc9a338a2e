"""Jobs that ingest raw feeds into typed tables, archives and text exports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, unix_millis, when

from tidegate.functions.text import decode_utf8
from tidegate.operators import ingest
from tidegate.operators.ingest import (
    SHOP_ACTION,
    ErrorPolicy,
    accepted,
    get_bad_records,
)
from tidegate.plans.threads import run_concurrently
from tidegate.sinks.tables import (
    PartitionedTable,
    SnapshotTable,
    SplitTables,
    UpsertTable,
    newest_wins,
)
from tidegate.sinks.text import TextExport
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    USER_INFO_LINES,
    Feed,
    Source,
)
from tidegate.sources.text import read_text_folder_stream
from tidegate.streaming.runs import Run, append_to_folder


@dataclass(frozen=True)
class TypedFeed:
    """A raw feed, its parser and the columns of its typed table."""

    feed: Feed
    parse: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


TYPED_FEEDS = {
    typed_feed.feed.name: typed_feed
    for typed_feed in (
        TypedFeed(
            BEHAVIOR_TOPIC,
            ingest.parse_shop_actions,
            ("seq", *SHOP_ACTION.fields, "event_time"),
        ),
        TypedFeed(
            NAMED_EVENT_LINES,
            ingest.parse_named_events,
            ("seq", "name", "behavior", "event_time"),
        ),
        TypedFeed(
            BEHAVIOR_LINES,
            ingest.parse_behaviors,
            ("seq", "arrival_time", "user_id", "behavior"),
        ),
        TypedFeed(
            USER_INFO_LINES,
            ingest.parse_user_infos,
            ("seq", "arrival_time", "user_id", "info_1", "info_3"),
        ),
    )
}


def _get_output_tables(spark: SparkSession, output: str) -> SplitTables:
    return SplitTables(spark, output, ["quarantine", "typed"], SnapshotTable)


def load_feed(
    spark: SparkSession,
    feed: str,
    source: Source,
    output: str,
    *,
    on_error: str = "quarantine",
) -> DataFrame:
    """Parse a stored feed into ``<output>/typed`` and ``<output>/quarantine`` in a single pass.

    ``feed`` must be behavior_topic, named_event_lines, behavior_lines or user_info_lines.
    """
    if feed not in TYPED_FEEDS:
        raise ValueError(f"feed must be one of {list(TYPED_FEEDS)}, got {feed!r}")
    typed_feed = TYPED_FEEDS[feed]
    policy = ErrorPolicy(on_error)
    tables = _get_output_tables(spark, output)
    tables.write(
        typed_feed.parse(typed_feed.feed.read(spark, source)).select(
            *typed_feed.columns, "reason", "raw_text"
        ),
        when(col("reason").isNull(), "typed").otherwise("quarantine"),
        columns={
            "typed": typed_feed.columns,
            "quarantine": ["seq", "reason", "raw_text"],
        },
        metrics=policy.metrics(),
        review=policy.enforce,
    )
    return tables["typed"].read()


def repair_quarantined_actions(spark: SparkSession, output: str) -> DataFrame:
    """Repair quarantined shop actions whose timestamps match another known pattern and move them to the typed table.

    ``output`` is the topic's ``load_feed`` output directory. Returns the full repair log, ``<output>/repairs``. The
    quarantine table is updated last, so rerunning the job completes an interrupted run.
    """
    tables = _get_output_tables(spark, output)
    typed_table = tables["typed"]
    quarantine_table = tables["quarantine"]
    repairs_table = UpsertTable(spark, f"{output}/repairs", newest_wins("seq"))
    repairs_table.write(ingest.repair_times(quarantine_table.read(), SHOP_ACTION))
    repairs_table.consolidate()
    repaired_df = repairs_table.read().join(quarantine_table.read(), "seq", "semi")
    already_loaded_df = (
        typed_table.read().select("seq").join(repairs_table.read(), "seq", "semi")
    )
    typed_table.extend(
        repaired_df.join(already_loaded_df, "seq", "anti").select(
            *typed_table.read().columns
        )
    )
    quarantine_table.write(
        quarantine_table.read().join(repairs_table.read(), "seq", "anti")
    )
    return repairs_table.read().select(
        "seq", "user_id", col("old_time").alias("old_ts"), col("ts").alias("new_ts")
    )


def quarantine_feeds(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the bad records from all typed feeds in ``data_dir`` to ``<output>/quarantine``, partitioned by feed."""
    bad_record_dfs = (
        get_bad_records(
            typed_feed.parse(
                typed_feed.feed.read(spark, typed_feed.feed.path(data_dir))
            )
        ).select(lit(name).alias("feed"), "*")
        for name, typed_feed in TYPED_FEEDS.items()
    )
    table = PartitionedTable(spark, f"{output}/quarantine", "feed")
    table.write(reduce(DataFrame.unionByName, bad_record_dfs), clear=TYPED_FEEDS)
    return table.read()


def load_feeds_strictly(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Load each typed feed in ``data_dir`` into ``<output>/<feed>``, stopping at its first bad record.

    ``<output>/report`` has one row per feed, including its first bad record, if any. Feeds are loaded concurrently.
    """

    def load(typed_feed: TypedFeed) -> DataFrame:
        raw_df = typed_feed.feed.read(spark, typed_feed.feed.path(data_dir))
        return _load_until_first_error(
            typed_feed, raw_df, SnapshotTable(spark, f"{output}/{typed_feed.feed.name}")
        )

    report_dfs = run_concurrently(
        spark, *(partial(load, typed_feed) for typed_feed in TYPED_FEEDS.values())
    )
    report_table = SnapshotTable(spark, f"{output}/report")
    report_table.write(reduce(DataFrame.unionByName, report_dfs))
    return report_table.read()


def _load_until_first_error(
    typed_feed: TypedFeed, raw_df: DataFrame, table: SnapshotTable
) -> DataFrame:
    bad_seq = when(col("reason").isNotNull(), col("seq"))
    [(first_bad_seq, total_rows)] = (
        typed_feed.parse(raw_df).agg(F.min(bad_seq), count("*")).collect()
    )
    cutoff_seq = lit(first_bad_seq).cast("long")
    table.write(
        accepted(
            typed_feed.parse(
                raw_df.filter(cutoff_seq.isNull() | (col("seq") < cutoff_seq))
            )
        ).select(*typed_feed.columns)
    )
    first_bad_record_df = get_bad_records(
        typed_feed.parse(raw_df.filter(col("seq") == cutoff_seq))
    )
    return (
        table.read()
        .select("seq")
        .unionByName(first_bad_record_df, allowMissingColumns=True)
        .agg(
            lit(typed_feed.feed.name).alias("feed"),
            cutoff_seq.isNull().alias("passed"),
            cutoff_seq.alias("first_bad_seq"),
            count_if(col("reason").isNull()).alias("rows_before"),
            lit(total_rows).cast("long").alias("total_rows"),
            F.max("reason").alias("reason"),
            F.max("raw_text").alias("raw_text"),
        )
    )


def archive_topic(
    spark: SparkSession, source: Source, output: str, *, run: Run = Run()
) -> DataFrame:
    """Archive a topic from its earliest offset as decoded text in ``<output>/archive``, partitioned by arrival date.

    The archive keeps messages beyond the broker's retention period. Nothing is parsed or filtered, so it also includes
    records that other jobs reject.
    """
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    archive_df = raw_df.select(
        *(
            name
            for name in ("seq", "topic_partition", "topic_offset")
            if name in raw_df.columns
        ),
        to_date("arrival_time").alias("arrival_date"),
        decode_utf8(col("payload")).alias("payload_text"),
    )
    return append_to_folder(
        run, archive_df, f"{output}/archive", f"{output}/checkpoint", "arrival_date"
    )


def collect_lines(
    spark: SparkSession, folder: str, output: str, *, run: Run = Run()
) -> DataFrame:
    """Ingest each text file that lands in ``folder`` into ``<output>/lines`` exactly once, with one row per line."""
    lines_df = read_text_folder_stream(spark, folder, run.files_per_batch).select(
        col("raw_line").alias("line_text")
    )
    return append_to_folder(run, lines_df, f"{output}/lines", f"{output}/checkpoint")


def export_events(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Export valid named events to ``<output>/lines`` as ``(name,behavior,millis)``, overwriting the last export."""
    events_df = accepted(
        ingest.parse_named_events(NAMED_EVENT_LINES.read(spark, source))
    )
    text_export = TextExport(spark, f"{output}/lines")
    text_export.write(
        events_df.select("name", "behavior", unix_millis("event_time").alias("millis"))
    )
    return text_export.read()
