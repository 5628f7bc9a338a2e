"""Registry and writer for the built-in reports that have no dedicated job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.plans.scratch import short_lived_storage
from tidegate.queries import (
    callbacks,
    fares,
    feed_health,
    lateness,
    profiles,
    shop,
    times,
    tokens,
    windows,
)
from tidegate.sinks.tables import SnapshotTable

REPORTS = {
    query.__name__: query
    for query in (
        feed_health.json_fields,
        feed_health.topic_offsets,
        feed_health.idle_gaps,
        feed_health.clock_comparison,
        feed_health.volume_spikes,
        feed_health.delay_percentiles,
        lateness.event_watermarks,
        lateness.restamped_events,
        lateness.kept_events,
        lateness.firings,
        lateness.partition_watermark_losses,
        lateness.delay_choices,
        lateness.watermark_jumps,
        lateness.fire_latencies,
        windows.event_value_sums,
        windows.user_window_counts,
        windows.minute_summaries,
        windows.labelled_minutes,
        windows.running_totals,
        tokens.token_rows,
        tokens.token_weight_sums,
        tokens.heavy_tokens,
        times.reformatted_times,
        times.epoch_conversions,
        times.almaty_in_new_york,
        profiles.stored_user_groups,
        profiles.window_pairs,
        profiles.segment_counts,
        profiles.feed_coverage,
        profiles.latest_profiles,
        callbacks.normalised_names,
        callbacks.line_tallies,
        callbacks.activity_spans,
        callbacks.behavior_runs,
        callbacks.name_concentration,
        shop.top_items,
        shop.user_sessions,
        shop.purchase_funnel,
        shop.item_ranks,
        shop.browse_groups,
        fares.line_transfers,
        fares.card_journeys,
        fares.unmatched_refunds,
        fares.late_upload_losses,
    )
}


@short_lived_storage()
def write_report(
    spark: SparkSession, report: str, data_dir: str, output: str
) -> DataFrame:
    """Run a report on the feeds in ``data_dir`` and overwrite the snapshot at ``<output>/<report>`` with the result."""
    if report not in REPORTS:
        raise ValueError(f"report must be one of {list(REPORTS)}, got {report!r}")
    table = SnapshotTable(spark, f"{output}/{report}")
    table.write(REPORTS[report](spark, data_dir))
    return table.read()
