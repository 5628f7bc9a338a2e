"""A heartbeat that advances the processing-time watermark while a feed is idle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def with_processing_time_watermark(stream: DataFrame) -> DataFrame:
    """Add heartbeat rows to a stream and watermark it on ``arrival_time``, which must be wall-clock time.

    Spark advances a watermark only when rows arrive. One heartbeat is emitted per second, with all other columns null.
    Filter heartbeats out after aggregating: an earlier filter would be pushed down below the watermark.
    """
    rate_stream = (
        stream.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
    )
    heartbeats = rate_stream.select(current_timestamp().alias("arrival_time"))
    return stream.unionByName(heartbeats, allowMissingColumns=True).withWatermark(
        "arrival_time", "0 seconds"
    )
