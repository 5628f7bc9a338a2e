"""Shared components for the streaming jobs.

Spark's built-in windowing uses a watermark that advances once per micro-batch, and never emits the final windows of
a bounded input. Which records it drops therefore depends on timing. ``periodic`` uses it where that is acceptable.
The other jobs must give the same result regardless of batch boundaries, so they use ``foreachBatch`` in two steps:

1. ``intake`` parses the batch once and commits its typed rows, its bad records and the feed's clock together.
2. ``publishing`` uses ``closing`` to find the windows closed by that clock, applies a batch operator to their
   rows, and commits the output to ``results``. With allowed lateness, ``firings`` also logs the corrections.

Each step reads only committed data, so a job can recover on restart from a failure at any point.
``runs`` starts and awaits the queries, and ``settings`` rejects a restart that is incompatible with the stored state.
"""
