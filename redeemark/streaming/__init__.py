"""Structured Streaming jobs.

Each module has two layers. A ``start_...`` function takes any stream with the raw schema of an input table and
a :class:`~redeemark.streaming.sinks.StreamWorkspace`, and starts the queries that keep the workspace's tables updated.
A ``(spark, data_dir)`` job replays a stored table through that function in micro-batches and returns the final table.

Rows can arrive out of order and months late, and must never be dropped, so no watermarks are used. Every query resumes
from its checkpoint without losing or duplicating rows.
"""
