"""Incremental jobs on Structured Streaming.

Landed billing lines are read as a file stream (``readStream``) from a landing
folder of Parquet files of lines (``line_id, file_name, line_no, arrived_at,
body``), oldest files first. Each micro-batch is handled by ``foreachBatch``
with no streaming state: row-count windows are not allowed on streams, and a
watermark would drop the late charges that billing must still count. Instead
every batch writes only folders and partitions it owns (a replayed batch
overwrites its own output), and the stream's checkpoint records which files
were processed, so after a stop the job resumes without losing or
double-counting a line.
"""
from costlens.streaming.upsert import upsert_redelivered_files

__all__ = [
    "upsert_redelivered_files",
]
