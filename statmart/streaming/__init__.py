"""Structured Streaming jobs over the landing zone.

Sources are the landing tables read as file streams: new Parquet files dropped into a table's
folder are picked up by the next micro-batch. The download log is a lookup whose files are
listed when a call starts, so each call sees the log as it is then. Lines that arrive before
their log row wait and are processed with the next new lines. Every query keeps its progress in a checkpoint folder of the
workspace, so a restart neither loses nor repeats input; sinks are either Spark's
exactly-once file sink or idempotent ``foreachBatch`` upserts.

Queries run with ``trigger(availableNow=True)``: each call processes everything that has
landed since the last call and stops, which suits a scheduled run.
"""

from statmart.streaming.fetch_health import stream_fetch_failures

__all__ = [
    "stream_fetch_failures",
]
