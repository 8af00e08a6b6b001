"""Watermarks and end-of-stream handling for payment streams.

A window is emitted once, when the watermark passes it, so the last windows of a finite stream would never be
emitted. An end-of-stream marker, a message with a far-future timestamp, flushes them and is excluded from results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.payments import END_OF_STREAM_TIME, drop_end_of_stream_marker
from tallyforge.sources.topics import open_topic

LIVE_LATENESS = "2 minutes"
# No event is ever this late, so windows stay open until the stream is closed.
UNBOUNDED_LATENESS = "365000 days"


def close_topic(spark: SparkSession, topic: str) -> None:
    """Append the end-of-stream marker to a topic. Windowed outputs treat all subsequent events as late."""
    open_topic(topic).append(
        spark.range(0, 1, 1, 1).select(F.lit(END_OF_STREAM_TIME).alias("timestamp")),
        "closed",
    )


def apply_watermark(payments: DataFrame, lateness: str = LIVE_LATENESS) -> DataFrame:
    """Apply an event-time watermark with a delay of ``lateness``, then drop the end-of-stream marker."""
    return drop_end_of_stream_marker(payments.withWatermark("event_time", lateness))
