"""Live dashboard feed: per-minute payment counts for the last ten minutes and events from the last 30 seconds.

The latest event time seen serves as the current time and never decreases, so expired data is never needed again.
Each micro-batch can therefore be merged into a snapshot with a bounded time range, without dropping late events.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.functions.times import MINUTE, floor_time
from tallyforge.operators.reshape import fill_time_gaps
from tallyforge.sources import schemas
from tallyforge.sources.folders import find_latest_complete_subdirectory
from tallyforge.sources.payments import (
    PARTITION_COLUMN,
    get_latest_event_time,
    filter_since,
    stream_payments,
    drop_end_of_stream_marker,
)
from tallyforge.sources.tables import read_table, write_table
from tallyforge.streaming.sinks import await_queries, start_foreach_batch
from tallyforge.workspace import materialize

HISTORY_WINDOW = timedelta(minutes=10)
RECENT_WINDOW = timedelta(seconds=30)
SNAPSHOTS_KEPT = 20
NO_SNAPSHOT = "none"
MINUTES_SCHEMA = """
    minute_start TIMESTAMP, transaction_count BIGINT, min_amount DOUBLE, max_amount DOUBLE, event_time TIMESTAMP
"""


@dataclass(frozen=True)
class Snapshot:
    """Dashboard state after a micro-batch. In ``minutes``, ``event_time`` is the latest event time in each minute."""

    minutes: DataFrame
    recent_events: DataFrame


def _snapshot_name(batch_id: int) -> str:
    """Return a batch's snapshot directory name. Names rotate to bound storage while giving readers time to finish."""
    return f"slot_{batch_id % SNAPSHOTS_KEPT}" if batch_id >= 0 else NO_SNAPSHOT


def read_snapshot(
    spark: SparkSession, output: str, name: str | None = None
) -> Snapshot:
    """Read the named snapshot, defaulting to the latest complete one. Return an empty snapshot if none exists."""
    name = (
        name
        or find_latest_complete_subdirectory(spark, f"{output}/minutes")
        or NO_SNAPSHOT
    )
    return Snapshot(
        read_table(spark, f"{output}/minutes/{name}", MINUTES_SCHEMA, missing_ok=True),
        read_table(
            spark,
            f"{output}/recent_events/{name}",
            schemas.PAYMENTS_SCHEMA,
            missing_ok=True,
        ),
    )


def update_snapshot(previous: Snapshot, payments: DataFrame) -> Snapshot:
    """Merge new payments into a snapshot."""
    new_metrics = payments.select(
        floor_time(F.col("event_time"), MINUTE).alias("minute_start"),
        F.lit(1).alias("transaction_count"),
        F.col("amount").alias("min_amount"),
        F.col("amount").alias("max_amount"),
        "event_time",
    )
    minutes = materialize(
        previous.minutes.unionByName(new_metrics)
        .groupBy("minute_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.max("event_time").alias("event_time"),
        )
    )
    latest_time = get_latest_event_time(minutes)
    in_window = F.col("minute_start") >= F.lit(latest_time - HISTORY_WINDOW)
    # If older minutes exist, add a placeholder row just before the window so that leading gaps are filled too.
    preceding_minute = floor_time(F.lit(latest_time - HISTORY_WINDOW - MINUTE), MINUTE)
    placeholder = (
        minutes.filter(~in_window)
        .limit(1)
        .select(preceding_minute.alias("minute_start"))
    )
    series = minutes.filter(in_window).unionByName(
        placeholder, allowMissingColumns=True
    )
    filled = (
        fill_time_gaps(series, "minute_start", MINUTE)
        .filter(in_window)
        .fillna({"transaction_count": 0})
    )
    return Snapshot(
        filled,
        filter_since(
            previous.recent_events.unionByName(payments), latest_time - RECENT_WINDOW
        ),
    )


def start_live_volume(
    payments: DataFrame, output: str, checkpoint: str, catch_up: bool = False
) -> StreamingQuery:
    """Write one snapshot per micro-batch. Each is derived from the previous batch's, so replays are idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = update_snapshot(
            read_snapshot(batch_df.sparkSession, output, _snapshot_name(batch_id - 1)),
            batch_df,
        )
        # Write the minutes table last because readers use it to discover complete snapshots.
        write_table(
            snapshot.recent_events, f"{output}/recent_events/{_snapshot_name(batch_id)}"
        )
        write_table(snapshot.minutes, f"{output}/minutes/{_snapshot_name(batch_id)}")

    return start_foreach_batch(
        drop_end_of_stream_marker(payments.drop(PARTITION_COLUMN)),
        process_batch,
        checkpoint,
        catch_up,
    )


def run_live_volume(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    catch_up: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Keep the live dashboard's per-minute counts and recent events up to date."""
    await_queries(
        [
            start_live_volume(
                stream_payments(spark, source, batch_limit),
                output,
                checkpoint,
                catch_up,
            )
        ]
    )


def get_minute_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the transaction count, recent event count and amount range for each minute."""
    minute = floor_time(F.col("event_time"), MINUTE).alias("minute_start")
    recent_counts = snapshot.recent_events.groupBy(minute).agg(
        F.count("*").alias("recent_count")
    )
    joined = snapshot.minutes.join(recent_counts, "minute_start", "left").fillna(
        {"recent_count": 0}
    )
    return joined.select(
        "minute_start", "transaction_count", "recent_count", "min_amount", "max_amount"
    )
