"""Replay stored payments to a topic in batches to run a monitor on historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.session import get_shuffle_partitions
from tallyforge.sources.folders import move, list_subdirectories
from tallyforge.sources.payments import to_payloads
from tallyforge.sources.tables import JSON_OPTIONS
from tallyforge.streaming.lateness import close_topic
from tallyforge.workspace import new_scratch_dir

ROWS_PER_TASK = 50_000
ROWS_PER_FILE = 12_500


def assign_event_time_batches(
    payments: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a ``batch`` ID in event-time order. Each batch has about ``rows_per_task`` rows per shuffle partition.

    Replaying in this order produces no late events, so monitor state is bounded by one batch regardless of history size.
    """
    partitioned_payments = payments.repartitionByRange(
        max(math.ceil(payments.count() / rows_per_task), 1), "event_time"
    )
    return partitioned_payments.withColumn(
        "batch",
        F.floor(F.spark_partition_id() / get_shuffle_partitions(payments.sparkSession)),
    )


def replay_batches(
    batched_payments: DataFrame,
    topic: str,
    queries: Sequence[StreamingQuery],
    close: bool = True,
    before_batch: Callable[[int], None] | None = None,
) -> list[int]:
    """Publish payments one ``batch`` at a time, waiting for ``queries`` to process each, then stop the queries.

    ``topic`` must be a file-based topic under the shared directory. If ``close`` is set, the last batch closes the
    topic. Returns the replayed batch IDs.
    """
    spark = batched_payments.sparkSession
    staging_dir = new_scratch_dir(spark, "waiting")
    try:
        # Gzip files are not splittable, so limit the number of rows per file.
        writer = to_payloads(batched_payments).write.options(
            **JSON_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.partitionBy("batch").json(staging_dir, compression="gzip")
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in list_subdirectories(spark, staging_dir)
        )
        if close and batch_ids:
            close_topic(spark, f"{staging_dir}/batch={batch_ids[-1]}")
        for batch_id in batch_ids:
            if before_batch:
                before_batch(batch_id)
            move(
                spark, f"{staging_dir}/batch={batch_id}", f"{topic}/replayed-{batch_id}"
            )
            # Wait twice: the first call can return early if an in-flight trigger found no new data.
            for query in [*queries, *queries]:
                query.processAllAvailable()
        return batch_ids
    finally:
        for query in queries:
            query.stop()
