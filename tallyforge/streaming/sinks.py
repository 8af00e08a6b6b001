"""Start, await and stop streaming queries, and read their published output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.session import (
    SHUFFLE_PARTITIONS_CONF,
    configured,
    is_local,
    get_shuffle_partitions,
)
from tallyforge.sources.topics import open_topic

POLL_SECONDS = 1


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, capped at one per core in local mode.

    Spark never coalesces state partitions, and each one requires a commit per batch.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    catch_up: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. With ``catch_up``, stop after processing all available data.

    The checkpoint path is the query name, so Spark rejects a second active query on the same checkpoint.
    """
    writer = stream.writeStream.queryName(checkpoint_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    if catch_up:
        writer = writer.trigger(availableNow=True)
    with configured(
        stream.sparkSession,
        {SHUFFLE_PARTITIONS_CONF: str(_get_state_partition_count(stream.sparkSession))},
    ):
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def get_idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch key that stays the same when the batch is reprocessed after a restart."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:010d}"


def publish(
    stream: DataFrame,
    topic: str,
    checkpoint_dir: str,
    catch_up: bool = False,
    output_mode: str = "append",
    transform_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Publish rows as JSON messages, first applying ``transform_batch(batch_df, batch_id)`` if provided."""
    sink = open_topic(topic)
    sink.create(stream.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist so the source and state are read only once, even if the transform reuses the batch.
        batch_df.persist()
        try:
            sink.append(
                transform_batch(batch_df, batch_id) if transform_batch else batch_df,
                get_idempotency_key(batch_df, batch_id),
            )
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        stream, write_batch, checkpoint_dir, catch_up, output_mode
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest in order."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def read_published(spark: SparkSession, topic: str, schema: str) -> DataFrame:
    """Read all messages from a topic into a DataFrame."""
    return open_topic(topic).read(spark, schema)
