"""Validate raw payment messages and route each to exactly one of three topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.sources.topics import open_topic
from tallyforge.streaming.sinks import (
    get_idempotency_key,
    read_published,
    await_queries,
    start_foreach_batch,
)
from tallyforge.streaming.validation import ERROR, MALFORMED, VALID, route_messages
from tallyforge.workspace import spread

ROUTE_TOPICS = {
    VALID: "valid_transactions",
    ERROR: "error_logs",
    MALFORMED: "quarantine",
}

# Columns published for each route. Every message also includes source metadata from the raw topic.
SOURCE_METADATA_COLUMNS = ("msg_offset", "received_at")
ROUTE_SELECT_EXPRS = {
    VALID: ("payment.*",),
    ERROR: ("payment.transaction_id", "errors", "payment AS original_data"),
    MALFORMED: ("reason", "msg_key", "payload"),
}


def start_ingestion(
    spark: SparkSession,
    source: str,
    outputs: str,
    checkpoint: str,
    catch_up: bool = False,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Start validating ``source`` from its earliest message, or resume from ``checkpoint``."""
    sinks = {
        route: open_topic(f"{outputs}/{name}") for route, name in ROUTE_TOPICS.items()
    }
    for sink in sinks.values():
        sink.create(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed = route_messages(spread(batch_df))
        routed = routed.withColumn(
            "payload", F.when(F.col("route") == MALFORMED, F.col("payload"))
        ).persist()
        try:
            for route, sink in sinks.items():
                messages = routed.filter(F.col("route") == route).selectExpr(
                    *ROUTE_SELECT_EXPRS[route], *SOURCE_METADATA_COLUMNS
                )
                sink.append(messages, get_idempotency_key(batch_df, batch_id))
        finally:
            routed.unpersist()

    return start_foreach_batch(
        open_topic(source).stream(spark, batch_limit),
        process_batch,
        checkpoint,
        catch_up,
    )


def run_ingestion(
    spark: SparkSession,
    source: str,
    outputs: str,
    checkpoint: str,
    catch_up: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Validate raw payment messages into valid_transactions, error_logs and quarantine."""
    await_queries(
        [start_ingestion(spark, source, outputs, checkpoint, catch_up, batch_limit)]
    )


def read_routed_messages(
    spark: SparkSession, outputs: str, fields_ddl: str
) -> DataFrame:
    """Read the ``route``, source metadata and ``fields_ddl`` columns of every routed message.

    End-of-stream markers have no source metadata and are dropped.
    """
    schema = f"msg_offset BIGINT, received_at TIMESTAMP, {fields_ddl}"
    messages_by_route = {
        route: read_published(spark, f"{outputs}/{name}", schema)
        for route, name in ROUTE_TOPICS.items()
    }
    return union_with_source_tag(messages_by_route, "route").dropna(
        subset="received_at"
    )
