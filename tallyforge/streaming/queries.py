"""Run streaming jobs to completion on historical data and return their published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.functions.times import utc_date
from tallyforge.operators.ordering import with_position
from tallyforge.plans.payments.customers import customer_profiles
from tallyforge.plans.payments.end_to_end import run_end_to_end
from tallyforge.plans.payments.jobs import load_archive
from tallyforge.sources import schemas
from tallyforge.sources.payments import read_archive
from tallyforge.sources.tables import (
    load_table,
    read_table,
    stream_table,
    table_path,
    write_table,
)
from tallyforge.streaming import live_volume, metrics
from tallyforge.streaming.ingestion import (
    ROUTE_TOPICS,
    read_routed_messages,
    run_ingestion,
)
from tallyforge.streaming.monitor import (
    FEEDS,
    DEFAULT_FEEDS,
    read_category_metrics,
    start_monitor,
)
from tallyforge.streaming.replay import assign_event_time_batches, replay_batches
from tallyforge.streaming.sinks import read_published, await_queries
from tallyforge.streaming.validation import MALFORMED, VALID, route_messages
from tallyforge.workspace import materialize, new_scratch_dir

WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP"
PAYMENT_SCHEMA = (
    "transaction_id STRING, customer_id STRING, event_time TIMESTAMP, amount DOUBLE"
)
PROFILE_SCHEMA = "avg_transaction_amount DOUBLE, stddev_transaction_amount DOUBLE, total_transactions BIGINT"
TRANSACTION_IDS_SCHEMA = "transactions ARRAY<STRUCT<transaction_id: STRING>>"
ARRIVAL_BATCHES = 10


def _start_monitor_in_dir(
    spark: SparkSession, work_dir: str, feeds: str, **options: object
) -> list[StreamingQuery]:
    return start_monitor(
        spark,
        f"{work_dir}/valid",
        f"{work_dir}/profiles",
        work_dir,
        f"{work_dir}/state",
        feeds=feeds,
        **options,
    )


def _replay_payment_history(spark: SparkSession, data_dir: str, feeds: str) -> str:
    """Replay all stored payments through the monitor and return the directory containing its topics."""
    work_dir = new_scratch_dir(spark, "monitor")
    payments = load_table(spark, data_dir, "payments")
    if any(FEEDS[name].uses_profiles for name in feeds.split(",")):
        customer_profiles(payments).write.parquet(f"{work_dir}/profiles")
    replay_batches(
        assign_event_time_batches(payments),
        f"{work_dir}/valid",
        _start_monitor_in_dir(spark, work_dir, feeds),
    )
    return work_dir


def _replay_and_read_feed(
    spark: SparkSession, data_dir: str, feed: str, schema: str
) -> DataFrame:
    return read_published(
        spark, f"{_replay_payment_history(spark, data_dir, feed)}/{feed}", schema
    )


def payment_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and business rule violations for each raw message."""
    work_dir = new_scratch_dir(spark, "ingestion")
    run_ingestion(
        spark,
        table_path(data_dir, "payment_messages"),
        work_dir,
        f"{work_dir}/checkpoint",
        catch_up=True,
    )
    routed_messages = read_routed_messages(
        spark, work_dir, "transaction_id STRING, errors ARRAY<STRING>"
    )
    errors = F.when(F.col("route") != MALFORMED, F.concat_ws(",", "errors"))
    return routed_messages.select(
        "msg_offset", "transaction_id", "route", errors.alias("errors")
    )


def payment_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw messages, archive the valid ones and return the archive with nested fields flattened."""
    work_dir = new_scratch_dir(spark, "archive_load")
    run_ingestion(
        spark,
        table_path(data_dir, "payment_messages"),
        work_dir,
        f"{work_dir}/checkpoint",
        catch_up=True,
    )
    load_archive(spark, f"{work_dir}/{ROUTE_TOPICS[VALID]}", f"{work_dir}/archive")
    archive = read_archive(spark, f"{work_dir}/archive")
    return archive.select(
        *[
            f"{name}.*" if name in ("location", "device_info") else name
            for name in archive.columns
        ]
    )


def payments_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily reconciliation: message counts per route and totals for valid payments."""
    output_dir = new_scratch_dir(spark, "payments")
    run_end_to_end(spark, table_path(data_dir, "payment_messages"), output_dir)
    return read_table(spark, f"{output_dir}/reconciliation")


def commission_by_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commission by type over one-minute windows sliding every 20 seconds."""
    schema = f"{WINDOW_SCHEMA}, commission_type STRING, total_commission_by_type DOUBLE, transaction_count BIGINT"
    return _replay_and_read_feed(spark, data_dir, "commission_by_type", schema)


def top_commission_merchants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by commission per five-minute window, and the top ten totals overall."""
    schema = f"{WINDOW_SCHEMA}, rank INT, merchant_id STRING, total_commission DOUBLE, transaction_count BIGINT"
    return metrics.with_overall_rank(
        _replay_and_read_feed(spark, data_dir, "top_commission_merchants", schema)
    )


def velocity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers with more than five payments within two minutes."""
    schema = f"{WINDOW_SCHEMA}, customer_id STRING, transaction_count BIGINT, fraud_description STRING, {TRANSACTION_IDS_SCHEMA}"
    alerts = _replay_and_read_feed(spark, data_dir, "velocity_alerts", schema)
    transaction_ids = F.col("transactions.transaction_id").alias("transaction_ids")
    return alerts.select(
        "window_start",
        "window_end",
        "customer_id",
        "transaction_count",
        transaction_ids,
        "fraud_description",
    )


def geo_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payments over 50 km from the customer's previous payment and within five minutes of it."""
    pair_schema = "transaction_id STRING, previous_transaction_id STRING, customer_id STRING, event_time TIMESTAMP"
    schema = f"{pair_schema}, seconds_apart DOUBLE, distance_km DOUBLE, fraud_description STRING"
    return _replay_and_read_feed(spark, data_dir, "geo_alerts", schema)


def amount_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payments above ten times the mean amount in the customer's stored profile."""
    return _replay_and_read_feed(
        spark,
        data_dir,
        "amount_alerts",
        f"{PAYMENT_SCHEMA}, {PROFILE_SCHEMA}, fraud_description STRING",
    )


def fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity, impossible-travel and amount alerts as a single feed."""
    schema = f"fraud_type STRING, customer_id STRING, alert_time TIMESTAMP, fraud_description STRING, {TRANSACTION_IDS_SCHEMA}"
    alerts = _replay_and_read_feed(spark, data_dir, "fraud_alerts", schema)
    transaction_ids = F.sort_array("transactions.transaction_id").alias(
        "transaction_ids"
    )
    return alerts.select(
        "fraud_type", "customer_id", "alert_time", transaction_ids, "fraud_description"
    )


def live_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute payment volume for the last ten minutes, as shown on the live dashboard."""
    work_dir = new_scratch_dir(spark, "live_volume")
    payments = stream_table(
        spark, table_path(data_dir, "payments"), schemas.PAYMENTS_SCHEMA
    )
    await_queries(
        [
            live_volume.start_live_volume(
                payments, work_dir, f"{work_dir}/checkpoint", catch_up=True
            )
        ]
    )
    return live_volume.get_minute_metrics(live_volume.read_snapshot(spark, work_dir))


def realtime_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor with its five default feeds and return sliding-window metrics per merchant category."""
    return read_category_metrics(
        spark, _replay_payment_history(spark, data_dir, DEFAULT_FEEDS)
    )


def profile_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount alerts from a monitor that keeps running while profiles are rebuilt every Monday."""
    work_dir = new_scratch_dir(spark, "monitor")
    event_date = utc_date(F.col("event_time"))
    week_start = F.date_sub(event_date, F.weekday(event_date))
    weekly_batches = load_table(spark, data_dir, "payments").withColumn(
        "batch", F.unix_date(week_start)
    )

    def rebuild_profiles(batch_id: int) -> None:
        prior_payments = weekly_batches.filter(F.col("batch") < batch_id)
        if not prior_payments.isEmpty():
            write_table(customer_profiles(prior_payments), f"{work_dir}/profiles")

    replay_batches(
        weekly_batches,
        f"{work_dir}/valid",
        _start_monitor_in_dir(spark, work_dir, "amount_alerts"),
        close=False,
        before_batch=rebuild_profiles,
    )
    alerts = read_published(
        spark,
        f"{work_dir}/amount_alerts",
        f"{PAYMENT_SCHEMA}, profile_as_of DATE, {PROFILE_SCHEMA}",
    )
    return alerts.withColumn("profile_as_of", week_start)


def running_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid messages in ten batches and return every update to the sliding-window category metrics."""
    work_dir = new_scratch_dir(spark, "monitor")
    routed_messages = route_messages(load_table(spark, data_dir, "payment_messages"))
    valid_messages = materialize(
        routed_messages.filter(F.col("route") == VALID).select(
            "payment", "received_at", "msg_offset"
        )
    )
    batch_id = F.expr(f"position * {ARRIVAL_BATCHES} DIV group_size").alias("batch")
    batched_payments = with_position(
        valid_messages, [], ["received_at", "msg_offset"]
    ).select("payment.*", batch_id)
    # Validation rejects events more than a day old, so 25 hours of allowed lateness is enough.
    queries = _start_monitor_in_dir(
        spark,
        work_dir,
        "insights,commission_ratio",
        lateness="25 hours",
        running_values=True,
    )
    replayed_batch_ids = F.lit(
        replay_batches(batched_payments, f"{work_dir}/valid", queries, close=False)
    ).cast("array<int>")
    return read_category_metrics(spark, work_dir, running_values=True).withColumn(
        "batch", F.get(replayed_batch_ids, "batch")
    )
