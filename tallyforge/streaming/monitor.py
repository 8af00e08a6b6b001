"""Live monitor that publishes several independently restartable feeds from one payment stream."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.session import configured
from tallyforge.sources.payments import stream_payments
from tallyforge.streaming import fraud, metrics
from tallyforge.streaming.lateness import LIVE_LATENESS, apply_watermark
from tallyforge.streaming.profiles import ProfileCache
from tallyforge.streaming.sinks import publish, read_published, await_queries


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Feed(NamedTuple):
    """An output feed's streaming transformation, final per-micro-batch transformation and watermark delay."""

    compute: Callable[[DataFrame], DataFrame]
    finish: Callable[..., DataFrame] = _identity
    lateness: str = LIVE_LATENESS
    uses_profiles: bool = False
    has_running_values: bool = False


MERCHANT_FEED = "top_commission_merchants"
FEEDS = {
    "fraud_alerts": Feed(fraud.travel_spans, fraud.alerts_in_spans, uses_profiles=True),
    "insights": Feed(metrics.category_insights, has_running_values=True),
    "commission_by_type": Feed(metrics.commission_by_type, has_running_values=True),
    "commission_ratio": Feed(metrics.commission_ratio, has_running_values=True),
    MERCHANT_FEED: Feed(
        metrics.merchant_commissions,
        metrics.rank_merchants,
        "10 minutes",
        has_running_values=True,
    ),
    "velocity_alerts": Feed(fraud.velocity_spans, fraud.velocity_in_spans),
    "geo_alerts": Feed(fraud.travel_spans, fraud.travel_in_spans),
    "amount_alerts": Feed(_identity, fraud.amount_alerts, uses_profiles=True),
}
# The individual detector feeds have more detail and lower latency, but fraud_alerts already includes their alerts.
DEFAULT_FEEDS = (
    "fraud_alerts,insights,commission_by_type,commission_ratio,top_commission_merchants"
)


def start_monitor(
    spark: SparkSession,
    source: str,
    profiles: str,
    outputs: str,
    checkpoints: str,
    lateness: str | None = None,
    catch_up: bool = False,
    batch_limit: int | None = None,
    feeds: str = DEFAULT_FEEDS,
    running_values: bool = False,
) -> list[StreamingQuery]:
    """Start the feeds for :func:`run_monitor`. If one fails to start, stop those already running."""
    payments = stream_payments(spark, source, batch_limit)

    def start_feed(name: str) -> StreamingQuery:
        feed = FEEDS[name]
        profile_cache = ProfileCache(spark, profiles)
        checkpoint = f"{checkpoints}/{name}"
        watermark_delay = lateness or feed.lateness
        is_update_mode = running_values and feed.has_running_values

        def transform_batch(rows: DataFrame, batch_id: int) -> DataFrame:
            if is_update_mode and name == MERCHANT_FEED:
                rows = metrics.update_window_totals(
                    rows, batch_id, f"{checkpoint}/open_windows", watermark_delay
                )
            result = (
                feed.finish(rows, profile_cache.current())
                if feed.uses_profiles
                else feed.finish(rows)
            )
            return (
                result.withColumn("batch", F.lit(batch_id))
                if is_update_mode
                else result
            )

        stream = feed.compute(apply_watermark(payments, watermark_delay))
        output_mode = "update" if is_update_mode else "append"
        # No-data micro-batches close windows but cannot change a running aggregate.
        with configured(
            spark,
            {"spark.sql.streaming.noDataMicroBatches.enabled": str(not is_update_mode)},
        ):
            return publish(
                stream,
                f"{outputs}/{name}",
                checkpoint,
                catch_up,
                output_mode,
                transform_batch,
            )

    queries = []
    with ExitStack() as on_failure:
        for name in feeds.split(","):
            queries.append(start_feed(name))
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def run_monitor(
    spark: SparkSession,
    source: str,
    profiles: str,
    outputs: str,
    checkpoints: str,
    lateness: str | None = None,
    catch_up: bool = False,
    batch_limit: int | None = None,
    feeds: str = DEFAULT_FEEDS,
    running_values: bool = False,
) -> None:
    """Publish fraud alerts, category insights and three commission feeds from the valid payment topic.

    ``feeds`` is a comma-separated list; each feed has a topic under ``outputs`` and a checkpoint of the same name.
    The watermark delay is two minutes, or ten for the merchant ranking; ``lateness`` overrides both. Every batch uses
    the latest complete ``profiles``. A window is published once, when it closes. With ``running_values``, metric
    windows are published on every update, with the batch ID in the ``batch`` column.
    """
    locations = source, profiles, outputs, checkpoints
    await_queries(
        start_monitor(
            spark, *locations, lateness, catch_up, batch_limit, feeds, running_values
        )
    )


def read_category_metrics(
    spark: SparkSession, outputs: str, running_values: bool = False
) -> DataFrame:
    """Read the published insights and commission ratios, joined by window and category."""
    join_key_types = {"batch": "INT"} if running_values else {}
    join_key_types |= {
        "window_start": "TIMESTAMP",
        "window_end": "TIMESTAMP",
        "merchant_category": "STRING",
    }
    key_schema = ", ".join(map(" ".join, join_key_types.items()))
    insights_schema = f"{key_schema}, transaction_count BIGINT, avg_amount DOUBLE"
    commission_schema = f"{key_schema}, total_amount DOUBLE, total_commission DOUBLE, commission_ratio DOUBLE"
    insights = read_published(spark, f"{outputs}/insights", insights_schema)
    return insights.join(
        read_published(spark, f"{outputs}/commission_ratio", commission_schema),
        list(join_key_types),
    )
