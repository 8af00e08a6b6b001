"""Three fraud detectors and the alert stream that combines them.

Velocity and impossible-travel checks compare a customer's consecutive payments, which may arrive out of order. The
stream therefore buffers payments in overlapping event-time windows, called spans, and the detectors run on each span
once it closes. Each state row holds one payment in one span, so hot customers cause neither large state values nor
skewed partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.geo import great_circle_km
from tallyforge.functions.times import MINUTE, seconds_between
from tallyforge.operators.ordering import with_previous
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.operators.skew import (
    fits_broadcast,
    find_hot_keys_from_totals,
    lookup_join,
)
from tallyforge.workspace import materialize

# Payment fields included in an alert. Time and ID come first because they determine the sort order of events.
EVIDENCE_COLUMNS = ("event_time", "transaction_id", "merchant_id", "amount", "location")
PROFILE_METRIC_COLUMNS = (
    "avg_transaction_amount",
    "stddev_transaction_amount",
    "total_transactions",
)
AMOUNT_FACTOR = 10.0
VELOCITY_WINDOW = 2 * MINUTE
VELOCITY_SLIDE = MINUTE / 2
VELOCITY_LIMIT = 5
TRAVEL_TIME, TRAVEL_KM = 5 * MINUTE, 50.0


def _format_duration(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"


def _aggregate_payment_windows(
    payments: DataFrame, lookback: timedelta, stride: timedelta
) -> DataFrame:
    """Return the distinct payments in each span, with their occurrence count in ``copies``.

    A span emits alerts for ``own_start`` to ``own_end`` and includes the preceding ``lookback`` period as context.
    """
    span = F.window(
        "event_time", _format_duration(lookback + stride), _format_duration(stride)
    )
    # Spark allows only one event-time column in a state key, so nest the payment's event time in a struct.
    payment_counts = payments.groupBy(
        span, "customer_id", F.struct(*EVIDENCE_COLUMNS).alias("event")
    ).agg(F.count("*").alias("copies"))
    bounds = (F.col("window.start") + F.lit(lookback)).alias("own_start"), F.col(
        "window.end"
    ).alias("own_end")
    return payment_counts.select(*bounds, "customer_id", "event", "copies")


def _explode_duplicates(spans: DataFrame) -> DataFrame:
    return spans.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _filter_repeat_customers(spans: DataFrame, threshold: int) -> DataFrame:
    """Prefilter to customers with more than ``threshold`` payments in a span, since no others can raise an alert.

    This reduces the data shuffled later. The filter is skipped if the matching keys are too large to broadcast.
    """
    join_key = F.xxhash64("own_start", "customer_id")
    totals = spans.groupBy(join_key.alias("visit")).agg(
        F.sum("copies").alias("payments")
    )
    candidate_keys = materialize(
        totals.filter(F.col("payments") > threshold).select("visit")
    )
    return (
        spans.join(F.broadcast(candidate_keys), join_key == F.col("visit"), "left_semi")
        if fits_broadcast(candidate_keys)
        else spans
    )


def velocity_spans(
    payments: DataFrame,
    size: timedelta = VELOCITY_WINDOW,
    slide: timedelta = VELOCITY_SLIDE,
    windows_per_span: int = 4,
) -> DataFrame:
    """Group payments into spans for the velocity check.

    A span closes with its last window, so one window per span gives the lowest alert latency but the most state.
    """
    return _aggregate_payment_windows(payments, size - slide, windows_per_span * slide)


def travel_spans(payments: DataFrame, within: timedelta = TRAVEL_TIME) -> DataFrame:
    return _aggregate_payment_windows(payments, within, within)


def velocity_in_spans(
    spans: DataFrame,
    size: timedelta = VELOCITY_WINDOW,
    slide: timedelta = VELOCITY_SLIDE,
    limit: int = VELOCITY_LIMIT,
) -> DataFrame:
    """Return a velocity alert for each customer with more than ``limit`` payments in a window ending in a span."""
    events = _explode_duplicates(_filter_repeat_customers(spans, limit)).withColumn(
        "event_time", F.col("event.event_time")
    )
    windows = events.withColumn(
        "window",
        F.window("event_time", _format_duration(size), _format_duration(slide)),
    )
    span_windows = windows.filter("window.end > own_start AND window.end <= own_end")
    customer_windows = span_windows.groupBy("window", "customer_id").agg(
        F.sort_array(F.collect_list("event")).alias("transactions")
    )
    count = F.array_size("transactions").cast("bigint")
    message = f"Customer %s made %d transactions in {size / MINUTE:g} minutes (threshold: {limit})"
    return customer_windows.filter(count > limit).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "customer_id",
        "transactions",
        count.alias("transaction_count"),
        F.format_string(message, "customer_id", count).alias("fraud_description"),
    )


def travel_in_spans(
    spans: DataFrame, km: float = TRAVEL_KM, within: timedelta = TRAVEL_TIME
) -> DataFrame:
    """Return impossible-travel alerts for each span, excluding its lookback. Hot customers are split across tasks."""
    geolocated = spans.filter(
        "event.location.lat IS NOT NULL AND event.location.lng IS NOT NULL"
    )
    payment_pairs = with_previous(
        _filter_repeat_customers(geolocated, 1), ["own_start", "customer_id"], "event"
    ).withColumns(
        {
            "seconds_apart": seconds_between(
                F.col("previous.event_time"), F.col("event.event_time")
            ),
            "distance_km": great_circle_km(
                F.col("previous.location"), F.col("event.location")
            ),
        }
    )
    is_impossible_travel = (F.col("seconds_apart") <= within.total_seconds()) & (
        F.col("distance_km") > km
    )
    message = f"Customer %s made transactions %.2f km apart within {within / MINUTE:g} minutes"
    return payment_pairs.filter(
        is_impossible_travel & (F.col("event.event_time") >= F.col("own_start"))
    ).select(
        "event.transaction_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        "customer_id",
        "event.event_time",
        "seconds_apart",
        "distance_km",
        F.format_string(message, "customer_id", "distance_km").alias(
            "fraud_description"
        ),
        F.array("previous", "event").alias("transactions"),
    )


def velocity_alerts(
    payments: DataFrame,
    size: timedelta = VELOCITY_WINDOW,
    slide: timedelta = VELOCITY_SLIDE,
    limit: int = VELOCITY_LIMIT,
    windows_per_span: int = 4,
) -> DataFrame:
    """Return one alert per customer and window with more than ``limit`` payments, for batch input."""
    return velocity_in_spans(
        velocity_spans(payments, size, slide, windows_per_span), size, slide, limit
    )


def geo_alerts(
    payments: DataFrame, km: float = TRAVEL_KM, within: timedelta = TRAVEL_TIME
) -> DataFrame:
    """Return impossible-travel alerts for batch input.

    A payment is flagged if it is more than ``km`` from the customer's previous one and at most ``within`` after it.
    """
    return travel_in_spans(travel_spans(payments, within), km, within)


def join_profiles(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join customer profiles onto payments, using the profiles' transaction counts to identify hot keys."""
    hot_keys = find_hot_keys_from_totals(
        profiles, ["customer_id"], "total_transactions"
    )
    return lookup_join(
        payments,
        profiles.select("customer_id", *PROFILE_METRIC_COLUMNS),
        ["customer_id"],
        hot=hot_keys,
    )


def is_unusual_amount(factor: float = AMOUNT_FACTOR) -> Column:
    """Check whether a :func:`join_profiles` row exceeds ``factor`` times its mean amount; null without a profile."""
    return F.col("amount") > factor * F.col("avg_transaction_amount")


def amount_alerts(
    payments: DataFrame, profiles: DataFrame, factor: float = AMOUNT_FACTOR
) -> DataFrame:
    """Return one alert for each payment above ``factor`` times the customer's mean amount."""
    anomalies = join_profiles(payments, profiles).filter(is_unusual_amount(factor))
    message = f"Customer %s made transaction of %.2f which is >{factor * 100:g}%% of their average (%.2f)"
    return anomalies.select(
        "transaction_id",
        "customer_id",
        "event_time",
        "amount",
        *PROFILE_METRIC_COLUMNS,
        F.format_string(
            message, "customer_id", "amount", "avg_transaction_amount"
        ).alias("fraud_description"),
        F.array(F.struct(*EVIDENCE_COLUMNS)).alias("transactions"),
    )


def alerts_in_spans(spans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run all three detectors on :func:`travel_spans` output and union their alerts, adding a detection timestamp."""
    payments = _explode_duplicates(
        spans.filter("event.event_time >= own_start")
    ).select("customer_id", "event.*")

    def select_alert_columns(alerts: DataFrame, alert_time: Column) -> DataFrame:
        return alerts.select(
            "customer_id",
            alert_time.alias("alert_time"),
            "fraud_description",
            "transactions",
        )

    alerts_by_type = {
        "VELOCITY_CHECK": select_alert_columns(
            velocity_in_spans(spans), F.col("window_end")
        ),
        "GEO_IMPOSSIBILITY": select_alert_columns(
            travel_in_spans(spans), F.col("event_time")
        ),
        "AMOUNT_ANOMALY": select_alert_columns(
            amount_alerts(payments, profiles), F.col("event_time")
        ),
    }
    return union_with_source_tag(alerts_by_type, "fraud_type").withColumn(
        "fraud_timestamp", F.current_timestamp()
    )


def fraud_alerts(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the alerts that the monitor's fraud feed would publish, for batch input."""
    return alerts_in_spans(travel_spans(payments), profiles)
