"""Temporal activity patterns by merchant category.

All reports derive from :func:`aggregate_hourly_activity`, whose output scales with the time span, not the payment count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.times import HOUR, WEEK, floor_time, utc_date, utc_hour
from tallyforge.operators.ordering import top_k

TEMPORAL_KEY = ["day_of_week", "hour", "merchant_category"]


class DaySegment(NamedTuple):
    start_hour: int
    end_hour: int
    name: str


# Six-hour segments of the day, with the labels used in the activity report.
DAY_SEGMENTS = (
    DaySegment(0, 6, "Late Night (12AM-6AM)"),
    DaySegment(6, 12, "Morning (6AM-12PM)"),
    DaySegment(12, 18, "Afternoon (12PM-6PM)"),
    DaySegment(18, 24, "Evening (6PM-12AM)"),
)


def aggregate_hourly_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, approved count and volume by UTC hour and merchant category."""
    return payments.groupBy(
        floor_time(F.col("event_time"), HOUR).alias("hour_start"), "merchant_category"
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("status") == "approved").alias("approved"),
        F.sum("amount").alias("volume"),
    )


def _payment_aggregates(
    count_alias: str, volume_alias: str, mean_alias: str
) -> list[Column]:
    return [
        F.sum("payments").alias(count_alias),
        F.sum("volume").alias(volume_alias),
        (F.sum("volume") / F.sum("payments")).alias(mean_alias),
    ]


def _hour() -> Column:
    return utc_hour(F.col("hour_start"))


def _time_of_day() -> Column:
    label = F.when(_hour().between(6, 11), "morning").when(
        _hour().between(12, 17), "afternoon"
    )
    return label.otherwise("evening/night").alias("time_of_day")


def temporal_patterns(activity: DataFrame) -> DataFrame:
    """Aggregate payment activity by day of week (Sunday is 1), hour and category."""
    weekday = F.dayofweek(utc_date(F.col("hour_start"))).alias("day_of_week")
    grouped = activity.groupBy(
        weekday, _hour().alias("hour"), "merchant_category", _time_of_day()
    )
    return grouped.agg(
        *_payment_aggregates("transaction_count", "total_volume", "avg_amount")
    )


def find_peak_times(patterns: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`temporal_patterns` by transaction count."""
    return top_k(
        patterns, [F.desc("transaction_count"), *TEMPORAL_KEY], k, rank="peak_rank"
    )


def summarize_by_time_of_day(activity: DataFrame) -> DataFrame:
    """Compute payment count and mean amount by category and time of day (morning, afternoon, evening/night)."""
    grouped = activity.groupBy(_time_of_day(), "merchant_category")
    return grouped.agg(
        *_payment_aggregates("transaction_count", "total_volume", "avg_amount")
    ).drop("total_volume")


def merchant_comparison(activity: DataFrame) -> DataFrame:
    """Compute payment count, volume, mean amount and approval rate by category."""
    return activity.groupBy("merchant_category").agg(
        *_payment_aggregates(
            "total_transactions", "total_volume", "avg_transaction_size"
        ),
        (F.sum("approved") / F.sum("payments")).alias("approval_rate"),
    )


def aggregate_category_activity(
    activity: DataFrame, segments: Sequence[DaySegment] = DAY_SEGMENTS
) -> DataFrame:
    """Aggregate payment activity by category and day segment. Segments are end-exclusive and may overlap."""
    segment_matches = [
        F.when(
            _hour().between(segment.start_hour, segment.end_hour - 1),
            F.struct(
                F.lit(segment.start_hour).alias("start_hour"),
                F.lit(segment.name).alias("time_segment"),
            ),
        )
        for segment in segments
    ]
    segmented = activity.select(
        "*", F.inline(F.array_compact(F.array(*segment_matches)))
    )
    return segmented.groupBy("merchant_category", "start_hour", "time_segment").agg(
        *_payment_aggregates("transaction_count", "total_amount", "avg_amount")
    )


def spending_trends(activity: DataFrame) -> DataFrame:
    """Compare each category's weekly volume with its previous week that had payments. Weeks start on Thursday."""
    weekly = activity.groupBy(
        floor_time(F.col("hour_start"), WEEK).alias("week_start"), "merchant_category"
    ).agg(
        F.sum("payments").alias("weekly_transactions"),
        F.sum("volume").alias("weekly_volume"),
    )
    previous_volume = F.lag("weekly_volume").over(
        Window.partitionBy("merchant_category").orderBy("week_start")
    )
    volume_change = F.col("weekly_volume") - F.col("previous_week_volume")
    return weekly.withColumn("previous_week_volume", previous_volume).withColumns(
        {
            "volume_change": volume_change,
            "is_increasing": F.coalesce(volume_change > 0, F.lit(False)),
        }
    )
