"""Customer spending profiles, segmentation and activity trends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.times import HOUR, floor_time, utc_date

CUSTOMER_TYPES = ("individual", "business", "CIP")


def earliest(column: str) -> Column:
    """Return ``column`` from the earliest payment in each group, for attributes that vary between payments."""
    return F.min(F.struct("event_time", "transaction_id", column))[column].alias(column)


def customer_profiles(payments: DataFrame) -> DataFrame:
    """Compute per-customer spending statistics, used as the baseline for fraud detection."""
    return payments.groupBy("customer_id").agg(
        F.count("*").alias("total_transactions"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.stddev_samp("amount").alias("stddev_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.min("amount").alias("min_transaction_amount"),
        earliest("customer_type"),
    )


def customer_segments(
    payments: DataFrame,
    as_of: datetime,
    frequency_threshold: int = 50,
    spend_threshold: float = 5_000_000,
    active_days: int = 7,
) -> DataFrame:
    """Assign each customer to the first matching segment: High Frequency, High Value, Active or Standard."""
    customer_stats = payments.groupBy("customer_id").agg(
        F.count("*").alias("transaction_frequency"),
        F.sum("amount").alias("total_spent"),
        F.avg("amount").alias("avg_transaction_size"),
        F.datediff(utc_date(F.lit(as_of)), utc_date(F.max("event_time"))).alias(
            "days_since_last_purchase"
        ),
    )
    segment = (
        F.when(F.col("transaction_frequency") > frequency_threshold, "High Frequency")
        .when(F.col("total_spent") > spend_threshold, "High Value")
        .when(F.col("days_since_last_purchase") < active_days, "Active")
        .otherwise("Standard")
    )
    return customer_stats.withColumn("segment", segment)


def weekly_customer_segments(payments: DataFrame, iso_year: bool = False) -> DataFrame:
    """Aggregate distinct customers and volume by ISO week and customer type.

    The week is paired with the calendar year, so 30 December 2024 is in ``2024-1``; with ``iso_year`` it is
    in ``2025-1``.
    """
    event_date = utc_date(F.col("event_time"))
    year = (
        F.extract(F.lit("YEAROFWEEK"), event_date) if iso_year else F.year(event_date)
    )
    weekly_totals = payments.groupBy(
        year.alias("year"), F.weekofyear(event_date).alias("week_num"), "customer_type"
    ).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("amount").alias("weekly_volume"),
    )
    week_label = F.concat_ws("-", "year", "week_num").alias("week")
    return weekly_totals.select(
        "year",
        "week_num",
        "customer_type",
        week_label,
        "unique_customers",
        "weekly_volume",
    )


def hourly_customer_trend(payments: DataFrame) -> DataFrame:
    """Count payments per hour and known customer type, including zero counts; hours with no payments are omitted."""
    type_counts = [
        F.count_if(F.trim("customer_type") == customer_type).alias(customer_type)
        for customer_type in CUSTOMER_TYPES
    ]
    hourly_counts = payments.groupBy(
        floor_time(F.col("event_time"), HOUR).alias("hour_start")
    ).agg(*type_counts)
    return hourly_counts.unpivot(
        "hour_start", list(CUSTOMER_TYPES), "customer_type", "transaction_count"
    )
