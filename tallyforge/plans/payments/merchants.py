"""Merchant rollups and transaction spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.times import HOUR, floor_time, utc_date

MERCHANT_KEY = ["merchant_id", "merchant_category"]


def aggregate_merchant_daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by UTC date, merchant and category as input to the daily and monthly rollups."""
    return payments.groupBy(
        utc_date(F.col("event_time")).alias("day"), *MERCHANT_KEY
    ).agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("volume"),
        F.sum("commission_amount").alias("commission"),
    )


def daily_merchant_summary(daily_totals: DataFrame) -> DataFrame:
    """Return transaction count, volume and average amount per day, merchant and category."""
    return daily_totals.select(
        F.col("day").cast("string").alias("event_date"),
        *MERCHANT_KEY,
        F.col("payments").alias("transaction_count"),
        F.col("volume").alias("daily_volume"),
        (F.col("volume") / F.col("payments")).alias("avg_transaction_amount"),
    )


def aggregate_monthly_commissions(daily_totals: DataFrame) -> DataFrame:
    """Compute total commission, average commission and commission-to-volume ratio per month and category."""
    total_commission = F.sum("commission")
    return daily_totals.groupBy(
        F.date_format("day", "yyyy-MM").alias("month"), "merchant_category"
    ).agg(
        total_commission.alias("total_commission"),
        (total_commission / F.sum("payments")).alias("avg_commission"),
        F.try_divide(total_commission, F.sum("volume")).alias("commission_ratio"),
    )


def detect_transaction_spikes(
    payments: DataFrame, lookback: int = 24, z_threshold: float = 3, min_mean: float = 5
) -> DataFrame:
    """Find merchants whose hourly count has a z-score above ``z_threshold`` against their previous ``lookback`` counts.

    Counts are per category and hour, and the z-score uses the sample standard deviation. No spike is flagged when
    the baseline mean is at most ``min_mean``. The window runs over hourly counts, so partition size depends on the
    time span rather than on a merchant's transaction count.
    """
    hourly_counts = payments.groupBy(
        *MERCHANT_KEY, floor_time(F.col("event_time"), HOUR).alias("hour")
    ).count()
    baseline_window = (
        Window.partitionBy("merchant_id")
        .orderBy("hour", "merchant_category")
        .rowsBetween(-lookback, -1)
    )
    count = F.col("count").cast("double")
    n, total, sum_squares = (
        agg.over(baseline_window)
        for agg in (F.count("*"), F.sum(count), F.sum(count * count))
    )
    # Square and cross-multiply the z-score test to use whole numbers, avoiding rounding errors at the threshold.
    excess = n * count - total
    is_outlier = (excess > 0) & (
        excess * excess * (n - 1)
        > z_threshold**2 * n * (n * sum_squares - total * total)
    )
    spikes = hourly_counts.withColumn(
        "is_spike", (n >= 2) & (total > min_mean * n) & is_outlier
    ).filter("is_spike")
    return spikes.groupBy(*MERCHANT_KEY).agg(
        F.count("*").alias("spike_count"),
        F.max("count").alias("peak_volume"),
        F.avg("count").alias("avg_normal_volume"),
        F.max("hour").alias("last_spike_time"),
    )
