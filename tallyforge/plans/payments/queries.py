"""Payment report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from tallyforge.operators.summaries import approximate_summary
from tallyforge.plans.payments import (
    commissions,
    customers,
    jobs,
    leaders,
    merchants,
    patterns,
    volume,
)
from tallyforge.sources.payments import (
    PARTITION_COLUMN,
    get_latest_event_time,
    read_archive,
    write_archive,
)
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all payments, expire those older than 24 hours, and return the retained rows."""
    archive_dir = new_scratch_dir(spark, "archive")
    write_archive(_load_payments(spark, data_dir), archive_dir)
    jobs.expire_archive(spark, archive_dir)
    return read_archive(spark, archive_dir).select(
        "transaction_id", "event_time", "amount", PARTITION_COLUMN
    )


def commission_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission and profit by merchant category and commission type, flagging the optimal type."""
    output_dir = new_scratch_dir(spark, "commissions")
    jobs.run_commission_reports(spark, table_path(data_dir, "payments"), output_dir)
    table_names = (
        "commission_efficiency",
        "commission_profitability",
        "optimal_commission_types",
    )
    return commissions.join_commission_reports(
        *[read_table(spark, f"{output_dir}/{name}") for name in table_names]
    )


def transaction_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment activity by day of week, hour and merchant category, ranking the top ten peak times."""
    output_dir = new_scratch_dir(spark, "patterns")
    jobs.run_pattern_reports(spark, table_path(data_dir, "payments"), output_dir)
    peaks = read_table(spark, f"{output_dir}/peak_transaction_times").select(
        *patterns.TEMPORAL_KEY, "peak_rank"
    )
    return read_table(spark, f"{output_dir}/temporal_patterns").join(
        peaks, patterns.TEMPORAL_KEY, "left"
    )


def historical_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily, weekly, monthly and per-customer rollups, and return the daily merchant summary."""
    output_dir = new_scratch_dir(spark, "rollups")
    jobs.run_rollups(spark, table_path(data_dir, "payments"), output_dir)
    return read_table(spark, f"{output_dir}/{jobs.ROLLUP_PREFIX}daily_merchant_summary")


def outside_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made outside 09:00 to 17:00 in the payment location's time zone."""
    output_dir = new_scratch_dir(spark, "business_hours")
    jobs.run_business_hours_report(spark, table_path(data_dir, "payments"), output_dir)
    flagged = read_table(spark, f"{output_dir}/transactions_outside_business_hours")
    return flagged.select(
        "transaction_id", "merchant_id", "event_time", "amount", "zone", "local_hour"
    )


def merchant_activity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants with spikes in hourly payment count. Also writes the category activity report."""
    output_dir = new_scratch_dir(spark, "merchant_activity")
    jobs.run_merchant_reports(spark, table_path(data_dir, "payments"), output_dir)
    return read_table(spark, f"{output_dir}/merchant_transaction_spikes")


def historical_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled amount and count time series for the last 24 hours, 7 days and 30 days."""
    payments = _load_payments(spark, data_dir)
    return volume.compute_historical_volume(payments, get_latest_event_time(payments))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by payment count."""
    return leaders.top_merchants(_load_payments(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty customers by payment count and by payments per active day."""
    return leaders.top_customers(_load_payments(spark, data_dir))


def hourly_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by hour and customer type."""
    return customers.hourly_customer_trend(_load_payments(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    payments = _load_payments(spark, data_dir)
    return customers.customer_segments(payments, get_latest_event_time(payments))


def weekly_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer count and payment volume by week and customer type."""
    return customers.weekly_customer_segments(_load_payments(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-customer spending profiles used by fraud detection."""
    return customers.customer_profiles(_load_payments(spark, data_dir))


def merchant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count, volume, mean amount and approval rate by merchant category."""
    return patterns.merchant_comparison(
        patterns.aggregate_hourly_activity(_load_payments(spark, data_dir))
    )


def spending_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant category's weekly volume with its previous week that had payments."""
    return patterns.spending_trends(
        patterns.aggregate_hourly_activity(_load_payments(spark, data_dir))
    )


def merchant_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment activity by merchant category and six-hour day segment."""
    return patterns.aggregate_category_activity(
        patterns.aggregate_hourly_activity(_load_payments(spark, data_dir))
    )


def time_of_day_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count and mean amount by merchant category and time of day (morning, afternoon, evening/night)."""
    return patterns.summarize_by_time_of_day(
        patterns.aggregate_hourly_activity(_load_payments(spark, data_dir))
    )


def monthly_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission by month and merchant category: total, per payment and per unit of volume."""
    return merchants.aggregate_monthly_commissions(
        merchants.aggregate_merchant_daily_totals(_load_payments(spark, data_dir))
    )


def payment_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the amount quartiles and distinct customer count per category, for archives too large to sort."""
    summary = approximate_summary(
        _load_payments(spark, data_dir), "amount", "customer_id", ["merchant_category"]
    )
    return summary.withColumnRenamed("distinct_count", "customers")
