"""Payment batch jobs. Each overwrites its output tables, so table writes are idempotent."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.payments import (
    business_hours,
    commissions,
    customers,
    merchants,
    patterns,
)
from tallyforge.sources.payments import (
    drop_before,
    get_latest_event_time,
    read_archive,
    read_payment_topic,
    read_payments,
    write_archive,
)
from tallyforge.sources.tables import read_csv, write_tables
from tallyforge.sources.topics import open_topic
from tallyforge.workspace import materialize

ROLLUP_PREFIX = "aggregated_transactions_"


def _write_and_publish_reports(
    reports: dict[str, DataFrame], output: str, publish_to: str | None
) -> dict[str, int]:
    row_counts = write_tables(reports, output)
    if publish_to:
        for name, report in reports.items():
            stored_report = report.sparkSession.read.schema(report.schema).parquet(
                f"{output}/{name}"
            )
            open_topic(f"{publish_to}/{name}").append(stored_report)
    return row_counts


def load_archive(spark: SparkSession, topic: str, archive: str) -> int:
    """Overwrite the date-partitioned payment archive with a full load of the valid payments topic."""
    return write_archive(read_payment_topic(spark, topic), archive)


def expire_archive(
    spark: SparkSession, archive: str, hours: int = 24, as_of: datetime | None = None
) -> int:
    """Delete archived payments made more than ``hours`` hours before ``as_of`` (default: the latest event time).

    Partitions after the cutoff are untouched, so an interruption at worst leaves some expired rows for the next run.
    """
    drop_before(
        spark,
        archive,
        (as_of or get_latest_event_time(read_archive(spark, archive)))
        - timedelta(hours=hours),
    )
    return read_archive(spark, archive).count()


def run_commission_reports(
    spark: SparkSession, payments: str, output: str, publish_to: str | None = None
) -> dict[str, int]:
    """Write the three commission reports and optionally publish their rows as messages."""
    totals = materialize(
        commissions.aggregate_commissions(read_payments(spark, payments))
    )
    profitability = commissions.commission_profitability(totals)
    reports = {
        "commission_efficiency": commissions.commission_efficiency(totals),
        "commission_profitability": profitability,
        "optimal_commission_types": commissions.optimal_commission_types(profitability),
    }
    return _write_and_publish_reports(reports, output, publish_to)


def run_pattern_reports(
    spark: SparkSession,
    payments: str,
    output: str,
    as_of: datetime | None = None,
    publish_to: str | None = None,
) -> dict[str, int]:
    """Write the six reports on temporal, customer and merchant payment patterns."""
    payments_df = read_payments(spark, payments)
    hourly_activity = materialize(patterns.aggregate_hourly_activity(payments_df))
    as_of = as_of or get_latest_event_time(
        hourly_activity.withColumnRenamed("hour_start", "event_time")
    )
    temporal_patterns = patterns.temporal_patterns(hourly_activity)
    reports = {
        "temporal_patterns": temporal_patterns,
        "peak_transaction_times": patterns.find_peak_times(temporal_patterns),
        "customer_segments": customers.customer_segments(payments_df, as_of),
        "merchant_comparison": patterns.merchant_comparison(hourly_activity),
        "time_of_day_analysis": patterns.summarize_by_time_of_day(hourly_activity),
        "spending_trends": patterns.spending_trends(hourly_activity),
    }
    return _write_and_publish_reports(reports, output, publish_to)


def run_rollups(spark: SparkSession, archive: str, output: str) -> dict[str, int]:
    """Write daily, weekly, monthly and per-customer rollups of the payment archive."""
    payments = read_payments(spark, archive)
    daily_totals = materialize(merchants.aggregate_merchant_daily_totals(payments))
    rollups = {
        "daily_merchant_summary": merchants.daily_merchant_summary(daily_totals),
        "weekly_customer_segments": customers.weekly_customer_segments(payments),
        "monthly_commission_reports": merchants.aggregate_monthly_commissions(
            daily_totals
        ),
        "customer_profiles": customers.customer_profiles(payments),
    }
    return write_tables(
        {ROLLUP_PREFIX + name: rollup for name, rollup in rollups.items()}, output
    )


def run_merchant_reports(
    spark: SparkSession, archive: str, output: str
) -> dict[str, int]:
    """Write reports on category activity by time of day and on merchant transaction spikes."""
    payments = read_payments(spark, archive)
    reports = {
        "merchant_category_activity": patterns.aggregate_category_activity(
            patterns.aggregate_hourly_activity(payments)
        ),
        "merchant_transaction_spikes": merchants.detect_transaction_spikes(payments),
    }
    return write_tables(reports, output)


def run_business_hours_report(
    spark: SparkSession, archive: str, output: str, zones: str | None = None
) -> dict[str, int]:
    """Write the payments made outside 09:00 to 17:00 local time.

    ``zones`` is a CSV file of ``lat_min, lat_max, lng_min, lng_max, zone``; if omitted, the default markets are used.
    """
    zones_df = (
        read_csv(spark, zones, business_hours.ZONES_SCHEMA)
        if zones
        else business_hours.create_market_zones(spark)
    )
    after_hours_payments = business_hours.filter_outside_business_hours(
        read_payments(spark, archive), zones_df
    )
    return write_tables(
        {"transactions_outside_business_hours": after_hours_payments}, output
    )
