"""End-to-end payment pipeline: validation, archiving, customer profiles, amount alerts and daily reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.times import utc_date
from tallyforge.plans.payments.customers import customer_profiles
from tallyforge.plans.payments.jobs import load_archive
from tallyforge.sources.payments import read_archive
from tallyforge.sources.tables import write_table, write_tables
from tallyforge.streaming import fraud
from tallyforge.streaming.ingestion import (
    ROUTE_TOPICS,
    read_routed_messages,
    run_ingestion,
)
from tallyforge.streaming.profiles import load_profiles
from tallyforge.streaming.validation import VALID

RECONCILIATION_SCHEMA = "customer_id STRING, amount DOUBLE, commission_amount DOUBLE"


def reconcile(routed_messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count messages per route by received date, with volume, commission, customers and alerts for valid messages."""
    is_valid = F.col("route") == VALID
    enriched = fraud.join_profiles(routed_messages.filter(is_valid), profiles)
    messages = enriched.unionByName(
        routed_messages.filter(~is_valid).select("route", "received_at"),
        allowMissingColumns=True,
    )
    daily_totals = messages.groupBy(
        utc_date(F.col("received_at")).alias("received_date")
    ).agg(
        *[
            F.count_if(F.col("route") == route).alias(f"{route}_count")
            for route in ROUTE_TOPICS
        ],
        F.sum("amount").alias("volume"),
        F.sum("commission_amount").alias("commission"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(fraud.is_unusual_amount()).alias("amount_alerts"),
    )
    return daily_totals.fillna({"volume": 0.0, "commission": 0.0})


def run_end_to_end(spark: SparkSession, source: str, output: str) -> dict[str, int]:
    """Validate new raw messages, then rebuild the archive, profiles, alerts and reconciliation report."""
    topics_path = f"{output}/topics"
    archive_path = f"{output}/archive"
    profiles_path = f"{output}/customer_profiles"
    run_ingestion(spark, source, topics_path, f"{output}/checkpoint", catch_up=True)
    row_counts = {
        "archive": load_archive(
            spark, f"{topics_path}/{ROUTE_TOPICS[VALID]}", archive_path
        )
    }
    payments = read_archive(spark, archive_path)
    row_counts["customer_profiles"] = write_table(
        customer_profiles(payments), profiles_path
    )
    stored_profiles = load_profiles(spark, profiles_path)
    reports = {
        "amount_alerts": fraud.amount_alerts(payments, stored_profiles),
        "reconciliation": reconcile(
            read_routed_messages(spark, topics_path, RECONCILIATION_SCHEMA),
            stored_profiles,
        ),
    }
    return row_counts | write_tables(reports, output)
