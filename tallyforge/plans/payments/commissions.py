"""Commission reports by merchant category and commission type.

The reports all derive from :func:`aggregate_commissions`, so the payments are scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROCESSING_COST = 0.01


def aggregate_commissions(payments: DataFrame) -> DataFrame:
    """Aggregate transaction count, commission and volume by merchant category and commission type."""
    return payments.groupBy("merchant_category", "commission_type").agg(
        F.count("*").alias("transaction_count"),
        F.sum("commission_amount").alias("commission"),
        F.sum("amount").alias("volume"),
    )


def commission_efficiency(totals: DataFrame) -> DataFrame:
    """Compute total commission, average commission and commission-to-volume ratio per category."""
    total_commission = F.sum("commission")
    transaction_count = F.sum("transaction_count")
    return totals.groupBy("merchant_category").agg(
        total_commission.alias("total_commissions"),
        (total_commission / transaction_count).alias("avg_commission"),
        transaction_count.alias("transaction_count"),
        F.try_divide(total_commission, F.sum("volume")).alias("commission_ratio"),
    )


def commission_profitability(
    totals: DataFrame, cost_rate: float = PROCESSING_COST
) -> DataFrame:
    """Compute net profit per category and commission type, with a processing cost of ``cost_rate`` times volume."""
    return totals.select(
        "merchant_category",
        "commission_type",
        "transaction_count",
        (F.col("commission") / F.col("transaction_count")).alias("avg_commission"),
        (F.col("commission") - cost_rate * F.col("volume")).alias("net_profit"),
    )


def optimal_commission_types(profitability: DataFrame) -> DataFrame:
    """Return the most profitable commission type per category, breaking ties by name in descending order."""
    return profitability.groupBy("merchant_category").agg(
        F.max_by("commission_type", F.struct("net_profit", "commission_type")).alias(
            "optimal_commission_type"
        ),
        F.max("net_profit").alias("estimated_profit"),
    )


def join_commission_reports(
    efficiency: DataFrame, profitability: DataFrame, optimal_types: DataFrame
) -> DataFrame:
    """Join the three reports into one row per category and commission type."""
    category_stats = efficiency.join(
        optimal_types, "merchant_category"
    ).withColumnsRenamed(
        {
            "transaction_count": "category_count",
            "avg_commission": "category_avg_commission",
        }
    )
    return profitability.join(category_stats, "merchant_category").select(
        *profitability.columns,
        "category_count",
        "total_commissions",
        "category_avg_commission",
        "commission_ratio",
        (F.col("commission_type") == F.col("optimal_commission_type")).alias(
            "is_optimal"
        ),
    )
