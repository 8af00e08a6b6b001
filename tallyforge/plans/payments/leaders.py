"""Top merchants and customers by transaction activity.

Ranking reads only narrow columns and keeps only numeric aggregates per key. The wide transaction IDs, which
break ties between first payments, are then read for the top-k keys only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.times import utc_date
from tallyforge.operators.ordering import top_k
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.plans.payments.customers import earliest

DEFAULT_CUSTOMER_TYPE = "individual"


def _with_first_payment_value(
    ranked: DataFrame, payments: DataFrame, join_key: str, column: str
) -> DataFrame:
    """Enrich a top-k table with ``column`` from each key's first payment, looked up by ``first_time``."""
    ranked_arrow = ranked.toArrow()
    keys = ranked_arrow[join_key].to_pylist()
    first_times = ranked_arrow["first_time"].to_pylist()
    first_values = (
        payments.filter(
            F.col(join_key).isin(keys) & F.col("event_time").isin(first_times)
        )
        .groupBy(join_key)
        .agg(earliest(column))
    )
    return first_values.join(
        payments.sparkSession.createDataFrame(ranked_arrow, ranked.schema), join_key
    )


def top_merchants(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchants by payment count, each with the category of its first payment."""
    merchant_stats = payments.groupBy("merchant_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.min("event_time").alias("first_time"),
    )
    ranked = top_k(merchant_stats, [F.desc("transaction_count"), "merchant_id"], k)
    enriched = _with_first_payment_value(
        ranked, payments, "merchant_id", "merchant_category"
    )
    return enriched.select(
        "rank", "merchant_id", "merchant_category", "transaction_count", "total_amount"
    )


def top_customers(payments: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by total payments (``count``) and by average payments per active day (``daily``)."""
    daily_counts = payments.groupBy("customer_id", utc_date(F.col("event_time"))).agg(
        F.count("*").alias("payments"), F.min("event_time").alias("first_time")
    )
    customer_stats = daily_counts.groupBy("customer_id").agg(
        F.sum("payments").alias("transaction_count"),
        F.avg("payments").alias("avg_daily_transactions"),
        F.min("first_time").alias("first_time"),
    )
    metrics = {"count": "transaction_count", "daily": "avg_daily_transactions"}
    rankings = {
        name: top_k(customer_stats, [F.desc(metric), "customer_id"], k)
        for name, metric in metrics.items()
    }
    enriched = _with_first_payment_value(
        union_with_source_tag(rankings, "ranking"),
        payments,
        "customer_id",
        "customer_type",
    )
    normalized_type = F.coalesce(
        F.nullif(F.trim("customer_type"), F.lit("")), F.lit(DEFAULT_CUSTOMER_TYPE)
    )
    return enriched.select(
        "ranking",
        "rank",
        "customer_id",
        normalized_type.alias("customer_type"),
        *metrics.values()
    )
