"""Windowed business metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import top_k
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.sources.tables import read_table

METRIC_WINDOW = "1 minute"
METRIC_SLIDE = "20 seconds"
MERCHANT_WINDOW = "5 minutes"
TOP_MERCHANTS = 10


def aggregate_by_window(
    payments: DataFrame, key: str, size: str, slide: str, **measures: Column
) -> DataFrame:
    """Aggregate per key over windows of ``size`` that start every ``slide``. The window end is exclusive."""
    totals = payments.groupBy(F.window("event_time", size, slide), key).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return totals.select(*bounds, key, *measures)


def category_insights(
    payments: DataFrame, size: str = METRIC_WINDOW, slide: str = METRIC_SLIDE
) -> DataFrame:
    """Compute transaction count, mean amount and total commission per window and merchant category."""
    return aggregate_by_window(
        payments,
        "merchant_category",
        size,
        slide,
        transaction_count=F.count("*"),
        avg_amount=F.avg("amount"),
        total_commission=F.sum("commission_amount"),
    )


def commission_ratio(
    payments: DataFrame, size: str = METRIC_WINDOW, slide: str = METRIC_SLIDE
) -> DataFrame:
    """Compute the ratio of commission to payment amount per window and merchant category."""
    return aggregate_by_window(
        payments,
        "merchant_category",
        size,
        slide,
        total_amount=F.sum("amount"),
        total_commission=F.sum("commission_amount"),
        commission_ratio=F.try_divide(F.sum("commission_amount"), F.sum("amount")),
    )


def _aggregate_commissions(
    payments: DataFrame, key: str, size: str, slide: str
) -> DataFrame:
    measures = {
        "total_commission": F.sum("commission_amount"),
        "transaction_count": F.count("*"),
    }
    return aggregate_by_window(payments, key, size, slide, **measures)


def commission_by_type(
    payments: DataFrame, size: str = METRIC_WINDOW, slide: str = METRIC_SLIDE
) -> DataFrame:
    """Compute total commission per window and commission type."""
    totals = _aggregate_commissions(payments, "commission_type", size, slide)
    return totals.withColumnRenamed("total_commission", "total_commission_by_type")


def merchant_commissions(payments: DataFrame, size: str = MERCHANT_WINDOW) -> DataFrame:
    """Compute total commission per merchant over tumbling windows."""
    return _aggregate_commissions(payments, "merchant_id", size, size)


def rank_merchants(commissions: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top ``k`` merchants by commission in each window.

    All rows of a window are emitted together when it closes, so ranking a single micro-batch is exact.
    """
    return top_k(
        commissions, [F.desc("total_commission"), "merchant_id"], k, by=["window_start"]
    )


def update_window_totals(
    updates: DataFrame, batch_id: int, state_dir: str, lateness: str
) -> DataFrame:
    """Upsert ``updates`` into the running totals and return all merchants in the affected windows for ranking.

    Totals for open windows are stored in ``state_dir``. Batches alternate between two copies, so a replayed batch
    finds the previous batch's state intact.
    """
    spark = updates.sparkSession
    schema = updates.schema.toDDL()
    key = ["window_start", "merchant_id"]
    previous_totals = read_table(
        spark, f"{state_dir}/{(batch_id - 1) % 2}", schema, missing_ok=batch_id == 0
    )
    cutoff = previous_totals.agg(F.max("window_start")).scalar() - F.lit(lateness).cast(
        "interval"
    )
    versions = union_with_source_tag(
        {False: previous_totals.filter(F.col("window_end") > cutoff), True: updates},
        "is_new",
    )
    latest = versions.groupBy(*key).agg(
        F.max_by(F.struct(*updates.columns), "is_new").alias("totals")
    )
    latest.select("totals.*").write.parquet(f"{state_dir}/{batch_id % 2}", "overwrite")
    updated_windows = updates.select("window_start").distinct()
    return read_table(spark, f"{state_dir}/{batch_id % 2}", schema).join(
        updated_windows, "window_start", "left_semi"
    )


def with_overall_rank(ranked: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Rank the ``k`` highest totals across all windows; other rows get a null ``overall_rank``."""
    join_keys = ["window_start", "merchant_id"]
    overall_ranks = top_k(
        ranked, [F.desc("total_commission"), *join_keys], k, rank="overall_rank"
    ).select(*join_keys, "overall_rank")
    return ranked.join(F.broadcast(overall_ranks), join_keys, "left").select(
        *ranked.columns, "overall_rank"
    )
