"""Gap-filled payment volume time series for the history dashboard."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.times import DAY, HOUR, floor_time
from tallyforge.operators.reshape import fill_time_gaps, union_all
from tallyforge.sources.payments import filter_since
from tallyforge.workspace import materialize


class TimeRange(NamedTuple):
    """The lookback period of a dashboard view and the bucket size of its payment counts."""

    length: timedelta
    count_step: timedelta


TIME_RANGES = {
    "24h": TimeRange(DAY, HOUR),
    "7d": TimeRange(7 * DAY, DAY),
    "30d": TimeRange(30 * DAY, DAY),
}
DEFAULT_RANGE = "7d"
LONGEST_RANGE = "30d"


def filter_time_range(
    payments: DataFrame, as_of: datetime, time_range: str = DEFAULT_RANGE
) -> DataFrame:
    """Filter payments to a named range ending at ``as_of``, bounds inclusive. Unknown names default to 7 days."""
    lookback = TIME_RANGES.get(time_range, TIME_RANGES[DEFAULT_RANGE]).length
    return filter_since(payments, as_of - lookback).filter(
        F.col("event_time") <= F.lit(as_of)
    )


def compute_historical_volume(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute hourly amounts and hourly or daily counts for each time range, filling empty buckets with 0.

    All ranges share a single scan: payments are pre-aggregated by hour and range membership.
    """
    event_time = F.col("event_time")
    range_flags = [
        (event_time >= F.lit(as_of - spec.length)).alias(name)
        for name, spec in TIME_RANGES.items()
    ]
    hourly = (
        filter_time_range(payments, as_of, LONGEST_RANGE)
        .groupBy(floor_time(event_time, HOUR).alias("hour"), *range_flags)
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").cast("double").alias("transaction_count"),
        )
    )
    metrics = ["total_amount", "transaction_count"]
    hourly_by_range = hourly.unpivot(
        ["hour", *metrics], list(TIME_RANGES), "time_range", "inside"
    ).filter("inside")
    series = materialize(
        hourly_by_range.unpivot(["time_range", "hour"], metrics, "metric", "value")
    )
    daily_ranges = [
        name for name, spec in TIME_RANGES.items() if spec.count_step == DAY
    ]
    is_daily = (F.col("metric") == "transaction_count") & F.col("time_range").isin(
        daily_ranges
    )
    return union_all(
        [
            _resample(series.filter(is_daily), DAY),
            _resample(series.filter(~is_daily), HOUR),
        ]
    )


def _resample(series: DataFrame, step: timedelta) -> DataFrame:
    group_cols = ["time_range", "metric"]
    bucket = floor_time(F.col("hour"), step).alias("bucket_start")
    bucket_totals = series.groupBy(*group_cols, bucket).agg(
        F.sum("value").alias("value")
    )
    return fill_time_gaps(bucket_totals, "bucket_start", step, group_cols).fillna(
        {"value": 0.0}
    )
