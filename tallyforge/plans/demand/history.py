"""Time series features per station. Duplicate dates are kept and missing dates are not filled in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.encoding import min_max_scale_per_group
from tallyforge.operators.ordering import with_position
from tallyforge.operators.quantiles import filter_below_quantile
from tallyforge.operators.series import (
    backfill,
    chronological_split,
    with_lagged_stats,
    fit_linear_trend,
    build_lookback_windows,
)
from tallyforge.plans.demand.features import TARGET, WEATHER, with_date
from tallyforge.workspace import materialize

STATION_KEY = ["station_id"]
ORDER_COLUMNS = ["day_date", "id"]
LAG_SIZES = (3, 7, 14)
SEQUENCE_FEATURES = (*WEATHER, TARGET)
LOOKBACK = 30


def _select_complete_days(demand: DataFrame, *columns: str) -> DataFrame:
    return with_date(demand).select("id", *STATION_KEY, "day_date", *columns).dropna()


def compute_lag_features(demand: DataFrame) -> DataFrame:
    """Compute the rolling mean and standard deviation of the preceding counts.

    Each station's earliest rows are backfilled from its first complete window.
    """
    series = with_position(
        _select_complete_days(demand, TARGET), STATION_KEY, ORDER_COLUMNS
    )
    lagged = with_lagged_stats(series, STATION_KEY, TARGET, LAG_SIZES)
    stat_columns = [name for name in lagged.columns if name not in series.columns]
    backfilled = backfill(lagged, STATION_KEY, stat_columns, longest_gap=max(LAG_SIZES))
    return backfilled.select("id", *STATION_KEY, "day_date", *stat_columns)


def compute_station_trends(demand: DataFrame) -> DataFrame:
    """Fit a linear trend per station and find its days of highest and lowest demand."""
    series = with_position(
        _select_complete_days(demand, TARGET), STATION_KEY, ORDER_COLUMNS
    )
    trends = fit_linear_trend(series, STATION_KEY, TARGET, "day_date")
    return trends.withColumnsRenamed(
        {"max_value": "max_users", "min_value": "min_users"}
    )


def build_direction_sequences(
    demand: DataFrame, lookback: int = LOOKBACK, horizon: int = 3
) -> DataFrame:
    """Build scaled lookback windows, labelled by whether demand is higher ``horizon`` days later.

    The top 1% of each station's counts are dropped as outliers. The split is chronological, and scaling is fitted
    per station on the training split only, to avoid leakage.
    """
    inliers = materialize(
        filter_below_quantile(
            _select_complete_days(demand, *SEQUENCE_FEATURES), TARGET, 0.99, STATION_KEY
        )
    )
    series = with_position(inliers, STATION_KEY, ORDER_COLUMNS).filter(
        F.col("group_size") > lookback
    )
    series = materialize(
        series.withColumns(
            {"split": chronological_split(lookback), "count": F.col(TARGET)}
        )
    )
    scaled = min_max_scale_per_group(
        series, SEQUENCE_FEATURES, STATION_KEY, fitted_on=F.col("split") == "train"
    )
    windows = build_lookback_windows(
        scaled, STATION_KEY, SEQUENCE_FEATURES, "count", lookback, horizon
    )
    return windows.select("id", *STATION_KEY, "split", "label", "lookback")
