"""Feature engineering for grouped time series.

Inputs come from :func:`tallyforge.operators.ordering.with_position`, and the ``by`` columns identify each series.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyforge.operators.ordering import with_running_totals, with_sliding_window
from tallyforge.operators.skew import lookup_join
from tallyforge.workspace import materialize


def with_rolling_mean(
    df: DataFrame, by: Sequence[str], column: str, window_size: int, min_rows: int = 1
) -> DataFrame:
    """Add ``smoothed``, the trailing mean over ``window_size`` rows; null if fewer than ``min_rows`` are non-null."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "smoothed": F.when(
                F.count(column).over(frame) >= min_rows, F.avg(column).over(frame)
            )
        }

    return with_sliding_window(df, by, build_columns, before=window_size - 1)


def with_lagged_stats(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    window_sizes: Sequence[int] = (3, 7, 14),
) -> DataFrame:
    """Add ``mean_N`` and ``std_N`` over the N preceding rows; null if fewer than N rows precede."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{size}": F.when(
                F.col("position") >= size,
                agg_func(column).over(window.rowsBetween(-size, -1)),
            )
            for size in window_sizes
            for name, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
        }

    return with_sliding_window(df, by, build_columns, before=max(window_sizes))


def backfill(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    longest_gap: int | None = None,
) -> DataFrame:
    """Fill nulls with the next non-null value in the series. Passing ``longest_gap`` avoids a join per column."""
    if longest_gap is not None:

        def build_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.first(name, ignorenulls=True).over(
                    window.rowsBetween(0, longest_gap)
                )
                for name in columns
            }

        return with_sliding_window(df, by, build_columns, before=0, after=longest_gap)

    for name in columns:
        # A reverse running count of non-nulls gives each value and the nulls just before it the same join key.
        flagged = df.withColumn("values", F.col(name).isNotNull().cast("int"))
        counted = materialize(
            with_running_totals(flagged, by, [F.desc("position")], ["values"])
        )
        join_keys = [*by, "running_values"]
        fill_values = counted.filter(F.col(name).isNotNull()).select(*join_keys, name)
        df = lookup_join(counted.drop(name), fill_values, join_keys).select(*df.columns)
    return df


def build_lookback_windows(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    lookback: int = 30,
    horizon: int = 3,
) -> DataFrame:
    """Add the preceding rows' features as ``lookback`` (oldest first) and a label; drop rows without a full window.

    ``label`` is 1 if ``target`` is greater ``horizon`` rows later, otherwise 0, or null if the series ends before then.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "label": (F.lead(target, horizon).over(window) > F.col(target)).cast("int"),
            "lookback": F.collect_list(F.array(*features)).over(
                window.rowsBetween(-lookback, -1)
            ),
        }

    return with_sliding_window(
        df, by, build_columns, before=lookback, after=horizon
    ).filter(F.col("position") >= lookback)


def chronological_split(
    warmup_rows: int = 0, holdout_ratio: Fraction = Fraction(3, 10)
) -> Column:
    """Split each series chronologically into ``train``, ``validation`` and ``test``, rounding holdout sizes up.

    The first ``warmup_rows`` rows are assigned to ``train`` and excluded when computing split sizes.
    """
    holdout_size = F.ceil(
        (F.col("group_size") - warmup_rows)
        * holdout_ratio.numerator
        / holdout_ratio.denominator
    )
    from_end = F.col("group_size") - F.col("position")
    return (
        F.when(from_end <= F.ceil(holdout_size / 2), "test")
        .when(from_end <= holdout_size, "validation")
        .otherwise("train")
    )


def fit_linear_trend(
    df: DataFrame, by: Sequence[str], value_column: str, time_column: str
) -> DataFrame:
    """Fit a least-squares line of ``value_column`` against position, and report when the min and max first occur."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.regr_slope(value_column, "position").alias("slope"),
        F.regr_intercept(value_column, "position").alias("intercept"),
        F.max(value_column).alias("max_value"),
        F.max_by(time_column, F.struct(value_column, -F.col("position"))).alias(
            "max_date"
        ),
        F.min(value_column).alias("min_value"),
        F.min_by(time_column, F.struct(value_column, "position")).alias("min_date"),
    )
