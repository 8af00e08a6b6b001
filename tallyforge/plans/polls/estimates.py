"""Pooled support estimates, significance tests for a lead, and support trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.distributions import normal_p_value
from tallyforge.operators.inference import Z_95, interval
from tallyforge.operators.ordering import with_position
from tallyforge.operators.series import with_rolling_mean
from tallyforge.workspace import materialize


def compute_pooled_estimates(
    polls: DataFrame, z: float = Z_95, use_poll_count: bool = False
) -> DataFrame:
    """Compute each candidate's mean support with a confidence interval, and z-test their two-way ``spread``.

    The standard error of support is the standard deviation across polls divided by the square root of the
    total respondent count, or of the number of polls if ``use_poll_count`` is set.
    """
    pooled = polls.groupBy("candidate").agg(
        F.count("*").alias("polls"),
        F.sum("respondents").alias("respondents"),
        F.avg("support").alias("mean_support"),
        F.stddev_samp("support").alias("deviation"),
    )
    support_std_error = F.col("deviation") / F.sqrt(
        "polls" if use_poll_count else "respondents"
    )
    share = F.col("mean_support") / 100
    spread = 2 * share - 1
    spread_std_error = 2 * F.sqrt(share * (1 - share) / F.col("respondents"))
    estimates = pooled.select(
        "*",
        *interval(F.col("mean_support"), z * support_std_error),
        spread.alias("spread"),
        *interval(spread, z * spread_std_error, "spread"),
        F.try_divide(spread, spread_std_error).alias("z"),
    )
    return estimates.withColumn("p_value", normal_p_value(F.col("z"))).drop("deviation")


def compute_support_trend(polls: DataFrame, days: int = 30) -> DataFrame:
    """Compute each candidate's daily support in whole percent and its rolling mean over ``days`` poll dates."""
    # Round to 9 decimals first so that floating-point error does not affect half-even rounding of ties.
    rounded_support = F.bround(F.round(F.avg("support"), 9))
    daily = materialize(
        polls.groupBy("candidate", "poll_date").agg(
            rounded_support.alias("daily_support")
        )
    )
    series = with_position(daily, ["candidate"], ["poll_date"])
    smoothed = with_rolling_mean(series, ["candidate"], "daily_support", days)
    return smoothed.select(*daily.columns, F.col("smoothed").alias("smoothed_support"))
