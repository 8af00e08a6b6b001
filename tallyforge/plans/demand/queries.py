"""Demand queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import summaries
from tallyforge.operators.encoding import fit_median_imputer, fit_standard_scaler
from tallyforge.plans.demand import history
from tallyforge.plans.demand.direction import run_direction_model
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir

CATEGORICAL_COLUMNS = ("season_id", "month", "weekday", "weather_condition")


def _load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "daily_demand")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of temperature, both marginal and joint with humidity, on a 20 x 20 grid."""
    readings = _load_demand(spark, data_dir).select("temperature", "humidity").dropna()
    i = F.col("steps")[0].alias("i")
    j = F.col("steps")[1].alias("j")
    joint = summaries.kernel_density(readings, readings.columns).select(
        i, j, *readings.columns, "density"
    )
    marginal = summaries.kernel_density(readings, ["temperature"]).select(
        i, F.col("density").alias("temperature_density")
    )
    return joint.join(marginal, "i")


def demand_lagged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of the previous 3, 7 and 14 counts per station and day."""
    return history.compute_lag_features(_load_demand(spark, data_dir))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's linear trend and its days of highest and lowest demand."""
    return history.compute_station_trends(_load_demand(spark, data_dir))


def series_direction_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 30-day lookback windows with a direction label and a chronological split."""
    return history.build_direction_sequences(_load_demand(spark, data_dir))


def series_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each lookback window, the probability that demand is higher three days later."""
    output = new_scratch_dir(spark, "direction")
    run_direction_model(spark, table_path(data_dir, "daily_demand"), output)
    return read_table(spark, f"{output}/predictions")
