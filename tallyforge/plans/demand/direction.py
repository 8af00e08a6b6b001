"""Predict whether a time series will increase, based on a lookback window."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.evaluation import macro_scores, regression_report
from tallyforge.operators.training import (
    class_probabilities,
    materialize_training_set,
    with_class_count,
)
from tallyforge.plans.demand.history import build_direction_sequences
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, write_tables
from tallyforge.workspace import materialize


def predict_direction(sequences: DataFrame) -> DataFrame:
    """Fit one logistic regression on the flattened training windows of all series, and score every window."""
    flattened = sequences.withColumn(
        "features", array_to_vector(F.flatten("lookback"))
    ).drop("lookback")
    windows = materialize_training_set(flattened, ["id"])
    train = with_class_count(windows.filter("split = 'train' AND label IS NOT NULL"), 2)
    if train.isEmpty():
        scored = windows.withColumn("probability", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train)
        scored = model.transform(windows).withColumn(
            "probability", class_probabilities()[1]
        )
    predicted = (F.col("probability") > 0.5).cast("int").alias("predicted")
    return scored.select("id", "station_id", "split", "label", "probability", predicted)


def run_direction_model(
    spark: SparkSession, demand: str, output: str
) -> dict[str, int]:
    """Predict whether each station's demand rises three days ahead, and report test metrics on the latest days."""
    predictions = materialize(
        predict_direction(
            build_direction_sequences(
                read_table(spark, demand, schemas.DAILY_DEMAND_SCHEMA)
            )
        )
    )
    test = predictions.filter("split = 'test' AND label IS NOT NULL").withColumnRenamed(
        "label", "actual"
    )
    reports = {
        "predictions": predictions,
        "test_accuracy": macro_scores(test),
        "test_errors": regression_report(
            test.withColumn("predicted", F.col("probability"))
        ),
    }
    return write_tables(reports, output)
