"""Review model queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyforge.plans.reviews.growing import run_active_learning, run_pseudo_labelling
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir


def review_pseudo_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score as predicted by self-training, and the round it was pseudo-labelled in, if any."""
    output_dir = new_scratch_dir(spark, "pseudo_labels")
    run_pseudo_labelling(spark, table_path(data_dir, "raw_films"), output_dir)
    return read_table(spark, f"{output_dir}/labels")


def review_active_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reviews selected by active learning, with the test metrics before each label is added."""
    output_dir = new_scratch_dir(spark, "active_learning")
    run_active_learning(spark, table_path(data_dir, "raw_films"), output_dir)
    return read_table(spark, output_dir)
