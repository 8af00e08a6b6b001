"""Rating queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyforge.operators.profiling import duplicate_rows
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.plans.ratings.tuning import run_booster_search, tune_models
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir

TABLES = ("film_ratings", "trust_edges")


def _load_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in TABLES]


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ratings and trust edges, excluding the first occurrence of each."""
    return union_with_source_tag(
        dict(zip(TABLES, map(duplicate_rows, _load_tables(spark, data_dir)))), "source"
    )


def rating_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-fold CV errors for a grid of ridge, elastic-net and boosted rating models, flagging the best."""
    return tune_models(*_load_tables(spark, data_dir))


def rating_booster_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold CV errors for twelve boosted rating model configurations, and the validation error of the best."""
    output_dir = new_scratch_dir(spark, "booster_search")
    run_booster_search(
        spark, *[table_path(data_dir, name) for name in TABLES], output_dir
    )
    return read_table(spark, f"{output_dir}/settings")
