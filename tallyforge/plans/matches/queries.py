"""Football match queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import sampling, summaries
from tallyforge.operators.encoding import with_class_columns
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import materialize, new_scratch_dir


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "football_matches")
