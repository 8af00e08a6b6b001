"""Read and write SQL database tables over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.sources.tables import serialize_nested_columns, get_nested_fields

DEFAULT_JDBC_CONNECTIONS = 16


def is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def write_database_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    num_partitions: int = DEFAULT_JDBC_CONNECTIONS,
) -> None:
    """Overwrite the named tables. Nested columns are serialized as JSON strings."""
    for name, df in tables.items():
        serialize_nested_columns(df).write.option("numPartitions", num_partitions).jdbc(
            url, name, mode="overwrite"
        )


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    schema: str,
    partition_col: str,
    num_partitions: int = DEFAULT_JDBC_CONNECTIONS,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on the integer column ``partition_col``."""
    min_value, max_value = spark.read.jdbc(
        url,
        f'(SELECT MIN("{partition_col}") AS lo, MAX("{partition_col}") AS hi FROM {name}) bounds',
    ).first()
    raw_df = spark.read.jdbc(
        url, name, partition_col, min_value or 0, (max_value or 0) + 1, num_partitions
    )
    target_schema = StructType.fromDDL(schema)
    parsed_cols = {
        field.name: F.from_json(field.name, field.dataType)
        for field in get_nested_fields(target_schema)
    }
    return raw_df.withColumns(parsed_cols).select(*target_schema.names)
