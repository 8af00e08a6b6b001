"""Read and write tables stored as Parquet, CSV or JSON."""

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructField, StructType

from tallyforge.sources import schemas
from tallyforge.sources.folders import exists
from tallyforge.workspace import map_concurrently

log = logging.getLogger(__name__)

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or model metrics, without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from ``data_dir`` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession,
    location: str,
    schema: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a Parquet table. With ``missing_ok``, a missing table reads as empty; an unreadable one still fails."""
    if missing_ok and not exists(spark, location):
        return create_small_table(spark, [], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def stream_table(
    spark: SparkSession, location: str, schema: str, **options: object
) -> DataFrame:
    """Read a Parquet table as a file stream."""
    if location.endswith(".parquet") and exists(spark, location):
        # The file stream source rejects a single-file path but accepts a glob that matches only that path.
        location = location.removesuffix("parquet") + "{parquet}"
    return spark.readStream.schema(schema).options(**options).parquet(location)


def read_csv(
    spark: SparkSession, location: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files whose header must match ``schema``. An empty field is null and ``""`` is the empty string.

    Enable ``multi_line`` only if fields contain line breaks: Spark cannot split such a file across tasks.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        location, multiLine=multi_line, enforceSchema=False, nullValue="\0"
    )


def read_json(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read single-document JSON files, with or without a byte order mark, into one row per record."""
    return spark.read.schema(schema).json(location, multiLine=True, mode="FAILFAST")


def write_table(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet table and return the row count from the written file footers.

    A partitioned table is rebalanced first, which avoids small files while still splitting skewed partitions
    across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(location, "overwrite")
    row_count = df.sparkSession.read.schema(df.schema).parquet(location).count()
    log.info("Wrote %d rows to %s", row_count, location)
    return row_count


def write_and_reload(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet table and read it back so that downstream reports do not recompute it."""
    df.write.parquet(location, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_tables(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, int]:
    """Overwrite the named Parquet tables under ``output_dir`` concurrently and return each table's row count."""
    spark = next(iter(tables.values())).sparkSession
    row_counts = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, row_counts))


def get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize arrays, maps and structs to JSON strings for formats that do not support nested types."""
    return df.withColumns(
        {field.name: F.to_json(field.name) for field in get_nested_fields(df.schema)}
    )


def write_csv(df: DataFrame, location: str, append: bool = False) -> None:
    """Write CSV with a header and nested columns as JSON. The output round-trips through :func:`read_csv`."""
    serialize_nested_columns(df).write.options(**CSV_OPTIONS).csv(
        location, "append" if append else "overwrite"
    )


def write_json(df: DataFrame, location: str) -> None:
    """Write a DataFrame as JSON Lines."""
    df.write.options(**JSON_OPTIONS).json(location, "overwrite")
