"""Union, melt, pivot and gap-filling operations on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(
    dfs: Mapping[object, DataFrame], tag_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(source).alias(tag_column), "*") for source, df in dfs.items()
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    var_name: str = "measure",
) -> DataFrame:
    """Unpivot numeric columns into ``var_name`` and ``value`` columns, dropping null values."""
    numeric_df = df.select(
        *id_columns, *[F.col(column).cast("double").alias(column) for column in columns]
    )
    return numeric_df.unpivot(
        list(id_columns), list(columns), var_name, "value"
    ).filter(F.col("value").isNotNull())


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: Sequence[object],
    agg: Column,
) -> DataFrame:
    """Pivot ``column`` into one column per listed value, aggregating with ``agg``; missing combinations are null."""
    return df.groupBy(*index).pivot(column, list(values)).agg(agg)


def fill_time_gaps(
    buckets: DataFrame, time_column: str, step: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing time step between the first and last bucket of every series."""
    seconds = F.unix_seconds(time_column)
    bounds = buckets.groupBy(*by).agg(
        F.min(seconds).alias("first"), F.max(seconds).alias("last")
    )
    spine = bounds.select(
        *by,
        F.explode(F.sequence("first", "last", F.lit(int(step.total_seconds())))).alias(
            time_column
        )
    )
    return spine.withColumn(time_column, F.timestamp_seconds(time_column)).join(
        buckets, [*by, time_column], "left"
    )
