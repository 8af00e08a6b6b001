"""Data profiling: column types, value distributions, null counts and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyforge.functions.numbers import DECIMAL_PATTERN, to_number
from tallyforge.operators.ordering import top_k, with_position
from tallyforge.operators.skew import lookup_join
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import materialize

MAX_LEVELS = 20


def profile(df: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Return each column's data type, exact null and distinct counts, and inferred feature ``role``.

    The first matching role applies: ``constant``, ``numeric`` (numeric type or all-numeric strings), ``categorical``
    (cardinality below ``max_levels``) or ``dropped``. All columns are profiled in one scan and one large shuffle.
    """
    fields = [
        (f.name, f.dataType.simpleString(), isinstance(f.dataType, NumericType))
        for f in df.schema
    ]
    # Add zero to normalize -0.0 to 0.0, so they count as one value.
    normalized = df.withColumns(
        {name: df[name] + 0 for name, _, is_numeric in fields if is_numeric}
    )
    string_df = normalized.select(
        *[normalized[name].cast("string") for name in df.columns]
    )
    frequencies = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = frequencies.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.every(F.col("value").rlike(DECIMAL_PATTERN)).alias("all_numbers"),
    )
    role = (
        F.when(F.col("distinct_count") <= 1, "constant")
        .when(F.col("number_type") | F.col("all_numbers"), "numeric")
        .when(F.col("distinct_count") < max_levels, "categorical")
        .otherwise("dropped")
    )
    schema_df = create_small_table(
        df.sparkSession,
        fields,
        "column_name STRING, data_type STRING, number_type BOOLEAN",
    )
    profiled = (
        schema_df.join(column_stats, "column_name", "left")
        .fillna(0)
        .withColumn("role", role)
    )
    return profiled.drop("number_type", "all_numbers")


def select_usable_columns(df: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Select the columns that :func:`profile` marks numeric or categorical, casting numeric strings to numbers."""
    profiles = {row.column_name: row for row in profile(df, max_levels).collect()}

    def cast_if_numeric(name: str) -> Column:
        is_numeric_text = (profiles[name].role, profiles[name].data_type) == (
            "numeric",
            "string",
        )
        return to_number(df[name]).alias(name) if is_numeric_text else df[name]

    return df.select(
        *[
            cast_if_numeric(name)
            for name in df.columns
            if profiles[name].role in ("numeric", "categorical")
        ]
    )


def null_counts(df: DataFrame) -> list[Column]:
    """Return aggregate expressions that count the nulls in each column."""
    return [F.count_if(df[name].isNull()).alias(name) for name in df.columns]


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Return the count ``n`` of each value combination, its ``share`` of the group, and any extra aggregates."""
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    counts = materialize(
        df.groupBy(*by, *columns).agg(F.count("*").alias("n"), *extra_aggs)
    )
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    counts = (
        lookup_join(counts, totals, by)
        if by
        else counts.withColumn("total", totals.scalar())
    )
    return counts.select(
        *by, *columns, "n", (F.col("n") / F.col("total")).alias("share"), *measures
    )


def item_prevalence_by_label(
    df: DataFrame, columns: Sequence[str], label: str, top_n: int = 15
) -> DataFrame:
    """Compare the prevalence of each array column's most frequent items between labels 1 and 0."""
    positive_count = F.count_if(F.col(label) == 1)
    negative_count = F.count_if(F.col(label) == 0)
    total_positives, total_negatives = df.agg(positive_count, negative_count).first()
    exploded = df.unpivot(label, list(columns), "kind", "items").select(
        "kind", label, F.explode("items").alias("item")
    )
    item_stats = exploded.groupBy("kind", "item").agg(
        F.count("*").alias("n"),
        F.try_divide(positive_count, F.lit(total_positives)).alias("positive_share"),
        F.try_divide(negative_count, F.lit(total_negatives)).alias("negative_share"),
    )
    top_items = top_k(item_stats, [F.desc("n"), "item"], top_n, by=["kind"]).drop(
        "rank"
    )
    return top_items.withColumn(
        "difference", F.col("positive_share") - F.col("negative_share")
    )


def duplicate_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Find rows that duplicate a row with a smaller ``key``, using null-safe equality on all other columns.

    Returns the key, ``first_id`` (the key of the original row) and ``occurrence``, starting at 2.
    """
    records = df.select(
        key, F.struct(*[name for name in df.columns if name != key]).alias("record")
    )
    groups = records.groupBy("record").agg(
        F.min(key).alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        records, groups.filter("copies > 1"), ["record"], "inner"
    ).filter(F.col(key) > F.col("first_id"))
    numbered = with_position(
        materialize(duplicates.select(key, "first_id")), ["first_id"], [key]
    )
    return numbered.select(key, "first_id", (F.col("position") + 2).alias("occurrence"))
