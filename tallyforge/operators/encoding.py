"""Feature imputation, scaling and encoding.

Each ``fit_`` function learns its parameters only from the DataFrame passed to it. The result can then be applied to
any other DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import clamp, ratio_or_zero, is_non_constant
from tallyforge.operators.ordering import with_running_totals
from tallyforge.operators.quantiles import QUARTILES, compute_column_medians, quantiles
from tallyforge.operators.skew import lookup_join
from tallyforge.workspace import materialize


@dataclass(frozen=True)
class NullImputer:
    """Replaces nulls with a per-column fill value. Imputed columns are cast to double."""

    values: Mapping[str, float | None]

    def apply(self, df: DataFrame) -> DataFrame:
        imputed = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(value))
            for name, value in self.values.items()
        }
        return df.withColumns(imputed)


def fit_median_imputer(
    df: DataFrame, columns: Sequence[str], otherwise: float | None = None
) -> NullImputer:
    """Fit an imputer using exact medians, falling back to ``otherwise`` for all-null columns."""
    medians = compute_column_medians(df, columns)
    return NullImputer(
        {
            name: otherwise if median is None else median
            for name, median in medians.items()
        }
    )


def fit_mean_imputer(
    df: DataFrame, columns: Sequence[str], otherwise: float | None = None
) -> NullImputer:
    """Fit an imputer using means, falling back to ``otherwise`` for all-null columns."""
    return NullImputer(
        df.agg(
            *[F.coalesce(F.avg(name), F.lit(otherwise)).alias(name) for name in columns]
        )
        .first()
        .asDict()
    )


@dataclass(frozen=True)
class Scaler:
    """Applies a per-column offset and scale. Columns that were constant at fit time become 0; nulls stay null."""

    scales: Mapping[str, tuple[float | None, float | None]]

    def scaled(self, name: str) -> Column:
        offset, scale = self.scales[name]
        return (
            (F.col(name) - offset) / scale
            if scale
            else F.when(F.col(name).isNotNull(), 0.0)
        )

    def vector(self) -> Column:
        return F.array(*map(self.scaled, self.scales))

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.scales})


def _fit_scaler(df: DataFrame, scales: Mapping[str, tuple[Column, Column]]) -> Scaler:
    stats = df.agg(
        *[F.array(*scale).cast("array<double>") for scale in scales.values()]
    ).first()
    return Scaler(dict(zip(scales, map(tuple, stats))))


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that centres on the mean and divides by the population standard deviation."""
    return _fit_scaler(
        df,
        {
            name: (F.avg(name), F.when(is_non_constant(name), F.stddev_pop(name)))
            for name in columns
        },
    )


def fit_min_max_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column to [0, 1]. Values outside the fitted range are not clipped."""
    return _fit_scaler(
        df,
        {
            name: (F.min(name), F.max(name).cast("double") - F.min(name))
            for name in columns
        },
    )


def min_max_scale_per_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], fitted_on: Column
) -> DataFrame:
    """Min-max scale ``columns`` within each group, using the range of the rows that satisfy ``fitted_on``."""
    bounds = [
        F.array(F.min(name), F.max(name)).cast("array<double>").alias(name)
        for name in columns
    ]
    ranges = df.filter(fitted_on).groupBy(*by).agg(F.struct(*bounds).alias("ranges"))

    def scale(name: str) -> Column:
        low = F.col("ranges")[name][0]
        high = F.col("ranges")[name][1]
        return ratio_or_zero(F.col(name) - low, high - low)

    return (
        lookup_join(df, ranges, by)
        .withColumns({name: scale(name) for name in columns})
        .drop("ranges")
    )


def clip_outliers(df: DataFrame, column: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Clip values to at most ``iqr_multiplier`` interquartile ranges below Q1 or above Q3."""
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    low, high = (
        quantiles(df, column, QUARTILES)
        .select(F.col("q1") - margin, F.col("q3") + margin)
        .first()
    )
    return df.withColumn(column, clamp(F.col(column), low, high))


def _with_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    levels = F.array(*[F.concat(F.lit(f"{name}="), name) for name in columns]).cast(
        "array<string>"
    )
    return df.withColumn("_levels", F.array_compact(levels))


@dataclass(frozen=True)
class OneHotModel:
    """One-hot encoder with a ``COLUMN=VALUE`` feature per fitted category. Null and unseen values encode as zeros."""

    columns: Sequence[str]
    counter: CountVectorizerModel

    @property
    def names(self) -> list[str]:
        return self.counter.vocabulary

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector column ``flags``."""
        return self.counter.transform(_with_levels(df, self.columns)).drop("_levels")


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> OneHotModel:
    """Fit a one-hot encoder for MLlib. Collects the vocabulary; :func:`sparse_multi_hot_encode` keeps it distributed."""
    vectorizer = CountVectorizer(
        inputCol="_levels", outputCol="flags", vocabSize=2**31 - 1
    ).fit(_with_levels(df, columns))
    if vectorizer.vocabulary:
        vectorizer = CountVectorizerModel.from_vocabulary(
            sorted(vectorizer.vocabulary), "_levels", "flags"
        )
    return OneHotModel(columns, vectorizer)


def sparse_multi_hot_encode(
    df: DataFrame, key: str, items: Mapping[str, Column], fitted_on: Column
) -> DataFrame:
    """Return one row of ``key`` and ``feature`` (``NAME=ITEM``) per element of each array in ``items``.

    Only items that occur in a row satisfying ``fitted_on`` are kept. The vocabulary stays distributed.
    """
    arrays = df.select(
        key,
        fitted_on.alias("fitted"),
        *[values.alias(name) for name, values in items.items()],
    )
    exploded = arrays.unpivot([key, "fitted"], list(items), "name", "items").withColumn(
        "item", F.explode("items")
    )
    features = exploded.select(
        key, "fitted", F.concat("name", F.lit("="), "item").alias("feature")
    ).dropna()
    train = features.filter("fitted").drop("fitted")
    holdout = lookup_join(
        features.filter("NOT fitted"),
        train.select("feature").distinct(),
        ["feature"],
        "left_semi",
    )
    return train.unionByName(holdout.drop("fitted"))


def compute_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Return each class's ``class_index``, in ascending label order, and its balanced ``class_weight``."""
    counts = materialize(
        df.groupBy(label)
        .agg(F.count("*").alias("rows"))
        .withColumn("classes", F.lit(1))
    )
    return with_running_totals(counts, [], [label], ["rows", "classes"]).select(
        label,
        (F.col("running_classes") - 1).cast("int").alias("class_index"),
        (F.col("total_rows") / (F.col("total_classes") * F.col("rows"))).alias(
            "class_weight"
        ),
    )


def with_class_columns(df: DataFrame, label: str) -> DataFrame:
    """Add the columns of :func:`compute_class_weights` to every row."""
    return lookup_join(df, compute_class_weights(df, label), [label])
