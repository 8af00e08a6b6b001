"""A gradient-boosted tree classifier for raw tabular data with missing values and class imbalance."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED
from tallyforge.operators.balancing import generate_smote_samples
from tallyforge.operators.encoding import (
    NullImputer,
    OneHotModel,
    Scaler,
    fit_median_imputer,
    fit_one_hot,
    fit_standard_scaler,
)
from tallyforge.operators.skew import lookup_join
from tallyforge.operators.training import (
    class_probabilities,
    materialize_training_set,
    with_early_stopping,
    with_class_count,
)
from tallyforge.operators.trees.boosting import BoostedModel
from tallyforge.operators.trees.forests import Bagging

MOST_TREES, TREE_DEPTH = 1_000, 6


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Assembles ``features`` from imputed, standardised numeric columns followed by one-hot encoded categoricals."""

    filler: NullImputer
    scaler: Scaler
    one_hot: OneHotModel

    @property
    def names(self) -> list[str]:
        return [*self.scaler.scales, *self.one_hot.names]

    def with_numbers(self, df: DataFrame) -> DataFrame:
        return self.filler.apply(df).withColumn("values", self.scaler.vector())

    def with_features(self, scaled: DataFrame) -> DataFrame:
        encoded = self.one_hot.apply(scaled).withColumn(
            "numbers", array_to_vector(F.col("values"))
        )
        with_metadata = encoded.withMetadata(
            "numbers", {"ml_attr": {"num_attrs": len(self.scaler.scales)}}
        )
        return VectorAssembler(
            inputCols=["numbers", "flags"], outputCol="features"
        ).transform(with_metadata)


def fit_preprocessor(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> FeaturePreprocessor:
    imputer = fit_median_imputer(df, numeric, otherwise=0.0)
    return FeaturePreprocessor(
        imputer,
        fit_standard_scaler(imputer.apply(df), numeric),
        fit_one_hot(df, categorical),
    )


def select_important_features(
    train: DataFrame, key: Sequence[str], seed: int = SEED
) -> list[int]:
    """Return the indices of the ``features`` whose random forest importance is at least the median."""
    forest = Bagging(RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed), key)
    importances = forest(train).featureImportances.toArray()
    threshold = median(importances)
    return [
        index for index, importance in enumerate(importances) if importance >= threshold
    ]


def _slice_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    sliced = VectorSlicer(
        inputCol="features", outputCol="chosen", indices=indices
    ).transform(df)
    return sliced.drop("features").withColumnRenamed("chosen", "features")


@dataclass(frozen=True)
class ImbalancedClassifier:
    """A fitted pipeline: the preprocessor (``design``), selected feature indices (``kept``) and boosted trees."""

    design: FeaturePreprocessor
    kept: Sequence[int]
    trees: BoostedModel | GBTClassificationModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1. Null numeric features are imputed in the output."""
        scored = self.trees.transform(
            _slice_features(
                self.design.with_features(self.design.with_numbers(df)), self.kept
            )
        )
        return scored.select(*df.columns, class_probabilities()[1].alias("probability"))


def _oversample_minority(df: DataFrame, seed: int) -> DataFrame:
    """Add SMOTE rows, interpolating numeric values and copying categoricals from the nearer of source and neighbour."""
    synthetic = generate_smote_samples(
        df.withColumn("vector", F.col("values")), seed=seed
    )
    nearest_id = (
        F.when(F.col("gap") < 0.5, F.col("source_id"))
        .otherwise(F.col("neighbour_id"))
        .alias("id")
    )
    enriched = lookup_join(
        synthetic.select("synthetic_id", "values", nearest_id),
        df.drop("values"),
        ["id"],
        "inner",
    )
    return df.unionByName(enriched, allowMissingColumns=True)


def fit_imbalanced_classifier(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    most_trees: int = MOST_TREES,
    depth: int = TREE_DEPTH,
    seed: int = SEED,
) -> ImbalancedClassifier:
    """Preprocess, oversample, select features and fit boosted trees using only ``train`` (``id``, 0/1 ``label``)."""
    preprocessor = fit_preprocessor(train, numeric, categorical)
    key = ["id", "synthetic_id"]
    balanced = _oversample_minority(
        preprocessor.with_numbers(train).select("id", "label", "values", *categorical),
        seed,
    )
    examples = with_class_count(
        materialize_training_set(
            preprocessor.with_features(balanced).select(*key, "label", "features"), key
        ),
        2,
    )
    selected = select_important_features(examples, key, seed)
    booster = GBTClassifier(
        maxIter=most_trees, maxDepth=depth, minInstancesPerNode=10, seed=seed
    )
    return ImbalancedClassifier(
        preprocessor,
        selected,
        with_early_stopping(booster, key)(_slice_features(examples, selected)),
    )
