"""Fitting, cross-validating, tuning and stacking MLlib models.

Training rows have a ``features`` vector and a ``label``. Independent fits run as concurrent Spark jobs, since
a single fit leaves executors idle between its many short iterations.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product
from statistics import fmean, pstdev

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.evaluation import regression_report
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sampling import DEFAULT_NUM_FOLDS
from tallyforge.operators.trees.binning import is_large
from tallyforge.operators.trees.boosting import Boosting, boost_together
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import map_concurrently, materialize

GRID_RESULTS_SCHEMA = "fold_rmse ARRAY<DOUBLE>, mean_rmse DOUBLE, std_rmse DOUBLE, mean_mse DOUBLE, is_best BOOLEAN"

Learner = Callable[[DataFrame], Transformer]


def assemble_features(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into the ``features`` vector. The columns must not contain nulls."""
    return array_to_vector(F.array(*columns).cast("array<double>")).alias("features")


def class_probabilities() -> Column:
    """Return an MLlib classifier's predicted probabilities as an array."""
    return vector_to_array(F.col("probability"))


def materialize_training_set(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize rows partitioned and sorted by key, so that seeded training is reproducible."""
    return materialize(df.repartition(*key_cols).sortWithinPartitions(*key_cols))


def with_class_count(df: DataFrame, num_classes: int) -> DataFrame:
    """Set the class count in the ``label`` metadata, so MLlib also accounts for classes absent from ``df``."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return df.withColumn("label", F.col("label").cast("double")).withMetadata(
        "label", metadata
    )


def ridge(penalty: float) -> Learner:
    """Return a ridge learner that minimizes the sum of squared errors plus ``penalty`` times the squared weights."""

    def fit(train: DataFrame) -> Transformer:
        # MLlib averages the loss and divides the penalty by the standard deviation of the label.
        num_rows, label_std = train.agg(F.count("*"), F.stddev_pop("label")).first()
        return LinearRegression(
            regParam=penalty * label_std / num_rows, standardization=False
        ).fit(train)

    return fit


def with_early_stopping(
    booster: GBTClassifier | GBTRegressor, key_cols: Sequence[str]
) -> Learner:
    """Return a learner that boosts up to the iteration limit, with early stopping on a 10% validation split."""
    return Boosting(booster, key_cols, stops=True)


def fit_all(
    trials: Sequence[tuple[Learner, DataFrame]],
    callback: Callable[[int, Transformer], object] = lambda _, model: model,
) -> list:
    """Fit all trials and return ``callback(index, model)`` for each. Boosters on large datasets share data passes."""
    spark = trials[0][1].sparkSession
    boosting_trials = {
        i: trial for i, trial in enumerate(trials) if isinstance(trial[0], Boosting)
    }
    datasets = list({train for _, train in boosting_trials.values()})
    is_large_dataset = dict(zip(datasets, map_concurrently(spark, is_large, datasets)))
    joint_trials = {
        i: trial for i, trial in boosting_trials.items() if is_large_dataset[trial[1]]
    }

    def fit_batch(indices: list[int]) -> dict[int, object]:
        learner, train = trials[indices[0]]
        models = (
            boost_together(list(joint_trials.values()))
            if indices[0] in joint_trials
            else [learner(train)]
        )
        return dict(
            zip(
                indices,
                map_concurrently(
                    spark, lambda args: callback(*args), zip(indices, models)
                ),
            )
        )

    batches = filter(
        None,
        [
            list(joint_trials),
            *([i] for i in range(len(trials)) if i not in joint_trials),
        ],
    )
    results = ChainMap(*map_concurrently(spark, fit_batch, batches))
    return [results[i] for i in range(len(trials))]


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the (training, validation) split that holds out ``fold``."""
    return df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)


def predict_out_of_fold(
    df: DataFrame, learner: Learner, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Predict the rows of each ``fold`` with a model that was fitted on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        train, validation = split_by_fold(df, fold)
        return learner(train).transform(validation)

    return union_all(map_concurrently(df.sparkSession, predict_fold, range(num_folds)))


def grid_search(
    splits: Sequence[tuple[DataFrame, DataFrame]],
    grid: Mapping[tuple, Learner],
    param_schema: str,
) -> DataFrame:
    """Evaluate each learner on all (training, validation) ``splits`` and flag the one with the lowest mean MSE.

    Each key of ``grid`` holds its learner's parameters, which fill the leading columns declared by ``param_schema``.
    """
    spark = splits[0][0].sparkSession

    def compute_rmse(trial_index: int, model: Transformer) -> float:
        _, validation = splits[trial_index % len(splits)]
        predictions = model.transform(validation).selectExpr(
            "label AS actual", "prediction AS predicted"
        )
        return regression_report(predictions).select("rmse").first()[0]

    trials = [(learner, train) for learner in grid.values() for train, _ in splits]
    fold_rmse = dict(zip(grid, batched(fit_all(trials, compute_rmse), len(splits))))
    mean_mse = {
        key: fmean(rmse**2 for rmse in rmses) for key, rmses in fold_rmse.items()
    }
    best = min(mean_mse, key=mean_mse.get)
    rows = [
        (*key, rmses, fmean(rmses), pstdev(rmses), mean_mse[key], key == best)
        for key, rmses in fold_rmse.items()
    ]
    return create_small_table(spark, rows, f"{param_schema}, {GRID_RESULTS_SCHEMA}")


def with_predictions(
    df: DataFrame, models: Mapping[str, Transformer], output: Column | None = None
) -> DataFrame:
    """Add each model's prediction, or a custom ``output``, as a column named after the model, in a single pass."""
    output = F.col("prediction") if output is None else output
    for name, model in models.items():
        df = model.transform(df).select(*df.columns, output.alias(name))
    return df


def _with_stacked_features(
    df: DataFrame, base_models: Mapping[str, Transformer]
) -> DataFrame:
    stacked = array_to_vector(
        F.concat(vector_to_array(F.col("features")), F.array(*base_models))
    )
    return (
        with_predictions(df, base_models)
        .withColumn("features", stacked)
        .drop(*base_models)
    )


@dataclass(frozen=True)
class StackingModel:
    """A stacking ensemble whose final model uses the original features and the base models' predictions."""

    bases: Mapping[str, Transformer]
    final: Transformer

    def transform(self, df: DataFrame) -> DataFrame:
        return self.final.transform(_with_stacked_features(df, self.bases))


def fit_stacking_model(
    train: DataFrame,
    bases: Mapping[str, Learner],
    final: Learner,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> StackingModel:
    """Fit ``final`` on the features and out-of-fold base predictions; fit ``bases`` on all folds for inference."""
    train_sets = {None: train} | {
        fold: split_by_fold(train, fold)[0] for fold in range(num_folds)
    }
    trials = list(product(train_sets, bases))
    models = dict(
        zip(trials, fit_all([(bases[name], train_sets[fold]) for fold, name in trials]))
    )
    out_of_fold = union_all(
        _with_stacked_features(
            split_by_fold(train, fold)[1], {name: models[fold, name] for name in bases}
        )
        for fold in range(num_folds)
    )
    return StackingModel(
        {name: models[None, name] for name in bases},
        final(materialize(out_of_fold.select("features", "label"))),
    )
