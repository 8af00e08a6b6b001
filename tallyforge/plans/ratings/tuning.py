"""Cross-validation of rating models. Features are target-encoded, so they are rebuilt per fold to avoid leakage."""

from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.ml.regression import GBTRegressionModel, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.sampling import DEFAULT_NUM_FOLDS, random_fold
from tallyforge.operators.training import (
    fit_all,
    grid_search,
    ridge,
    with_early_stopping,
)
from tallyforge.operators.trees.boosting import BoostedModel, Boosting
from tallyforge.plans.ratings.models import (
    BOOSTER_FIELDS,
    Booster,
    model_inputs,
    with_split,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, create_small_table, write_tables
from tallyforge.workspace import map_concurrently

SEARCH_RESULTS_SCHEMA = (
    "fold_mse ARRAY<DOUBLE>, mean_mse DOUBLE, is_best BOOLEAN, validation_mse DOUBLE"
)

TrainValidationPair = tuple[DataFrame, DataFrame]


def _build_train_validation_pair(
    ratings: DataFrame, trust: DataFrame, is_train: Column
) -> TrainValidationPair:
    """Return labelled training and validation sets, using only the training labels to compute features."""
    inputs = model_inputs(ratings, trust, is_train).withColumn("label", F.col("actual"))
    return inputs.filter(is_train), inputs.filter(~is_train)


def build_cv_folds(
    ratings: DataFrame, trust: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS
) -> list[TrainValidationPair]:
    """Build a (train, validation) pair for each fold of the training split."""
    train = (
        with_split(ratings)
        .filter("split = 'train'")
        .withColumn("fold", random_fold(["id"], num_folds))
    )
    return map_concurrently(
        ratings.sparkSession,
        lambda fold: _build_train_validation_pair(train, trust, F.col("fold") != fold),
        range(num_folds),
    )


def tune_models(
    ratings: DataFrame, trust: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Return CV errors for the recommender's models, tuning regularization for linear models and depth for boosters."""
    grid = {
        ("ridge", penalty, 0.0, None): ridge(penalty) for penalty in (0.1, 1.0, 10.0)
    }
    for penalty, l1_ratio in product((0.01, 0.1), (0.3, 0.7)):
        grid["elastic_net", penalty, l1_ratio, None] = LinearRegression(
            regParam=penalty, elasticNetParam=l1_ratio
        ).fit
    for depth in (2, 4):
        grid["boosted", None, None, depth] = with_early_stopping(
            Booster(max_depth=depth).regressor(), ["id"]
        )
    params_schema = "model STRING, penalty DOUBLE, l1_share DOUBLE, max_depth INT"
    return grid_search(build_cv_folds(ratings, trust, num_folds), grid, params_schema)


def _compute_validation_curves(
    trials: Sequence[tuple[Booster, TrainValidationPair]],
) -> list[list[float]]:
    """Return the validation MSE after each boosting iteration for every trial."""

    def compute_curve(
        trial_index: int, model: BoostedModel | GBTRegressionModel
    ) -> list[float]:
        _, (_, validation) = trials[trial_index]
        if isinstance(model, BoostedModel):
            return model.squared_errors(validation)
        return list(model.evaluateEachIteration(validation, "squared"))

    return fit_all(
        [
            (Boosting(booster.regressor(), ["id"]), train)
            for booster, (train, _) in trials
        ],
        compute_curve,
    )


def search_boosters(
    ratings: DataFrame, trust: DataFrame, grid: Sequence[Booster], num_folds: int = 3
) -> DataFrame:
    """Cross-validate each configuration, then refit the best and evaluate it on the validation split.

    Configurations that differ only in tree count share a fit, since smaller ensembles are prefixes of the largest.
    """
    spark = ratings.sparkSession
    cv_folds = build_cv_folds(ratings, trust, num_folds)
    largest_boosters = {
        (booster.max_depth, booster.learning_rate): booster for booster in sorted(grid)
    }
    trials = list(product(sorted(largest_boosters, reverse=True), range(num_folds)))
    curves = _compute_validation_curves(
        [(largest_boosters[params], cv_folds[fold]) for params, fold in trials]
    )
    curve_by_trial = dict(zip(trials, curves))
    cv_errors = {
        b: [
            curve_by_trial[(b.max_depth, b.learning_rate), fold][b.trees - 1]
            for fold in range(num_folds)
        ]
        for b in grid
    }
    best = min(cv_errors, key=lambda booster: fmean(cv_errors[booster]))
    refit_pair = _build_train_validation_pair(
        with_split(ratings).filter("split != 'score'"), trust, F.col("split") == "train"
    )
    validation_mse = {best: _compute_validation_curves([(best, refit_pair)])[0][-1]}
    rows = [
        (
            *booster,
            fold_mse,
            fmean(fold_mse),
            booster == best,
            validation_mse.get(booster),
        )
        for booster, fold_mse in cv_errors.items()
    ]
    return create_small_table(spark, rows, f"{BOOSTER_FIELDS}, {SEARCH_RESULTS_SCHEMA}")


def run_booster_search(
    spark: SparkSession,
    ratings: str,
    trust: str,
    output: str,
    trees: str = "100,200",
    learning_rates: str = "0.01,0.05",
    depths: str = "3,5,7",
) -> dict[str, int]:
    """Grid-search the boosted rating model on Parquet tables, given three comma-separated hyperparameter lists.

    The recommender takes the ``best_setting`` table as its ``tuned`` argument.
    """
    tables = read_table(spark, ratings, schemas.FILM_RATINGS_SCHEMA), read_table(
        spark, trust, schemas.TRUST_EDGES_SCHEMA
    )
    grid = product(
        map(int, trees.split(",")),
        map(float, learning_rates.split(",")),
        map(int, depths.split(",")),
    )
    results = search_boosters(*tables, [Booster(*params) for params in grid])
    return write_tables(
        {
            "settings": results,
            "best_setting": results.filter("is_best").select(*Booster._fields),
        },
        output,
    )
