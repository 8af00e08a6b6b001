"""Survival prediction with hold-out evaluation and cross-validation."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.evaluation import (
    classification_report,
    curve_areas,
    threshold_sweep,
)
from tallyforge.operators.imbalanced import (
    MOST_TREES,
    TREE_DEPTH,
    ImbalancedClassifier,
    fit_imbalanced_classifier,
)
from tallyforge.operators.sampling import stratified_split
from tallyforge.operators.training import Learner, predict_out_of_fold
from tallyforge.plans.patients.features import (
    CATEGORICAL_COLUMNS,
    build_clinical_features,
    has_outcome,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import (
    read_csv,
    read_table,
    write_csv,
    write_tables,
    write_and_reload,
)
from tallyforge.workspace import map_concurrently, materialize

NUMERIC_COLUMNS = ("age", "bmi", "stage_ordinal", "drug_count", "tumor_size")
SPLIT_FRACTIONS = {"train": 0.8, "validation": 0.2}
DECISION_THRESHOLD = 0.5


def _build_model_inputs(patients: DataFrame) -> DataFrame:
    features = build_clinical_features(
        patients, "label", "tumor_size", *CATEGORICAL_COLUMNS
    )
    return materialize(
        features.select("id", "label", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    )


def _split_labelled(inputs: DataFrame) -> DataFrame:
    return materialize(
        stratified_split(inputs.filter(has_outcome()), "id", "label", SPLIT_FRACTIONS)
    )


def _predicted_label(threshold: float = DECISION_THRESHOLD) -> Column:
    return (F.col("probability") > threshold).cast("int").alias("predicted")


def fit_survival_model(
    train: DataFrame, most_trees: int = MOST_TREES, depth: int = TREE_DEPTH
) -> ImbalancedClassifier:
    return fit_imbalanced_classifier(
        train, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, most_trees, depth
    )


def predict_survival(
    patients: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    fit: Learner = fit_survival_model,
) -> DataFrame:
    """Predict the survival probability of every patient.

    Labelled patients are scored by a model fitted on the training split; the rest by one refitted on all labelled data.
    """
    inputs = _build_model_inputs(patients)
    labelled = _split_labelled(inputs)
    unlabelled = inputs.filter(~has_outcome()).withColumn("split", F.lit("score"))
    train = labelled.filter("split = 'train'")
    evaluation_model, final_model = map_concurrently(
        patients.sparkSession, fit, [train, labelled]
    )
    predictions = evaluation_model.transform(labelled.drop("fold")).unionByName(
        final_model.transform(unlabelled)
    )
    return predictions.select(
        "id", "split", "probability", _predicted_label(threshold), "label"
    )


def cross_validate_survival(patients: DataFrame) -> DataFrame:
    """Return the out-of-fold survival probability and fold accuracy for each labelled patient."""
    predictions = predict_out_of_fold(
        _split_labelled(_build_model_inputs(patients)), fit_survival_model
    )
    predictions = materialize(
        predictions.select("id", "label", "fold", "probability", _predicted_label())
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    fold_accuracies = predictions.groupBy("fold").agg(
        F.avg(is_correct).alias("fold_accuracy")
    )
    return predictions.join(F.broadcast(fold_accuracies), "fold").select(
        *predictions.columns, "fold_accuracy"
    )


def _build_evaluation_reports(held_out: DataFrame) -> dict[str, DataFrame]:
    scores = held_out.select(
        F.col("probability").alias("score"), (F.col("label") == 1).alias("positive")
    )
    return {
        "class_metrics": classification_report(
            held_out.withColumnRenamed("label", "actual"), classes=[0, 1]
        ),
        "curve_areas": curve_areas(scores),
        "best_threshold": threshold_sweep(scores).filter("is_best"),
    }


def run_survival_classifier(
    spark: SparkSession,
    patients: str,
    output: str,
    threshold: float = DECISION_THRESHOLD,
    most_trees: int = MOST_TREES,
    depth: int = TREE_DEPTH,
    multi_line: bool = False,
) -> dict[str, int]:
    """Train on a registry CSV, report validation metrics and score the unlabelled patients.

    Enable ``multi_line`` only if fields contain line breaks: a multiline CSV is read by a single task.
    """
    registry = read_csv(spark, patients, schemas.PATIENTS_SCHEMA, multi_line)
    fit = partial(fit_survival_model, most_trees=most_trees, depth=depth)
    predictions = write_and_reload(
        predict_survival(registry, threshold, fit), f"{output}/predictions"
    )
    write_csv(
        predictions.filter("split = 'score'").selectExpr("id", "predicted AS label"),
        f"{output}/scored_csv",
    )
    reports = _build_evaluation_reports(predictions.filter("split = 'validation'"))
    return {"predictions": predictions.count()} | write_tables(reports, output)


def run_survival_cross_validation(
    spark: SparkSession, patients: str, output: str
) -> dict[str, int]:
    """Cross-validate the survival classifier on a Parquet registry; report its metrics and best threshold."""
    predictions = cross_validate_survival(
        read_table(spark, patients, schemas.PATIENTS_SCHEMA)
    )
    return write_tables(
        {"predictions": predictions} | _build_evaluation_reports(predictions), output
    )
