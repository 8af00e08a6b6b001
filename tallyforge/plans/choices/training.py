"""Train a linear scorer for candidate endings on features from a pluggable extractor.

Under a softmax over the four scores, the pairwise probability of the correct ending over an incorrect one is the
sigmoid of their score difference. The weights are thus fitted by logistic regression on pairwise feature differences.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import arg_max, array_sum, log_softmax_at
from tallyforge.functions.text import or_empty
from tallyforge.kernels.text_models import overlap_features
from tallyforge.operators.evaluation import macro_scores, with_gain
from tallyforge.operators.python_steps import BatchModel, ModelLoader, score_batches
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.operators.skew import lookup_join
from tallyforge.plans.choices.inputs import CHOICES, ENDINGS, has_answer
from tallyforge.plans.choices.scoring import answer_metrics
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, create_small_table, write_tables
from tallyforge.workspace import materialize, spread

MIN_PROBABILITY = np.finfo(float).tiny


def load_overlap_extractor() -> BatchModel:
    return overlap_features


def extract_candidate_features(
    questions: DataFrame, load_extractor: ModelLoader = load_overlap_extractor
) -> DataFrame:
    """Extract features for each question's four ``candidates``, with its label as ``actual`` if known.

    The extractor takes lists of contexts, sentence prefixes and single endings, so it never sees the choice index.
    """
    texts = [or_empty(name).alias(name) for name in ("sent1", "sent2", *ENDINGS)]
    inputs = questions.select(
        "question_id",
        "split",
        F.when(has_answer(), F.col("label")).alias("actual"),
        *texts,
    )
    outputs = {f"of_{ending}": ["sent1", "sent2", ending] for ending in ENDINGS}
    features = score_batches(spread(inputs), load_extractor, outputs)
    return features.select(
        "question_id", "split", "actual", F.array(*outputs).alias("candidates")
    )


def fit_scorer(train: DataFrame, reg_param: float = 0.001) -> list[float]:
    """Fit and return the feature weights, or an empty list if there are no labeled questions."""
    pairs = train.select(
        "actual",
        F.get("candidates", "actual").alias("right"),
        F.posexplode("candidates").alias("choice", "wrong"),
    )
    symmetric_pairs = pairs.filter("choice != actual").withColumn(
        "label", F.explode(F.lit([0, 1]))
    )
    difference = F.zip_with(
        "right", "wrong", lambda pos, neg: (2 * F.col("label") - 1) * (pos - neg)
    )
    examples = symmetric_pairs.select(
        "label", array_to_vector(difference).alias("features")
    )
    if examples.isEmpty():
        return []
    return (
        LogisticRegression(fitIntercept=False, regParam=reg_param)
        .fit(examples)
        .coefficients.toArray()
        .tolist()
    )


def answer(features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each question's ``probabilities`` and ``predicted`` ending. Empty weights give uniform probabilities."""

    def compute_logit(candidate: Column) -> Column:
        products = F.zip_with(
            candidate,
            F.lit(list(weights)).cast("array<double>"),
            lambda value, weight: value * weight,
        )
        return array_sum(F.array_compact(products))

    scored = features.withColumn("logits", F.transform("candidates", compute_logit))
    probs = [
        F.greatest(
            F.exp(log_softmax_at(F.col("logits"), F.lit(c))), F.lit(MIN_PROBABILITY)
        )
        for c in CHOICES
    ]
    return scored.withColumn("probabilities", F.array(*probs)).select(
        "question_id",
        "split",
        "actual",
        "probabilities",
        arg_max(F.col("probabilities")).alias("predicted"),
        F.log(F.get("probabilities", "actual")).alias("log_probability"),
    )


def _build_validation_report(model_predictions: dict[str, DataFrame]) -> DataFrame:
    validation = union_with_source_tag(model_predictions, "model").filter(
        "split = 'validation' AND actual IS NOT NULL"
    )
    f1 = macro_scores(validation, ["model"]).select("model", "f1")
    report = validation.groupBy("model").agg(*answer_metrics()).join(f1, "model")
    return with_gain(
        materialize(report),
        "accuracy",
        F.col("model") == "untrained",
        higher_is_better=True,
    )


def run_choice_training(
    spark: SparkSession,
    questions: str,
    output: str,
    load_extractor: ModelLoader = load_overlap_extractor,
) -> dict[str, int]:
    """Fit on the train split; write the model, all predictions and the validation gain over an untrained baseline."""
    features = materialize(
        extract_candidate_features(
            read_table(spark, questions, schemas.CHOICE_QUESTIONS_SCHEMA),
            load_extractor,
        )
    )
    weights = fit_scorer(features.filter("split = 'train'"))
    predictions = materialize(answer(features, weights))
    with_metrics = lookup_join(
        predictions, predictions.groupBy("split").agg(*answer_metrics()), ["split"]
    )
    reports = {
        "model": create_small_table(spark, [(weights,)], "weights ARRAY<DOUBLE>"),
        "answers": with_metrics.select(
            "question_id",
            "split",
            "probabilities",
            "predicted",
            "accuracy",
            "perplexity",
        ),
        "validation": _build_validation_report(
            {"trained": predictions, "untrained": answer(features, [])}
        ),
    }
    return write_tables(reports, output)
