"""Accuracy, perplexity and misclassified examples for a model that outputs one logit per ending."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import arg_max, log_softmax_at
from tallyforge.kernels.text_models import word_overlap
from tallyforge.operators.evaluation import (
    classification_report,
    confusion_matrix,
    first_misclassifications,
    with_gain,
)
from tallyforge.operators.python_steps import BatchModel, ModelLoader, score_batches
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.operators.skew import lookup_join
from tallyforge.plans.choices.inputs import (
    CHOICES,
    endings,
    select_few_shot_examples,
    few_shot_prompt,
    has_answer,
    instruction_prompt,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, write_tables
from tallyforge.workspace import materialize, spread


def load_overlap_baseline() -> BatchModel:
    """Return the default model, which prefers the ending with the highest word overlap with the context."""
    return word_overlap


def predict_answers(
    questions: DataFrame, load_model: ModelLoader = load_overlap_baseline
) -> DataFrame:
    """Return the predicted ending and the log probability of the correct ending for each labeled question.

    The model takes lists of contexts, sentence prefixes and the four endings.
    """
    labeled = questions.filter(has_answer())
    inputs = labeled.select(
        "question_id", "split", "label", "sent1", "sent2", endings().alias("endings")
    )
    return score_batches(
        spread(inputs), load_model, {"logits": ["sent1", "sent2", "endings"]}
    ).select(
        "question_id",
        "split",
        F.col("label").alias("actual"),
        arg_max(F.col("logits")).alias("predicted"),
        log_softmax_at(F.col("logits"), F.col("label")).alias("log_probability"),
        "sent1",
    )


def answer_metrics() -> list[Column]:
    """Return accuracy and perplexity aggregates over ``predicted``, ``actual`` and the label's ``log_probability``."""
    return [
        F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("accuracy"),
        F.exp(-F.avg("log_probability")).alias("perplexity"),
    ]


def evaluate_answers(predictions: DataFrame) -> DataFrame:
    """Add per-split accuracy and perplexity to each prediction, and the context for each split's first five errors."""
    split_metrics = predictions.groupBy("split").agg(*answer_metrics())
    rank_map = F.map_from_entries(
        F.collect_list(F.struct("question_id", "error_rank"))
    ).alias("error_ranks")
    split_errors = (
        first_misclassifications(predictions, "question_id", by=["split"])
        .groupBy("split")
        .agg(rank_map)
    )
    error_rank = F.col("error_ranks")[F.col("question_id")]
    return lookup_join(
        predictions, split_metrics.join(split_errors, "split", "left"), ["split"]
    ).select(
        "question_id",
        "split",
        F.col("actual").alias("label"),
        "predicted",
        F.exp("log_probability").alias("right_probability"),
        "accuracy",
        "perplexity",
        error_rank.alias("error_rank"),
        F.when(error_rank.isNotNull(), F.col("sent1")).alias("error_context"),
    )


def compare_prompts(
    questions: DataFrame, load_model: ModelLoader = load_overlap_baseline
) -> DataFrame:
    """Compare validation metrics for plain, few-shot and instruction prompts, with plain as the accuracy baseline."""
    contexts = {
        "plain": F.col("sent1"),
        "few_shot": few_shot_prompt(
            select_few_shot_examples(questions.filter("split = 'train'"))
        ),
        "instruction": instruction_prompt(),
    }
    validation = questions.filter("split = 'validation'")
    runs = {
        name: predict_answers(validation.withColumn("sent1", text), load_model)
        for name, text in contexts.items()
    }
    report = (
        union_with_source_tag(runs, "prompt")
        .groupBy("prompt")
        .agg(F.count("*").alias("n"), *answer_metrics())
    )
    return with_gain(
        report, "accuracy", F.col("prompt") == "plain", higher_is_better=True
    )


def run_choice_evaluation(
    spark: SparkSession,
    questions: str,
    output: str,
    load_model: ModelLoader = load_overlap_baseline,
) -> dict[str, int]:
    """Score a dataset partitioned by split and write the predictions, confusion matrix and per-class metrics."""
    predictions = materialize(
        predict_answers(
            read_table(spark, questions, schemas.CHOICE_QUESTIONS_SCHEMA), load_model
        )
    )
    reports = {
        "answers": evaluate_answers(predictions),
        "confusion_matrix": confusion_matrix(predictions, ["split"]),
        "class_metrics": classification_report(predictions, ["split"], CHOICES),
    }
    return write_tables(reports, output)
