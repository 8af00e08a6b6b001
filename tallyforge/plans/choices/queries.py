"""Queries over the multiple-choice tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.choices import inputs, scoring
from tallyforge.sources.tables import load_table
from tallyforge.workspace import spread


def choice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's four candidate texts as padded token IDs with attention masks."""
    return inputs.build_candidate_sequences(
        spread(load_table(spark, data_dir, "choice_questions"))
    )


def choice_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a few-shot prompt and an instruction prompt for each validation question."""
    questions = load_table(spark, data_dir, "choice_questions")
    return inputs.build_prompts(
        questions.filter("split = 'validation'"),
        inputs.select_few_shot_examples(questions.filter("split = 'train'")),
    )


def choice_prompt_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation accuracy and perplexity per prompt type, and the accuracy gain over the plain context."""
    return scoring.compare_prompts(load_table(spark, data_dir, "choice_questions"))
