"""Batch job for the poll reports."""

from pyspark.sql import SparkSession

from tallyforge.plans.polls.estimates import (
    compute_pooled_estimates,
    compute_support_trend,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_csv, write_tables


def run_poll_reports(spark: SparkSession, polls: str, output: str) -> dict[str, int]:
    """Write pooled support estimates and a smoothed trend from a CSV of polls. Rows with missing values are dropped."""
    valid_df = read_csv(spark, polls, schemas.POLLS_SCHEMA).dropna()
    return write_tables(
        {
            "estimates": compute_pooled_estimates(valid_df),
            "trend": compute_support_trend(valid_df),
        },
        output,
    )
