"""Descriptive studies: treatment arms, survival by factor, and drug and symptom prevalence by outcome."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import comma_items
from tallyforge.functions.times import parse_date
from tallyforge.operators.inference import proportion_intervals, t_test
from tallyforge.operators.ordering import with_position
from tallyforge.operators.profiling import item_prevalence_by_label, null_counts
from tallyforge.operators.reshape import pivot_table
from tallyforge.operators.series import with_rolling_mean
from tallyforge.operators.summaries import describe
from tallyforge.plans.patients.features import MEASUREMENT_COLUMNS, STAGES, has_outcome
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_csv, write_and_reload
from tallyforge.workspace import map_concurrently, materialize

YES, NO = "Yes", "No"
FACTORS = ("stage_at_diagnosis", "cancer_type", "occupation", "insurance_type")


def _is_evaluable() -> Column:
    has_valid_flags = F.col("immunotherapy").isin(YES, NO) & F.col(
        "recurrence_status"
    ).isin(YES, NO)
    has_all_measurements = sum(map(F.col, MEASUREMENT_COLUMNS)).isNotNull()
    return F.coalesce(has_valid_flags & has_all_measurements, F.lit(False))


def compare_treatment_arms(patients: DataFrame) -> DataFrame:
    """Summarise each measure with and without immunotherapy, and compare the two means with a t-test."""
    cohort = patients.filter(_is_evaluable()).select(
        F.col("immunotherapy").alias("arm"),
        *MEASUREMENT_COLUMNS,
        (F.col("recurrence_status") == YES).cast("int").alias("recurrence_status"),
    )
    # Safe to collect to the driver: at most eight rows (four measures in two arms).
    summaries = describe(cohort, [*MEASUREMENT_COLUMNS, "recurrence_status"], ["arm"])
    arm_stats = patients.sparkSession.createDataFrame(summaries.toArrow()).coalesce(1)
    return arm_stats.join(t_test(arm_stats, "arm", YES, NO, ["measure"]), "measure")


def run_treatment_study(
    spark: SparkSession, patients: str, output: str, multi_line: bool = False
) -> dict[str, int]:
    """Compare the treatment arms of a registry CSV, and report its missing values and dropped rows.

    Enable ``multi_line`` only if fields contain line breaks: a multiline CSV is read by a single task.
    """
    registry = read_csv(spark, patients, schemas.PATIENTS_SCHEMA, multi_line)
    rows_read, rows_dropped, *missing_counts = registry.agg(
        F.count("*"), F.count_if(~_is_evaluable()), *null_counts(registry)
    ).first()
    reports = {
        "arm_comparison": compare_treatment_arms(registry).toArrow(),
        "missing_values": pa.table(
            {"column_name": registry.columns, "null_count": missing_counts}
        ),
        "attrition": pa.table(
            {"rows_read": [rows_read], "rows_dropped": [rows_dropped]}
        ),
    }
    map_concurrently(
        spark,
        lambda name: write_and_reload(
            spark.createDataFrame(reports[name]).coalesce(1), f"{output}/{name}"
        ),
        reports,
    )
    return {name: len(report) for name, report in reports.items()}


def survival_by_factor(patients: DataFrame) -> DataFrame:
    """Compute frequency, survival rate and 95% confidence interval per factor level, including diagnosis year and month."""
    diagnosis_date = parse_date(F.col("diagnosis_date"))
    date_parts = {
        "diagnosis_year": F.year(diagnosis_date).cast("string"),
        "diagnosis_month": F.month(diagnosis_date).cast("string"),
    }
    labelled = patients.filter(has_outcome()).withColumns(date_parts)
    factor_levels = labelled.unpivot(
        "label", [*FACTORS, *date_parts], "factor", "level"
    ).dropna()
    return proportion_intervals(
        factor_levels, "label", "level", ["factor"]
    ).withColumnRenamed("rate", "survival_rate")


def compare_prevalence_by_outcome(patients: DataFrame) -> DataFrame:
    """Compare the prevalence of the most frequent drugs and symptoms between survivors and non-survivors."""
    patient_items = patients.filter(has_outcome()).select(
        "label",
        comma_items(F.col("chemotherapy_drugs")).alias("drug"),
        comma_items(F.col("symptoms")).alias("symptom"),
    )
    column_renames = {
        "n": "patient_count",
        "positive_share": "prevalence_alive",
        "negative_share": "prevalence_dead",
    }
    return item_prevalence_by_label(
        patient_items, ["drug", "symptom"], "label"
    ).withColumnsRenamed(column_renames)


def survival_by_birth_year(patients: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the survival rate per birth year and its trailing mean over ``window_size`` years present in the data."""
    birth_year = F.year(parse_date(F.col("birth_date"))).alias("birth_year")
    cohorts = patients.filter(has_outcome()).groupBy(birth_year)
    rates = materialize(
        cohorts.agg(
            F.count("*").alias("n"), F.avg("label").alias("survival_rate")
        ).dropna()
    )
    smoothed = with_rolling_mean(
        with_position(rates, [], ["birth_year"]),
        [],
        "survival_rate",
        window_size,
        min_rows=window_size,
    )
    return smoothed.select(*rates.columns, F.col("smoothed").alias("smoothed_rate"))


def survival_by_type_and_stage(patients: DataFrame) -> DataFrame:
    """Compute the survival rate per cancer type, pivoted by stage; combinations with no patients are null."""
    stage_columns = {
        name: f"stage_{number}" for number, names in STAGES.items() for name in names
    }
    cohort = patients.filter(has_outcome()).dropna(subset="cancer_type")
    return pivot_table(
        cohort, ["cancer_type"], "stage_at_diagnosis", stage_columns, F.avg("label")
    ).withColumnsRenamed(stage_columns)
