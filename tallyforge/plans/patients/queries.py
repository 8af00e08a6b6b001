"""Cancer registry queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.balancing import generate_smote_samples
from tallyforge.operators.encoding import fit_standard_scaler
from tallyforge.operators.profiling import profile
from tallyforge.plans.patients import features, studies
from tallyforge.plans.patients.survival import run_survival_cross_validation
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir


def _load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patients")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each registry column: data type, nulls, distinct values and suggested modelling role."""
    return profile(_load_patients(spark, data_dir))


def survival_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, survival rate and 95% confidence interval for each level of several patient factors."""
    return studies.survival_by_factor(_load_patients(spark, data_dir))


def survival_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival rate by birth year with a five-year rolling mean."""
    return studies.survival_by_birth_year(_load_patients(spark, data_dir))


def survival_by_type_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of survival rates by cancer type and stage."""
    return studies.survival_by_type_and_stage(_load_patients(spark, data_dir))


def indicator_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prevalence of the most frequent drugs and symptoms between survivors and non-survivors."""
    return studies.compare_prevalence_by_outcome(_load_patients(spark, data_dir))


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, body measurements, treatment flags and count features for each patient."""
    return features.build_patient_features(_load_patients(spark, data_dir))


def patient_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled measurements and category indicators, fitted on labelled patients and applied to all patients."""
    return features.build_design_matrix(_load_patients(spark, data_dir))


def minority_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class patients with SMOTE to balance the two outcomes."""
    complete_cases = (
        _load_patients(spark, data_dir)
        .filter(features.has_outcome())
        .dropna(subset=features.MEASUREMENT_COLUMNS)
    )
    scaled_vector = fit_standard_scaler(
        complete_cases, features.MEASUREMENT_COLUMNS
    ).vector()
    samples = complete_cases.select(
        "id",
        "label",
        scaled_vector.alias("vector"),
        F.array(*features.MEASUREMENT_COLUMNS).alias("values"),
    )
    measurements = {
        name: F.col("values")[i] for i, name in enumerate(features.MEASUREMENT_COLUMNS)
    }
    return generate_smote_samples(samples).withColumns(measurements).drop("values")


def survival_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold survival probabilities from stratified five-fold cross-validation."""
    output = new_scratch_dir(spark, "survival_folds")
    run_survival_cross_validation(spark, table_path(data_dir, "patients"), output)
    return read_table(spark, f"{output}/predictions").drop("predicted")
