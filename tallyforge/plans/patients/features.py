"""Build clinical features and a design matrix from raw registry records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import ordinal_encode, to_number
from tallyforge.functions.text import comma_count, comma_items
from tallyforge.functions.times import completed_years, parse_date
from tallyforge.operators.encoding import (
    fit_median_imputer,
    fit_standard_scaler,
    sparse_multi_hot_encode,
)
from tallyforge.operators.reshape import melt

MEASUREMENT_COLUMNS = ("weight", "tumor_size", "radiation_sessions")
CATEGORICAL_COLUMNS = ("cancer_type", "smoking_history", "alcohol_use")
LIST_COLUMNS = ("symptoms", "chemotherapy_drugs")
STAGES = {1: ["I"], 2: ["II"], 3: ["III"], 4: ["IV"]}
DAYS_PER_YEAR = 365.25


def has_outcome() -> Column:
    """Return whether the patient has a known outcome: alive (label 1) or dead (label 0)."""
    return F.coalesce(F.col("label").isin(0, 1), F.lit(False))


def build_clinical_features(
    patients: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return ``id``, age, body, treatment and count features, and ``passthrough_columns``; unparseable values become null."""
    height_cm = to_number(F.col("height"), without=["cm", " "])
    parsed = patients.withColumns(
        {
            "born": parse_date(F.col("birth_date")),
            "diagnosed": parse_date(F.col("diagnosis_date")),
            "operated": parse_date(F.col("surgery_date")),
            "height_m": F.when(height_cm > 0, height_cm / 100),
        }
    )
    birth_date = F.col("born")
    diagnosis_date = F.col("diagnosed")
    return parsed.select(
        "id",
        completed_years(birth_date, diagnosis_date).cast("double").alias("age"),
        F.when(
            diagnosis_date >= birth_date,
            F.datediff(diagnosis_date, birth_date) / DAYS_PER_YEAR,
        ).alias("age_years"),
        "height_m",
        F.round(F.try_divide("weight", F.pow("height_m", 2)), 2).alias("bmi"),
        F.datediff("operated", diagnosis_date).alias("surgery_delay"),
        F.col("operated").isNotNull().alias("had_surgery"),
        F.col("chemotherapy_drugs").isNotNull().alias("had_chemotherapy"),
        comma_count(F.col("symptoms")).alias("symptom_count"),
        comma_count(F.col("chemotherapy_drugs")).alias("drug_count"),
        ordinal_encode(F.col("stage_at_diagnosis"), STAGES).alias("stage_ordinal"),
        *passthrough_columns,
    )


def build_patient_features(patients: DataFrame) -> DataFrame:
    """Apply :func:`build_clinical_features` and impute missing ages with the median age of labelled patients."""
    labelled_features = build_clinical_features(
        patients.filter(F.col("label").isNotNull())
    )
    return fit_median_imputer(labelled_features, ["age"]).apply(
        build_clinical_features(patients)
    )


def build_design_matrix(patients: DataFrame) -> DataFrame:
    """Return standardised measurements and sparse multi-hot indicators in long format (``id, feature, value``).

    The imputer, scaler and category vocabulary are fitted on labelled patients and applied to all patients.
    """
    is_labelled = F.col("label").isNotNull()
    imputed = fit_median_imputer(
        patients.filter(is_labelled), MEASUREMENT_COLUMNS, otherwise=0.0
    ).apply(patients)
    scaled = fit_standard_scaler(
        imputed.filter(is_labelled), MEASUREMENT_COLUMNS
    ).apply(imputed)
    category_arrays = {name: F.array(name) for name in CATEGORICAL_COLUMNS} | {
        name: comma_items(F.col(name)) for name in LIST_COLUMNS
    }
    indicators = sparse_multi_hot_encode(
        patients, "id", category_arrays, is_labelled
    ).withColumn("value", F.lit(1.0))
    return melt(scaled, MEASUREMENT_COLUMNS, ["id"], "feature").unionByName(indicators)
