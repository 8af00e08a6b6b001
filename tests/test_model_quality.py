"""Check that models with default settings outperform simple baselines on held-out sample data."""

import pytest
from pyspark.sql import functions as F
from tallyforge.plans.forum.queries import forum_search_quality
from tallyforge.plans.patients.survival import predict_survival
from tallyforge.sources.tables import load_table
from tests.brute_force import roc_auc
from tests.support import data_dir


@pytest.fixture
def load(spark):
    return lambda table_name: load_table(spark, data_dir("sf0.01"), table_name)


def test_survival_model_meets_auc_threshold(load):
    predictions = (
        predict_survival(load("patients")).where("split = 'validation'").toPandas()
    )
    assert roc_auc(predictions.label, predictions.probability) >= 0.65


def test_semantic_search_meets_precision_threshold(spark):
    assert (
        forum_search_quality(spark, data_dir("sf0.1"))
        .agg(F.avg("semantic_precision"))
        .first()[0]
        >= 0.1
    )
