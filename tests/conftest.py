import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tallyforge.session import configured, local_session
from tests.support import FORCE_SKEW_HANDLING_CONF


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request, spark):
    """Yield the session once with its default config and once with skew handling forced, even for tiny groups."""
    with configured(
        spark, FORCE_SKEW_HANDLING_CONF if request.param == "split groups" else {}
    ):
        yield spark


@pytest.fixture
def no_set_is_small(spark):
    """Force the large-dataset training path regardless of row count."""
    with configured(spark, {"spark.tallyforge.smallTrainingRows": "0"}):
        yield


@pytest.fixture
def trees_from_blocks(no_set_is_small, monkeypatch):
    """Fail the test if a job fits MLlib's slow tree estimators on a large training set."""
    for estimator in (
        GBTClassifier,
        GBTRegressor,
        RandomForestClassifier,
        RandomForestRegressor,
    ):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("MLlib grew trees on a large set")
        )
