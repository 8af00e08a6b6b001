"""Load and cache customer profiles for the monitor while rollup jobs overwrite the table."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources import schemas
from tallyforge.sources.folders import get_table_version
from tallyforge.sources.tables import read_table, create_small_table
from tallyforge.workspace import materialize

log = logging.getLogger(__name__)


def load_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Load the customer profiles. Until the table exists, the result is empty and no amount alerts fire."""
    return read_table(
        spark, location, schemas.CUSTOMER_PROFILES_SCHEMA, missing_ok=True
    )


class ProfileCache:
    """Cache the latest complete profile snapshot so a batch never reads a partially overwritten table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.version = None
        self.copy = create_small_table(spark, [], schemas.CUSTOMER_PROFILES_SCHEMA)

    def current(self) -> DataFrame:
        version = get_table_version(self.spark, self.location)
        if version not in (None, self.version):
            try:
                snapshot = materialize(load_profiles(self.spark, self.location))
            except (PySparkException, Py4JJavaError):
                if get_table_version(self.spark, self.location) == version:
                    raise
                log.warning(
                    "The profiles were replaced while they were read; the earlier ones stay in use"
                )
            else:
                if get_table_version(self.spark, self.location) == version:
                    self.version, self.copy = version, snapshot
        return self.copy
