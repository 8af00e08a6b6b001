"""Read and write payments in message topics and in a date-partitioned archive."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.times import utc_date
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, write_table
from tallyforge.sources.topics import open_topic

PARTITION_COLUMN = "partition_date"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Event time of the end-of-stream marker that closes a topic.
END_OF_STREAM_TIME = datetime(9000, 1, 1, tzinfo=UTC)


def drop_end_of_stream_marker(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("event_time") < F.lit(END_OF_STREAM_TIME))


def read_payment_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all validated messages in a topic as typed payments."""
    payloads = open_topic(topic).read(spark, schemas.PAYMENT_PAYLOAD_SCHEMA)
    return drop_end_of_stream_marker(
        payloads.withColumnRenamed("timestamp", "event_time")
    )


def stream_payments(
    spark: SparkSession, topic: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream validated messages as typed payments, keeping the end-of-stream marker to advance watermarks."""
    payloads = open_topic(topic).stream(
        spark, schemas.PAYMENT_PAYLOAD_SCHEMA, batch_limit
    )
    return payloads.withColumnRenamed("timestamp", "event_time")


def to_payloads(payments: DataFrame) -> DataFrame:
    """Convert stored payments to the message payload schema."""
    return payments.drop(PARTITION_COLUMN).withColumnRenamed("event_time", "timestamp")


def read_payments(spark: SparkSession, location: str) -> DataFrame:
    """Read stored payments. A date-partitioned archive also includes the ``partition_date`` column."""
    return read_table(spark, location, schemas.PAYMENTS_SCHEMA)


def _to_partition_date(timestamp: Column) -> Column:
    return F.date_format(utc_date(timestamp), "yyyyMMdd")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive written by :func:`write_archive`, with ``partition_date`` as a string."""
    return read_table(
        spark, location, f"{schemas.PAYMENTS_SCHEMA}, {PARTITION_COLUMN} STRING"
    )


def write_archive(payments: DataFrame, location: str) -> int:
    """Overwrite the archive, partitioned by UTC event date, and return the row count."""
    dated_payments = payments.withColumn(
        PARTITION_COLUMN, _to_partition_date(F.col("event_time"))
    )
    return write_table(dated_payments, location, partition_by=[PARTITION_COLUMN])


def get_latest_event_time(payments: DataFrame) -> datetime:
    """Return the latest event time, or the epoch if there are no payments. Reports use it as the current time."""
    if PARTITION_COLUMN in payments.columns:
        payments = payments.filter(
            F.col(PARTITION_COLUMN) == payments.agg(F.max(PARTITION_COLUMN)).first()[0]
        )
    micros = payments.agg(F.unix_micros(F.max("event_time"))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)


def filter_since(payments: DataFrame, start: datetime) -> DataFrame:
    """Return payments at or after ``start``, pruning earlier partitions of an archive."""
    if PARTITION_COLUMN in payments.columns:
        payments = payments.filter(
            F.col(PARTITION_COLUMN) >= _to_partition_date(F.lit(start))
        )
    return payments.filter(F.col("event_time") >= F.lit(start))


def drop_before(spark: SparkSession, archive: str, start: datetime) -> None:
    """Delete payments before ``start`` by overwriting the archive partitions that contain them.

    Only the partition containing ``start`` can be partially expired. Spark stages its retained rows and replaces
    the partition once the write completes.
    """
    payments = read_archive(spark, archive)
    is_expired = F.col("event_time") < F.lit(start)
    candidates = payments.filter(
        F.col(PARTITION_COLUMN) <= _to_partition_date(F.lit(start))
    )
    partitions = candidates.groupBy(PARTITION_COLUMN).agg(
        F.bool_or(is_expired).alias("some"), F.bool_and(is_expired).alias("wholly")
    )
    for date, _, all_expired in (
        partitions.filter("some").orderBy(PARTITION_COLUMN).collect()
    ):
        retained = (
            payments.limit(0)
            if all_expired
            else payments.filter((F.col(PARTITION_COLUMN) == date) & ~is_expired)
        )
        writer = retained.write.partitionBy(PARTITION_COLUMN).option(
            "partitionOverwriteMode", "static" if all_expired else "dynamic"
        )
        writer.parquet(
            f"{archive}/{PARTITION_COLUMN}={date}" if all_expired else archive,
            "overwrite",
        )
