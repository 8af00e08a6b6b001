"""Read and write topics of JSON messages.

The location determines the topic type: ``kafka://HOST:PORT/NAME`` is a Kafka topic, ``NAME.parquet`` is a captured
log of one, and anything else is a directory of JSON Lines files.

Reading with a ``schema`` returns the parsed fields of each message. Reading without one returns the raw messages:
``msg_offset, received_at, msg_key, payload``. ``batch_limit`` is the maximum number of offsets or files per
micro-batch.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyforge.sources import schemas
from tallyforge.sources.folders import is_write_complete, create_directory
from tallyforge.sources.tables import JSON_OPTIONS, read_table, stream_table, write_json

KAFKA_PREFIX = "kafka://"

Reader = DataFrameReader | DataStreamReader


def to_json_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON message in the ``value`` column."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value"))


def _parse_payloads(messages: DataFrame, schema: str | None) -> DataFrame:
    if schema is None:
        return messages
    return messages.select(F.from_json("payload", schema).alias("fields")).select(
        "fields.*"
    )


def _batch_limit_options(option: str, batch_limit: int | None) -> dict[str, int]:
    return {option: batch_limit} if batch_limit else {}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; a retried write may produce duplicate messages."""

    servers: str
    name: str
    stream_from: str = "earliest"

    def _load(self, reader: Reader, **options: object) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return reader.load(subscribe=self.name, **options).select(
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"),
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return _parse_payloads(
            self._load(spark.read, startingOffsets="earliest"), schema
        )

    def stream(
        self,
        spark: SparkSession,
        schema: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        options = {"startingOffsets": self.stream_from, "failOnDataLoss": False}
        return _parse_payloads(
            self._load(
                spark.readStream,
                **options,
                **_batch_limit_options("maxOffsetsPerTrigger", batch_limit),
            ),
            schema,
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing; topic creation is left to the broker."""

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> None:
        writer = (
            to_json_messages(df)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )
        writer.save(topic=self.name)


@dataclass(frozen=True)
class ParquetTopic:
    """A read-only topic backed by a Parquet table."""

    location: str

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return _parse_payloads(
            read_table(spark, self.location, schemas.MESSAGES_SCHEMA), schema
        )

    def stream(
        self,
        spark: SparkSession,
        schema: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        options = _batch_limit_options("maxFilesPerTrigger", batch_limit)
        return _parse_payloads(
            stream_table(spark, self.location, schemas.MESSAGES_SCHEMA, **options),
            schema,
        )


@dataclass(frozen=True)
class JsonLinesTopic:
    """A topic of JSON Lines files. Messages have no offset or key; ``received_at`` is the file modification time."""

    location: str

    def _load(self, reader: Reader, schema: str | None) -> DataFrame:
        if schema is not None:
            # Unlike from_json, the JSON source prunes the fields that a query does not use.
            return reader.schema(schema).json(self.location, recursiveFileLookup=True)
        return reader.text(self.location, recursiveFileLookup=True).select(
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("value").alias("payload"),
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return self._load(spark.read, schema)

    def stream(
        self,
        spark: SparkSession,
        schema: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        self.create(spark)
        return self._load(
            spark.readStream.options(
                **_batch_limit_options("maxFilesPerTrigger", batch_limit)
            ),
            schema,
        )

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory so that it can be read before the first message arrives."""
        create_directory(spark, self.location)

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> None:
        """Append one message per row, unless a write with the same ``idempotency_key`` has already completed."""
        batch_dir = f"{self.location}/{idempotency_key or uuid.uuid4().hex}"
        if is_write_complete(df.sparkSession, batch_dir):
            # A replayed micro-batch must still be computed, or its streaming state is not committed.
            df.write.format("noop").save(mode="append")
        else:
            write_json(df, batch_dir)


def open_topic(location: str) -> KafkaTopic | ParquetTopic | JsonLinesTopic:
    """Return the topic at ``location``.

    Slashes in a Kafka topic name become dots, so ``payments/alerts`` nests like a directory path. A ``?latest``
    suffix makes a new stream start from the latest offsets, skipping existing messages.
    """
    if location.startswith(KAFKA_PREFIX):
        servers, _, path = location.removeprefix(KAFKA_PREFIX).partition("/")
        name, _, stream_from = path.partition("?")
        return KafkaTopic(servers, name.replace("/", "."), stream_from or "earliest")
    return (
        ParquetTopic(location)
        if location.endswith(".parquet")
        else JsonLinesTopic(location)
    )
