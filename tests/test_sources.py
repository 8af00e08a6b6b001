import json
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tallyforge import workspace
from tallyforge.sources import databases, tables, topics
from tests.support import collect_sorted_tuples


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\r\nlines\n",
        "back\\slash\\",
        "#",
        "\\N",
        "سلام",
    ]
    schema = "id INT, cell STRING"
    source_df = tables.create_small_table(spark, enumerate(values), schema)
    tables.write_csv(source_df, str(tmp_path))
    assert collect_sorted_tuples(
        tables.read_csv(spark, str(tmp_path), schema, multi_line=True)
    ) == list(enumerate(values))


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_csv(spark, str(tmp_path), "a INT, b INT").collect()


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    assert (
        tables.write_table(
            spark.range(4).selectExpr("id", "id % 2 AS part"), str(tmp_path), ["part"]
        )
        == 4
    )
    assert (
        tables.write_table(
            spark.range(1).selectExpr("id", "id % 2 AS part"), str(tmp_path), ["part"]
        )
        == 1
    )
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path))) == [(0, 0)]


def test_missing_ok_allows_missing_table_but_not_corrupt_table(spark, tmp_path):
    assert tables.read_table(
        spark, f"{tmp_path}/absent", "id INT", missing_ok=True
    ).isEmpty()
    # Deliberately not a Parquet file.
    (tmp_path / "damaged").write_text("made up")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.read_table(
            spark, f"{tmp_path}/damaged", "id INT", missing_ok=True
        ).collect()


def test_topic_append_is_idempotent_per_delivery_id(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path))
    for delivery_id in ("first", "first", "second"):
        topic.append(spark.range(1), delivery_id)
    assert [json.loads(message.payload) for message in topic.read(spark).collect()] == [
        {"id": 0}
    ] * 2


def test_open_topic_infers_type_from_location():
    assert topics.open_topic("kafka://broker:9092/pay/alerts") == topics.KafkaTopic(
        "broker:9092", "pay.alerts"
    )
    assert topics.open_topic("kafka://broker:9092/valid?latest").stream_from == "latest"
    assert isinstance(topics.open_topic("logs/raw.parquet"), topics.ParquetTopic)


def test_kafka_records_are_mapped_to_message_schema(spark, monkeypatch):
    kafka_df = spark.sql(
        "SELECT 7L AS offset, now() AS timestamp, binary('k') AS key, binary('{}') AS value"
    )
    mock_load = Mock(return_value=kafka_df)
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    assert collect_sorted_tuples(
        topics.open_topic("kafka://broker:9092/raw").read(spark).drop("received_at")
    ) == [(7, "k", "{}")]
    mock_load.assert_called_once_with(subscribe="raw", startingOffsets="earliest")


def test_jdbc_round_trip_preserves_nested_columns_and_partitions_by_key_range(
    spark, monkeypatch
):
    stored_tables, key_ranges = {}, []

    def fake_read_jdbc(_reader, _url, name, *key_range):
        key_ranges.append(key_range)
        return stored_tables.get(name) or stored_tables["films"].selectExpr(
            "min(id)", "max(id)"
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, _url, name, mode: stored_tables.update({name: writer._df}),
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    schema = "id INT, tags ARRAY<STRING>"
    rows = [(3, ["a", '"']), (9, None)]
    databases.write_database_tables(
        {"films": tables.create_small_table(spark, rows, schema)}, "jdbc:made-up"
    )
    assert dict(stored_tables["films"].dtypes)["tags"] == "string"
    assert (
        collect_sorted_tuples(
            databases.read_database_table(
                spark, "jdbc:made-up", "films", schema, "id", 4
            )
        )
        == rows
    )
    assert key_ranges[-1] == ("id", 3, 10, 4)


def make_fake_cluster_session(conf):
    context = Mock(master="spark://cluster:7077")
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_dir(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_cluster_session({}))
