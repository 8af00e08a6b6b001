"""Tests that streams match batch results for any micro-batch split and tolerate restarts and batch retries."""

import json
import os
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyforge.operators.skew import HOT_KEY_ROWS_CONF
from tallyforge.plans.payments.customers import customer_profiles
from tallyforge.session import configured
from tallyforge.sources.payments import stream_payments
from tallyforge.sources.tables import write_table
from tallyforge.sources.topics import JsonLinesTopic
from tallyforge.streaming import fraud, live_volume, metrics
from tallyforge.streaming.ingestion import read_routed_messages, run_ingestion
from tallyforge.streaming.lateness import (
    UNBOUNDED_LATENESS,
    apply_watermark,
    close_topic,
)
from tallyforge.streaming.monitor import run_monitor, start_monitor
from tallyforge.streaming.profiles import ProfileCache, load_profiles
from tallyforge.streaming.replay import assign_event_time_batches, replay_batches
from tallyforge.streaming.sinks import publish, read_published, await_queries
from tests.builders import ISFAHAN, NOON, TEHRAN, payload, payment, payments
from tests.support import (
    assert_same_rows,
    collect_records,
    get_shuffle_write_bytes,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def few_partitions_and_hot_customers(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": "3", HOT_KEY_ROWS_CONF: "7"}
    ):
        yield


def send_messages(topic_dir, messages):
    """Write messages to a new topic file whose modification time is one second after the previous file's."""
    topic_dir.mkdir(exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    file = topic_dir / f"{file_index}.json"
    file.write_text(
        "\n".join(
            message if isinstance(message, str) else payload(message)
            for message in messages
        )
    )
    os.utime(file, (NOON.timestamp() + file_index,) * 2)


def get_monitor_paths(base_dir):
    return [f"{base_dir}/{name}" for name in ("valid", "profiles", "out", "state")]


def read_topic_messages(topic_dir):
    return [
        json.loads(line)
        for file in topic_dir.rglob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_ingestion_recovers_from_failure_between_sink_writes(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    paths = [f"{tmp_path}/{name}" for name in ("raw", "out", "checkpoint")]
    send_messages(
        raw_dir,
        [payment("good"), payment("wrong", total_amount=1), "{made up and cut off"],
    )
    original_append = JsonLinesTopic.append

    def fail_on_quarantine(topic, *args):
        if topic.location.endswith("quarantine"):
            raise OSError("storage is down")
        original_append(topic, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is down"
    ):
        patch.setattr(JsonLinesTopic, "append", fail_on_quarantine)
        run_ingestion(spark, *paths, catch_up=True)
    send_messages(raw_dir, [payment("later")])
    run_ingestion(spark, *paths, catch_up=True)

    routes = collect_sorted_tuples(
        read_routed_messages(spark, f"{tmp_path}/out", "transaction_id STRING").select(
            "route", "transaction_id"
        )
    )
    assert routes == [
        ("error", "wrong"),
        ("malformed", None),
        ("valid", "good"),
        ("valid", "later"),
    ]
    (error,) = read_topic_messages(tmp_path / "out/error_logs")
    assert (error["errors"], error["original_data"]["total_amount"]) == (
        ["ERR_AMOUNT"],
        1,
    )
    assert (
        read_topic_messages(tmp_path / "out/quarantine")[0]["payload"]
        == "{made up and cut off"
    )


def test_new_checkpoint_appends_to_topic_without_skipping_batches(spark, tmp_path):
    for run in ("first", "second"):
        send_messages(tmp_path / run, [payment(run)])
        run_ingestion(
            spark,
            f"{tmp_path}/{run}",
            f"{tmp_path}/out",
            f"{tmp_path}/{run}_checkpoint",
            catch_up=True,
        )
    assert len(read_topic_messages(tmp_path / "out/valid_transactions")) == 2


def make_out_of_order_payments():
    rng = random.Random(3)
    rows = [
        payment(
            f"t{i}",
            rng.randrange(1200),
            customer_id=f"cust_{rng.randrange(3)}",
            merchant_id=f"merch_{rng.randrange(14)}",
            merchant_category=rng.choice(["retail", ""]),
            location=rng.choice([TEHRAN, TEHRAN, ISFAHAN, {"lat": None, "lng": 3.0}]),
            amount=90_000.0 if i == 7 else rng.choice([0.0, 50.0]),
        )
        for i in range(120)
    ]
    return rows + rows[:9]


def test_monitor_matches_batch_results_across_restart(spark, tmp_path):
    rows = make_out_of_order_payments()
    topic_dir = tmp_path / "valid"
    payments_df = payments(spark, rows)
    paths = get_monitor_paths(tmp_path)
    write_table(customer_profiles(payments_df), paths[1])
    send_messages(topic_dir, rows[:40])
    send_messages(topic_dir, rows[40:80])
    run_monitor(spark, *paths, UNBOUNDED_LATENESS, catch_up=True, batch_limit=1)
    send_messages(topic_dir, rows[80:])
    close_topic(spark, str(topic_dir))
    run_monitor(spark, *paths, UNBOUNDED_LATENESS, catch_up=True)

    alerts_df = fraud.fraud_alerts(payments_df, customer_profiles(payments_df)).drop(
        "fraud_timestamp"
    )
    assert len(collect_sorted_tuples(alerts_df.select("fraud_type").distinct())) == 3
    expected = {
        "fraud_alerts": alerts_df,
        "insights": metrics.category_insights(payments_df),
        "commission_ratio": metrics.commission_ratio(payments_df),
        "commission_by_type": metrics.commission_by_type(payments_df),
        "top_commission_merchants": metrics.rank_merchants(
            metrics.merchant_commissions(payments_df)
        ),
    }
    for name, batch_df in expected.items():
        published_df = read_published(
            spark, f"{tmp_path}/out/{name}", batch_df.schema.toDDL()
        )
        assert_same_rows(collect_records(published_df), collect_records(batch_df))
    assert not spark.streams.active


def test_window_is_published_once_and_drops_events_behind_watermark(spark, tmp_path):
    topic_dir = tmp_path / "valid"
    for seconds in (10, 100, 20, 600, 700, 30):
        send_messages(topic_dir, [payment(f"t{seconds}", seconds)])
    stream_df = apply_watermark(stream_payments(spark, str(topic_dir), batch_limit=1))
    await_queries(
        [
            publish(
                metrics.merchant_commissions(stream_df),
                f"{tmp_path}/out",
                f"{tmp_path}/state",
                catch_up=True,
            )
        ]
    )
    assert [
        message["transaction_count"]
        for message in read_topic_messages(tmp_path / "out")
    ] == [3]


@pytest.mark.parametrize("sharing", [1, 4, 7])
def test_sixth_payment_triggers_velocity_alerts_in_four_windows(spark, sharing):
    burst = [payment(f"t{i}") for i in range(5)]
    assert fraud.velocity_alerts(payments(spark, burst)).isEmpty()
    alerts_df = fraud.velocity_alerts(
        payments(spark, burst + burst[:1]), windows_per_span=sharing
    )
    assert (
        collect_sorted_tuples(alerts_df.select("transactions.transaction_id"))
        == [(["t0", "t0", "t1", "t2", "t3", "t4"],)] * 4
    )


@pytest.mark.parametrize(
    ("start", "gap", "alerts"),
    [(0, 300, 1), (299.999999, 300, 1), (0, 300.000001, 0), (7, 0, 1)],
)
def test_impossible_travel_at_time_limit(spark, start, gap, alerts):
    distant_payment = payment("b", start + gap, location=ISFAHAN)
    assert (
        fraud.geo_alerts(
            payments(spark, [distant_payment, payment("a", start), distant_payment])
        ).count()
        == alerts
    )


def test_amount_alerts_require_profile_and_amount_above_threshold(spark, tmp_path):
    rows = [
        payment("on", amount=1000),
        payment("over", amount=1001),
        payment("new", amount=1e9, customer_id="x"),
    ]
    profiles_df = customer_profiles(payments(spark, [payment("usual")]))
    assert collect_sorted_tuples(
        fraud.amount_alerts(payments(spark, rows), profiles_df).select("transaction_id")
    ) == [("over",)]
    assert fraud.amount_alerts(
        payments(spark, rows), load_profiles(spark, f"{tmp_path}/none")
    ).isEmpty()


def test_fraud_stream_runs_without_profiles(spark, tmp_path):
    send_messages(
        tmp_path / "valid",
        [payment("a"), payment("b", 5, location=ISFAHAN, amount=1e9)],
    )
    close_topic(spark, f"{tmp_path}/valid")
    run_monitor(
        spark, *get_monitor_paths(tmp_path), catch_up=True, feeds="fraud_alerts"
    )
    assert [alert["fraud_type"] for alert in read_topic_messages(tmp_path / "out")] == [
        "GEO_IMPOSSIBILITY"
    ]


def test_replayed_messages_are_compressed_on_disk(spark, tmp_path):
    replay_batches(
        assign_event_time_batches(
            payments(spark, [payment(f"t{i}") for i in range(300)])
        ),
        str(tmp_path),
        [],
        close=False,
    )
    messages = [
        row["payload"]
        for row in collect_records(JsonLinesTopic(str(tmp_path)).read(spark))
    ]
    disk_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    assert len(messages) == 300 and 0 < disk_bytes < sum(map(len, messages)) / 3


def test_replay_processes_every_event_once_with_bounded_state(spark, tmp_path):
    def measure_peak_state_rows(num_copies):
        repeated_rows = [
            (row, timedelta(minutes=20 * i), i)
            for i in range(num_copies)
            for row in make_out_of_order_payments()
        ]
        rows = [
            row
            | {
                "event_time": row["event_time"] + offset,
                "transaction_id": f"{i}{row['transaction_id']}",
            }
            for row, offset, i in repeated_rows
        ]
        payments_df = payments(spark, rows)
        paths = get_monitor_paths(tmp_path / str(num_copies))
        write_table(customer_profiles(payments_df), paths[1])
        (query,) = start_monitor(spark, *paths, feeds="fraud_alerts")
        assert (
            len(
                replay_batches(
                    assign_event_time_batches(payments_df, rows_per_task=34),
                    paths[0],
                    [query],
                )
            )
            > num_copies
        )
        alerts_df = fraud.fraud_alerts(
            payments_df, customer_profiles(payments_df)
        ).drop("fraud_timestamp")
        assert_same_rows(
            collect_records(read_published(spark, paths[2], alerts_df.schema.toDDL())),
            collect_records(alerts_df),
        )
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == len(rows) + 1
        )
        return max(
            progress.stateOperators[0].numRowsTotal
            for progress in query.recentProgress
            if progress.stateOperators
        )

    with configured(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        assert measure_peak_state_rows(5) < 1.25 * measure_peak_state_rows(2)


def test_hot_customer_state_is_spread_across_all_partitions(spark):
    spans_df = fraud.travel_spans(
        payments(spark, [payment(f"t{i}") for i in range(300)])
    )
    # Disable AQE so that small partitions are not coalesced, matching streaming execution.
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            collect_sorted_tuples(spans_df.select(F.spark_partition_id()))
        )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 250


def test_amount_alerts_use_profiles_written_after_stream_start(spark, tmp_path):
    paths = get_monitor_paths(tmp_path)
    payments_df = payments(
        spark,
        [
            payment("before", amount=5e3, risk_level=0),
            payment("after", amount=5e3, risk_level=1),
        ],
    )

    def write_profiles_after_first_batch(batch_id):
        if batch_id:
            write_table(
                customer_profiles(payments(spark, [payment("usual")])), paths[1]
            )

    queries = start_monitor(spark, *paths, feeds="amount_alerts")
    replay_batches(
        payments_df.withColumn("batch", F.col("risk_level")),
        paths[0],
        queries,
        before_batch=write_profiles_after_first_batch,
    )
    assert [
        alert["transaction_id"] for alert in read_topic_messages(tmp_path / "out")
    ] == ["after"]


def test_profile_cache_refreshes_only_after_overwrite_completes(spark, tmp_path):
    cache = ProfileCache(spark, str(tmp_path))
    write_table(
        customer_profiles(payments(spark, [payment("old", amount=1)])), str(tmp_path)
    )
    assert cache.current().first().avg_transaction_amount == 1
    write_table(
        customer_profiles(payments(spark, [payment("new", amount=2)])), str(tmp_path)
    )
    (tmp_path / "_temporary").mkdir()
    assert cache.current().first().avg_transaction_amount == 1
    (tmp_path / "_temporary").rmdir()
    assert cache.current().first().avg_transaction_amount == 2


def test_late_events_update_running_aggregates_across_restarts(spark, tmp_path):
    batches = [[("a", 10, 5.0), ("b", 20, 3.0)], [("c", 400, 1.0)], [("b", 21, 4.0)]]
    for batch in batches:
        send_messages(
            tmp_path / "valid",
            [
                payment(
                    f"t{seconds}",
                    seconds,
                    merchant_id=merchant_id,
                    commission_amount=commission,
                )
                for merchant_id, seconds, commission in batch
            ],
        )
        feeds = "top_commission_merchants,commission_by_type"
        run_monitor(
            spark,
            *get_monitor_paths(tmp_path),
            catch_up=True,
            feeds=feeds,
            running_values=True,
        )
    ranks_df = read_published(
        spark,
        f"{tmp_path}/out/top_commission_merchants",
        "batch INT, rank INT, merchant_id STRING",
    )
    assert collect_sorted_tuples(ranks_df) == [
        (0, 1, "a"),
        (0, 2, "b"),
        (1, 1, "c"),
        (2, 1, "b"),
        (2, 2, "a"),
    ]
    totals_df = read_published(
        spark,
        f"{tmp_path}/out/commission_by_type",
        "batch INT, total_commission_by_type DOUBLE",
    )
    assert collect_sorted_tuples(totals_df.filter("batch != 1")) == [
        (0, 3),
        (0, 5),
        (0, 8),
        (0, 8),
        (2, 7),
        (2, 12),
        (2, 12),
    ]


def test_live_dashboard_reflects_new_and_late_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_volume, "SNAPSHOTS_KEPT", 2)

    def ingest_and_get_counts(*offsets):
        send_messages(
            tmp_path / "valid", [payment(f"t{seconds}", seconds) for seconds in offsets]
        )
        live_volume.run_live_volume(
            spark,
            f"{tmp_path}/valid",
            f"{tmp_path}/out",
            f"{tmp_path}/state",
            catch_up=True,
        )
        minute_metrics = collect_sorted_tuples(
            live_volume.get_minute_metrics(
                live_volume.read_snapshot(spark, f"{tmp_path}/out")
            )
        )
        return {
            (start - NOON) // timedelta(minutes=1): (count, recent_count)
            for start, count, recent_count, _, _ in minute_metrics
        }

    assert ingest_and_get_counts(5, 125) == {0: (1, 0), 1: (0, 0), 2: (1, 1)}
    assert ingest_and_get_counts(95, 94) == {0: (1, 0), 1: (2, 1), 2: (1, 1)}
    empty_minutes = dict.fromkeys(range(5, 15), (0, 0))
    assert ingest_and_get_counts(900) == empty_minutes | {15: (1, 1)}
    assert ingest_and_get_counts(400, 3) == empty_minutes | {6: (1, 0), 15: (1, 1)}


@pytest.mark.parametrize("detect", [fraud.velocity_in_spans, fraud.travel_in_spans])
def test_transaction_details_of_single_payment_customers_are_not_shuffled(
    spark, detect
):
    transaction_ids = [random.Random(seed).randbytes(500).hex() for seed in range(300)]
    single_payments_df = payments(
        spark, list(map(payment, transaction_ids))
    ).withColumn("customer_id", F.substring("transaction_id", 1, 12))
    spans_df = fraud.travel_spans(single_payments_df).localCheckpoint()
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert collect_records(detect(spans_df)) == []
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < sum(map(len, transaction_ids)) / 4
    )
