from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tallyforge.plans.payments import (
    business_hours,
    commissions,
    customers,
    jobs,
    merchants,
    patterns,
    queries,
    volume,
)
from tallyforge.plans.payments.end_to_end import run_end_to_end
from tallyforge.sources.payments import read_archive, write_archive
from tallyforge.sources.tables import read_table, table_path
from tallyforge.streaming.lateness import close_topic
from tallyforge.streaming.sinks import read_published
from tests.builders import NOON, payload, payment, payments, store
from tests.support import get_physical_plan, collect_records, collect_sorted_tuples

HOUR, DAY = 3600, 86_400


def test_business_hours_end_at_five_local_time(spark, tmp_path):
    minute_offsets = {"08:59": -391, "09:00": -390, "16:59": 89, "17:00": 90}
    rows = [
        payment(local_time, 60 * minutes)
        for local_time, minutes in minute_offsets.items()
    ]
    rows += [
        payment("lost", 9 * HOUR, location=location)
        for location in ({"lat": None, "lng": 51}, {"lat": 40, "lng": 51})
    ]
    flagged = business_hours.filter_outside_business_hours(
        payments(spark, rows), business_hours.create_market_zones(spark)
    )
    assert collect_sorted_tuples(flagged.select("transaction_id", "local_hour")) == [
        ("08:59", 8),
        ("17:00", 17),
    ]

    (tmp_path / "zones.csv").write_text(
        "lat_min,lat_max,lng_min,lng_max,zone\n39.5,40.5,50,52,UTC\n"
    )
    archive_path = table_path(store(spark, tmp_path, payments=rows), "payments")
    row_counts = jobs.run_business_hours_report(
        spark, archive_path, f"{tmp_path}/out", f"{tmp_path}/zones.csv"
    )
    assert row_counts == {"transactions_outside_business_hours": 1}


def test_customer_exactly_at_all_thresholds_is_in_standard_segment(spark):
    history = payments(spark, [payment(f"t{i}", amount=100_000) for i in range(50)])
    assert (
        customers.customer_segments(history, NOON + timedelta(days=7)).first().segment
        == "Standard"
    )


def test_weekly_segments_support_iso_year_in_late_december(spark):
    year_end_payments = payments(
        spark, [payment("a", event_time=datetime(2024, 12, 30, tzinfo=UTC))]
    )
    assert [
        customers.weekly_customer_segments(year_end_payments, use_iso_year).first().week
        for use_iso_year in (False, True)
    ] == ["2024-1", "2025-1"]


def test_commission_ties_and_zero_volume(spark):
    rows = [
        payment(commission_type, amount=0, commission_type=commission_type)
        for commission_type in ("tiered", "flat")
    ]
    totals = commissions.aggregate_commissions(payments(spark, rows))
    optimal_types = commissions.optimal_commission_types(
        commissions.commission_profitability(totals)
    )
    assert collect_sorted_tuples(optimal_types) == [("retail", "tiered", 2.0)]
    assert commissions.commission_efficiency(totals).first().commission_ratio is None


@pytest.mark.parametrize(
    ("counts", "spikes"),
    [([7, 8, 9, 11], 0), ([7, 8, 9, 12], 1), ([5, 5, 60], 0), ([9, 60], 0)],
)
def test_spike_requires_z_score_above_three_and_sufficient_history(
    spark, counts, spikes
):
    rows = [
        payment(f"t{hour}", hour * HOUR)
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    assert merchants.detect_transaction_spikes(payments(spark, rows)).count() == spikes


def test_monthly_and_time_of_day_rollups(spark):
    payments_df = payments(
        spark,
        [
            payment("a"),
            payment("b", DAY, amount=300),
            payment("c", -3 * DAY - HOUR, amount=0),
        ],
    )
    monthly = merchants.aggregate_monthly_commissions(
        merchants.aggregate_merchant_daily_totals(payments_df)
    )
    assert collect_sorted_tuples(monthly) == [
        ("2024-11", "retail", 2, 2, None),
        ("2024-12", "retail", 4, 2, 0.01),
    ]
    by_time_of_day = patterns.summarize_by_time_of_day(
        patterns.aggregate_hourly_activity(payments_df)
    )
    assert collect_sorted_tuples(by_time_of_day) == [
        ("afternoon", "retail", 2, 200),
        ("morning", "retail", 1, 0),
    ]


def test_commission_reports_return_row_counts_and_publish_to_topics(spark, tmp_path):
    input_dir = store(
        spark, tmp_path, payments=[payment("a"), payment("b", commission_type="tiered")]
    )
    row_counts = jobs.run_commission_reports(
        spark,
        table_path(input_dir, "payments"),
        f"{tmp_path}/out",
        f"{tmp_path}/topics",
    )
    assert row_counts == {
        "commission_efficiency": 1,
        "commission_profitability": 2,
        "optimal_commission_types": 1,
    }
    published = read_published(
        spark, f"{tmp_path}/topics/commission_efficiency", "total_commissions DOUBLE"
    )
    assert collect_sorted_tuples(published) == [(4,)]


def test_expiry_preserves_rows_in_retention_window_and_is_idempotent(spark, tmp_path):
    retained_rows = [payment("now"), payment("edge", -DAY), payment("edge", -DAY)]
    write_archive(
        payments(
            spark,
            [*retained_rows, payment("over", -DAY - 1e-6), payment("old", -9 * DAY)],
        ),
        str(tmp_path),
    )
    assert [jobs.expire_archive(spark, str(tmp_path)) for _ in range(2)] == [3, 3]
    assert collect_sorted_tuples(
        read_archive(spark, str(tmp_path)).drop("partition_date")
    ) == collect_sorted_tuples(payments(spark, retained_rows))
    assert (
        len({file.parent for file in tmp_path.glob("partition_date=*/*.parquet")}) == 2
    )


def test_failed_expiry_loses_no_rows_and_does_not_rewrite_newer_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [payment("now"), payment("edge", -DAY), payment("over", -DAY - 1)]
    write_archive(payments(spark, rows), str(tmp_path))
    latest_partition_files = set(tmp_path.glob("partition_date=20241202/*"))
    original_parquet = DataFrameWriter.parquet

    def write_with_task_failure(writer, path, mode):
        original_parquet(
            writer.option("parquet.block.size", "broken on purpose"), path, mode
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="broken on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_task_failure)
        jobs.expire_archive(spark, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 3
    assert (
        jobs.expire_archive(spark, str(tmp_path)) == 2
        and set(tmp_path.glob("partition_date=20241202/*")) == latest_partition_files
    )


def test_time_range_query_prunes_partitions_and_columns(spark, tmp_path):
    write_archive(
        payments(spark, [payment("a"), payment("b", -7 * DAY), payment("c", -8 * DAY)]),
        str(tmp_path),
    )
    last_week_df = volume.filter_time_range(
        read_archive(spark, str(tmp_path)), NOON, "unknown range"
    ).select("amount")
    plan = get_physical_plan(last_week_df)
    assert last_week_df.count() == 2
    assert ">= 20241125)" in plan and "GreaterThanOrEqual(event_time" in plan
    assert "struct<event_time:timestamp,amount:double>" in plan


def test_end_to_end_run_is_idempotent_after_topic_is_closed(spark, tmp_path):
    messages = [
        (NOON, payload(payment("a"))),
        (NOON + timedelta(days=1), "made up, not JSON"),
    ]
    rows = [
        {"msg_offset": offset, "received_at": received_at, "payload": body}
        for offset, (received_at, body) in enumerate(messages)
    ]
    input_path = table_path(
        store(spark, tmp_path, payment_messages=rows), "payment_messages"
    )
    for _ in range(2):
        assert run_end_to_end(spark, input_path, f"{tmp_path}/out")["archive"] == 1
        reconciliation = read_table(spark, f"{tmp_path}/out/reconciliation")
        assert [row[1:] for row in collect_sorted_tuples(reconciliation)] == [
            (1, 0, 0, 100, 2, 1, 0),
            (0, 0, 1, 0, 0, 0, 0),
        ]
        close_topic(spark, f"{tmp_path}/out/topics/valid_transactions")


def test_approximate_summary_is_close_to_exact_values(spark, tmp_path):
    amounts = np.random.default_rng(0).permutation(30_000)
    rows = [
        payment(f"t{amount}", amount=float(amount), customer_id=f"c{amount % 20_000}")
        for amount in amounts
    ]
    (summary,) = collect_records(
        queries.payment_summary_approx(spark, store(spark, tmp_path, payments=rows))
    )
    assert [summary[name] for name in ("q1", "median", "q3")] == pytest.approx(
        [7500, 15_000, 22_500], abs=30
    )
    assert summary["customers"] == pytest.approx(20_000, rel=0.02)
