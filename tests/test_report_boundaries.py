"""Report queries checked against hand-computed results for ties, gaps and range boundaries in synthetic data."""

import math
from datetime import date, timedelta

import pytest

from tallyforge.plans.demand import queries as demand
from tallyforge.plans.forum import queries as forum
from tallyforge.plans.patients import queries as patients
from tallyforge.plans.payments import queries as payments
from tests.builders import NOON, payment, store
from tests.support import assert_rows, collect_sorted_tuples

HOUR, DAY, INSTANT = 3_600, 86_400, 1e-6


def add_sequential_ids(*rows, key="id"):
    return [{key: i} | row for i, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, store(spark, tmp_path, **tables))


def test_time_of_day_boundaries_and_peak_ties_rank_earliest_first(run):
    offsets = [-6 * HOUR - INSTANT, -6 * HOUR, -INSTANT, 0, 6 * HOUR, 6 * HOUR, -DAY]
    result_df = run(
        payments.transaction_patterns,
        payments=[payment(f"t{offset}", offset) for offset in offsets],
    )
    night = "evening/night"
    expected = [
        (2, 18, night),
        (1, 12, "afternoon"),
        (2, 5, night),
        (2, 6, "morning"),
        (2, 11, "morning"),
        (2, 12, "afternoon"),
    ]
    assert_rows(
        result_df.select("peak_rank", "day_of_week", "hour", "time_of_day"),
        [(rank, *row) for rank, row in enumerate(expected, 1)],
    )


def test_historical_volume_includes_range_start_and_excludes_earlier_events(run):
    rows = [
        payment("now", 60),
        payment("edge", 60 - DAY, amount=7),
        payment("out", 60 - DAY - INSTANT, amount=1e6),
    ]
    volume_df = run(payments.historical_volume, payments=rows).filter(
        "time_range = '24h' AND metric = 'total_amount'"
    )
    assert [
        value
        for _, value in collect_sorted_tuples(volume_df.select("bucket_start", "value"))
    ] == [7, *[0] * 23, 100]


def test_top_customers_breaks_ties_by_id_and_uses_first_customer_type(run):
    rows = [
        payment("2", customer_id="a", customer_type="business"),
        payment("1", customer_id="a", customer_type="  "),
        payment("3", 12 * HOUR - INSTANT, customer_id="B", customer_type=" CIP "),
        payment("4", 12 * HOUR, customer_id="B"),
    ]
    customer_a = ("a", "individual", 2, 2)
    customer_b = ("B", "CIP", 2, 1)
    expected = [
        ("count", 1, *customer_b),
        ("count", 2, *customer_a),
        ("daily", 1, *customer_a),
        ("daily", 2, *customer_b),
    ]
    assert_rows(run(payments.top_customers, payments=rows), expected)


def test_unknown_customer_type_adds_hour_with_zero_counts(run):
    rows = [
        payment("a", customer_type=" CIP"),
        payment("b", 2 * HOUR, customer_type="cip"),
    ]
    counts = {(0, "CIP"): 1}
    group_keys = [
        (hour, customer_type)
        for hour in (0, 2)
        for customer_type in ("individual", "business", "CIP")
    ]
    expected = [
        (
            NOON + timedelta(hours=hour),
            customer_type,
            counts.get((hour, customer_type), 0),
        )
        for hour, customer_type in group_keys
    ]
    assert_rows(run(payments.hourly_customer_trend, payments=rows), expected)


def test_merchant_category_and_status_are_case_sensitive(run):
    rows = [
        payment("a"),
        payment("a"),
        payment("b", status="Approved", amount=400),
        payment("c", merchant_category="Retail"),
    ]
    assert_rows(
        run(payments.merchant_comparison, payments=rows),
        [("retail", 3, 600, 200, 2 / 3), ("Retail", 1, 100, 100, 1)],
    )


def test_spending_trends_starts_weeks_on_thursday_and_skips_empty_weeks(run):
    thursday = 2.5 * DAY
    rows = [
        payment("a", thursday - INSTANT),
        payment("b", thursday),
        payment("c", thursday + 21 * DAY, amount=101),
    ]
    trends = collect_sorted_tuples(run(payments.spending_trends, payments=rows))
    assert [(row[0].date(), *row[4:]) for row in trends] == [
        (date(2024, 11, 28), None, None, False),
        (date(2024, 12, 5), 100, 0, False),
        (date(2024, 12, 26), 100, 1, True),
    ]


def test_day_segments_include_start_and_exclude_end(run):
    rows = [
        payment(f"t{offset}", offset)
        for offset in (-12 * HOUR, -INSTANT, 0, 6 * HOUR - INSTANT)
    ]
    activity_df = run(payments.merchant_category_activity, payments=rows)
    assert_rows(
        activity_df.select("start_hour", "transaction_count"), [(0, 1), (6, 1), (12, 2)]
    )


CIRCLE = {
    "film_ratings": add_sequential_ids(
        *[
            {"user_id": user_id, "item_id": item_id, "label": rating}
            for user_id, item_id, rating in [
                (1, 7, 4),
                (2, 7, 1),
                (2, 8, 2),
                (3, 7, None),
                (1, 9, None),
            ]
        ]
    ),
    "trust_edges": add_sequential_ids(
        *[
            {"user_id_trustor": src, "user_id_trustee": dst}
            for src, dst in [(1, 1), (1, 2), (1, 2), (4, 1), (2, 3)]
        ]
    ),
}


def test_survival_intervals_are_unclipped_and_skip_invalid_dates_and_labels(run):
    rows = add_sequential_ids(
        *[
            {"label": label, "occupation": "cook", "diagnosis_date": "2023-02-29"}
            for label in (0, 1, 2, None)
        ]
    )
    margin = 1.96 * math.sqrt(0.125)
    assert_rows(
        run(patients.survival_rate_intervals, patients=rows),
        [("occupation", "cook", 2, 1, 0.5, 0.5 - margin, 0.5 + margin)],
    )


def test_prevalence_counts_items_once_per_patient_and_is_null_for_empty_class(run):
    rows = add_sequential_ids(
        {"label": 1, "symptoms": "ache, ache,,Ache "},
        {"label": 1},
        {"symptoms": "ache"},
    )
    expected = [("symptom", item, 1, 0.5, None, None) for item in ("ache", "Ache")]
    assert_rows(run(patients.indicator_contrast, patients=rows), expected)


def test_age_uses_completed_years_and_imputes_invalid_values_with_median(run):
    rows = add_sequential_ids(
        {
            "label": 1,
            "birth_date": "2000-02-29",
            "diagnosis_date": "2021-02-28",
            "height": "200 cm",
            "weight": 90,
            "symptoms": "a,,a",
        },
        {
            "label": 0,
            "birth_date": "2000-02-29",
            "diagnosis_date": "2021-03-01",
            "height": "0cm",
            "symptoms": "",
        },
        {
            "birth_date": "2022-01-01",
            "diagnosis_date": "2021-03-01",
            "surgery_date": "2021-02-27",
        },
    )
    features_df = run(patients.patient_features, patients=rows).select(
        "id", "age", "bmi", "symptom_count", "surgery_delay"
    )
    assert_rows(
        features_df,
        [(0, 20, 22.5, 3, None), (1, 21, None, 1, None), (2, 20.5, None, 0, -2)],
    )


def test_design_matrix_is_fitted_on_labelled_rows_only(run):
    rows = add_sequential_ids(
        {
            "label": 1,
            "weight": 60,
            "tumor_size": 2,
            "radiation_sessions": 0,
            "symptoms": "ache",
        },
        {"label": 0, "weight": 80, "tumor_size": 2, "radiation_sessions": 4},
        {
            "weight": 100,
            "tumor_size": 9,
            "symptoms": " ache,ache,new",
            "cancer_type": "new",
        },
    )
    expected = [
        (2, "weight", 3),
        (2, "tumor_size", 0),
        (2, "radiation_sessions", 0),
        (2, "symptoms=ache", 1),
    ]
    assert_rows(
        run(patients.patient_design_matrix, patients=rows).filter("id = 2"), expected
    )


def test_demand_trend_ignores_date_gaps_and_reports_earliest_extreme(run):
    daily_counts = [
        (1, "2023-09-01", 9),
        (1, "2023-01-01", 3),
        (1, "2023-01-02", 9),
        (1, "soon", 99),
        (2, "2023-01-01", 4),
    ]
    rows = add_sequential_ids(
        *[
            dict(zip(("station_id", "date_text", "total_users"), row))
            for row in daily_counts
        ]
    )
    jan_1, jan_2 = date(2023, 1, 1), date(2023, 1, 2)
    assert_rows(
        run(demand.demand_trend, daily_demand=rows),
        [(1, 3, 3, 4, 9, jan_2, 3, jan_1), (2, 1, None, None, 4, jan_1, 4, jan_1)],
    )


def test_holdout_sizes_round_up_and_last_three_days_are_unlabelled(run):
    constant_fields = {
        "station_id": 1,
        "date_text": "2023-01-01",
        "temperature": 1,
        "feels_like_temp": 1,
        "humidity": 1,
        "wind_speed": 1,
    }
    rows = collect_sorted_tuples(
        run(
            demand.series_direction_sequences,
            daily_demand=add_sequential_ids(
                *[constant_fields | {"total_users": n} for n in range(36)]
            ),
        )
    )
    assert [(row[0], *row[2:4]) for row in rows] == [
        (30, "train", 1),
        (31, "train", 1),
        (32, "train", None),
        (33, "validation", None),
        (34, "test", None),
    ]
    assert rows[-1][4] == [[0, 0, 0, 0, count / 32] for count in range(4, 34)]


def test_ngrams_span_removed_stop_words_but_not_documents(run):
    questions = add_sequential_ids({"qbody": "a و a a"}, {"qbody": "B"}, {}, key="qid")
    result_df = run(forum.forum_top_ngrams, forum_questions=questions).select(
        "filtered", "rank", "ngram", "occurrences"
    )
    filtered_ngrams = [
        (True, 1, "a", 3),
        (True, 2, "B", 1),
        (True, 1, "a a", 2),
        (True, 1, "a a a", 1),
    ]
    assert_rows(
        result_df,
        [(False, 1, "a", 3), (False, 2, "B", 1), (False, 3, "و", 1), *filtered_ngrams],
    )


def test_rolling_survival_rate_requires_five_birth_years_regardless_of_gaps(run):
    cohorts = [
        (1950, 1),
        (1950, 0),
        (1951, 1),
        (1960, 0),
        (1970, 1),
        (1971, 1),
        (1999, 0),
        (2000, None),
    ]
    rows = add_sequential_ids(
        *[{"birth_date": f"{year}-01-01", "label": label} for year, label in cohorts]
    )
    smoothed_df = run(patients.survival_by_birth_year, patients=rows).select(
        "smoothed_rate"
    )
    assert_rows(smoothed_df, [(None,)] * 4 + [(0.7,), (0.6,)])


def test_survival_rate_is_null_for_stage_without_patients(run):
    cases = [("I", 1), ("I", 0), ("II", 0), ("iii", 1), ("IV", None)]
    rows = add_sequential_ids(
        *[
            {"cancer_type": "skin", "stage_at_diagnosis": stage, "label": label}
            for stage, label in cases
        ]
    )
    assert_rows(
        run(patients.survival_by_type_and_stage, patients=rows),
        [("skin", 0.5, 0, None, None)],
    )
