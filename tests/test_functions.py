from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tallyforge.functions import arrays, numbers, text, times
from tallyforge.functions.geo import great_circle_km
from tallyforge.sources.tables import create_small_table
from tests.support import collect_records


def evaluate_column_function(spark, function, values, data_type="STRING"):
    input_df = create_small_table(spark, zip(values), f"value {data_type}")
    return [
        row["result"]
        for row in collect_records(
            input_df.select(function(F.col("value")).alias("result"))
        )
    ]


def assert_function_results(spark, function, cases, data_type="STRING"):
    assert evaluate_column_function(spark, function, cases, data_type) == list(
        cases.values()
    )


def test_to_number_parses_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "5d", "0x1p3", "1,000", None]
    )
    assert_function_results(
        spark,
        numbers.to_number,
        {"12": 12, " -1.5e2 ": -150, ".5": 0.5} | invalid_cases,
    )


def test_quantize_rounds_ratings_half_down_and_scores_half_even(spark):
    assert_function_results(
        spark,
        lambda x: numbers.quantize_half_down(x, 0.5, 4.0, 0.5),
        {0.1: 0.5, 2.25: 2, 2.26: 2.5, 9: 4},
        "DOUBLE",
    )
    assert_function_results(
        spark,
        lambda x: numbers.quantize_half_even(x, 1.0, 10.0),
        {2.5: 2, 3.5: 4, -3: 1, None: None},
        "DOUBLE",
    )


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 ", "+12024-02-09", "", None]
    )
    assert_function_results(
        spark, times.parse_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    cases = {
        date(2021, 2, 28): 0,
        date(2021, 3, 1): 1,
        date(2020, 2, 29): 0,
        date(2020, 2, 28): None,
    }
    assert_function_results(
        spark,
        lambda day: times.completed_years(F.lit(date(2020, 2, 29)), day),
        cases,
        "DATE",
    )


def test_local_hour_handles_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 31, 0, 30, tzinfo=UTC): 1,
        datetime(2024, 3, 31, 1, 30, tzinfo=UTC): 3,
    }
    assert_function_results(
        spark,
        lambda timestamp: times.local_hour(timestamp, F.lit("Europe/Berlin")),
        cases,
        "TIMESTAMP",
    )


def test_utc_date_floors_pre_epoch_timestamps(spark):
    assert_function_results(
        spark,
        times.utc_date,
        {datetime(1969, 12, 31, 23, 59, 59, 5, UTC): date(1969, 12, 31)},
        "TIMESTAMP",
    )


def test_great_circle_distance_handles_poles_and_null_coordinates(spark):
    north_pole = F.struct(F.lit(90.0).alias("lat"), F.lit(0.0).alias("lng"))
    locations = [
        {"lat": -90, "lng": 180},
        {"lat": 90, "lng": 0},
        {"lat": None, "lng": 1},
    ]
    actual = evaluate_column_function(
        spark,
        lambda location: great_circle_km(north_pole, location),
        locations,
        "STRUCT<lat: DOUBLE, lng: DOUBLE>",
    )
    assert actual == [pytest.approx(20015.0868), 0, None]


def test_splits_and_counts_comma_separated_items(spark):
    assert_function_results(
        spark, text.comma_items, {" a, b ,a,,B ": ["a", "b", "B"], "": [], None: []}
    )
    assert_function_results(spark, text.comma_count, {"a,,a,": 4, "": 1, None: 0})


def test_strip_trims_unicode_whitespace(spark):
    assert_function_results(
        spark,
        text.strip,
        {"\N{NO-BREAK SPACE} a \n b\t\n": "a \n b", "  ": "", None: None},
    )


def test_ngrams_handle_short_and_null_inputs(spark):
    actual = evaluate_column_function(
        spark,
        lambda words: text.ngrams(words, 2),
        [["a", "b", "c"], ["a"], [], None],
        "ARRAY<STRING>",
    )
    assert actual == [["a b", "b c"], [], [], None]


def test_vectors_must_be_complete_and_finite(spark):
    vectors = [[1, 2], [1], [1, None], [1, float("nan")], [float("-inf"), 1], None]
    actual = evaluate_column_function(
        spark,
        lambda vector: arrays.is_valid_vector(vector, 2),
        vectors,
        "ARRAY<DOUBLE>",
    )
    assert [bool(is_valid) for is_valid in actual] == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_log_softmax_is_numerically_stable_for_large_logits(spark):
    actual = evaluate_column_function(
        spark,
        lambda x: F.exp(arrays.log_softmax_at(x, F.lit(0))),
        [[9000] * 4],
        "ARRAY<DOUBLE>",
    )
    assert actual == [pytest.approx(0.25)]
