from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.operators import evaluation, profiling, summaries
from tallyforge.operators.reshape import pivot_table, union_with_source_tag
from tallyforge.plans.polls.estimates import (
    compute_pooled_estimates,
    compute_support_trend,
)
from tallyforge.plans.polls.jobs import run_poll_reports
from tallyforge.sources.schemas import POLLS_SCHEMA
from tallyforge.sources.tables import create_small_table
from tests.brute_force import roc_auc
from tests.support import assert_rows, collect_records, collect_sorted_tuples


def test_describe_interpolates_quartiles_and_ignores_nulls(spark):
    df = create_small_table(spark, zip([1, 2, 4, 10, None]), "x INT")
    assert collect_sorted_tuples(summaries.describe(df, ["x"]).drop("std")) == [
        ("x", 4, 4.25, 1, 1.75, 3, 5.5, 10)
    ]


def test_select_usable_columns_drops_constants_and_free_text(spark):
    rows = [
        (0.0 if i else -0.0, str(i), f"kind {i % 2}", f"note {i}", None)
        for i in range(25)
    ]
    raw_df = create_small_table(
        spark,
        rows,
        "zero DOUBLE, digits STRING, kind STRING, note STRING, nothing STRING",
    )
    assert profiling.select_usable_columns(raw_df).dtypes == [
        ("digits", "double"),
        ("kind", "string"),
    ]


def test_value_counts_and_pivot(spark):
    df = create_small_table(
        spark,
        [("a", "x"), ("a", "x"), ("a", "y"), (None, "y")],
        "first STRING, second STRING",
    )
    assert collect_sorted_tuples(profiling.value_counts(df, ["first"])) == [
        (None, 1, 0.25),
        ("a", 3, 0.75),
    ]
    assert collect_sorted_tuples(
        pivot_table(df, ["first"], "second", ["x", "y"], F.count("second"))
    ) == [
        (None, None, 1),
        ("a", 2, 1),
    ]


def test_duplicate_rows_treats_nulls_as_equal(either_plan):
    df = create_small_table(
        either_plan,
        [(i, None) for i in range(30, 0, -1)] + [(99, 1.0)],
        "id INT, label DOUBLE",
    )
    assert collect_sorted_tuples(profiling.duplicate_rows(df)) == [
        (i, 1, i) for i in range(2, 31)
    ]


def test_histogram_of_constant_and_all_null_columns(spark):
    df = create_small_table(spark, [(3, None), (3, None)], "constant INT, missing INT")
    assert collect_sorted_tuples(summaries.histogram(df, df.columns, 2)) == [
        ("constant", 0, 2.5, 3, 0, 0),
        ("constant", 1, 3, 3.5, 2, 2),
    ]


def test_histogram_uses_same_bins_for_all_groups(spark):
    df = create_small_table(spark, [("a", 0), ("a", 1), ("b", 4)], "kind STRING, x INT")
    histogram_df = summaries.histogram(df, ["x"], 2, by=["kind"]).select(
        "kind", "bin_low", "n", "density"
    )
    assert collect_sorted_tuples(histogram_df) == [
        ("a", 0, 2, 0.5),
        ("a", 2, 0, 0),
        ("b", 0, 0, 0),
        ("b", 2, 1, 0.5),
    ]


def test_constant_columns_have_null_correlation_and_collinear_columns_null_density(
    spark,
):
    df = create_small_table(
        spark,
        [(i, 2 * i, 0.1) for i in range(9)],
        "x DOUBLE, twice DOUBLE, flat DOUBLE",
    )
    corr = {
        (a, b): r
        for a, b, _, r in collect_sorted_tuples(
            summaries.correlation_matrix(df, df.columns)
        )
    }
    assert (
        corr["twice", "x"] == pytest.approx(1)
        and corr["x", "flat"] is None
        and corr["flat", "flat"] is None
    )
    assert (
        collect_sorted_tuples(
            summaries.kernel_density(df, ["x", "twice"], 3).select("density")
        )
        == [(None,)] * 9
    )


@pytest.mark.parametrize("columns", [["x"], ["x", "y"]])
def test_grouped_density_matches_per_group_kernel_density(either_plan, columns):
    x, noise = np.random.default_rng(0).normal(size=(2, 90))
    rows = [
        *zip([1, 1, 2] * 30, x, x + noise),
        (3, 1.0, 1.0),
        (None, 1.0, 1.0),
        (1, None, None),
    ]
    df = create_small_table(either_plan, rows, "kind INT, x DOUBLE, y DOUBLE")
    density_by_kind = {
        kind: summaries.kernel_density(df.filter(f"kind = {kind}"), columns, 4)
        for kind in (1, 2, 3)
    }
    assert_rows(
        summaries.grouped_density(df, columns, ["kind"], 4),
        collect_sorted_tuples(union_with_source_tag(density_by_kind, "kind")),
    )


def test_distribution_shape_matches_numpy(either_plan):
    values = np.random.default_rng(0).exponential(9, 333).round()
    df = create_small_table(
        either_plan,
        [(value, 1.0) for value in [*values, None]],
        "skewed DOUBLE, flat DOUBLE",
    )
    shape_rows = collect_records(
        summaries.distribution_shape(df, df.columns).orderBy("measure", "percent")
    )
    constant_rows = shape_rows[:99]
    skewed_rows = shape_rows[99:]
    assert [row["sample_quantile"] for row in skewed_rows] == pytest.approx(
        np.percentile(values, range(1, 100))
    )
    assert skewed_rows[0]["skewness"] == pytest.approx(
        ((values - values.mean()) ** 3).mean() / values.std() ** 3
    )
    assert (
        skewed_rows[0]["median"],
        skewed_rows[0]["skew_class"],
        skewed_rows[49]["normal_quantile"],
    ) == (np.median(values), "high", 0)
    assert {
        (row["sample_quantile"], row["skewness"], row["skew_class"])
        for row in constant_rows
    } == {(1, None, "symmetric")}


def test_pooled_poll_estimates(spark):
    polls_df = create_small_table(
        spark,
        [("a", None, 300, 50), ("a", None, 100, 58), ("b", None, 10, 0)],
        POLLS_SCHEMA,
    )
    a, b = collect_records(compute_pooled_estimates(polls_df).orderBy("candidate"))
    standard_error = 2 * (0.54 * 0.46 / 400) ** 0.5
    assert (a["ci_high"], a["spread_low"]) == pytest.approx(
        (54 + 1.96 * 32**0.5 / 20, 0.08 - 1.96 * standard_error)
    )
    assert a["p_value"] == pytest.approx(2 * NormalDist().cdf(-0.08 / standard_error))
    assert (b["ci_low"], b["spread"], b["z"], b["p_value"]) == (None, -1, None, None)


def test_poll_trend_rounds_half_to_even_and_skips_days_without_polls(spark):
    daily_support = [(1, 42.5 + 1e-12), (2, 43.5), (20, 50)]
    polls_df = create_small_table(
        spark,
        [("a", date(2024, 5, day), 9, support) for day, support in daily_support],
        POLLS_SCHEMA,
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(compute_support_trend(polls_df, days=2))
    ] == [(42, 42), (44, 43), (50, 47)]


def test_poll_job_drops_incomplete_polls(spark, tmp_path):
    (tmp_path / "polls.csv").write_text(
        "candidate,poll_date,respondents,support\na,2024-05-01,9,40\nb,2024-05-01,,40\n"
    )
    assert run_poll_reports(spark, f"{tmp_path}/polls.csv", str(tmp_path)) == {
        "estimates": 1,
        "trend": 1,
    }


def test_classification_report_with_zero_support_class(spark):
    predictions_df = create_small_table(
        spark, [(1, 1), (1, 1), (1, 2), (2, 2)], "actual INT, predicted INT"
    )
    report = {
        scope: metrics
        for scope, *metrics in collect_sorted_tuples(
            evaluation.classification_report(predictions_df, classes=[1, 2, 3])
        )
    }
    assert report["1"] == pytest.approx([3, 2, 1, 0, 1, 2 / 3, 0.8, 0.75])
    assert report["3"] == [0, 0, 0, 0, 0, 0, 0, 0.75]
    assert report["macro"] == pytest.approx(
        [4, 2, 2, 0, 0.5, 5 / 9, (0.8 + 2 / 3) / 3, 0.75]
    )
    assert report["weighted"][4] == pytest.approx(0.875)


def test_roc_auc_counts_ties_as_half(either_plan):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    scores = (labels + rng.normal(size=300)).round(1)
    scored_df = create_small_table(
        either_plan, zip(scores, labels == 1), "score DOUBLE, positive BOOLEAN"
    )
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    assert collect_sorted_tuples(evaluation.curve_areas(scored_df)) == [
        pytest.approx((roc_auc(labels, scores), average_precision))
    ]


def test_score_equal_to_threshold_is_predicted_negative(spark):
    rows = [(step / 99, step % 3 > 0) for step in range(100)] + [
        (-0.5, True),
        (7.0, False),
    ]
    sweep = collect_records(
        evaluation.threshold_sweep(
            create_small_table(spark, rows, "score DOUBLE, positive BOOLEAN")
        )
    )
    for row in sweep:
        labels_above_threshold = [
            positive for score, positive in rows if score > row["step"] / 99
        ]
        assert (row["tp"], row["fp"]) == (
            sum(labels_above_threshold),
            len(labels_above_threshold) - sum(labels_above_threshold),
        )
    assert len(sweep) == 100 and sum(row["is_best"] for row in sweep) == 1


def test_regression_report_skips_zero_actuals_in_percentage_errors(spark):
    predictions_df = create_small_table(
        spark,
        [("old", 0, 2), ("old", 4, 2), ("new", 0, 1), ("new", 4, 3)],
        "run STRING, actual INT, predicted INT",
    )
    new_run_metrics, _ = collect_sorted_tuples(
        evaluation.with_gain(
            evaluation.regression_report(predictions_df, ["run"]),
            "mse",
            F.col("run") == "old",
        )
    )
    assert new_run_metrics == ("new", 2, 1, 1, 1, 0.75, 0, 25, 1, 3, 75)
