"""Tests that skew handling spreads hot keys across tasks without changing results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.operators import quantiles, series
from tallyforge.operators.ordering import top_k, with_position, with_running_totals
from tallyforge.operators.skew import (
    TILE_COLUMNS,
    assign_join_tiles,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from tallyforge.session import configured
from tallyforge.sources.tables import create_small_table
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    get_physical_plan,
    collect_sorted_tuples,
)

RNG = random.Random(1)
ROWS = [
    (RNG.choice(["hot"] * 6 + [None] * 3 + [f"k{i % 9}"]), i, RNG.randrange(40))
    for i in range(400)
]


def skewed(spark):
    return create_small_table(spark, ROWS, "key STRING, id BIGINT, value BIGINT")


def groups():
    return {key: [row for row in ROWS if row[0] == key] for key, _, _ in ROWS}


def test_running_totals(either_plan):
    expected = {
        (*row, running_total, sum(value for _, _, value in rows))
        for rows in groups().values()
        for row, running_total in zip(
            rows[::-1], accumulate(value for _, _, value in rows[::-1])
        )
    }
    actual = collect_sorted_tuples(
        with_running_totals(skewed(either_plan), ["key"], [F.desc("id")], ["value"])
    )
    assert len(actual) == len(ROWS) and set(actual) == expected


def test_hot_key_is_split_across_partitions(spark):
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        assert len(find_hot_keys(skewed(spark), ["key"])) == 2
        partitioned_df = with_position(skewed(spark), ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert (
            len({row.task for row in partitioned_df.collect() if row.key == "hot"}) > 1
        )


def test_rolling_windows_span_block_boundaries(either_plan):
    ordered_df = with_position(skewed(either_plan), ["key"], ["id"])
    actual = dict(
        collect_sorted_tuples(
            series.with_rolling_mean(
                ordered_df, ["key"], "value", 5, min_rows=5
            ).select("id", "smoothed")
        )
    )
    for rows in groups().values():
        for i, (_, row_id, _) in enumerate(rows):
            window_values = [value for _, _, value in rows[max(i - 4, 0) : i + 1]]
            assert actual[row_id] == (
                pytest.approx(np.mean(window_values)) if i >= 4 else None
            )


@pytest.mark.parametrize("longest_gap", [None, 12])
def test_backfill(either_plan, longest_gap):
    values = [None, 1, *[None] * 12, 2, 3, None]
    ordered_df = with_position(
        create_small_table(either_plan, enumerate(values), "id INT, value INT"),
        [],
        ["id"],
    )
    filled_df = series.backfill(ordered_df, [], ["value"], longest_gap).select(
        "id", "value"
    )
    assert collect_sorted_tuples(filled_df) == list(
        enumerate([1, 1, *[2] * 13, 3, None])
    )


def test_quantiles_match_numpy(either_plan):
    probabilities = {"lowest": 0.0, "q1": 0.25, "tail": 0.99, "highest": 1.0}
    for key, *actual in collect_sorted_tuples(
        quantiles.quantiles(skewed(either_plan), "value", probabilities, ["key"])
    ):
        assert actual == pytest.approx(
            np.quantile([row[2] for row in groups()[key]], list(probabilities.values()))
        )


def test_filter_below_quantile_excludes_cutoff_value(spark):
    assert collect_sorted_tuples(
        quantiles.filter_below_quantile(spark.range(301), "id").agg(F.max("id"))
    ) == [(296,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(either_plan, how):
    facts_df = skewed(either_plan)
    lookup_df = create_small_table(
        either_plan,
        [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)],
        "key STRING, extra INT",
    )
    assert collect_sorted_tuples(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))


def test_tiled_join_matches_standard_join(either_plan):
    left_df = skewed(either_plan).filter("id < 90")
    right_df = skewed(either_plan).filter("id > 350").toDF("key", "b", "c")
    assert collect_sorted_tuples(
        tiled_join(left_df, right_df, ["key"])
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_hot_key_is_split_into_small_tiles(spark):
    left_df, _ = assign_join_tiles(
        skewed(spark).dropna(), skewed(spark).dropna(), ["key"], side=20
    )
    assert (
        left_df.groupBy("key", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
        < 45
    )


def test_all_hot_keys_are_tiled_at_high_cardinality(either_plan):
    df = either_plan.range(90_000).withColumn("key", F.col("id") % 30_000)
    left_df, _ = assign_join_tiles(df, df, ["key"], side=2)
    assert left_df.select("key", TILE_COLUMNS[1]).distinct().count() == 2 * 30_000


def test_top_k_prunes_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        top_k(skewed(spark), ["value", "id"], 3, by=["key"])
    )
