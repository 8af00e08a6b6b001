"""Station data is synthetic: demand depends on temperature and weekly seasonality."""

from datetime import date, timedelta

import numpy as np
import pytest
from tallyforge.plans.demand import direction, history, queries
from tallyforge.sources import schemas
from tallyforge.sources.tables import (
    read_csv,
    read_table,
    create_small_table,
    write_csv,
)
from tests.builders import store, table
from tests.support import collect_records, collect_sorted_tuples


def generate_station_days():
    rng = np.random.default_rng(0)
    for i in range(600):
        day = date(2023, 1, 1) + timedelta(i // 2)
        temperature = rng.uniform(0, 30)
        yield {
            "id": i,
            "station_id": i % 2,
            "date_text": day.strftime(["%d-%m-%Y", "%Y-%m-%d", "%m/%d/%Y"][i % 3]),
            "year": 0,
            "temperature": temperature,
            "feels_like_temp": rng.normal(),
            "humidity": rng.uniform(20, 90),
            "wind_speed": 3.0,
            "total_users": round(
                10 * temperature + 30 * day.weekday() + rng.normal(50, 5)
            ),
        }
    yield {"id": 600, "station_id": 0, "date_text": "31-02-2023", "total_users": 200}
    yield {"id": 601, "station_id": 2}


STATION_DAYS = list(generate_station_days())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return store(spark, tmp_path_factory.mktemp("demand"), daily_demand=STATION_DAYS)


def test_predicts_direction_on_chronological_test_split(spark, folder):
    rows = collect_records(queries.series_direction_model(spark, folder))
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (
        np.mean(
            [
                row["predicted"] == row["label"]
                for row in test_rows
                if row["label"] is not None
            ]
        )
        > 0.65
    )
    assert sum(row["label"] is None for row in test_rows) == 6 and all(
        0 < row["probability"] < 1 for row in rows
    )
    assert max(row["id"] for row in rows if row["split"] == "train") < min(
        row["id"] for row in test_rows
    )


def test_probability_defaults_to_half_when_series_is_too_short_to_train(spark):
    sequences = history.build_direction_sequences(
        table(spark, schemas.DAILY_DEMAND_SCHEMA, STATION_DAYS[:64:2])
    )
    predictions = direction.predict_direction(sequences)
    assert collect_sorted_tuples(
        predictions.select("split", "label", "probability")
    ) == [("test", None, 0.5)]


def test_lag_features_for_short_series(spark):
    rows = [
        {"id": i, "station_id": 1, "date_text": "2024-01-01", "total_users": 2 * i}
        for i in range(5)
    ]
    lag_features = history.compute_lag_features(
        table(spark, schemas.DAILY_DEMAND_SCHEMA, rows)
    ).select("id", "mean_3", "std_3", "mean_7")
    assert collect_sorted_tuples(lag_features) == [
        (i, 2, 2, None) for i in range(4)
    ] + [(4, 4, 2, None)]
