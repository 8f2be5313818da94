"""Tests for trip, weather and dashboard behaviour not covered by the SQL comparison."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from spokework.dashboard.panels import Dashboard
from spokework.documents.queries import chunks_in_reading_order
from spokework.operators.inference import Model
from spokework.sources.datasets import read_table
from spokework.trips.queries import hourly_trip_stats, preview_trips
from spokework.weather import demand
from spokework.weather.observations import read_observations
from spokework.weather.queries import predict_hourly_demand, weather_month
from spokework.weather.summary import WeatherSummary
from tests.support import assert_same_rows, make_input_df

_OBSERVATIONS_SCHEMA = "observation_time timestamp_ntz, weather_conditions string"


def test_preview_returns_ten_source_rows(spark, data_dir, given):
    preview_counts = Counter(map(tuple, preview_trips(spark, data_dir).collect()))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(tuple(trip.values()) for trip in given["trips"])


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (hourly_trip_stats, "start_hour"),
        (weather_month, "recency"),
        (chunks_in_reading_order, "corpus_position"),
    ],
)
def test_rows_are_sorted_with_nulls_last(spark, data_dir, query, column):
    values = [row[column] for row in query(spark, data_dir).collect()]
    assert values == sorted(values, key=lambda value: (value is None, value))


def test_incremental_refresh_matches_full_recompute_when_both_sources_change(
    spark, tmp_path
):
    rng = random.Random(4)
    hours = [None, *(datetime(2019, 3, 10, hour) for hour in range(4))]
    trips, weather = Counter(), Counter()
    summary = WeatherSummary(spark, str(tmp_path))
    summary.build(
        make_input_df(spark, "trips", []),
        spark.createDataFrame([], _OBSERVATIONS_SCHEMA),
    )

    def make_delta_df(old, new, schema):
        rows = [(*row, new[row] - old[row]) for row in old | new]
        return spark.createDataFrame(rows, f"{schema}, weight bigint")

    for version, conditions in enumerate(
        [["Fog", "Rain", None], ["Rain", ""], ["Snow"]], 1
    ):
        new_trips = Counter((rng.choice(hours),) for _ in range(9))
        new_weather = Counter((rng.choice(hours), name) for name in conditions * 3)
        deltas = (
            make_delta_df(trips, new_trips, "starttime timestamp_ntz"),
            make_delta_df(weather, new_weather, _OBSERVATIONS_SCHEMA),
        )
        summary.refresh(version, *deltas)
        summary.refresh(version, *deltas)
        trips = new_trips
        weather = new_weather
        expected_counts = Counter()
        for hour, name in weather.elements():
            if hour is not None and name is not None:
                expected_counts[name] += trips[(hour,)]
        assert_same_rows(summary.read(), (+expected_counts).items())


def test_dashboard_refresh_overwrites_data_and_rounds_means_exactly(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    empty_weather_df = spark.createDataFrame([], _OBSERVATIONS_SCHEMA)
    dashboard.refresh(
        make_input_df(spark, "trips", [{"starttime": datetime(2018, 1, 1)}]),
        empty_weather_df,
    )
    # 32 trips totalling -3 seconds average exactly -0.0015625 minutes, which is a rounding tie.
    tie_trips = [
        {"starttime": datetime(2019, 3, 10, 2), "tripduration": s}
        for s in [-3] + [0] * 31
    ]
    other_trips = [{"starttime": datetime(2019, 3, 10, 3)}, {"tripduration": 0}]
    dashboard.refresh(
        make_input_df(spark, "trips", tie_trips + other_trips), empty_weather_df
    )
    answer = dashboard.ask(["Why?"], Model("echo", list)).first().answer
    assert answer.splitlines()[-4:] == [
        "HOUR,NUM_TRIPS,AVG_DURATION_MINS",
        "2019-03-10 02:00:00,32,-0.001563",
        "2019-03-10 03:00:00,1,",
        ",1,0.000000",
    ]


def test_demand_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    def truncate_to_hour(timestamps):
        return [
            ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps if ts
        ]

    trip_counts = Counter(
        truncate_to_hour(
            pq.read_table(f"{sample_dir}/trips.parquet")["starttime"].to_pylist()
        )
    )
    observed_hours = set(
        truncate_to_hour(
            row[0] for row in read_observations(spark, sample_dir).collect()
        )
    )
    training_counts = [
        trip_counts[hour] for hour in observed_hours if hour < datetime(2019, 3, 1)
    ]
    rows = predict_hourly_demand(spark, sample_dir).collect()
    expected = [
        (hour, trip_counts[hour])
        for hour in observed_hours
        if hour >= datetime(2019, 3, 1)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    actual = [row.num_trips for row in rows]
    predicted = [row.predicted_trips for row in rows]
    baseline = [sum(training_counts) / len(training_counts)] * len(rows)
    assert min(predicted) >= 0
    assert math.dist(actual, predicted) <= 0.8 * math.dist(actual, baseline)


@pytest.mark.parametrize(("months", "predicted"), [([3], 0.0), ([2, 3], 1.0)])
def test_demand_model_handles_insufficient_training_data(
    spark, make_tables, months, predicted
):
    hours = [datetime(2019, month, 5) for month in months]
    weather = [{"v": f'{{"station": "72502", "obsTime": "{hour}"}}'} for hour in hours]
    input_dir = make_tables(
        weather_json=weather, trips=[{"starttime": hour} for hour in hours]
    )
    (row,) = predict_hourly_demand(spark, input_dir).collect()
    assert row == (hours[-1], 1, pytest.approx(predicted, abs=0.05))


def test_demand_model_handles_outlier_counts_and_readings_without_clipping(
    spark, make_tables
):
    hours = [datetime(2018, 12, 1) + timedelta(hours=n) for n in range(2_000)]
    readings = [{"temp": 5, "prcp": 0, "wspd": 9}] * 1_998
    readings += [
        dict.fromkeys(("temp", "prcp", "wspd"), value) for value in (1e300, -1e300)
    ]
    weather = [
        {"station": "72502", "obsTime": str(h), **reading}
        for h, reading in zip(hours, readings)
    ]
    input_dir = make_tables(
        weather_json=[{"v": json.dumps(value)} for value in weather],
        trips=[{"starttime": hour} for hour in hours + hours[:1] * 500],
    )
    trips_df = read_table(spark, input_dir, "trips")
    hourly_df = demand.build_hourly_dataset(
        trips_df, read_observations(spark, input_dir)
    )
    assert hourly_df.where("temp = 1e300").count() == 1
    predicted = [
        row[2]
        for row in demand.predict_demand(
            hourly_df, demand.fit_demand(hourly_df)
        ).collect()
    ]
    assert sum(predicted) == pytest.approx(2_500, rel=0.02)
