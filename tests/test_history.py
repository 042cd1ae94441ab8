"""Hourly history, its gaps, neighbours and forecasts, on rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from windvane.operators.history import filled_series, hourly_series, owned_archive_rows
from windvane.operators.neighbours import nearest_locations, neighbour_differences
from windvane.plans import forecast
from windvane.plans.history import hourly_history, neighbour_check
from windvane.reference_sql import reference_query
from windvane.schema import ARCHIVE_DDL, LOCATIONS_DDL
from windvane.session import run_namespace
from helpers import duck

START = dt.datetime(2026, 3, 7, 22)


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_archive_rows_without_a_single_owner_are_set_aside(spark, mid_dir):
    names = ["Solo", "Twin", "Twin"]
    locations = spark.createDataFrame([(i, name, None, None, None, 0, None, START.date(), None) for i, name in enumerate(names)], LOCATIONS_DDL)
    lines = [(f"{city}/{city}_x_temp.parquet", date) for city in ("Solo", "Twin", "solo", "Gone") for date in ("2026-03-01T05:00:00+03:00", "later")]
    archive = spark.createDataFrame([(*line, *[None] * 14) for line in [*lines, lines[0]]], ARCHIVE_DDL)
    rows = owned_archive_rows(archive, locations).collect()
    assert sorted((r.object_key.split("/")[0], r.date, r.loc_id, r.reason) for r in rows if "solo" not in r.object_key and "Gone" not in r.object_key) == [
        ("Solo", "2026-03-01T05:00:00+03:00", 0, None), ("Solo", "later", 0, "no_time"),
        ("Twin", "2026-03-01T05:00:00+03:00", None, "shared_name"), ("Twin", "later", None, "shared_name"),
    ]
    assert {r.reason for r in rows if "solo" in r.object_key or "Gone" in r.object_key} == {"unknown_city"}

    namespace = run_namespace(spark, "history")
    hourly = hourly_history(spark, mid_dir, namespace)
    assert hourly.count() == spark.table(f"{namespace}.hourly").count() > 0
    assert spark.table(f"{namespace}.unowned_archive_rows").where("object_key is null or reason is null").count() == 0


def test_gaps_are_filled_on_a_straight_line(spark):
    rows = [(1, at(0), 1.0, None), (1, at(1), None, 5.0), (1, at(4), 9.0, None), (1, at(4), 11.0, 8.0), (1, at(5), None, None), (2, at(2), None, 3.0)]
    obs = spark.createDataFrame([*rows, (1, at(9) + dt.timedelta(minutes=1), 0.0, 0.0), (None, at(2), 7.0, 7.0)], "loc_id long, obs_ts timestamp_ntz, temp double, speed double")
    filled = filled_series(hourly_series(obs, ["temp", "speed"]), ["temp", "speed"]).orderBy("loc_id", "obs_ts").collect()
    assert [tuple(r) for r in filled] == [
        (1, at(0), 1, 1.0, None), (1, at(1), 1, 3.25, 5.0), (1, at(2), 0, 5.5, 6.0), (1, at(3), 0, 7.75, 7.0),
        (1, at(4), 2, 10.0, 8.0), (1, at(5), 1, None, None), (2, at(2), 1, None, 3.0),
    ]


def km(a, b):
    """Great-circle distance by the angle between two points in space."""
    x, y = ([math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])), math.sin(math.radians(p[1]))] for p in (a, b))
    return 6371 * 2 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.mark.parametrize("n", [1, 5])
def test_neighbours_equal_a_full_comparison(spark, n):
    random.seed(n)
    places = [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(60)]
    places += [(random.gauss(50, 0.01), random.gauss(10, 0.01)) for _ in range(150)]
    places += [(0.0, 180.0), (0.0, -180.0), (0.0, 179.99), (0.01, -179.99), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0)]
    places += [(20.0, 20.0)] * 30
    rows = [(i * 7 % 1009, lat, lon) for i, (lat, lon) in enumerate(places)]
    table = spark.createDataFrame([*rows, (2000, None, 1.0), (2001, 1.0, None)], "loc_id long, lat double, lon double")
    found = nearest_locations(table, n).orderBy("loc_id", "rank").collect()
    assert len(found) == n * len(rows)
    for row in rows:
        mine = [r for r in found if r.loc_id == row[0]]
        right = sorted((round(km(row, other), 6), other[0]) for other in rows if other[0] != row[0])[:n]
        assert [r.km for r in mine] == pytest.approx([distance for distance, _ in right], abs=1e-5)
        if row[1:] == (20.0, 20.0):
            assert [r.neighbour_id for r in mine] == [loc_id for _, loc_id in right]


def test_the_neighbour_search_is_shared_among_tasks(spark):
    """Few locations make many pairs, which must not be merged into one task."""
    places = spark.range(300).selectExpr("id loc_id", "id % 90 + 0D lat", "id % 170 + 0D lon")
    found = nearest_locations(places, 5)
    assert found.count() == 1500
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2


def test_with_few_locations_all_others_are_neighbours(spark):
    table = spark.createDataFrame([(1, 10.0, 10.0), (2, -10.0, -170.0), (3, 80.0, 0.0)], "loc_id long, lat double, lon double")
    assert sorted((r.loc_id, r.neighbour_id) for r in nearest_locations(table, 5).collect()) == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    series = spark.createDataFrame([(1, at(0), 5.0), (2, at(0), 1.0), (3, at(0), 3.0), (1, at(1), 9.0), (2, at(2), None)], "loc_id long, obs_ts timestamp_ntz, temp double")
    rows = neighbour_differences(series, nearest_locations(table, 5)).orderBy("loc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 3.0), (2, 1, -3.0), (3, 1, 0.0)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_neighbour_check_equals_its_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    columns = ["loc_id", "city", "n_hours", "far_km", "mean_diff"]
    rows = sorted(tuple(r) for r in neighbour_check(spark, tables).select(columns).collect())
    right = sorted(duck(tables).sql(reference_query("plans/differences_from_neighbours.sql")).select(*columns).fetchall())
    assert [r[:3] for r in rows] == [r[:3] for r in right]
    for column in (3, 4):
        assert [r[column] for r in rows] == pytest.approx([r[column] for r in right], abs=1e-6)


def test_forecast_beats_the_day_before_and_ignores_what_was_not_known(spark, mid_dir):
    day, namespace = dt.date(2026, 3, 9), run_namespace(spark, "forecast")
    rows = forecast.temperature_forecast(spark, mid_dir, day, namespace).collect()
    errors = spark.table(f"{namespace}.errors").first()
    assert errors.n_hours > 500 and errors.forecast_error < 0.8 * errors.naive_error
    assert all(r.temp_forecast == r.temp_forecast for r in rows)
    assert {r.target_ts for r in rows} == {dt.datetime(2026, 3, 9, hour) for hour in range(24)}
    assert len(rows) == 24 * len({r.loc_id for r in rows}) == len({(r.loc_id, r.target_ts) for r in rows})

    responses = spark.read.parquet(f"{mid_dir}/responses.parquet")
    midnight = F.lit("2026-03-09 00:00:00").cast("timestamp_ntz")
    unknown = (F.col("run_ts") >= midnight) | (F.col("received_at") >= midnight)
    without = forecast.forecast_day(forecast.known_temperatures(responses.where(~unknown), day), day).collect()
    assert {(r.loc_id, r.target_ts): round(r.temp_forecast, 6) for r in without} == {(r.loc_id, r.target_ts): round(r.temp_forecast, 6) for r in rows}


def test_forecast_from_a_single_reading(spark):
    known = spark.createDataFrame([(1, START + dt.timedelta(minutes=7), 4.0)], "loc_id long, obs_ts timestamp_ntz, temp double")
    rows = forecast.forecast_day(known, dt.date(2026, 3, 8)).collect()
    assert [r.temp_forecast for r in rows] == [4.0] * 24
    assert forecast.forecast_day(known.limit(0), dt.date(2026, 3, 8)).count() == 0
