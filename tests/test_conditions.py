"""The table of current weather, with responses made up for the test."""

import datetime as dt

from windvane.schema import RESPONSES_DDL
from windvane.streaming.conditions import conditions_stream, read_conditions

NOON = dt.datetime(2026, 3, 5, 12)


def _response(resp_id, loc_id, run, arrived, temp, status=200):
    body = f'{{"main": {{"temp": {temp}, "humidity": 80}}, "wind": {{"speed": 2.5}}, "clouds": {{"all": 40}}}}'
    hours = dt.timedelta(hours=1)
    return (resp_id, loc_id, "Testville", NOON + run * hours, NOON + arrived * hours, "schedule", 1, status, body, "w1")


def _land(spark, rows, landing):
    spark.createDataFrame(rows, RESPONSES_DDL).coalesce(1).write.mode("append").parquet(landing)


def test_late_and_repeated_responses_displace_nothing(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/conditions"
    first = [_response(1, 10, 0, 0, 5.0), _response(2, 10, 2, 2, 7.0), _response(3, 11, 0, 0, 1.0), _response(4, None, 3, 3, 9.0)]
    _land(spark, first, landing)
    assert read_conditions(spark, table).count() == 0
    conditions_stream(spark, landing, table)
    assert {r["loc_id"]: r["temp"] for r in read_conditions(spark, table).collect()} == {10: 7.0, 11: 1.0}

    late, failed, absent = _response(5, 10, 1, 30, 6.0), _response(6, 10, 4, 4, 8.0, status=500), _response(7, 11, 1, 1, "null")
    _land(spark, [late, failed, first[0]], landing)
    _land(spark, [absent, _response(8, 12, 0, 0, "null", status=None)], landing)
    conditions_stream(spark, landing, table, files_per_batch=1)
    rows = {r["loc_id"]: r for r in read_conditions(spark, table).collect()}
    assert {loc: (r["resp_id"], r["temp"]) for loc, r in rows.items()} == {10: (2, 7.0), 11: (7, None)}
    assert (rows[10]["obs_ts"], rows[10]["humidity"], rows[10]["speed"], rows[10]["clouds"], rows[10]["pressure"]) == (NOON + dt.timedelta(hours=2), 80, 2.5, 40, None)


def test_equal_run_times_are_settled_by_arrival_then_id(spark, scratch):
    rows = [_response(1, 10, 0, 1, 1.0), _response(3, 10, 0, 2, 3.0), _response(2, 10, 0, 2, 2.0), _response(9, 10, 0, 0, 9.0)]
    _land(spark, rows, f"{scratch}/landing")
    conditions_stream(spark, f"{scratch}/landing", f"{scratch}/conditions")
    assert [r["resp_id"] for r in read_conditions(spark, f"{scratch}/conditions").collect()] == [3]
