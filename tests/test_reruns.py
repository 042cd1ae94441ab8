"""Jobs that run again: lost writes, repeated hours, reloaded days, lasting tables."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F
from windvane.operators.responses import observations
from windvane.plans import daily
from windvane.schema import RESPONSES_DDL
from windvane.session import run_namespace, work_path
from windvane.streaming import mart as live_mart

DAY = dt.date(2026, 3, 4)


def response(resp_id, loc_id, run_ts, city="Brenik", **measures):
    """One made-up response with a valid body."""
    main = {"temp": 1.5, "feels_like": 1.0, "temp_min": 0.0, "temp_max": 2.0, "pressure": 1010, "humidity": 80, "sea_level": 1010, "grnd_level": 1000}
    body = {"main": main, "wind": {"speed": 2.5, "deg": 90}, "clouds": {"all": 10}} | measures
    return (resp_id, loc_id, city, run_ts, run_ts + dt.timedelta(seconds=2), "schedule", 1, 200, json.dumps(body), "made-up")


def core_responses(spark, day=DAY, first_id=1):
    at = dt.datetime.combine(day, dt.time(6))
    rows = [response(first_id + i, 7000000 + 100 * i, at) for i in range(4)]
    return spark.createDataFrame(rows, RESPONSES_DDL)


def landed(spark, rows):
    folder = work_path(spark, "landed")
    rows.write.parquet(f"{folder}/responses.parquet")
    return folder


def test_live_mart_is_rebuilt_when_a_batch_is_replayed(spark, monkeypatch):
    batch, core, mart = core_responses(spark), work_path(spark, "core"), work_path(spark, "mart")
    with monkeypatch.context() as patch:
        patch.setattr(live_mart, "align", lambda *args: 1 / 0)
        try:
            live_mart.mart_batch(batch, core, mart)
        except ZeroDivisionError:
            pass
    live_mart.mart_batch(batch, core, mart)
    assert live_mart.read_mart(spark, mart).count() == 1
    assert spark.read.parquet(core).count() == 4


def test_daily_runs_share_lasting_tables(spark):
    later = DAY + dt.timedelta(days=1)
    folder = landed(spark, core_responses(spark).union(core_responses(spark, later, 11)))
    staging_db, mart_db = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("stg", "dm"))
    missing = daily.daily_run(spark, folder, DAY - dt.timedelta(days=1), staging_db, mart_db)
    assert missing.count() == 0
    assert not spark.catalog.databaseExists(staging_db) and not spark.catalog.databaseExists(mart_db)
    first, again = (daily.daily_run(spark, folder, DAY, staging_db, mart_db).collect() for _ in range(2))
    assert first == again and len(first) == 3
    daily.daily_run(spark, folder, later, staging_db, mart_db)
    assert spark.table(f"{staging_db}.observations").count() == 8
    assert spark.table(f"{staging_db}.load_log").count() == 3


def test_nights_load_each_day_once_and_only_what_had_arrived(spark):
    staging, marts = run_namespace(spark, "stg"), run_namespace(spark, "dm")
    next_day, late = DAY + dt.timedelta(days=1), dt.timedelta(days=1, hours=3)
    second = core_responses(spark, next_day, first_id=10)
    # The second day misses a core city until the night after, and gets another response a night later still.
    second = second.withColumn("received_at", F.when(F.col("resp_id") == 10, F.col("received_at") + F.lit(late)).otherwise(F.col("received_at")))
    extra = core_responses(spark, next_day, first_id=20).where("resp_id = 20").withColumn("received_at", F.col("received_at") + F.lit(2 * late))
    responses = core_responses(spark).union(second).union(extra)
    nights = [dt.datetime.combine(DAY + dt.timedelta(days=i), dt.time()) for i in range(1, 6)]
    assert [daily.nightly_run(spark, responses, night, staging, marts) for night in nights] == [[DAY], [], [next_day], [], []]
    assert {r.resp_id for r in spark.table(f"{staging}.observations").collect()} == {1, 2, 3, 4, 10, 11, 12, 13}
    assert [r.date.date() for r in spark.table(f"{marts}.temp").collect()] == [next_day]
    assert daily.nightly_run(spark, responses, nights[0], staging, marts) == []
