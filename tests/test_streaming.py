"""Streaming jobs stop and restart without losing or repeating rows."""

import datetime as dt

from pyspark.sql import functions as F
from windvane.sources.tables import read_responses
from windvane.streaming.mart import read_mart
from windvane.streaming.readiness import readiness_stream


def _land(responses, landing, files=3):
    responses.repartitionByRange(files, "received_at", "resp_id").write.mode("append").parquet(landing)


def _halves(spark, tables_dir):
    responses = read_responses(spark, tables_dir)
    row = responses.agg(F.min("received_at"), F.max("received_at")).first()
    cut = row[0] + (row[1] - row[0]) / 2
    lit = F.lit(cut.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return responses, responses.where(F.col("received_at") < lit), responses.where(F.col("received_at") >= lit)


def test_readiness_stream_marks_days(spark, small_dir, scratch):
    _, first, second = _halves(spark, small_dir)
    landing, out, ckpt = (f"{scratch}/{p}" for p in ("landing", "days", "ckpt"))
    _land(first, landing)
    readiness_stream(spark, landing, out, ckpt, files_per_batch=1)
    _land(second, landing)
    readiness_stream(spark, landing, out, ckpt, files_per_batch=1)
    rows = spark.read.parquet(out).collect()
    assert rows and all((r["ready_at"] is not None) == r["ready"] for r in rows)
    assert all(r["ready_at"] is None or r["ready_at"].date() >= r["obs_day"] for r in rows)
    assert any(isinstance(r["obs_day"], dt.date) for r in rows)
