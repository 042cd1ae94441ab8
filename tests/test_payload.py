"""Validation and flattening of response bodies.

The bodies below are made up for the test; they follow the public
current-weather response shape.
"""

import json

import duckdb
from pyspark.sql import functions as F

from windvane.functions import payload as P
from windvane.operators.responses import classify, observations
from windvane.schema import RESPONSES_DDL

BASE = {
    "main": {"temp": 18.5, "feels_like": 17.9, "temp_min": 17.0, "temp_max": 19.2,
             "pressure": 1012, "humidity": 60, "sea_level": 1012, "grnd_level": 993},
    "wind": {"speed": 3.5, "deg": 240, "gust": 7.25},
    "clouds": {"all": 40},
    "rain": {"1h": 0.42},
}


def _variant(**changes):
    body = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        obj = body
        keys = path.split("__")
        for k in keys[:-1]:
            obj = obj[k]
        if value is _DROP:
            obj.pop(keys[-1], None)
        else:
            obj[keys[-1]] = value
    return json.dumps(body)


_DROP = object()

CASES = [
    ("plain", 200, json.dumps(BASE), None),
    ("no gust no rain", 200, _variant(wind__gust=_DROP, rain=_DROP), None),
    ("snow zero", 200, _variant(snow={"1h": 0}), None),
    ("integral temp", 200, _variant(main__temp=18), None),
    ("rain 3h only", 200, _variant(rain={"3h": 1.2}), None),
    ("extra clash", 200, _variant(main__x=1, wind__x=2, main__y=5, wind__z="t"), None),
    ("null temp", 200, _variant(main__temp=None), None),
    ("reordered", 200, '{"clouds":{"all":40},"wind":{"gust":7.25,"deg":240,"speed":3.5},"base":"x",'
                       '"main":{"grnd_level":993,"sea_level":1012,"humidity":60,"pressure":1012,'
                       '"temp_max":19.2,"temp_min":17.0,"feels_like":17.9,"temp":18.5},"rain":{"1h":0.42}}', None),
    ("pretty printed", 200, json.dumps(BASE, indent=2), None),
    ("not found", 404, '{"cod":"404","message":"city not found"}', "http_error"),
    ("timeout", None, None, "http_error"),
    ("truncated", 200, json.dumps(BASE)[:60], "malformed"),
    ("fraction pressure", 200, _variant(main__pressure=1000.5), "malformed"),
    ("text temp", 200, _variant(main__temp="18.5"), "malformed"),
    ("text deg", 200, _variant(wind__deg="240"), "malformed"),
    ("array body", 200, "[1, 2]", "malformed"),
    ("html", 200, "<html><body>gateway</body></html>", "malformed"),
    ("null body", 200, None, "malformed"),
    ("no main", 200, _variant(main=_DROP), "missing_field"),
    ("no wind", 200, _variant(wind=_DROP), "missing_field"),
    ("empty clouds", 200, _variant(clouds={}), "missing_field"),
    ("null clouds", 200, _variant(clouds__all=None), "missing_field"),
    ("main not object", 200, _variant(main=5), "missing_field"),
    ("fraction and no wind", 200, _variant(main__pressure=1000.5, wind=_DROP), "malformed"),
]


def _frame(spark):
    rows = [(i, 7000000, "Valmora", None, None, "schedule", 1, status, body, "test")
            for i, (_, status, body, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, RESPONSES_DDL)
    return df.withColumn("run_ts", F.lit("2026-03-05 10:00:00").cast("timestamp_ntz"))


def test_reject_reasons(spark):
    got = {r["resp_id"]: r["reject_reason"] for r in classify(_frame(spark)).collect()}
    for i, (name, _, _, want) in enumerate(CASES):
        assert got[i] == want, name


def test_flattened_values(spark):
    obs = {r["resp_id"]: r for r in observations(_frame(spark)).collect()}
    names = [c[0] for c in CASES]
    plain = obs[names.index("plain")]
    assert (plain["gust"], plain["clouds"], plain["rain"], plain["snow"]) == (7.25, 40, 0.42, None)
    assert plain["extra"] == {}
    none = obs[names.index("no gust no rain")]
    assert none["gust"] is None and none["rain"] is None and none["clouds"] == 40
    assert obs[names.index("snow zero")]["snow"] == 0.0
    assert obs[names.index("integral temp")]["temp"] == 18.0
    assert obs[names.index("rain 3h only")]["rain"] is None
    assert obs[names.index("extra clash")]["extra"] == {"x": 2.0, "y": 5.0}
    assert obs[names.index("null temp")]["temp"] is None
    cols = [c for c in plain.asDict() if c not in ("resp_id",)]
    for same in ("reordered", "pretty printed"):
        other = obs[names.index(same)]
        assert [other[c] for c in cols] == [plain[c] for c in cols], same


def _python_reason(status, body):
    """Straightforward restatement of the rules with Python's json module."""
    if status is None or status != 200:
        return "http_error"
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    numbers = {"main": ["temp", "feels_like", "temp_min", "temp_max"], "wind": ["speed", "gust"],
               "rain": ["1h"], "snow": ["1h"]}
    integers = {"main": ["pressure", "humidity", "sea_level", "grnd_level"], "wind": ["deg"], "clouds": ["all"]}
    for group, kinds in ((numbers, (int, float)), (integers, (int,))):
        for outer, keys in group.items():
            inner = obj.get(outer)
            if not isinstance(inner, dict):
                continue
            for k in keys:
                v = inner.get(k)
                if v is not None and (isinstance(v, bool) or not isinstance(v, kinds)):
                    return "malformed"
    if not isinstance(obj.get("main"), dict) or not isinstance(obj.get("wind"), dict):
        return "missing_field"
    clouds = obj.get("clouds")
    if not isinstance(clouds, dict) or clouds.get("all") is None:
        return "missing_field"
    return None


def test_reasons_match_python_rules_on_odd_table(spark, odd_dir):
    rows = duckdb.sql(f"SELECT DISTINCT ON (resp_id) resp_id, status, body FROM '{odd_dir}/responses.parquet'").fetchall()
    want = {rid: _python_reason(status, body) for rid, status, body in rows}
    responses = spark.read.schema(RESPONSES_DDL).parquet(f"{odd_dir}/responses.parquet")
    got = {r["resp_id"]: r["reject_reason"] for r in classify(responses).collect()}
    assert got == want


def test_reason_parses_each_body_once(spark):
    """The reason must not hide the parse in conditional branches (see reject_reason)."""
    df = _frame(spark).select(P.reject_reason(F.col("status"), P.parse_payload(F.col("body"))).alias("r"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" not in plan.upper()


def test_fields_come_from_one_cast_of_the_body(spark):
    payload = P.parse_payload(F.col("body"))
    df = _frame(spark).select(P.reject_reason(F.col("status"), payload), P.measure(payload, "temp"), P.extra_measures(payload))
    assert "$.main" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_numbers_keep_their_value_in_every_notation(spark):
    texts = ["5", "-0.1", "18.50", "1e-7", "-2.5E3", "12345678901234.567", "123456789012345678901", "0.30000000000000004", "null"]
    bodies = spark.createDataFrame([(i, f'{{"main": {{"temp": {text}}}}}') for i, text in enumerate(texts)], "i int, body string")
    got = bodies.select("i", P.measure(P.parse_payload(F.col("body")), "temp").alias("temp")).orderBy("i").collect()
    assert [row["temp"] for row in got] == [json.loads(text, parse_int=float) for text in texts]
