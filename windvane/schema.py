"""Declared schemas shared by every job.

Columns are always resolved by name, never by position, so a payload that
changes its key order or omits an optional key cannot shift values into the
wrong column.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESPONSES_DDL = (
    "resp_id bigint, loc_id bigint, city string, run_ts timestamp_ntz, "
    "received_at timestamp_ntz, poll_kind string, attempt int, status int, "
    "body string, collector string"
)

LOCATIONS_DDL = (
    "loc_id bigint, city string, country string, lat double, lon double, "
    "tz_offset_min int, elevation_m int, active_from date, active_to date"
)

ARCHIVE_DDL = (
    "object_key string, date string, temp double, feels_like double, "
    "temp_min double, temp_max double, pressure bigint, humidity bigint, "
    "sea_level bigint, grnd_level bigint, speed double, deg bigint, gust double, "
    "clouds bigint, rain double, snow double"
)

RUN_LOG_DDL = (
    "log_id bigint, job string, run_id string, obs_day date, state string, "
    "try_number int, started_at timestamp_ntz, ended_at timestamp_ntz"
)

# Measure columns in observation order, with their Spark types.
MEASURES: list[tuple[str, str]] = [
    ("temp", "double"),
    ("feels_like", "double"),
    ("temp_min", "double"),
    ("temp_max", "double"),
    ("pressure", "bigint"),
    ("humidity", "bigint"),
    ("sea_level", "bigint"),
    ("grnd_level", "bigint"),
    ("speed", "double"),
    ("deg", "bigint"),
    ("gust", "double"),
    ("clouds", "bigint"),
    ("rain", "double"),
    ("snow", "double"),
]
MEASURE_NAMES = [name for name, _ in MEASURES]

OBSERVATION_COLUMNS = (
    ["resp_id", "loc_id", "city", "obs_ts"] + MEASURE_NAMES + ["extra", "obs_day"]
)

OBSERVATION_DDL = (
    "resp_id bigint, loc_id bigint, city string, obs_ts timestamp_ntz, "
    + ", ".join(f"{n} {t}" for n, t in MEASURES)
    + ", extra map<string,double>, obs_day date"
)

# The archive layout has no ids and no extra map.
ARCHIVE_OBSERVATION_COLUMNS = ["city", "obs_ts"] + MEASURE_NAMES + ["obs_day"]

REJECT_COLUMNS = [
    "resp_id", "loc_id", "city", "run_ts", "received_at", "status", "body", "reject_reason",
]

LOAD_LOG_DDL = "job string, obs_day date, state string, rows_loaded bigint, logged_at timestamp_ntz"


def observation_schema() -> T.StructType:
    return T.StructType.fromDDL(OBSERVATION_DDL)
