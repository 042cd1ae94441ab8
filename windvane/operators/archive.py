"""The older archive: one file per city and day, no ids, text run times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.functions.text import city_of_key, object_key
from windvane.functions.time import to_obs_day, to_obs_ts
from windvane.operators.gates import expected_pairs
from windvane.schema import ARCHIVE_OBSERVATION_COLUMNS, MEASURE_NAMES


def archive_observations(archive: DataFrame) -> DataFrame:
    """Archive lines in the observation layout; every line kept, nothing merged."""
    return archive.select(
        city_of_key(F.col("object_key")).alias("city"),
        to_obs_ts(F.col("date")).alias("obs_ts"),
        *MEASURE_NAMES,
    ).withColumn("obs_day", to_obs_day(F.col("obs_ts"))).select(*ARCHIVE_OBSERVATION_COLUMNS)


def archive_timestamps(archive: DataFrame) -> DataFrame:
    """Each distinct stamp text with its zone-less time and day."""
    stamps = archive.select("date").distinct()
    ts = to_obs_ts(F.col("date"))
    return stamps.select("date", ts.alias("obs_ts"), to_obs_day(ts).alias("obs_day"))


def archive_duplicate_hours(archive: DataFrame) -> DataFrame:
    """(object_key, date) stored more than once, with the number of distinct versions."""
    version = F.struct(*MEASURE_NAMES)
    return (
        archive.groupBy("object_key", "date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def archive_days(archive: DataFrame) -> list[dt.date]:
    """Distinct days in the archive (a handful of values, one per day)."""
    rows = archive.select(to_obs_day(to_obs_ts(F.col("date"))).alias("d")).where("d is not null").distinct()
    return sorted(r["d"] for r in rows.collect())


def archive_missing_partitions(archive: DataFrame, locations: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Expected (loc_id, day) whose per-city file key has no archive line."""
    expected = expected_pairs(locations, days).withColumn("object_key", object_key(F.col("city"), F.col("obs_day")))
    keys = archive.select("object_key").distinct()
    return expected.join(keys, "object_key", "left_anti").select("loc_id", "obs_day", "city")
