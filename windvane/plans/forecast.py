"""Temperature of the next day, learnt from everything known the evening before.

Temperatures follow a daily course, and apart from it a level that drifts with the weather.
The course is the mean over all locations.  A linear model, fitted by Spark over all
locations and past days, learns how a day's level follows from the levels of the days
before.  One set of weights serves all locations, so new ones are forecast from their
first observation on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.time import as_date, day_bounds
from windvane.operators.responses import observations
from windvane.session import ensure_checkpoint_dir, open_namespace
from windvane.sources.tables import read_responses

#: Parts of the days before a forecast whose levels it rests on: days back, first hour, last hour; latest first.
LEVELS = [(1, 18, 23), (1, 12, 17), (1, 0, 11), (2, 12, 23), (2, 0, 11), (3, 0, 23)]
#: Days of history that a past day needs to be learnt from, where there are as many.
LEARNT_FROM = 3


def known_temperatures(responses: DataFrame, day: dt.date) -> DataFrame:
    """loc_id, obs_ts and temp of all valid responses that ran and had arrived before ``day``."""
    midnight = day_bounds(day)[0]
    known = responses.where((F.col("run_ts") < midnight) & (F.col("received_at") < midnight) & F.col("loc_id").isNotNull())
    return observations(known).where("temp is not null").select("loc_id", "obs_ts", "temp")


def daily_course(hours: DataFrame) -> DataFrame:
    """How much warmer than its mean a place is at each hour of the day: over all locations, 24 rows."""
    means = hours.groupBy("loc_id").agg(F.avg("temp").alias("mean"))
    return hours.join(means, "loc_id").groupBy("hour").agg(F.avg(F.col("temp") - F.col("mean")).alias("course"))


def describe_days(hours: DataFrame, day: int) -> DataFrame:
    """``levels`` of each location for each day up to ``day``: how warm it was in LEVELS, apart from the daily course.

    ``hours`` has loc_id, day, hour, temp and course.  A part without values takes the next older
    one's level, or else the location's mean; ``history`` counts the days since its first.
    """
    level = F.col("temp") - F.col("course")
    before = hours.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(max(back for back, _, _ in LEVELS)))))
    before = before.withColumn("day", F.col("day") + F.col("back")).where(F.col("day") <= day)
    parts = [
        F.avg(F.when((F.col("back") == back) & F.col("hour").between(first, last), level)).alias(f"level_{i}")
        for i, (back, first, last) in enumerate(LEVELS)
    ]
    means = hours.groupBy("loc_id").agg(F.avg(level).alias("mean"), F.min("day").alias("first_day"))
    ahead = means.select("loc_id", F.lit(day).alias("day"))
    days = before.groupBy("loc_id", "day").agg(*parts).join(ahead, ["loc_id", "day"], "full").join(means, "loc_id")
    names = [f"level_{i}" for i in range(len(LEVELS))]
    levels = [F.coalesce(*names[i:], *reversed(names[:i]), "mean") for i in range(len(names))]
    return days.select("loc_id", "day", F.array(*levels).alias("levels"), (F.col("day") - F.col("first_day")).alias("history"))


def forecast_day(known: DataFrame, day: dt.date) -> DataFrame:
    """loc_id, target_ts and temp_forecast for each hour of ``day`` and location in ``known`` (loc_id, obs_ts, temp)."""
    ensure_checkpoint_dir(known.sparkSession)
    target = (day - dt.date(1970, 1, 1)).days
    hours = known.groupBy("loc_id", F.unix_date(F.to_date("obs_ts")).alias("day"), F.hour("obs_ts").alias("hour")).agg(F.avg("temp").alias("temp")).checkpoint()
    # An hour of the day that no location ever reported has no course of its own.
    course = F.broadcast(known.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")).join(daily_course(hours), "hour", "left").fillna(0.0))
    days = describe_days(hours.join(course, "hour"), target)
    ahead = days.where(F.col("day") == target).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    rows = hours.join(days, ["loc_id", "day"]).unionByName(ahead, allowMissingColumns=True).join(course, "hour")
    levels = [F.col("levels")[i] for i in range(len(LEVELS))]
    # The further into the day, the more a trend has gone on, so each level weighs differently by the hour.
    features = [*levels, *[level * F.col("hour") / 24 for level in levels], F.col("hour") / 24]
    rows = rows.select("loc_id", "day", "hour", "history", "course", (F.col("temp") - F.col("course")).alias("level"), array_to_vector(F.array(*features)).alias("features")).checkpoint()
    past, ahead = rows.where(F.col("day") < target), rows.where(F.col("day") == target)
    longest = past.agg(F.max("history")).first()[0]
    if longest:
        past = past.where(F.col("history") >= min(longest, LEARNT_FROM))
        predicted = LinearRegression(labelCol="level", regParam=1e-3, solver="normal").fit(past).transform(ahead)
    else:
        predicted = ahead.withColumn("prediction", vector_to_array("features")[0])
    stamp = day_bounds(day)[0] + F.make_dt_interval(hours=F.col("hour"))
    return predicted.select("loc_id", stamp.alias("target_ts"), (F.col("prediction") + F.col("course")).alias("temp_forecast"))


def forecast_errors(forecast: DataFrame, known: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: mean absolute errors of the forecast and of repeating the day before, where both can be judged.

    ``known`` and ``actual`` hold loc_id, obs_ts and temp.
    """
    def at(rows: DataFrame, hours: int, name: str) -> DataFrame:
        stamp = (F.col("obs_ts") + F.make_dt_interval(hours=F.lit(hours))).alias("target_ts")
        return rows.where("temp is not null").groupBy("loc_id", stamp).agg(F.avg("temp").alias(name))

    judged = forecast.join(at(actual, 0, "actual"), ["loc_id", "target_ts"]).join(at(known, 24, "naive"), ["loc_id", "target_ts"])
    return judged.agg(
        F.count("*").alias("n_hours"),
        F.avg(F.abs(F.col("temp_forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_error"),
    )


def temperature_forecast(spark: SparkSession, tables_dir: str, day: str | dt.date = "2026-03-09", forecasts: str | None = None) -> DataFrame:
    """Forecast every location's temperature for each hour of ``day`` from what was known at its midnight.

    Writes tables ``hourly`` (the forecast) and ``errors`` (judged by the responses of the day that have
    arrived by now) to the catalog database ``forecasts``, without a name to a fresh one.
    """
    responses, day = read_responses(spark, tables_dir), as_date(day)
    namespace = open_namespace(spark, forecasts, "forecast")
    ensure_checkpoint_dir(spark)
    known = known_temperatures(responses, day).checkpoint()
    forecast_day(known, day).write.mode("overwrite").saveAsTable(f"{namespace}.hourly")
    forecast = spark.table(f"{namespace}.hourly")
    start, end = day_bounds(day)
    actual = observations(responses.where((F.col("run_ts") >= start) & (F.col("run_ts") < end)))
    forecast_errors(forecast, known, actual).write.mode("overwrite").saveAsTable(f"{namespace}.errors")
    return forecast
