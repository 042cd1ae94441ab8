"""One hourly series per location from landed responses and the older archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windvane.functions.text import city_of_key
from windvane.functions.time import is_whole_hour, to_obs_ts
from windvane.schema import MEASURE_NAMES

#: Measures of the hourly history; each is the mean of an hour's known values.
HISTORY_MEASURES = ["temp", "speed", "gust", "clouds", "rain", "snow"]

UNKNOWN_CITY, SHARED_NAME, NO_TIME = "unknown_city", "shared_name", "no_time"


def owned_archive_rows(archive: DataFrame, locations: DataFrame) -> DataFrame:
    """Each distinct archive row with ``loc_id`` and ``obs_ts``, or the reason why it has no owner or time.

    The archive knows a row's city only by name, so a row belongs to a location whose registered name
    equals it exactly, and to none if several locations have that name.
    """
    names = locations.groupBy("city").agg(F.min("loc_id").alias("loc_id"), F.count("*").alias("n_owners"))
    lines = archive.distinct().withColumn("city", city_of_key(F.col("object_key"))).withColumn("obs_ts", to_obs_ts(F.col("date")))
    reason = (
        F.when(F.col("n_owners").isNull(), UNKNOWN_CITY)
        .when(F.col("n_owners") > 1, SHARED_NAME)
        .when(F.col("obs_ts").isNull(), NO_TIME)
    )
    owner = F.when(F.col("n_owners") == 1, F.col("loc_id")).alias("loc_id")
    return lines.join(names, "city", "left").select("object_key", "date", *MEASURE_NAMES, owner, "obs_ts", reason.alias("reason"))


def hourly_series(obs: DataFrame, measures: list[str] = HISTORY_MEASURES) -> DataFrame:
    """Observations (loc_id, obs_ts, measures) at whole hours, one row per location and hour.

    ``n_obs`` counts them; a measure is the mean of its known values and null without any.
    """
    whole = obs.where(F.col("loc_id").isNotNull() & is_whole_hour(F.col("obs_ts")))
    means = [F.avg(F.col(m).cast("double")).alias(m) for m in measures]
    return whole.groupBy("loc_id", "obs_ts").agg(F.count("*").alias("n_obs"), *means)


def hour_number(ts: Column) -> Column:
    """Whole hours since 1970 of a zone-less stamp."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def filled_series(series: DataFrame, measures: list[str]) -> DataFrame:
    """Every hour from each location's first to its last, unknown values on the line between the known ones around.

    ``series`` has one row per location and hour.  Hours without observations get ``n_obs`` 0.
    Before the first and after the last known value a measure stays null.
    """
    by_location = Window.partitionBy("loc_id")
    onward, backward = by_location.orderBy("hour"), by_location.orderBy(F.desc("hour"))
    numbered = series.withColumn("hour", hour_number(F.col("obs_ts")))
    steps = F.coalesce(F.lead("hour").over(onward) - F.col("hour"), F.lit(1))
    rows = numbered.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    observed = F.col("step") == 0
    rows = rows.select(
        "loc_id",
        (F.col("obs_ts") + F.make_dt_interval(hours=F.col("step"))).alias("obs_ts"),
        (F.col("hour") + F.col("step")).alias("hour"),
        F.when(observed, F.col("n_obs")).otherwise(0).alias("n_obs"),
        *[F.when(observed, F.col(m)).alias(m) for m in measures],
    )
    known = {m: F.when(F.col(m).isNotNull(), F.struct("hour", F.col(m).alias("value"))) for m in measures}
    # Both windows run from one end, so each row extends the frame of the one before.
    rows = rows.withColumns({f"{m}_before": F.last(known[m], ignorenulls=True).over(onward) for m in measures})
    rows = rows.withColumns({f"{m}_after": F.last(known[m], ignorenulls=True).over(backward) for m in measures})

    def between(m: str) -> Column:
        start, end = F.col(f"{m}_before"), F.col(f"{m}_after")
        share = (F.col("hour") - start["hour"]) / F.nullif(end["hour"] - start["hour"], F.lit(0))
        return F.coalesce(F.col(m), start["value"] + (end["value"] - start["value"]) * share)

    return rows.select("loc_id", "obs_ts", "n_obs", *[between(m).alias(m) for m in measures])
