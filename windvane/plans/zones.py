"""Zones of locations whose temperature follows a similar course over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.operators.responses import observations
from windvane.session import ensure_checkpoint_dir
from windvane.sources.tables import read_responses

#: Starting points that are tried; the grouping with the least error is kept.
STARTS = 5


def daily_profiles(obs: DataFrame) -> DataFrame:
    """loc_id and ``profile``: its mean temperature at each hour of the day, for locations that have all 24."""
    hours = [F.avg(F.when(F.hour("obs_ts") == hour, F.col("temp"))) for hour in range(24)]
    profiles = obs.where("loc_id is not null").groupBy("loc_id").agg(F.array(*hours).alias("profile"))
    return profiles.where(F.forall("profile", lambda mean: mean.isNotNull()))


def group_profiles(profiles: DataFrame, zones: int) -> DataFrame:
    """loc_id, zone and mean_temp: at most ``zones`` groups of near profiles, numbered from the coldest.

    Fewer different profiles than ``zones`` give fewer zones; without any, there are no rows.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    mean = F.aggregate("profile", F.lit(0.0), lambda total, value: total + value) / 24
    rows = profiles.select("loc_id", mean.alias("mean_temp"), array_to_vector("profile").alias("features")).checkpoint()
    if rows.isEmpty():
        return rows.select("loc_id", F.lit(1).alias("zone"), "mean_temp")
    # The solver by rows also takes fewer different profiles than zones.
    models = [KMeans(k=zones, seed=seed, maxIter=100, tol=1e-6, solver="row").fit(rows) for seed in range(STARTS)] if zones > 1 else []
    if models:
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(rows)
    else:
        grouped = rows.withColumn("prediction", F.lit(0))
    # One row per zone, so that a single window is enough to number them.
    numbers = grouped.groupBy("prediction").agg(F.avg("mean_temp").alias("zone_mean"))
    numbers = numbers.select("prediction", F.row_number().over(Window.orderBy("zone_mean", "prediction")).alias("zone"))
    return grouped.join(F.broadcast(numbers), "prediction").select("loc_id", "zone", "mean_temp")


def climate_zones(spark: SparkSession, tables_dir: str, zones: int = 8) -> DataFrame:
    """Group all locations by their mean daily course of temperature."""
    located = read_responses(spark, tables_dir).where(F.col("loc_id").isNotNull())
    return group_profiles(daily_profiles(observations(located)), zones)
