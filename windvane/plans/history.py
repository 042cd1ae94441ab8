"""Clean hourly series for dashboards and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.operators.history import HISTORY_MEASURES, filled_series, hourly_series, owned_archive_rows
from windvane.operators.neighbours import nearest_locations, neighbour_differences
from windvane.operators.responses import observations
from windvane.session import ensure_checkpoint_dir, open_namespace
from windvane.sources.tables import read_archive, read_locations, read_responses


def hourly_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """One row per location and hour from the archive and the landed responses together.

    Writes tables ``hourly`` and ``unowned_archive_rows`` to the catalog database ``history`` (without a
    name, a fresh one): the series, and the archive rows that no single location owns or whose run time
    can't be read, with their object_key and the reason.
    """
    namespace = open_namespace(spark, history, "history")
    archive = owned_archive_rows(read_archive(spark, tables_dir), read_locations(spark, tables_dir))
    archive.where("reason is not null").write.mode("overwrite").saveAsTable(f"{namespace}.unowned_archive_rows")
    columns = ["loc_id", "obs_ts", *HISTORY_MEASURES]
    both = archive.where("reason is null").select(columns).unionByName(observations(read_responses(spark, tables_dir)).select(columns))
    hourly_series(both).write.mode("overwrite").saveAsTable(f"{namespace}.hourly")
    return spark.table(f"{namespace}.hourly")


def fill_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's hours without holes; temperature, pressure, humidity and wind speed are estimated in gaps."""
    measures = ["temp", "pressure", "humidity", "speed"]
    located = read_responses(spark, tables_dir).where(F.col("loc_id").isNotNull())
    return filled_series(hourly_series(observations(located), measures), measures)


def neighbour_check(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Compare each location's temperatures with those of its ``n`` nearest neighbours.

    A large mean difference hints at a city whose name was matched to another place, or at drifting readings.
    """
    locations = read_locations(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    neighbours = nearest_locations(locations, n).checkpoint()
    located = read_responses(spark, tables_dir).where(F.col("loc_id").isNotNull())
    differences = neighbour_differences(hourly_series(observations(located), ["temp"]), neighbours)
    far = neighbours.groupBy("loc_id").agg(F.max("km").alias("far_km"))
    return differences.join(far, "loc_id").join(locations.select("loc_id", "city"), "loc_id").select("loc_id", "city", "far_km", "n_hours", "mean_diff")
