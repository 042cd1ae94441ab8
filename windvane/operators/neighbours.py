"""Nearest neighbours on the globe by a join over grid cells.

Positions become points of the unit sphere in space, where neither the date line nor the
poles are special, and nearer on the globe is nearer in a straight line.  Space is cut
into cubes at several levels, each with half the edge of the one above.  A location
searches at the finest level where its own cube holds enough others: its neighbours are
then no further away than the cube's diagonal, so they lie within two cubes on every side.
Dense regions are thus searched in small cubes and lonely places in large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: At the last level a cube's edge is about 12 metres.
LEVELS = 20


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two positions in degrees along the surface of a sphere."""
    up = F.sin((F.radians(other_lat) - F.radians(lat)) / 2)
    along = F.sin((F.radians(other_lon) - F.radians(lon)) / 2)
    chord = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _cell(axis: str, level: Column) -> Column:
    return F.floor((F.col(axis) + 1) / 2 * F.pow(F.lit(2.0), level))


def nearest_locations(locations: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest other locations of each: loc_id, neighbour_id, km, rank from 1.

    ``locations`` has loc_id, lat and lon.  Ties go to the smaller loc_id.  Locations without a position
    take no part; where there are no more than ``n`` others, all are neighbours.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = locations.where("lat is not null and lon is not null").select(
        "loc_id", "lat", "lon",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    levels = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    cells = levels.select("loc_id", "lat", "lon", "level", *[_cell(axis, F.col("level")).alias(f"{axis}_cell") for axis in "xyz"])
    cube = ["level", "x_cell", "y_cell", "z_cell"]
    crowded = cells.groupBy(*cube).agg(F.count("*").alias("n_inside")).where(F.col("n_inside") > n)
    finest = cells.join(crowded, cube).groupBy("loc_id").agg(F.max("level").alias("search_level"))
    searching = placed.join(finest, "loc_id", "left").withColumn("level", F.coalesce("search_level", F.lit(0)))
    # Locations take little space but much work: a fixed number of partitions keeps them from being merged into few tasks.
    partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searching = searching.repartition(partitions)
    around = [F.explode(F.array(*map(F.lit, range(-2, 3)))).alias(f"{axis}_step") for axis in "xyz"]
    for step in around:
        searching = searching.select("*", step)
    searching = searching.select(
        "loc_id", "lat", "lon", "level", *[(_cell(axis, F.col("level")) + F.col(f"{axis}_step")).alias(f"{axis}_cell") for axis in "xyz"]
    ).repartition(partitions, *cube)
    # Of many locations at one position only the first few can be anyone's neighbours.
    at_position = Window.partitionBy("level", "lat", "lon").orderBy("loc_id")
    found = cells.withColumn("nth", F.row_number().over(at_position)).where(F.col("nth") <= n + 1)
    found = found.select(*cube, F.col("loc_id").alias("neighbour_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = searching.hint("merge").join(found, cube).where("loc_id <> neighbour_id").select("loc_id", "neighbour_id", km.alias("km"))
    nearest = Window.partitionBy("loc_id").orderBy("km", "neighbour_id")
    return pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n)


def neighbour_differences(series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """How a location's hourly ``temp`` differs from the mean of its neighbours': loc_id, n_hours, mean_diff.

    ``series`` has one row per location and hour (loc_id, obs_ts, temp).  An hour counts where the
    location and at least one neighbour have a temperature.
    """
    known = series.where("temp is not null").select("loc_id", "obs_ts", "temp")
    others = known.select(F.col("loc_id").alias("neighbour_id"), "obs_ts", F.col("temp").alias("other_temp"))
    around = neighbours.select("loc_id", "neighbour_id").join(others, "neighbour_id")
    means = around.groupBy("loc_id", "obs_ts").agg(F.avg("other_temp").alias("around"))
    compared = known.join(means, ["loc_id", "obs_ts"])
    return compared.groupBy("loc_id").agg(F.count("*").alias("n_hours"), F.avg(F.col("temp") - F.col("around")).alias("mean_diff"))
