"""The hourly temperature mart kept current from the response stream.

Each micro-batch adds the core cities' new valid observations (ids not seen
before) to a small core-observation table, then rebuilds only the days those
observations belong to: a stamp's mart rows depend only on that stamp's
observations, so a late response rewrites its own day's partition and
nothing else.  A replayed batch finds its ids already stored, but its days are
rebuilt all the same, since the mart may not have been written the first time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.operators.align import align
from windvane.plans.common import CORE_CITIES
from windvane.plans.ingest import label_all, observations_of
from windvane.session import session_conf
from windvane.streaming.common import distinct_days, not_stored, path_exists, read_landing, run_until_drained

CORE_OBS_DDL = "resp_id bigint, loc_id bigint, obs_ts timestamp_ntz, temp double, obs_day date"


def mart_batch(batch: DataFrame, core_root: str, mart_root: str,
               cities: Sequence[tuple[int, str]] = CORE_CITIES) -> None:
    spark = batch.sparkSession
    ids = [loc for loc, _ in cities]
    found = observations_of(label_all(batch.where(F.col("loc_id").isin(ids)))).select(
        "resp_id", "loc_id", "obs_ts", "temp", "obs_day"
    ).persist()
    try:
        days = distinct_days(found, "obs_day")
        if not days:
            return
        new = not_stored(spark, found, core_root, CORE_OBS_DDL, "obs_day")
        new.write.mode("append").partitionBy("obs_day").parquet(core_root)
        core = spark.read.schema(CORE_OBS_DDL).parquet(core_root).where(F.col("obs_day").isin(days))
        rows = align(core, "temp", [(loc, f"temp_{name}") for loc, name in cities])
        rows = rows.withColumn("day", F.to_date("date"))
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.mode("overwrite").partitionBy("day").parquet(mart_root)
    finally:
        found.unpersist()


def mart_stream(spark: SparkSession, landing_dir: str, core_root: str, mart_root: str, checkpoint: str,
                files_per_batch: int | None = None, available_now: bool = True):
    stream = read_landing(spark, landing_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, _id: mart_batch(df, core_root, mart_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_drained(query)
    return query


def read_mart(spark: SparkSession, mart_root: str, cities: Sequence[tuple[int, str]] = CORE_CITIES) -> DataFrame:
    cols = ", ".join(f"temp_{name} double" for _, name in cities)
    if not path_exists(spark, mart_root):
        return spark.createDataFrame([], f"date timestamp_ntz, {cols}")
    return spark.read.schema(f"date timestamp_ntz, {cols}, day date").parquet(mart_root).drop("day")
