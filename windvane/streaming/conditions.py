"""The current weather of every location, kept up to date from the response stream.

One streaming aggregation keeps the newest valid response of each location.  A greatest value
doesn't depend on the order of arrival, so late and repeated responses change nothing, and the
state is one row per location, however long the stream runs.  Each batch writes the table as a
new snapshot; readers take the latest that is complete, so they never meet a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions import payload as P
from windvane.operators.responses import PAYLOAD, with_payload
from windvane.streaming.common import read_landing, run_until_drained

MEASURES = ["temp", "feels_like", "pressure", "humidity", "speed", "clouds"]
CONDITIONS_DDL = (
    "loc_id bigint, resp_id bigint, obs_ts timestamp_ntz, received_at timestamp_ntz, temp double, "
    "feels_like double, pressure bigint, humidity bigint, speed double, clouds bigint"
)
#: Snapshots that stay for readers who have just begun.
KEPT_SNAPSHOTS = 10


def newest_responses(responses: DataFrame) -> DataFrame:
    """Per location, ``newest``: its valid response with the latest run time, then arrival, then id, or null."""
    located = responses.where(F.col("loc_id").isNotNull())
    parsed = with_payload(located, ["loc_id", "run_ts", "received_at", "resp_id", "status"])
    payload = F.col(PAYLOAD)
    response = F.struct(F.col("run_ts").alias("obs_ts"), "received_at", "resp_id", *[P.measure(payload, m).alias(m) for m in MEASURES])
    valid = P.reject_reason(F.col("status"), payload).isNull()
    # Invalid responses are left out by the aggregate: a filter would be moved below the parse and repeat it.
    return parsed.select("loc_id", F.when(valid, response).alias("response")).groupBy("loc_id").agg(F.max("response").alias("newest"))


def conditions_stream(spark: SparkSession, landing_dir: str, table_dir: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Keep the table under ``table_dir`` up to date; its checkpoint lies there too, so a restart goes on where it stopped."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = f"{table_dir}/snapshots/{batch_id:012d}-{uuid.uuid4().hex}"
        rows = batch.where(F.col("newest").isNotNull()).select("loc_id", "newest.*")
        rows.select("loc_id", "resp_id", "obs_ts", "received_at", *MEASURES).write.parquet(snapshot)
        written.append(snapshot)
        while len(written) > KEPT_SNAPSHOTS:
            old = hadoop_path(written.pop(0))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    newest = newest_responses(read_landing(spark, landing_dir, files_per_batch))
    writer = newest.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{table_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_drained(query)
    return query


def read_conditions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete snapshot: one row per location with a valid response."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    snapshots = [status.getPath().getParent().toString() for status in found or []]
    if not snapshots:
        return spark.createDataFrame([], CONDITIONS_DDL)
    return spark.read.schema(CONDITIONS_DDL).parquet(max(snapshots))
