"""Day readiness from the response stream.

A single streaming aggregation keyed by day keeps, per core city, the
earliest arrival of a valid response for that day.  Minimum and "any" are
unchanged by redelivered copies, so no deduplication state is needed, and a
late arrival simply updates an earlier day's row.  State lives in the
checkpoint, so a restart resumes where it stopped.  The day table (one row
per day) is rewritten from the aggregate's complete output each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions import payload as P
from windvane.operators.responses import PAYLOAD, with_payload
from windvane.plans.common import CORE_IDS
from windvane.streaming.common import read_landing, run_until_drained


def readiness_aggregate(responses: DataFrame, core_ids: Sequence[int] = CORE_IDS) -> DataFrame:
    """Per run day: earliest valid arrival of each core city, and whether any location reported."""
    parsed = with_payload(responses, ["run_ts", "loc_id", "received_at", "status"])
    labelled = parsed.select(
        F.to_date("run_ts").alias("obs_day"), "loc_id", "received_at",
        P.reject_reason(F.col("status"), F.col(PAYLOAD)).isNull().alias("valid"),
    )
    # Invalid responses are left out by the aggregates: a filter would be moved below the parse and repeat it.
    firsts = [
        F.min(F.when(F.col("valid") & (F.col("loc_id") == F.lit(int(c))), F.col("received_at"))).alias(f"first_{i}")
        for i, c in enumerate(core_ids)
    ]
    return labelled.groupBy("obs_day").agg(F.max("valid").alias("any_valid"), *firsts)


def verdicts(aggregate: DataFrame, n_core: int) -> DataFrame:
    firsts = [F.col(f"first_{i}") for i in range(n_core)]
    ready = F.lit(True)
    for f in firsts:
        ready = ready & f.isNotNull()
    return aggregate.where("any_valid").select(
        "obs_day",
        ready.alias("ready"),
        F.when(ready, F.greatest(*firsts)).alias("ready_at"),
    )


def readiness_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, core_ids: Sequence[int] = CORE_IDS,
                     available_now: bool = True):
    """Keep ``output_dir`` holding one readiness row per day seen so far."""
    agg = readiness_aggregate(read_landing(spark, landing_dir, files_per_batch), core_ids)

    def publish(batch: DataFrame, _id: int) -> None:
        verdicts(batch, len(core_ids)).coalesce(1).write.mode("overwrite").parquet(output_dir)

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_drained(query)
    return query
