"""Operators over landed responses: redelivery, validation and flattening.

Redelivered copies of a response share its ``resp_id`` and are identical, so
validation and flattening are narrow (per row) and deduplication can run
after them, on the small typed rows instead of the multi-kilobyte bodies.
The deduplication is an aggregate on ``resp_id``; Spark combines copies in
each map task before the shuffle, so even a response delivered millions of
times sends at most one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.functions import payload as P
from windvane.functions.time import to_obs_day
from windvane.schema import MEASURE_NAMES, REJECT_COLUMNS

RESPONSE_COLUMNS = [
    "resp_id", "loc_id", "city", "run_ts", "received_at", "poll_kind",
    "attempt", "status", "body", "collector",
]


def one_per_response(df: DataFrame) -> DataFrame:
    """Keep one row per ``resp_id`` (copies are identical, so any one will do)."""
    return df.dropDuplicates(["resp_id"])


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per ``resp_id`` with every column, plus ``copies`` delivered."""
    others = [c for c in RESPONSE_COLUMNS if c != "resp_id"]
    return responses.groupBy("resp_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*RESPONSE_COLUMNS, "copies")


def labelled(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Responses with ``reject_reason`` and every observation column, one projection.

    The body is parsed by a single expression that all outputs share, so
    Spark's common-subexpression elimination parses each body once per row.
    Callers filter on ``reject_reason`` only after :func:`one_per_response`:
    a filter directly above this projection would be pushed below it and
    copy the parse into the filter.
    """
    keep = keep if keep is not None else ["resp_id", "loc_id", "city", "run_ts"]
    parsed = with_payload(responses, list(dict.fromkeys([*keep, "status"])))
    payload = F.col(PAYLOAD)
    measures = [P.measure(payload, m).alias(m) for m in MEASURE_NAMES]
    return parsed.select(
        *keep,
        P.reject_reason(F.col("status"), payload).alias("reject_reason"),
        *measures,
        P.extra_measures(payload).alias("extra"),
    )


PAYLOAD = "payload"


def with_payload(responses: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus the body parsed once into a column ``payload``.

    The parse gets a projection of its own because the map of undeclared keys
    is built by higher-order functions, which Spark evaluates outside
    generated code: handed the body, they would parse it again for ``main``
    and for ``wind``, despite common-subexpression elimination.  Spark does
    not merge the two projections, since the parse is costly and used many
    times.
    """
    return responses.select(*keep, P.parse_payload(F.col("body")).alias(PAYLOAD))


def classify(responses: DataFrame) -> DataFrame:
    """One row per response: ids, run time, status and ``reject_reason``."""
    payload = P.parse_payload(F.col("body"))
    labels = responses.select(
        "resp_id", "loc_id", "city", "run_ts", "status",
        P.reject_reason(F.col("status"), payload).alias("reject_reason"),
    )
    return one_per_response(labels)


def _as_observations(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reject_reason").isNull()).select(
        "resp_id", "loc_id", "city", F.col("run_ts").alias("obs_ts"), *MEASURE_NAMES, "extra",
        to_obs_day(F.col("run_ts")).alias("obs_day"),
    )


def observations(responses: DataFrame) -> DataFrame:
    """Typed observations of the valid responses, one per ``resp_id``.

    Filter ``responses`` on plain columns (``loc_id``, ``run_ts``) before
    calling this: such filters reach the Parquet scan and spare the parse.
    """
    return _as_observations(one_per_response(labelled(responses)))


def rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot become observations, with body and reason verbatim.

    Only rejected rows keep their body through the deduplication shuffle.
    """
    payload = P.parse_payload(F.col("body"))
    reason = P.reject_reason(F.col("status"), payload)
    rows = responses.select(
        "resp_id", "loc_id", "city", "run_ts", "received_at", "status",
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
        reason.alias("reject_reason"),
    )
    return one_per_response(rows).where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
