"""Read-only jobs over the landed tables, each a function of (spark, tables_dir).

Unless a parameter is given, a job covers the whole tables: every response,
every archive line and every day they span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.text import object_key, request_url
from windvane.functions.time import as_date, as_datetime, in_day, ntz_literal
from windvane.operators import archive as A
from windvane.operators import gates as G
from windvane.operators import quality as Q
from windvane.operators.names import nearest_names, plain_name
from windvane.operators.responses import classify, dedupe_responses, observations, one_per_response
from windvane.operators.runlog import run_status as run_status_op
from windvane.plans.common import days_between, resolve_day
from windvane.sources.tables import read_archive, read_locations, read_responses, read_run_log

DEFAULT_API_BASE = "https://api.example.test/data/2.5/weather"


def run_day_span(responses: DataFrame) -> list[dt.date]:
    """Every calendar day from the first to the last run time."""
    row = responses.agg(F.min("run_ts").alias("lo"), F.max("run_ts").alias("hi")).first()
    if row["lo"] is None:
        return []
    return days_between(row["lo"].date(), row["hi"].date())


def _valid_responses(responses: DataFrame) -> DataFrame:
    """Valid responses with their original columns (one per resp_id)."""
    labels = classify(responses).where(F.col("reject_reason").isNull()).select("resp_id")
    base = one_per_response(responses.select("resp_id", "loc_id", "run_ts", "received_at"))
    return base.join(labels, "resp_id", "left_semi")


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response once, labelled valid (NULL) or with the reason it cannot be used."""
    return classify(read_responses(spark, tables_dir))


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid response as one typed observation row."""
    return observations(read_responses(spark, tables_dir))


def dedupe_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response id once with all its columns and how often it was delivered."""
    return dedupe_responses(read_responses(spark, tables_dir))


def extra_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared numeric keys of main and wind, one row per valid response and key."""
    obs = observations(read_responses(spark, tables_dir))
    return obs.select("resp_id", F.explode("extra").alias("key", "value"))


def day_observations(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """All observations of one day across every location (default: the day before the latest run)."""
    responses = read_responses(spark, tables_dir)
    d = resolve_day(responses, day)
    return observations(responses.where(in_day(F.col("run_ts"), d)))


def duplicate_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-stamps with more than one valid observation."""
    return Q.duplicate_stamps(observations(read_responses(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses that arrived on a later day than their run time."""
    responses = read_responses(spark, tables_dir)
    candidates = responses.where(F.to_date("received_at") > F.to_date("run_ts"))
    return Q.late_arrivals(_valid_responses(candidates))


def location_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid observations and distinct whole hours per location and day."""
    return Q.location_day_coverage(observations(read_responses(spark, tables_dir)))


def city_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range and mean, rain and snow totals per location, over every day."""
    return Q.daily_summary(observations(read_responses(spark, tables_dir)))


def stale_locations(spark: SparkSession, tables_dir: str, as_of: str | dt.datetime | None = None,
                    threshold_hours: float = 3.0) -> DataFrame:
    """Active locations without a valid observation in the ``threshold_hours`` before ``as_of``.

    ``as_of`` defaults to the latest run.  Responses after ``as_of`` are left
    out at the scan, so the report reads as it would have at that time.
    """
    responses = read_responses(spark, tables_dir)
    if as_of is None:
        t = responses.agg(F.max("run_ts").alias("m")).first()["m"]
    else:
        t = as_datetime(as_of)
    obs = observations(responses.where(F.col("run_ts") <= ntz_literal(t)))
    return Q.stale_locations(obs, read_locations(spark, tables_dir), t, threshold_hours)


def ingest_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable and failed responses per run day and reason."""
    return Q.ingest_status_by_day(classify(read_responses(spark, tables_dir)))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested city texts that differ from the registry name."""
    responses = read_responses(spark, tables_dir).select("resp_id", "loc_id", "city")
    return Q.city_name_variants(one_per_response(responses), read_locations(spark, tables_dir))


def suggest_city_names(spark: SparkSession, tables_dir: str, edits: int = 3) -> DataFrame:
    """For each requested text that matched no location, the registered names closest in spelling.

    All names with the fewest edits are given, if those are ``edits`` at most; otherwise one row without a name.
    """
    failed = read_responses(spark, tables_dir).where(F.col("loc_id").isNull())
    asked = failed.groupBy(plain_name(F.col("city")).alias("asked")).agg(F.count_distinct("resp_id").alias("n_requests"))
    names = read_locations(spark, tables_dir).groupBy(plain_name(F.col("city")).alias("name")).agg(F.count("*").alias("n_locations"))
    near = nearest_names(asked.select("asked"), names.select("name"), edits).join(names, "name")
    return asked.join(near, "asked", "left").select(
        "asked", F.col("name").alias("suggestion"), "distance", "n_requests", F.coalesce("n_locations", F.lit(0)).alias("n_locations")
    )


def refetch_missing_polls(
    spark: SparkSession, tables_dir: str,
    start: str | dt.datetime | None = None, end: str | dt.datetime | None = None,
) -> DataFrame:
    """Scheduled location-hours without a usable response (default: the whole run span)."""
    responses = read_responses(spark, tables_dir)
    if start is None or end is None:
        row = responses.agg(F.min("run_ts").alias("lo"), F.max("run_ts").alias("hi")).first()
        lo = row["lo"].replace(minute=0, second=0, microsecond=0)
        hi = row["hi"].replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        start = start or lo
        end = end or hi
    s, e = as_datetime(start), as_datetime(end)
    window = responses.where(
        (F.col("run_ts") >= F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        & (F.col("run_ts") < F.lit(e.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    )
    distinct = one_per_response(window.select("resp_id", "loc_id", "run_ts", "received_at", "status"))
    valid = observations(window).select("loc_id", F.col("obs_ts").alias("run_ts"))
    return Q.refetch_candidates(distinct, valid, read_locations(spark, tables_dir), s, e)


def _listed_days(responses: DataFrame, days: Sequence[str | dt.date] | None) -> list[dt.date]:
    return [as_date(d) for d in days] if days is not None else run_day_span(responses)


def missing_partitions(spark: SparkSession, tables_dir: str, days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """Expected location-days with no observation (default: every day of the run span)."""
    responses = read_responses(spark, tables_dir)
    listed = _listed_days(responses, days)
    expected = G.expected_pairs(read_locations(spark, tables_dir), listed)
    present = G.present_pairs(observations(_within_days(responses, listed)))
    return G.missing_pairs(expected, present).select("loc_id", "obs_day", "city")


def _within_days(responses: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Responses whose run day is listed, with a range filter the scan can use."""
    if not days:
        return responses.limit(0)
    lo = min(days)
    hi = max(days) + dt.timedelta(days=1)
    ranged = responses.where(
        (F.col("run_ts") >= F.lit(lo.isoformat()).cast("timestamp_ntz"))
        & (F.col("run_ts") < F.lit(hi.isoformat()).cast("timestamp_ntz"))
    )
    return ranged.where(F.to_date("run_ts").isin(list(days)))


def ready_days(spark: SparkSession, tables_dir: str, days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """One readiness verdict per listed day (default: every day of the run span)."""
    responses = read_responses(spark, tables_dir)
    listed = _listed_days(responses, days)
    expected = G.expected_pairs(read_locations(spark, tables_dir), listed)
    present = G.present_pairs(observations(_within_days(responses, listed)))
    missing = G.missing_pairs(expected, present)
    return G.ready_verdicts(spark, expected, missing, listed)


def loaded_days(spark: SparkSession, tables_dir: str, days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """Listed days whose staging load succeeded (default: every day in the log)."""
    run_log = read_run_log(spark, tables_dir)
    if days is None:
        listed = sorted({r["obs_day"] for r in run_log.select("obs_day").distinct().collect()})
    else:
        listed = [as_date(d) for d in days]
    return G.loaded_days(run_log, listed, spark)


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state, tries and any success per job and day."""
    return run_status_op(read_run_log(spark, tables_dir))


def object_keys(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Per-city file key of every location expected on a day (default: the day before the latest run)."""
    d = resolve_day(read_responses(spark, tables_dir), day)
    expected = G.expected_pairs(read_locations(spark, tables_dir), [d])
    return expected.select("loc_id", "city", object_key(F.col("city"), F.col("obs_day")).alias("object_key"))


def request_urls(spark: SparkSession, tables_dir: str, base: str = DEFAULT_API_BASE) -> DataFrame:
    """Request address for every location, without the API key."""
    return read_locations(spark, tables_dir).select("loc_id", request_url(F.col("city"), base).alias("url"))


def archive_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct archive stamp text typed as a zone-less time and its day."""
    return A.archive_timestamps(read_archive(spark, tables_dir))


def archive_duplicate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive hours stored more than once, exact repeats told from retried runs."""
    return A.archive_duplicate_hours(read_archive(spark, tables_dir))


def archive_missing_partitions(
    spark: SparkSession, tables_dir: str, days: Sequence[str | dt.date] | None = None
) -> DataFrame:
    """Expected location-days with no archive file (default: the archive's days)."""
    archive = read_archive(spark, tables_dir)
    listed = [as_date(d) for d in days] if days is not None else A.archive_days(archive)
    return A.archive_missing_partitions(archive, read_locations(spark, tables_dir), listed)


def combine_archive_and_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived and landed observations in one history, aligned by column name."""
    from windvane.operators.combine import combine
    from windvane.schema import OBSERVATION_COLUMNS

    landed = observations(read_responses(spark, tables_dir))
    archived = A.archive_observations(read_archive(spark, tables_dir))
    return combine(landed, archived).select(*OBSERVATION_COLUMNS)
