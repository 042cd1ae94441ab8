"""The daily pipeline: check, stage, log, then refresh the marts.

One explicit UTC day drives every step.  Nothing is written for a day on
which a core city has not reported, and rerunning a day leaves the same
tables: staging replaces the day's partition and the marts are full
refreshes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.time import day_bounds, ntz_literal
from windvane.operators.gates import core_ready
from windvane.plans.common import CORE_CITIES, CORE_IDS, days_between, resolve_day
from windvane.plans.marts import no_marts, write_marts
from windvane.plans.reports import _within_days
from windvane.operators.responses import observations
from windvane.schema import LOAD_LOG_DDL, OBSERVATION_COLUMNS, OBSERVATION_DDL
from windvane.session import ensure_checkpoint_dir, open_namespace
from windvane.sources import warehouse as W
from windvane.sources.tables import read_responses


def ready_observations(spark: SparkSession, responses: DataFrame, day: dt.date) -> DataFrame | None:
    """The day's observations, or None while a core city has not reported on it."""
    ensure_checkpoint_dir(spark)
    obs = observations(_within_days(responses, [day])).checkpoint(eager=True)
    return obs if core_ready(obs, CORE_IDS).count() else None


def stage_day(spark: SparkSession, obs: DataFrame, day: dt.date, namespace: str) -> DataFrame:
    """Replace the day in the namespace's staging table, log the load and return the staged rows."""
    table = f"{namespace}.observations"
    W.ensure_table(spark, table)
    W.load_staging(obs, table, days=[day])
    W.log_loads(spark, f"{namespace}.load_log", [day], rows_loaded={day: obs.count()})
    return spark.table(table).where(F.col("obs_day") == F.lit(day))


def loads(spark: SparkSession, namespace: str) -> DataFrame:
    """Each loaded day of the namespace's staging table with the time of its first load."""
    log = f"{namespace}.load_log"
    W.ensure_table(spark, log, LOAD_LOG_DDL, partition_by=None)
    done = spark.table(log).where("job = 'staging' and state = 'success'")
    return done.groupBy("obs_day").agg(F.min("logged_at").alias("loaded_at"))


def nightly_run(spark: SparkSession, responses: DataFrame, night: dt.datetime, staging: str, marts: str) -> list[dt.date]:
    """Stage every day before ``night`` that isn't loaded yet and is ready by what had arrived by then.

    ``staging`` and ``marts`` name lasting catalog databases.  A day is ready once each core city has a
    valid response.  Days that are not ready are left for a later night, loaded ones stay as they are.
    A night that loads something rebuilds the marts for the newest loaded day.  Returns the days loaded.
    """
    ensure_checkpoint_dir(spark)
    loaded = [row["obs_day"] for row in loads(spark, staging).collect()]
    arrived = responses.where((F.col("received_at") < ntz_literal(night)) & (F.col("run_ts") < day_bounds(night)[0]))
    arrived = arrived.where(~F.to_date("run_ts").isin(loaded))
    core = observations(arrived.where(F.col("loc_id").isin(CORE_IDS)))
    ready = sorted(row["obs_day"] for row in core_ready(core, CORE_IDS).collect())
    if not ready:
        return []
    table = f"{staging}.observations"
    W.ensure_table(spark, table)
    W.load_staging(observations(_within_days(arrived, ready)), table)
    counts = spark.table(table).where(F.col("obs_day").isin(ready)).groupBy("obs_day").count().collect()
    W.log_loads(spark, f"{staging}.load_log", ready, rows_loaded={row["obs_day"]: row["count"] for row in counts}, at=night)
    newest = max([*loaded, *ready])
    write_marts(spark, spark.table(table).where(F.col("obs_day") == F.lit(newest)), marts, CORE_CITIES)
    return ready


def daily_catch_up(spark: SparkSession, tables_dir: str, staging: str | None = None, marts: str | None = None) -> DataFrame:
    """Run the daily job for every midnight that the responses span, on the same lasting tables.

    Returns per day with a valid response: the date of the run that loaded it (null if none did), its
    staged rows, and its valid responses that came too late to be staged.
    """
    responses = read_responses(spark, tables_dir)
    staging, marts = open_namespace(spark, staging, "stg"), open_namespace(spark, marts, "dm")
    span = responses.agg(F.min("run_ts"), F.max(F.greatest("run_ts", "received_at"))).first()
    if span[0] is not None:
        for day in days_between(span[0].date(), span[1].date()):
            nightly_run(spark, responses, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), staging, marts)
    W.ensure_table(spark, f"{staging}.observations")
    valid = observations(responses).groupBy("obs_day").agg(F.count("*").alias("n_valid"))
    staged = spark.table(f"{staging}.observations").groupBy("obs_day").agg(F.count("*").alias("n"))
    n_staged = F.coalesce("n", F.lit(0))
    return valid.join(staged, "obs_day", "left").join(loads(spark, staging), "obs_day", "left").select(
        "obs_day", F.to_date("loaded_at").alias("loaded_on"), n_staged.alias("n_staged"), (F.col("n_valid") - n_staged).alias("n_left_out")
    )


def daily_staging_load(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None,
                       staging: str | None = None) -> DataFrame:
    """Stage one day (default: the day before the latest run) if the core cities reported.

    ``staging`` names the catalog database that keeps the history; without it
    the run gets a fresh one.  Returns the staged rows of the day, or no rows
    when the day is not ready; then nothing is created either.
    """
    responses = read_responses(spark, tables_dir)
    d = resolve_day(responses, day)
    obs = ready_observations(spark, responses, d)
    if obs is None:
        return spark.createDataFrame([], OBSERVATION_DDL).select(*OBSERVATION_COLUMNS)
    return stage_day(spark, obs, d, open_namespace(spark, staging, "stg")).select(*OBSERVATION_COLUMNS)


def daily_run(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None,
              staging: str | None = None, marts: str | None = None) -> DataFrame:
    """The daily entry point for one day (default: the day before the latest run).

    ``staging`` and ``marts`` name lasting catalog databases, so that history
    builds up and dashboards find the marts; without them the run gets fresh
    ones.  Returns the three marts stacked with a ``mart`` column, read back
    from their tables.  When the day is not ready there are no rows, and nothing
    is created or changed.
    """
    responses = read_responses(spark, tables_dir)
    d = resolve_day(responses, day)
    obs = ready_observations(spark, responses, d)
    if obs is None:
        return no_marts(spark)
    staged = stage_day(spark, obs, d, open_namespace(spark, staging, "stg"))
    return write_marts(spark, staged, open_namespace(spark, marts, "dm"), CORE_CITIES)
