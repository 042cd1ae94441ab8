"""Defaults shared by the end-to-end jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.functions.time import as_date

# The four core cities feeding the marts: location id and column suffix.
CORE_CITIES: list[tuple[int, str]] = [
    (7000000, "valmora"),
    (7000100, "brenik"),
    (7000200, "saint_aurelle"),
    (7000300, "kestrow"),
]
CORE_IDS = [loc for loc, _ in CORE_CITIES]

# Mart tables and the measure each one holds.
MARTS: list[tuple[str, str]] = [("temp", "temp"), ("wind", "speed"), ("clouds", "clouds")]


def latest_run_day(responses: DataFrame) -> dt.date:
    """Calendar day of the latest run time in ``responses``."""
    row = responses.agg(F.max("run_ts").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no responses to take a run day from")
    return row["m"].date()


def resolve_day(responses: DataFrame, day: str | dt.date | None) -> dt.date:
    """The day a daily job processes.

    Given explicitly, that day.  Otherwise the day before the latest run, as
    a daily schedule processes yesterday once today has started.
    """
    if day is not None:
        return as_date(day)
    return latest_run_day(responses) - dt.timedelta(days=1)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
