"""Time columns: run stamps, observation days and their text forms.

All stamps are UTC wall-clock values without a zone (``timestamp_ntz``), so
no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stamps look like 2026-03-01T05:00:00+00:00, optionally with .ffffff.
_STAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)([+-]\d{2}:?\d{2}|Z)?$"


def to_obs_ts(text: Column) -> Column:
    """ISO text to a zone-less timestamp; a trailing offset is dropped, not applied.

    Text that is not such a stamp gives NULL rather than an error.
    """
    matched = F.regexp_extract(text, _STAMP_PATTERN, 1)
    wall = F.concat_ws(" ", matched, F.regexp_extract(text, _STAMP_PATTERN, 2))
    return F.when(matched != "", wall.try_cast("timestamp_ntz"))


def to_obs_day(ts: Column) -> Column:
    """Calendar day of a zone-less stamp."""
    return F.to_date(ts)


def iso_stamp(ts: Column) -> Column:
    """Render a zone-less run time the way the scheduler does: ``YYYY-MM-DDTHH:MM:SS+00:00``.

    A fraction of a second, if there is one, comes before the offset with six digits.  The
    text comes from a cast: ``date_format`` would go through the session's time zone and
    shift stamps in the hour that a clock change skips.
    """
    text = ts.cast("string")
    fraction = F.when(F.length(text) > 19, F.rpad(F.substring(text, 20, 7), 7, "0")).otherwise("")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), fraction, F.lit("+00:00"))


def day_label(day: Column) -> Column:
    """A day as ``YYYY-MM-DD`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def is_whole_hour(ts: Column) -> Column:
    """True when minutes, seconds and fraction of a zone-less stamp are all zero, in any session time zone."""
    return ts.cast("string").endswith(":00:00")


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """Half-open stamp range [day 00:00, next day 00:00) as NTZ literals.

    Filtering ``run_ts`` on this range, rather than on ``to_date(run_ts)``,
    lets the Parquet reader skip row groups by their min/max statistics.
    """
    start = as_date(day)
    end = start + dt.timedelta(days=1)
    return ntz_literal(dt.datetime.combine(start, dt.time())), ntz_literal(dt.datetime.combine(end, dt.time()))


def in_day(ts: Column, day: str | dt.date) -> Column:
    lo, hi = day_bounds(day)
    return (ts >= lo) & (ts < hi)


def ntz_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
