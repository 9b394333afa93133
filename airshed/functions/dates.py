"""Epoch-second and UTC-day helpers (the session runs in UTC)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_date(dt: Column) -> Column:
    """UTC calendar day of an epoch-second column."""
    return F.to_date(F.timestamp_seconds(dt))


def parse_day(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def parse_instant(ts) -> _dt.datetime:
    """A UTC instant from a datetime or an ISO string (naive means UTC)."""
    if isinstance(ts, _dt.datetime):
        value = ts
    else:
        value = _dt.datetime.fromisoformat(str(ts))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def instant_literal(ts) -> Column:
    """The instant as a timestamp column, the same whatever time zone the host is in."""
    return F.timestamp_micros(F.lit(round(parse_instant(ts).timestamp() * 1_000_000)))


def day_start_epoch(day) -> int:
    """Epoch second of 00:00:00 UTC of ``day``."""
    d = parse_day(day)
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())


def day_bounds(day) -> tuple[int, int]:
    """Epoch seconds of 00:00:00 and 23:59:59 UTC of ``day``, both inclusive."""
    start = day_start_epoch(day)
    return start, start + SECONDS_PER_DAY - 1


def day_label(d: Column) -> Column:
    """Formats a date like ``Tuesday, Nov 05``."""
    return F.date_format(d, "EEEE, MMM dd")


def month_number(d: Column) -> Column:
    return F.month(d).cast("long")
