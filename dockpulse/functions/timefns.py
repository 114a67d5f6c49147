"""Time bucketing on zone-less UTC timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

POLL_MINUTES = 20


def ntz(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def floor_hour(ts: Column) -> Column:
    """Floor a timestamp to the start of its hour, as timestamp_ntz."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def floor_slot(ts: Column, minutes: int = POLL_MINUTES) -> Column:
    """Floor to a multiple of ``minutes`` since midnight (a poll slot)."""
    offset = F.floor(F.minute(ts) / minutes) * minutes
    return (F.date_trunc("hour", ts).cast("timestamp_ntz") + F.make_dt_interval(mins=offset.cast("int"))).cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp."""
    return F.unix_micros(ts.cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microseconds kept."""
    return (micros(later) - micros(earlier)).cast("double") / 1e6


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both hour-aligned)."""
    return F.floor((micros(later) - micros(earlier)) / 3_600_000_000).cast("long")
