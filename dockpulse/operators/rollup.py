"""Hourly rollup of readings: the hourly fact and the hourly history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.measures import (
    finished_measures,
    merge_partials,
    partial_aggregates,
    reading_inputs,
)
from dockpulse.functions.timefns import floor_hour, ntz
from dockpulse.operators.staging import stage_readings
from dockpulse.schemas import FACT_COLUMNS, FACT_KEYS
from dockpulse.session import shuffle_parts

WINDOW_HOURS = 24


def cutoff_of(as_of: dt.datetime, hours: int = WINDOW_HOURS) -> dt.datetime:
    return as_of - dt.timedelta(hours=hours)


def trailing_window(raw: DataFrame, as_of: dt.datetime, hours: int = WINDOW_HOURS,
                    upper_inclusive: bool = False) -> DataFrame:
    """Readings at or after ``as_of`` minus ``hours``; no upper bound by default.

    Applied to the raw table, the cutoff's date also prunes ``ingest_date``
    partitions.  ``upper_inclusive`` keeps only readings at or before
    ``as_of``, for replaying what existed when a run started.
    """
    cutoff = cutoff_of(as_of, hours)
    cond = F.col("ingested_at") >= ntz(cutoff)
    if "ingest_date" in raw.columns:
        cond = cond & (F.col("ingest_date") >= F.lit(cutoff.date()))
        if upper_inclusive:
            cond = cond & (F.col("ingest_date") <= F.lit(as_of.date()))
    if upper_inclusive:
        cond = cond & (F.col("ingested_at") <= ntz(as_of))
    return raw.where(cond)


def reading_partials(staged: DataFrame, *extra_keys: str, together: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable partials per fact group (and any extra key columns of
    ``staged``).

    With ``together``, some of the group's columns, all groups that agree in
    these are in one partition, so that joining them by these shuffles nothing.
    """
    inputs = staged.select(
        F.col("id").alias("bike_point_id"), "common_name", "terminal_name", "lat", "lon",
        floor_hour(F.col("ingested_at")).alias("hour_timestamp"),
        *extra_keys,
        *reading_inputs(),
    )
    if together:
        inputs = inputs.repartition(shuffle_parts(staged.sparkSession), *together)
    return inputs.groupBy(*FACT_KEYS, *extra_keys).agg(*partial_aggregates())


def finish(partials: DataFrame, *carry: str) -> DataFrame:
    """Fact rows from one merged partial row per group."""
    return partials.select(*carry, *FACT_KEYS, *finished_measures())


def hourly_rollup(staged: DataFrame) -> DataFrame:
    """One row per station attributes and hour over all given readings."""
    return finish(reading_partials(staged)).select(*FACT_COLUMNS)


def require_whole_counts(raw: DataFrame) -> None:
    """Fail on readings with text that isn't a number in a count or date, by computing and dropping their rollup."""
    hourly_rollup(stage_readings(raw)).write.format("noop").mode("overwrite").save()


def hourly_fact(raw: DataFrame, as_of: dt.datetime, hours: int = WINDOW_HOURS,
                upper_inclusive: bool = False) -> DataFrame:
    """The hourly fact over the trailing window ending at ``as_of``.

    The cutoff applies to readings before bucketing, so the oldest hour can
    be partial; readings newer than ``as_of`` are kept unless
    ``upper_inclusive`` is set.
    """
    window = trailing_window(raw, as_of, hours, upper_inclusive)
    return hourly_rollup(stage_readings(window))


def hourly_history(raw: DataFrame) -> DataFrame:
    """The hourly rollup over the whole history, without a cutoff."""
    return hourly_rollup(stage_readings(raw))


def order_newest_first(fact: DataFrame) -> DataFrame:
    """Station id ascending (as text), then hour descending."""
    return fact.orderBy(F.col("bike_point_id").asc(), F.col("hour_timestamp").desc())
