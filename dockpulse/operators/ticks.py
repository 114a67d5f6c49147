"""Replays of the refresh schedule: what each recorded run published.

A run at ``as_of`` sees the readings from ``as_of`` minus 24 hours up to and
including ``as_of``.  Rebuilding the fact once per run would read every
reading about 72 times (three runs an hour for a day).  Instead readings are
pre-aggregated into segments cut at every run's window edges, so whole
segments are either visible to a run or not, and each run only combines
the segments of each station's newest visible hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.measures import merge_partials
from dockpulse.functions.timefns import floor_hour, floor_slot, seconds_between
from dockpulse.operators.rollup import WINDOW_HOURS, finish, reading_partials
from dockpulse.operators.snapshot import latest_snapshot
from dockpulse.operators.staging import stage_readings
from dockpulse.schemas import FACT_COLUMNS, FACT_KEYS

_STATION_HOUR = ("bike_point_id", "hour_timestamp")


def _day():
    return F.make_dt_interval(hours=F.lit(WINDOW_HOURS))


def _micro():
    return F.make_dt_interval(secs=F.lit(0.000001))


def _hour():
    return F.make_dt_interval(hours=F.lit(1))


def run_ticks(ticks: DataFrame) -> DataFrame:
    """tick_id and as_of (its start time) of each recorded run."""
    return ticks.select("tick_id", F.col("started_at").cast("timestamp_ntz").alias("as_of"))


def _segment_starts(runs: DataFrame) -> DataFrame:
    """Per hour, the sorted window edges inside it (start and just-after-end)."""
    edges = runs.select(F.explode(F.array(F.col("as_of") - _day(), F.col("as_of") + _micro())).alias("edge"))
    return edges.groupBy(floor_hour(F.col("edge")).alias("_hour")).agg(F.array_sort(F.collect_set("edge")).alias("_edges"))


def segment_partials(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Fact partials per group, hour and segment; those of a station's hour are in one partition."""
    staged = stage_readings(raw).withColumn("_hour", floor_hour(F.col("ingested_at")))
    starts = _segment_starts(runs)
    cut = staged.join(starts, "_hour", "left")
    seg = F.coalesce(F.array_max(F.filter(F.col("_edges"), lambda e: e <= F.col("ingested_at"))), F.col("_hour"))
    segmented = cut.withColumn("_seg", seg).drop("_edges", "_hour")
    return reading_partials(segmented, "_seg", together=_STATION_HOUR)


def _newest_hour_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """(tick, station, hour) for each run and the newest hour it can see."""
    hours = raw.groupBy(F.col("id").alias("bike_point_id"), floor_hour(F.col("ingested_at")).alias("hour_timestamp")).agg(
        F.min("ingested_at").alias("first_x"), F.max("ingested_at").alias("last_x")
    )
    w = Window.partitionBy("bike_point_id").orderBy("hour_timestamp")
    spans = hours.withColumn("next_first", F.lead("first_x").over(w))
    hi = F.when(F.col("next_first").isNull(), F.col("last_x") + _day()).otherwise(
        F.least(F.col("next_first") - _micro(), F.col("last_x") + _day())
    )
    spans = spans.withColumn("hi", hi).where(F.col("hi") >= F.col("first_x"))
    binned = spans.withColumn(
        "_bin", F.explode(F.sequence(floor_hour(F.col("first_x")), floor_hour(F.col("hi")), _hour()))
    )
    run_bins = runs.withColumn("_bin", floor_hour(F.col("as_of")))
    matched = binned.join(run_bins, "_bin").where(
        (F.col("as_of") >= F.col("first_x")) & (F.col("as_of") <= F.col("hi"))
    )
    return matched.select("tick_id", "as_of", "bike_point_id", "hour_timestamp")


def snapshot_at_ticks(raw: DataFrame, ticks: DataFrame) -> DataFrame:
    """The snapshot each run would have published, one row per (tick, station).

    A run sees one newest hour of each station, so all that follows the join
    stays within the partition of that station's hour.
    """
    runs = run_ticks(ticks)
    parts = segment_partials(raw, runs)
    newest = _newest_hour_runs(raw, runs)
    visible = newest.join(parts, list(_STATION_HOUR)).where(
        (F.col("_seg") >= F.col("as_of") - _day()) & (F.col("_seg") <= F.col("as_of"))
    )
    merged = visible.groupBy("tick_id", "as_of", *FACT_KEYS).agg(*merge_partials())
    fact = finish(merged, "tick_id", "as_of")
    return latest_snapshot(fact, "tick_id", "hour_timestamp").select("tick_id", "as_of", *FACT_COLUMNS)


def snapshot_at_tick_simple(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The snapshot of one run, straight from its window (for checks)."""
    from dockpulse.operators.rollup import hourly_fact

    return latest_snapshot(hourly_fact(raw, as_of, upper_inclusive=True))


def missed_refreshes(ticks: DataFrame) -> DataFrame:
    """Scheduled 20-minute marks with their runs and first start delay."""
    sched = ticks.where(F.col("trigger").isin("schedule", "retry"))
    bounds = sched.agg(F.min("scheduled_at").alias("lo"), F.max("scheduled_at").alias("hi"))
    step = F.make_dt_interval(mins=F.lit(20))
    lo = floor_slot(F.col("lo"))
    first_mark = F.when(lo < F.col("lo"), lo + step).otherwise(lo)
    marks = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(first_mark, floor_slot(F.col("hi")), step)).alias("scheduled_at")
    )
    runs = sched.groupBy(F.col("scheduled_at").cast("timestamp_ntz").alias("scheduled_at")).agg(
        F.count("*").alias("runs"), F.min("started_at").alias("_first")
    )
    return marks.join(runs, "scheduled_at", "left").select(
        "scheduled_at", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        seconds_between(F.col("_first"), F.col("scheduled_at")).alias("first_delay_seconds"),
    )


def status_changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations whose status differs between two snapshots (absent = NULL)."""
    b = before.select("bike_point_id", F.col("availability_status").alias("status_before"),
                      F.col("avg_bikes_available").alias("bikes_before"))
    a = after.select("bike_point_id", F.col("availability_status").alias("status_after"),
                     F.col("avg_bikes_available").alias("bikes_after"))
    joined = b.join(a, "bike_point_id", "full_outer")
    return joined.where(~F.col("status_before").eqNullSafe(F.col("status_after"))).select(
        "bike_point_id", "status_before", "status_after", "bikes_before", "bikes_after"
    )


def tick_order(ticks: DataFrame) -> DataFrame:
    """Each tick's position in start order (ties by tick id).

    The tick table holds one row per scheduler run, so ordering it in one
    task is cheap whatever the size of the readings.
    """
    w = Window.orderBy("started_at", "tick_id")
    return ticks.select("tick_id", "started_at", F.row_number().over(w).alias("_pos"))


def current_status_since(tick_snapshots: DataFrame, ticks: DataFrame, tick_id) -> DataFrame:
    """Per station in tick ``tick_id``'s snapshot: since which tick its
    status has held without a break."""
    order = tick_order(ticks)
    tpos = order.where(F.col("tick_id") == F.lit(tick_id)).select(F.max("_pos")).scalar()
    snaps = tick_snapshots.join(order, "tick_id").where(F.col("_pos") <= tpos).select(
        "bike_point_id", "tick_id", "started_at", "_pos", "availability_status"
    )
    w = Window.partitionBy("bike_point_id", "availability_status").orderBy("_pos")
    runs = snaps.withColumn("_grp", F.col("_pos") - F.row_number().over(w))
    islands = runs.groupBy("bike_point_id", "availability_status", "_grp").agg(
        F.min_by("tick_id", "_pos").alias("since_tick_id"),
        F.min_by("started_at", "_pos").alias("since_started_at"),
        F.count("*").alias("ticks_in_status"),
        F.max("_pos").alias("_end"),
    )
    return islands.where(F.col("_end") == tpos).select(
        "bike_point_id", "availability_status", "since_tick_id",
        F.col("since_started_at").cast("timestamp_ntz").alias("since_started_at"), "ticks_in_status",
    )


def tick_intervals(ticks: DataFrame) -> DataFrame:
    """Each tick's validity: from its start until the next tick's start.

    Of ticks starting at the same instant the larger id wins, so the others
    get no interval.
    """
    w = Window.orderBy("started_at", "tick_id")
    nxt = ticks.select("tick_id", F.col("started_at").cast("timestamp_ntz").alias("valid_from"),
                       F.lead(F.col("started_at").cast("timestamp_ntz")).over(w).alias("valid_to"))
    return nxt.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def tick_at(events: DataFrame, ticks: DataFrame, time_col: str) -> DataFrame:
    """Add ``tick_id``: the latest tick started at or before ``time_col``.

    An interval join binned by hour; the open-ended last interval reaches
    the latest event.
    """
    intervals = tick_intervals(ticks)
    latest = events.select(F.max(time_col)).scalar()
    ends = F.coalesce(F.col("valid_to") - _micro(), F.greatest(latest.cast("timestamp_ntz"), F.col("valid_from")))
    binned = intervals.withColumn("_end", ends).withColumn(
        "_bin", F.explode(F.sequence(floor_hour(F.col("valid_from")), floor_hour(F.col("_end")), _hour()))
    )
    ev = events.withColumn("_bin", floor_hour(F.col(time_col)))
    hit = ev.join(binned.select("_bin", "tick_id", "valid_from", "_end"), "_bin", "left").where(
        F.col("tick_id").isNull() | ((F.col(time_col) >= F.col("valid_from")) & (F.col(time_col) <= F.col("_end")))
    )
    found = hit.select(*events.columns, "tick_id").where(F.col("tick_id").isNotNull())
    return events.join(found.select(events.columns[0], "tick_id"), events.columns[0], "left")

