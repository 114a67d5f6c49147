"""The record of all refresh runs: what each loaded, checked and showed.

Replaying every run would read each reading once for all runs of a day.
Instead each group of the fact is given the stretch of runs that see it, and a
run's figures are running totals of the groups that come and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timefns import floor_hour
from dockpulse.operators.rollup import WINDOW_HOURS
from dockpulse.operators.stations import station_attributes
from dockpulse.operators.ticks import tick_order
from dockpulse.schemas import FACT_KEYS
from dockpulse.sources import feed

# The fact's columns that may not be null; its hour and status never fail their checks.
_REQUIRED = ("bike_point_id", "common_name", "lat", "lon")


def _run_hours(runs: DataFrame) -> DataFrame:
    """Every hour from the first run to the last: the runs before it, and the starts within it."""
    starts = runs.groupBy(floor_hour(F.col("started_at")).alias("hour")).agg(F.collect_list("started_at").alias("starts"))
    hours = starts.agg(F.explode(F.sequence(F.min("hour"), F.max("hour"), F.make_dt_interval(hours=F.lit(1)))).alias("hour"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.join(starts, "hour", "left").select("hour", "starts", F.coalesce(F.sum(F.size(F.coalesce("starts", F.array()))).over(so_far), F.lit(0)).alias("earlier_runs"))


def _runs_until(rows: DataFrame, hours: DataFrame, time: Column, name: str, inclusive: bool) -> DataFrame:
    """Add the number of runs that started before a time, or at it."""
    last = hours.select(F.max("hour")).scalar()
    whole = hours.select(F.max(F.col("earlier_runs") + F.size(F.coalesce("starts", F.array())))).scalar()
    timed = rows.withColumn("_time", time).withColumn("hour", floor_hour(F.col("_time")))
    started = F.size(F.filter("starts", lambda start: (start <= F.col("_time")) if inclusive else (start < F.col("_time"))))
    count = F.when(F.col("hour") > last, whole).otherwise(F.coalesce(F.col("earlier_runs") + F.greatest(F.coalesce(started, F.lit(0)), F.lit(0)), F.lit(0)))
    return timed.join(hours, "hour", "left").select(*rows.columns, count.alias(name))


def _stretches(seen: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping stretches of runs (``first`` to ``last``) of each key."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = seen.withColumn("_new", (reach.isNull() | (F.col("first") > reach)).cast("int"))
    return starts.withColumn("_stretch", F.sum("_new").over(in_order)).groupBy(*keys, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_stretch")


def _comings_and_goings(stretches: DataFrame, **counted: Column) -> DataFrame:
    """Per run: how many of the stretches that meet each condition begin with it, less those that ended before."""
    change = F.explode(F.array(F.struct(F.col("first").alias("run"), F.lit(1).alias("by")), F.struct((F.col("last") + 1).alias("run"), F.lit(-1).alias("by"))))
    return stretches.select(change.alias("change"), *(condition.alias(name) for name, condition in counted.items())).groupBy(F.col("change.run").alias("_pos")).agg(
        *(F.sum(F.when(F.col(name), F.col("change.by")).otherwise(0)).alias(name) for name in counted))


def refresh_run_history(raw: DataFrame, payloads: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per refresh run, in the order they started.

    A run takes the landed files that no earlier one took, and sees stored
    readings up to its start and all rows loaded so far, each for a day.  It
    shows its snapshot if no check of the fact fails; otherwise the one before
    stays.
    """
    runs = tick_order(ticks.withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))).checkpoint()
    hours = _run_hours(runs).checkpoint()
    checked = feed.validate_payloads(payloads).select("file_name", "landed_at", "valid", "stations")
    taken = _runs_until(checked, hours, F.col("landed_at").cast("timestamp_ntz"), "before", inclusive=False)
    files = taken.groupBy((F.col("before") + 1).alias("_pos")).agg(
        F.count_if("valid").alias("files_loaded"), F.count_if(~F.col("valid")).alias("files_rejected"), F.coalesce(F.sum("stations"), F.lit(0)).alias("rows_loaded"))

    stored = _runs_until(_groups(raw), hours, F.col("ingested_at"), "before", inclusive=False)
    loaded = feed.parse_payloads(payloads)
    named = _groups(loaded.withColumn("id", F.struct("id", "file_name"))).withColumn("file_name", F.col("bike_point_id.file_name")).withColumn("bike_point_id", F.col("bike_point_id.id"))
    seen = stored.unionByName(named.join(taken.select("file_name", "before"), "file_name").drop("file_name"))
    in_window = _runs_until(seen, hours, F.col("ingested_at") + F.make_dt_interval(hours=F.lit(WINDOW_HOURS)), "last", inclusive=True)
    visible = in_window.select(*FACT_KEYS, (F.col("before") + 1).alias("first"), "last").where("first <= last").distinct()

    groups = _stretches(visible, list(FACT_KEYS)).checkpoint()
    missing = {f"no_{name}": F.col(name).isNull() for name in _REQUIRED}
    changes = _comings_and_goings(groups, fact_rows=F.lit(True), **missing).join(
        _comings_and_goings(_stretches(groups.select("bike_point_id", "first", "last").distinct(), ["bike_point_id"]), stations=F.lit(True)), "_pos", "full")
    so_far = Window.orderBy("_pos")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long")
    figures = runs.join(changes, "_pos", "left").select("_pos", "tick_id", "started_at", *(total(name).alias(name) for name in ("fact_rows", "stations", *missing)))
    failed = sum((F.col(name) > 0).cast("long") for name in missing)
    shown = F.last(F.when(F.col("failed_checks") == 0, F.struct("tick_id", "stations")), ignorenulls=True).over(so_far)
    filled = figures.withColumn("failed_checks", failed).withColumn("shown", shown).join(files, "_pos", "left").fillna(0, ["files_loaded", "files_rejected", "rows_loaded"])
    return filled.select("tick_id", "started_at", "files_loaded", "files_rejected", "rows_loaded", "fact_rows", "failed_checks",
                         F.col("shown.tick_id").alias("shown_tick_id"), F.col("shown.stations").alias("shown_stations"))


def _groups(raw: DataFrame) -> DataFrame:
    """The fact's key columns and the time of each distinct reading."""
    return station_attributes(raw).select(F.col("id").alias("bike_point_id"), "common_name", "terminal_name", "lat", "lon",
                                          floor_hour(F.col("ingested_at")).alias("hour_timestamp"), "ingested_at").distinct()
