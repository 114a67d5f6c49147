"""What successive readings of a terminal tell: docks out of service, and bikes taken and brought.

A series is one station id and terminal, so a site with many terminals is
spread over as many series.  Readings are first reduced to one value per
series and time, so that repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.measures import whole_number
from dockpulse.functions.timefns import floor_hour
from dockpulse.operators.readings import with_property


def _counts(raw: DataFrame, *keys: str) -> DataFrame:
    """Series, time and the named counts of each reading; a missing terminal is one like others."""
    named = with_property(raw.select("id", "ingested_at", "additionalProperties"), ("TerminalName", "terminal_name"), *((key, key) for key in keys))
    return named.select(F.struct("id", "terminal_name").alias("series"), "ingested_at", *(whole_number(F.col(key), key).cast("long").alias(key) for key in keys))


def dock_outage_periods(raw: DataFrame) -> DataFrame:
    """Spans in which a terminal reported fewer docks than usual, in use or free.

    The usual count is the dock count reported at the most distinct times, the
    greater one of equals.  Docks reported are bikes plus free docks, the
    greatest sum at a time.  An outage lasts from the first time below the
    usual count to the next time that is not; its end is null if the series
    ends first.
    """
    counts = _counts(raw, "NbBikes", "NbEmptyDocks", "NbDocks")
    usual = (
        counts.where(F.col("NbDocks").isNotNull()).groupBy("series", "NbDocks").agg(F.count_distinct("ingested_at").alias("times"))
        .groupBy("series").agg(F.max(F.struct("times", "NbDocks"))["NbDocks"].alias("usual"))
    )
    reported = counts.select("series", "ingested_at", (F.col("NbBikes") + F.col("NbEmptyDocks")).alias("docks")).where(F.col("docks").isNotNull())
    short = reported.groupBy("series", "ingested_at").agg(F.max("docks").alias("docks")).join(usual, "series").withColumn("missing", F.col("usual") - F.col("docks"))
    in_time = Window.partitionBy("series").orderBy("ingested_at")
    starts = (F.col("missing") > 0) & (F.coalesce(F.lag("missing").over(in_time), F.lit(0)) <= 0)
    runs = short.select("series", "ingested_at", "missing", F.lead("ingested_at").over(in_time).alias("next"), starts.cast("long").alias("starts"))
    return (
        runs.withColumn("run", F.sum("starts").over(in_time)).where("missing > 0").groupBy("series", "run")
        .agg(F.min("ingested_at").alias("started_at"), F.max_by("next", "ingested_at").alias("ended_at"), F.max("missing").alias("docks_missing"))
        .select(F.col("series.id").alias("bike_point_id"), "series.terminal_name", "started_at", "ended_at", "docks_missing")
    )


def bike_turnover(raw: DataFrame) -> DataFrame:
    """Bikes brought to and taken from each station per hour, by comparing successive counts of its terminals.

    A change belongs to the hour of the later count, however long ago the
    earlier one was.  A ride out and one in between two counts cancel out.
    """
    counts = _counts(raw, "NbBikes").where(F.col("NbBikes").isNotNull()).groupBy("series", "ingested_at").agg(F.max("NbBikes").alias("bikes"))
    before = F.lag("bikes").over(Window.partitionBy("series").orderBy("ingested_at"))
    changes = counts.select("series", floor_hour(F.col("ingested_at")).alias("hour_timestamp"), (F.col("bikes") - before).alias("change")).where(F.col("change").isNotNull())
    return changes.groupBy(F.col("series.id").alias("bike_point_id"), "hour_timestamp").agg(
        F.count("*").alias("comparisons"), F.sum(F.greatest("change", F.lit(0))).alias("bikes_in"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_out"),
        F.max(F.abs("change")).alias("largest_change"))
