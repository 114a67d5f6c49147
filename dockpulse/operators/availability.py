"""Reports over the hourly fact, the snapshot and the hourly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.stats import mean_of_tenths, mean_of_wholes, sum_of_wholes
from dockpulse.functions.text import station_label, status_colour
from dockpulse.functions.timefns import hours_between
from dockpulse.operators.snapshot import TIE_BREAK
from dockpulse.schemas import STATUSES


def status_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct stations per hour and status."""
    return fact.groupBy("hour_timestamp", "availability_status").agg(
        F.count("*").alias("fact_rows"),
        F.countDistinct("bike_point_id").alias("stations"),
    )


def status_legend(spark: SparkSession) -> DataFrame:
    """The five statuses with their legend position."""
    rows = [(status, i + 1) for i, status in enumerate(STATUSES)]
    return spark.createDataFrame(rows, "availability_status string, sort_order int")


def snapshot_status_counts(snapshot: DataFrame) -> DataFrame:
    """Stations per status, all five statuses present (0 when none)."""
    counts = snapshot.groupBy("availability_status").agg(F.count("*").alias("stations"))
    legend = status_legend(snapshot.sparkSession)
    return (
        legend.join(counts, "availability_status", "left")
        .select("availability_status", "sort_order", F.coalesce("stations", F.lit(0)).cast("long").alias("stations"))
        .orderBy("sort_order")
    )


def _status_count(status: str) -> F.Column:
    return F.count_if(F.col("availability_status") == status)


def station_status_hours(fact: DataFrame) -> DataFrame:
    """Per station, fact rows in each status and their total."""
    return fact.groupBy("bike_point_id").agg(
        _status_count("Empty").alias("empty_hours"),
        _status_count("Low").alias("low_hours"),
        _status_count("Medium").alias("medium_hours"),
        _status_count("High").alias("high_hours"),
        _status_count("Full").alias("full_hours"),
        F.count("*").alias("fact_rows"),
    )


def most_often_empty(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top-k stations by Empty fact rows, ties by id as text.

    The top-k is taken per partition and merged, so no single task sees
    more than k rows per partition.
    """
    per_station = fact.groupBy("bike_point_id").agg(
        _status_count("Empty").alias("empty_hours"), F.count("*").alias("fact_rows")
    ).where(F.col("empty_hours") > 0)
    top = per_station.orderBy(F.desc("empty_hours"), F.asc("bike_point_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("empty_hours"), F.asc("bike_point_id")))
    return top.select(rank.cast("int").alias("rank"), "bike_point_id", "empty_hours", "fact_rows")


def empty_or_full_now(snapshot: DataFrame) -> DataFrame:
    """Snapshot stations that are Empty or Full."""
    return snapshot.where(F.col("availability_status").isin("Empty", "Full")).select(
        "bike_point_id", "common_name", "lat", "lon", "availability_status",
        "avg_bikes_available", "avg_empty_docks", "avg_total_docks",
    )


def network_hourly_totals(fact: DataFrame) -> DataFrame:
    """Network-wide sums of the hourly station averages per hour."""
    totals = fact.groupBy("hour_timestamp").agg(
        F.countDistinct("bike_point_id").alias("stations"),
        sum_of_wholes(F.col("avg_bikes_available")).alias("total_bikes"),
        sum_of_wholes(F.col("avg_empty_docks")).alias("total_empty_docks"),
        sum_of_wholes(F.col("avg_total_docks")).alias("total_docks"),
    )
    pct = F.when(F.col("total_docks") > 0, F.round(F.col("total_bikes") / F.col("total_docks") * 100, 1))
    return totals.withColumn("network_availability_pct", pct)


def stale_stations(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot stations whose newest hour is older than the fact's newest."""
    latest = fact.select(F.max("hour_timestamp")).scalar()
    return snapshot.where(F.col("hour_timestamp") < latest).select(
        "bike_point_id", "common_name", "hour_timestamp",
        hours_between(latest, F.col("hour_timestamp")).alias("hours_behind"),
    )


def out_of_service_stations(snapshot: DataFrame) -> DataFrame:
    """Snapshot stations flagged not installed or locked."""
    flagged = (F.col("is_installed") == F.lit(False)) | (F.col("is_locked") == F.lit(True))
    return snapshot.where(flagged).select(
        "bike_point_id", "common_name", "is_installed", "is_locked", "is_temporary",
        "availability_status", "hour_timestamp",
    )


def mean_availability(fact: DataFrame) -> DataFrame:
    """Each station's unweighted mean of its hourly availability."""
    return fact.groupBy("bike_point_id").agg(
        mean_of_tenths(F.col("avg_availability_pct")).alias("mean_availability_pct"),
        F.count("*").alias("hourly_rows"),
    )


def daily_availability(history: DataFrame) -> DataFrame:
    """Per station and day: mean availability and Empty and Full hours."""
    return history.groupBy("bike_point_id", F.to_date("hour_timestamp").alias("day")).agg(
        mean_of_tenths(F.col("avg_availability_pct")).alias("mean_availability_pct"),
        F.count("*").alias("hourly_rows"),
        _status_count("Empty").alias("empty_hours"),
        _status_count("Full").alias("full_hours"),
    )


def network_daily_summary(history: DataFrame) -> DataFrame:
    """Per day: stations reporting, hourly rows, mean availability, and the
    share of station-hours spent Empty or Full, the network's headline trend.

    Stations are counted exactly; the distinct count is aggregated in two
    steps (per day and station, then per day), so no day is gathered whole.
    """
    def share(status: str) -> F.Column:
        return F.round(_status_count(status).cast("double") / F.count("*").cast("double") * 100, 1)

    return history.groupBy(F.to_date("hour_timestamp").alias("day")).agg(
        F.count_distinct("bike_point_id").alias("stations_reporting"),
        F.count("*").alias("hourly_rows"),
        mean_of_tenths(F.col("avg_availability_pct")).alias("mean_availability_pct"),
        share("Empty").alias("empty_share_pct"),
        share("Full").alias("full_share_pct"),
    )


def station_shortage_ranking(history: DataFrame) -> DataFrame:
    """Per station over the whole history: days reported, Empty and Full
    hours, and their sum per reported day, stations with the most shortage
    first (ties by id as text).  The sort is a distributed range sort."""
    per_station = history.groupBy("bike_point_id").agg(
        F.countDistinct(F.to_date("hour_timestamp")).alias("days_reported"),
        _status_count("Empty").alias("empty_hours"),
        _status_count("Full").alias("full_hours"),
    )
    ratio = (F.col("empty_hours") + F.col("full_hours")).cast("double") / F.col("days_reported").cast("double")
    return per_station.withColumn("short_hours_per_day", F.round(ratio, 2)).orderBy(
        F.desc("short_hours_per_day"), F.asc("bike_point_id")
    )


def hour_of_day_profile(history: DataFrame) -> DataFrame:
    """Per station and hour of day: mean bikes and mean availability."""
    return history.groupBy("bike_point_id", F.hour("hour_timestamp").cast("int").alias("hour_of_day")).agg(
        mean_of_wholes(F.col("avg_bikes_available")).alias("mean_bikes"),
        mean_of_tenths(F.col("avg_availability_pct")).alias("mean_availability_pct"),
        F.count("*").alias("hourly_rows"),
    )


def availability_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile availability per hour.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does
    not grow with the rows of an hour; its rank error is 1/accuracy.
    """
    q = F.percentile_approx("avg_availability_pct", [0.1, 0.5, 0.9], accuracy)
    out = history.groupBy("hour_timestamp").agg(
        F.count("avg_availability_pct").alias("rows"), q.alias("_q")
    ).where(F.col("rows") > 0)
    return out.select("hour_timestamp", "rows", *(F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))))


def station_hour_status(history: DataFrame) -> DataFrame:
    """One status per station and hour: the first row by the snapshot's tie-break."""
    w = Window.partitionBy("bike_point_id", "hour_timestamp").orderBy(*(F.col(c).asc_nulls_last() for c in TIE_BREAK))
    return (
        history.select("bike_point_id", "hour_timestamp", "availability_status", *TIE_BREAK)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", *TIE_BREAK)
    )


def empty_full_episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive clock hours a station stayed Empty or Full."""
    hourly = station_hour_status(history).where(F.col("availability_status").isin("Empty", "Full"))
    hour_index = F.floor(F.unix_micros(F.col("hour_timestamp").cast("timestamp")) / 3_600_000_000)
    w = Window.partitionBy("bike_point_id", "availability_status").orderBy("hour_timestamp")
    runs = hourly.withColumn("_run", hour_index - F.row_number().over(w))
    return runs.groupBy("bike_point_id", "availability_status", "_run").agg(
        F.min("hour_timestamp").alias("start_hour"), F.max("hour_timestamp").alias("end_hour")
    ).select(
        "bike_point_id", "availability_status", "start_hour", "end_hour",
        (hours_between(F.col("end_hour"), F.col("start_hour")) + 1).alias("hours"),
    )


def station_count(snapshot: DataFrame) -> DataFrame:
    """Number of stations on the map."""
    return snapshot.agg(F.count("*").alias("station_count"))


def map_points(snapshot: DataFrame) -> DataFrame:
    """The snapshot columns a map marker needs."""
    return snapshot.select(
        "bike_point_id", "common_name", "lat", "lon",
        "avg_bikes_available", "avg_availability_pct", "availability_status",
    )


def map_markers(snapshot: DataFrame) -> DataFrame:
    """Map points with marker colour and tooltip label."""
    points = map_points(snapshot)
    return points.select(
        *points.columns,
        status_colour(F.col("availability_status")).alias("colour"),
        station_label(
            F.col("common_name"), F.col("bike_point_id"), F.col("avg_bikes_available"),
            F.col("avg_availability_pct"), F.col("availability_status"),
        ).alias("label"),
    )


def map_tiles(snapshot: DataFrame, size: float = 0.01) -> DataFrame:
    """Snapshot stations with a position, aggregated into square tiles of ``size`` degrees."""
    tiled = snapshot.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.floor(F.col("lon") / F.lit(float(size))).cast("long").alias("tile_x"),
        F.floor(F.col("lat") / F.lit(float(size))).cast("long").alias("tile_y"),
        "avg_bikes_available", "avg_total_docks", "avg_availability_pct",
    )
    return tiled.groupBy("tile_x", "tile_y").agg(
        F.count("*").alias("stations"),
        sum_of_wholes(F.col("avg_bikes_available")).alias("bikes"),
        sum_of_wholes(F.col("avg_total_docks")).alias("docks"),
        mean_of_tenths(F.col("avg_availability_pct")).alias("mean_availability_pct"),
    )


TREND_COLUMNS = ("bike_point_id", "common_name", "hour_timestamp", "avg_bikes_available", "avg_availability_pct")


def trend_series(fact: DataFrame) -> DataFrame:
    """Hourly bikes and availability of all stations, by id then hour."""
    return fact.select(*TREND_COLUMNS).orderBy("bike_point_id", "hour_timestamp")


def station_trend(fact: DataFrame, station_id: str) -> DataFrame:
    """One station's hourly bikes and availability, oldest first."""
    return fact.where(F.col("bike_point_id") == F.lit(station_id)).select(*TREND_COLUMNS).orderBy("hour_timestamp")

