"""Short-range forecast of each station's bikes and availability.

The model is a damped seasonal one, fitted per station from the hourly
history with plain aggregations:

* the station's profile: its mean bikes for each hour of the day over the
  whole history;
* its last deviation: how far its newest hour sat above or below the
  profile for that hour;
* the forecast for an hour ``s`` hours after that newest hour is the
  profile for the hour of day plus the deviation damped by ``damping**s``,
  clipped to between 0 and the station's newest dock count.

Forecasts start at the newest hour of the whole network, so the same
coming hours are forecast for every station; stations whose newest hour is
more than ``max_gap_hours`` older than that have left the feed and are
left out.  Every step is a group-by or join keyed by station, so the work
partitions by station and the hot station is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.measures import HIGH_RATIO, MEDIUM_RATIO
from dockpulse.functions.timefns import hours_between, micros
from dockpulse.operators.snapshot import one_row_per_hour

DEFAULT_HORIZON_HOURS = 6
DEFAULT_DAMPING = 0.8
DEFAULT_MAX_GAP_HOURS = 24

FORECAST_COLUMNS = (
    "bike_point_id", "forecast_hour", "horizon_hours", "forecast_bikes", "forecast_availability_pct",
    "forecast_status", "profile_bikes", "last_bikes", "last_docks", "history_hours",
)


def station_hours(history: DataFrame) -> DataFrame:
    """One row per station and hour: mean bikes and docks over its rows.

    The hourly history holds one row per attribute variant, so a renamed
    station can have two rows in one hour; they are weighted the same.
    """
    return history.groupBy("bike_point_id", "hour_timestamp").agg(
        F.avg("avg_bikes_available").alias("bikes"),
        F.avg("avg_total_docks").alias("docks"),
    )


def station_models(history: DataFrame) -> DataFrame:
    """One row per station: its 24-entry hour-of-day profile as a map, its
    newest hour with bikes and docks, and how many hours it reported.

    Two aggregations, the second over at most 24 rows per station, so no
    station's whole history is ever gathered in one place.
    """
    hours = station_hours(history).where(F.col("bikes").isNotNull())
    by_hod = hours.groupBy("bike_point_id", F.hour("hour_timestamp").alias("hod")).agg(
        F.avg("bikes").alias("profile"),
        F.max("hour_timestamp").alias("newest"),
        F.max_by(F.struct("bikes", "docks"), "hour_timestamp").alias("at_newest"),
        F.count("*").alias("n"),
    )
    return by_hod.groupBy("bike_point_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hod", "profile"))).alias("profile"),
        F.max("newest").alias("last_hour"),
        F.max_by("at_newest", "newest").alias("at_last"),
        F.sum("n").alias("history_hours"),
    )


def damped_bikes(profile: F.Column, deviation: F.Column, docks: F.Column, steps: F.Column, damping: float) -> F.Column:
    """The forecast some hours ahead: profile plus damped deviation, between 0 and the docks, if known."""
    bikes = F.greatest(profile + deviation * F.pow(F.lit(float(damping)), steps), F.lit(0.0))
    return F.when(docks.isNull(), bikes).otherwise(F.least(bikes, F.greatest(docks, F.lit(0.0))))


def forecast_availability(history: DataFrame, origin: F.Column | None = None,
                          horizon_hours: int = DEFAULT_HORIZON_HOURS,
                          damping: float = DEFAULT_DAMPING,
                          max_gap_hours: int = DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """Forecast rows for the ``horizon_hours`` hours after ``origin``.

    ``origin`` is the network's newest hour as a column expression, such as
    a scalar subquery over the raw table's poll times; by default it is the
    newest hour of ``history``, which costs a second pass over it.
    """
    models = station_models(history)
    if origin is None:
        origin = history.select(F.max("hour_timestamp")).scalar()
    live = models.withColumn("origin", origin).where(
        hours_between(F.col("origin"), F.col("last_hour")) <= max_gap_hours
    )
    targets = live.select(
        "bike_point_id", "last_hour", "history_hours", "profile",
        F.col("at_last.bikes").alias("last_bikes"), F.col("at_last.docks").alias("last_docks"),
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon_hours)))).alias("horizon_hours"), "origin",
    ).withColumn(
        "forecast_hour", (F.col("origin") + F.make_dt_interval(hours=F.col("horizon_hours"))).cast("timestamp_ntz")
    )
    last_profile = F.col("profile")[F.hour("last_hour")]
    profile_bikes = F.coalesce(F.col("profile")[F.hour("forecast_hour")], last_profile)
    steps_ahead = hours_between(F.col("forecast_hour"), F.col("last_hour"))
    docks = F.col("last_docks")
    bikes = damped_bikes(profile_bikes, F.col("last_bikes") - last_profile, docks, steps_ahead, damping)
    out = targets.withColumn("forecast_bikes", F.round(bikes, 1)).withColumn("profile_bikes", F.round(profile_bikes, 1))
    ratio = F.try_divide(F.col("forecast_bikes"), docks)
    status = (
        F.when(F.round(F.col("forecast_bikes"), 0) == 0, "Empty")
        .when(F.round(docks - F.col("forecast_bikes"), 0) <= 0, "Full")
        .when(ratio > HIGH_RATIO, "High")
        .when(ratio > MEDIUM_RATIO, "Medium")
        .otherwise("Low")
    )
    return out.select(
        "bike_point_id", "forecast_hour", "horizon_hours", "forecast_bikes",
        F.when(docks > 0, F.round(F.col("forecast_bikes") / docks * 100, 1)).otherwise(F.lit(0.0))
        .alias("forecast_availability_pct"),
        status.alias("forecast_status"), "profile_bikes", "last_bikes", "last_docks", "history_hours",
    )


def forecast_backtest(history: DataFrame, horizon_hours: int = DEFAULT_HORIZON_HOURS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """How far forecasts made in every past hour were off, per station and hours ahead.

    ``naive_error`` is the error of assuming that nothing changes.  A forecast
    uses only hours up to its origin.  Within a day ahead, the target's profile
    is then the mean of all earlier hours at the same hour of day, whatever
    the origin: one running total per hour of day serves all forecasts.
    """
    if not 1 <= horizon_hours < 24:
        raise ValueError("forecasts can be scored from 1 to 23 hours ahead")
    rows = one_row_per_hour(history).where(F.col("avg_bikes_available").isNotNull()).select(
        "bike_point_id", "hour_timestamp", F.col("avg_bikes_available").alias("bikes"), F.col("avg_total_docks").alias("docks"))
    same_hour = Window.partitionBy("bike_point_id", F.hour("hour_timestamp")).orderBy("hour_timestamp")
    known = rows.select(
        "*", F.avg("bikes").over(same_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("profile"),
        (F.col("bikes") - F.avg("bikes").over(same_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("deviation"),
        F.floor(micros(F.col("hour_timestamp")) / 3_600_000_000).alias("hour"))
    # Every hour is a target of the origins in the hours before it.
    origins = F.collect_list(F.struct("hour", "bikes", "docks", "deviation")).over(
        Window.partitionBy("bike_point_id").orderBy("hour").rangeBetween(-horizon_hours, -1))
    pairs = known.withColumn("origins", origins).select("bike_point_id", "hour", "bikes", "profile", F.explode("origins").alias("origin"))
    ahead = F.col("hour") - F.col("origin.hour")
    # A station's first day has no earlier hour at the target's hour of day; the origin's own profile stands in.
    profile = F.coalesce("profile", F.col("origin.bikes") - F.col("origin.deviation"))
    forecast = damped_bikes(profile, F.col("origin.deviation"), F.col("origin.docks"), ahead, damping)
    return pairs.groupBy("bike_point_id", ahead.cast("int").alias("hours_ahead")).agg(
        F.count("*").alias("pairs"), F.avg(F.abs(F.col("bikes") - F.col("origin.bikes"))).alias("naive_error"), F.avg(F.abs(F.col("bikes") - forecast)).alias("forecast_error"))


def rebalancing_candidates(forecast: DataFrame, snapshot: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Stations forecast to turn Empty or Full, each with the nearest station
    that can help: for a station running out of bikes, the nearest station
    whose current status is High; for one running out of docks, the nearest
    whose current status is Low or Empty.  Stations at risk never serve as
    partners.

    A station's risk is its earliest forecast hour that is Empty or Full
    (Empty first on a tie).  Partners come from the grid nearest-station
    search, so no all-pairs distance table is formed.
    """
    from dockpulse.operators.probes import nearest_station

    risky = forecast.where(F.col("forecast_status").isin("Empty", "Full"))
    first = risky.groupBy("bike_point_id").agg(
        F.min_by(
            F.struct("forecast_hour", "horizon_hours", "forecast_bikes", "forecast_status"),
            F.struct("horizon_hours", F.when(F.col("forecast_status") == "Empty", 0).otherwise(1)),
        ).alias("_risk")
    )
    stations = snapshot.select("bike_point_id", "common_name", "lat", "lon", "availability_status")
    if checkpoint:
        # Both hold one row per station and feed two searches each.
        first, stations = first.checkpoint(eager=True), stations.checkpoint(eager=True)
    at_risk = first.join(stations, "bike_point_id").select(
        "bike_point_id", "common_name", "lat", "lon",
        F.when(F.col("_risk.forecast_status") == "Empty", "bikes").otherwise("docks").alias("need"),
        F.col("_risk.forecast_hour").alias("risk_hour"),
        F.col("_risk.horizon_hours").alias("horizon_hours"),
        F.col("_risk.forecast_bikes").alias("forecast_bikes"),
    )
    helpers = stations.join(first.select("bike_point_id"), "bike_point_id", "left_anti")
    parts = []
    for need, statuses in (("bikes", ("High",)), ("docks", ("Low", "Empty"))):
        asking = at_risk.where(F.col("need") == need)
        offering = helpers.where(F.col("availability_status").isin(*statuses))
        found = nearest_station(asking.select(F.col("bike_point_id").alias("probe_id"), "lat", "lon"), offering,
                                checkpoint)
        parts.append(asking.join(found.select(
            F.col("probe_id").alias("bike_point_id"), F.col("bike_point_id").alias("partner_id"),
            F.col("common_name").alias("partner_name"), F.col("distance_m").alias("partner_distance_m"),
        ), "bike_point_id", "left"))
    return parts[0].unionByName(parts[1]).select(
        "bike_point_id", "common_name", "need", "risk_hour", "horizon_hours", "forecast_bikes",
        "partner_id", "partner_name", "partner_distance_m",
    )
