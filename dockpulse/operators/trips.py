"""Demand from hire records: van moves, demand that stations could not serve, and demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timefns import floor_hour, ntz
from dockpulse.operators.snapshot import one_row_per_hour

# Days of prior knowledge that a forecast may add to a station's own counts; the best of them is chosen.
PRIOR_DAYS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0)


def van_moves(trips: DataFrame) -> DataFrame:
    """Bikes that were moved without being hired: trips that start elsewhere than the bike's last one ended.

    A trip without an end station tells nothing of where the bike was.
    """
    in_time = Window.partitionBy("bike_id").orderBy("started_at", "trip_id")
    chained = trips.where(F.col("bike_id").isNotNull()).select(
        "trip_id", "bike_id", F.lag("end_station_id").over(in_time).alias("from_id"), F.col("start_station_id").alias("to_id"),
        F.lag("ended_at").over(in_time).cast("timestamp_ntz").alias("left_after"), F.col("started_at").cast("timestamp_ntz").alias("there_by"))
    return chained.where(F.col("from_id") != F.col("to_id"))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Hires and returns per station and hour; hours without either have no row."""
    ends = F.explode(F.array(F.struct(F.col("start_station_id").alias("id"), F.col("started_at").alias("at"), F.lit(1).alias("hires"), F.lit(0).alias("returns")),
                             F.struct(F.col("end_station_id").alias("id"), F.col("ended_at").alias("at"), F.lit(0).alias("hires"), F.lit(1).alias("returns"))))
    return trips.select(ends.alias("end")).where("end.id is not null and end.at is not null").groupBy(
        F.col("end.id").alias("bike_point_id"), floor_hour(F.col("end.at")).alias("hour_timestamp")
    ).agg(F.sum("end.hires").alias("hires"), F.sum("end.returns").alias("returns"))


def unmet_demand(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Hires lost per station while it stood Empty, and returns turned away while it stood Full.

    What to expect of such an hour is the mean of the station's other hours at
    the same hour of day or, if there are none, of all its other hours.  An
    hour's loss is what it fell short of that.
    """
    hours = one_row_per_hour(history).select("bike_point_id", "hour_timestamp", "availability_status").join(
        hourly_demand(trips), ["bike_point_id", "hour_timestamp"], "left").fillna(0, ["hires", "returns"])
    station, hour_of_day = Window.partitionBy("bike_point_id"), Window.partitionBy("bike_point_id", F.hour("hour_timestamp"))

    def lost(status: str, demand: str) -> Column:
        others = F.when(F.col("availability_status") != status, F.col(demand))
        expected = F.coalesce(F.avg(others).over(hour_of_day), F.avg(others).over(station))
        return F.when(F.col("availability_status") == status, F.when(expected.isNotNull(), F.greatest(expected - F.col(demand), F.lit(0.0))))

    scored = hours.select("bike_point_id", "availability_status", lost("Empty", "hires").alias("hires"), lost("Full", "returns").alias("returns"))

    def total(status: str, column: str) -> Column:
        # Without any other hour there is nothing to compare with.
        return F.when(F.every(F.col("availability_status") == status), F.lit(None)).otherwise(F.coalesce(F.sum(column), F.lit(0.0)))

    return scored.groupBy("bike_point_id").agg(
        F.count_if(F.col("availability_status") == "Empty").alias("empty_hours"), total("Empty", "hires").alias("lost_hires"),
        F.count_if(F.col("availability_status") == "Full").alias("full_hours"), total("Full", "returns").alias("lost_returns"))


def demand_forecast(trips: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Hires and returns to expect at each station in every hour of a day, from what is known before it.

    A station's count at an hour of day is known from a few days only, so it
    is drawn towards the station's daily total spread like the whole
    network's.  How strongly is chosen on the known days: each is forecast
    from the others, and the strength with the least squared error is taken.
    By default the day is that of the newest trip.
    """
    first, newest = trips.agg(F.to_date(F.min("started_at")), F.to_date(F.max("started_at"))).first()
    day = day or newest
    if first is None or day <= first:
        return trips.sparkSession.createDataFrame([], "bike_point_id string, hour_timestamp timestamp_ntz, expected_hires double, expected_returns double")
    days = (day - first).days
    known = hourly_demand(trips).where(F.col("hour_timestamp") < ntz(dt.datetime.combine(day, dt.time())))
    # An hour's sum and sum of squares over the days; days without trips add nothing to either.
    sums = [F.sum(value).cast("double").alias(name) for name, value in (
        ("hires", F.col("hires")), ("returns", F.col("returns")), ("hires_squared", F.col("hires") ** 2), ("returns_squared", F.col("returns") ** 2))]
    of_day = known.groupBy("bike_point_id", F.hour("hour_timestamp").alias("hour")).agg(*sums)
    every = known.select("bike_point_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    counts = every.join(of_day, ["bike_point_id", "hour"], "left").fillna(0.0)
    station = Window.partitionBy("bike_point_id")
    totals = counts.groupBy("hour").agg(F.sum("hires").alias("hour_hires"), F.sum("returns").alias("hour_returns"))

    def prior(demand: str) -> Column:
        whole = totals.select(F.sum(f"hour_{demand}")).scalar()
        return F.coalesce(F.try_divide(F.sum(demand).over(station) * F.col(f"hour_{demand}"), whole * days), F.lit(0.0))

    ready = counts.join(totals, "hour").select("*", prior("hires").alias("prior_hires"), prior("returns").alias("prior_returns")).checkpoint()

    def error(demand: str, strength: float) -> Column:
        # Sum over the days of (count - ((sum - count) + strength * prior) / (days - 1 + strength)) squared.
        weight = days - 1 + strength
        scale, base = 1 + 1 / weight, (F.col(demand) + strength * F.col(f"prior_{demand}")) / weight
        return F.sum(scale ** 2 * F.col(f"{demand}_squared") - 2 * scale * base * F.col(demand) + days * base ** 2)

    strengths = [strength for strength in PRIOR_DAYS if days - 1 + strength > 0]
    errors = ready.agg(*(error(demand, strength) for demand in ("hires", "returns") for strength in strengths)).first()
    best = [min(zip(errors[at:at + len(strengths)], strengths))[1] for at in (0, len(strengths))]
    expected = [((F.col(demand) + strength * F.col(f"prior_{demand}")) / (days + strength)).alias(f"expected_{demand}")
                for demand, strength in zip(("hires", "returns"), best)]
    at = ntz(dt.datetime.combine(day, dt.time())) + F.make_dt_interval(hours=F.col("hour"))
    return ready.select("bike_point_id", at.cast("timestamp_ntz").alias("hour_timestamp"), *expected)
