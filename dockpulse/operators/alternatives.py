"""The nearest station that could serve riders of one that stood Empty or Full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.probes import nearest_station
from dockpulse.operators.snapshot import one_row_per_hour


def nearest_alternatives(history: DataFrame) -> DataFrame:
    """For every hour a station stood Empty or Full: the nearest station that had bikes or free docks in that hour.

    The candidates change from hour to hour, so the grid search for the
    nearest station runs within each hour and need.  Hours without any
    candidate are settled beforehand; no pairs beyond a search's cells are
    formed.  The alternative is null in such an hour, or where the station
    has no position.
    """
    hours = one_row_per_hour(history).select(
        "bike_point_id", "hour_timestamp", "common_name", "lat", "lon", "availability_status", "avg_bikes_available", "avg_empty_docks").checkpoint()
    asking = hours.where(F.col("availability_status").isin("Empty", "Full")).select(
        "bike_point_id", "hour_timestamp", "availability_status", "lat", "lon",
        F.when(F.col("availability_status") == "Empty", "bikes").otherwise("docks").alias("need"),
        F.struct("bike_point_id", "hour_timestamp").alias("probe_id"))
    offers = F.array_compact(F.array(F.when(F.col("avg_bikes_available") > 0, F.lit("bikes")), F.when(F.col("avg_empty_docks") > 0, F.lit("docks"))))
    offering = hours.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn("need", F.explode(offers))
    answerable = asking.join(offering.select("hour_timestamp", "need").distinct(), ["hour_timestamp", "need"], "left_semi")
    found = nearest_station(answerable, offering, by=("hour_timestamp", "need"))
    return asking.join(found.select("probe_id", F.col("bike_point_id").alias("alternative_id"), "distance_m"), "probe_id", "left").select(
        "bike_point_id", "hour_timestamp", "availability_status", "alternative_id", "distance_m")
