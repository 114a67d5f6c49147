"""The availability snapshot: each station's newest hourly fact row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE_BREAK = ("common_name", "terminal_name", "lat", "lon")


def newest_first_order(*partition_extra: str):
    """Hour descending, then station attributes ascending with NULLs last."""
    return [F.col("hour_timestamp").desc()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK]


def latest_snapshot(fact: DataFrame, *by: str) -> DataFrame:
    """One row per station (per ``by`` keys): its newest hour, ties broken
    by name, terminal and position ascending with NULLs last.

    ``row_number() = 1`` lets Catalyst insert a partial per-partition top-1
    before the shuffle on the station id.
    """
    w = Window.partitionBy(*by, "bike_point_id").orderBy(*newest_first_order())
    return fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_row_per_hour(history: DataFrame) -> DataFrame:
    """One row per station and hour, ties broken as in the snapshot."""
    w = Window.partitionBy("bike_point_id", "hour_timestamp").orderBy(*(F.col(c).asc_nulls_last() for c in TIE_BREAK))
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
