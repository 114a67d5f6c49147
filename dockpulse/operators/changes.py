"""Differences between two hourly facts and sketch-based day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.schemas import FACT_KEYS, MEASURE_COLUMNS


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added, removed or recomputed between two facts (keys NULL-safe)."""
    b = before.select(*FACT_KEYS, F.struct(*MEASURE_COLUMNS).alias("_m"), F.lit(True).alias("_in_b"))
    a = after.select(*FACT_KEYS, F.struct(*MEASURE_COLUMNS).alias("_m"), F.lit(True).alias("_in_a"))
    cond = None
    for k in FACT_KEYS:
        c = b[k].eqNullSafe(a[k])
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    keys = [F.when(b["_in_b"].isNull(), a[k]).otherwise(b[k]).alias(k) for k in FACT_KEYS]
    change = (
        F.when(b["_in_b"].isNull(), "added")
        .when(a["_in_a"].isNull(), "removed")
        .when(~b["_m"].eqNullSafe(a["_m"]), "changed")
    )
    out = joined.select(
        *keys, change.alias("change"),
        b["_m"]["avg_bikes_available"].alias("bikes_before"), a["_m"]["avg_bikes_available"].alias("bikes_after"),
        b["_m"]["avg_availability_pct"].alias("pct_before"), a["_m"]["avg_availability_pct"].alias("pct_after"),
    )
    return out.where(F.col("change").isNotNull())


def approx_station_count_by_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingest day: estimated distinct stations (HyperLogLog++) and rows.

    The sketch is a fixed-size buffer merged across partitions, so the
    cost per day does not grow with the number of distinct ids.
    """
    return raw.groupBy("ingest_date").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_stations"),
        F.count("*").alias("exact_rows"),
    )
