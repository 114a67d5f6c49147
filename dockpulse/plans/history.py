"""The stored hourly history: backfill by day and merge of new polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.timefns import floor_hour
from dockpulse.operators.rollup import hourly_rollup
from dockpulse.operators.staging import stage_readings
from dockpulse.plans.ingest import LOAD_COLUMN, RawHistory
from dockpulse.schemas import FACT_COLUMNS, FACT_KEYS
from dockpulse.sources.tables import path_exists, publish_table

DAY_COLUMN = "hour_date"


def with_day(history: DataFrame) -> DataFrame:
    return history.withColumn(DAY_COLUMN, F.to_date("hour_timestamp"))


def backfill_history(raw: DataFrame, path: str, days: list | None = None) -> None:
    """Write the hourly history partitioned by day.

    With ``days`` only those days are rebuilt; other stored days are left
    as they are.  Raw readings of a day share its ``ingest_date``, so only
    those raw partitions are read.
    """
    if days is not None:
        raw = raw.where(F.col("ingest_date").isin(list(days)))
    out = with_day(hourly_rollup(stage_readings(raw)))
    publish_table(out, path, partition_by=(DAY_COLUMN,), dynamic=days is not None)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def _keys_match(left: DataFrame, right: DataFrame):
    cond = None
    for k in FACT_KEYS:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def touched_hours(new_raw: DataFrame) -> DataFrame:
    """The groups of the hourly history that new readings fall into."""
    return stage_readings(new_raw).select(
        F.col("id").alias("bike_point_id"), "common_name", "terminal_name", "lat", "lon",
        floor_hour(F.col("ingested_at")).alias("hour_timestamp"),
    ).distinct()


def recompute_hours(raw: DataFrame, touched: DataFrame) -> DataFrame:
    """Hourly rows of the touched groups, from all their readings in ``raw``."""
    keyed = stage_readings(raw).withColumns({"bike_point_id": F.col("id"), "hour_timestamp": floor_hour(F.col("ingested_at"))})
    return hourly_rollup(keyed.join(touched, _keys_match(keyed, touched), "left_semi").drop("bike_point_id", "hour_timestamp"))


def without_hours(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored hourly rows outside the touched groups."""
    return stored.join(touched, _keys_match(stored, touched), "left_anti")


def upsert_history(spark: SparkSession, path: str, raw: RawHistory, new_raw: DataFrame, load: int) -> list:
    """Add a load's readings to the raw history and merge them into the stored hourly one; returns the days rewritten.

    Only station hours the new readings touch are recomputed, from all their
    old and new readings; other stored rows of those days are kept; only the
    touched day partitions are rewritten.  A failure (such as junk count
    text) happens before anything is written, so both tables stay as they were;
    a load repeated after a crash replaces its own readings.
    """
    touched = touched_hours(new_raw)
    days = [r[0] for r in touched.select(F.to_date("hour_timestamp")).distinct().collect()]
    if not days:
        return []
    earlier = raw.read(spark, F.col(LOAD_COLUMN) != load).where(F.col("ingest_date").isin(days))
    merged = recompute_hours(earlier.unionByName(new_raw), touched)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).where(F.col(DAY_COLUMN).isin(days)).select(*FACT_COLUMNS)
        merged = without_hours(stored, touched).unionByName(merged)
    # Cut the lineage to the stored table before overwriting its partitions.
    frozen = with_day(merged).checkpoint(eager=True)
    raw.write_load(new_raw, load)
    publish_table(frozen, path, partition_by=(DAY_COLUMN,), dynamic=True)
    return days
