"""Upkeep of the tables derived from the raw history: one run brings all of them up to date.

The distinct readings, the station directory and the hourly history are
stored in parts, each a folder that is written once.  A release lists the
parts that make up the three tables after a run.  Readers go by the newest
release, so they see all tables of one run or none of it.  A run reads and
writes only the days that new readings fall into.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.operators.readings import deduplicate_readings
from dockpulse.operators.rollup import hourly_rollup, require_whole_counts
from dockpulse.operators.staging import stage_readings
from dockpulse.operators.stations import merge_directory, station_directory
from dockpulse.plans.history import recompute_hours, touched_hours, without_hours
from dockpulse.plans.ingest import LOAD_COLUMN, LoadPaths, RawHistory, files_to_load, load_landed_polls, read_ledger
from dockpulse.schemas import RAW_READINGS
from dockpulse.sources import feed
from dockpulse.sources.tables import publish_version, read_version

READINGS, DIRECTORY, HOURS = "deduplicated_readings", "station_directory", "hourly_history"
_PART = f"table_name string, day date, folder string, row_count long, {LOAD_COLUMN} long"
CHANGES = "table_name string, rows_before long, rows_inserted long, rows_changed long, rows_after long"
_DAY = "part_day"


def update_directory(new: DataFrame, path: str) -> None:
    """Merge new readings into a stored station directory; the first ones create it."""
    stored = read_version(new.sparkSession, path)
    publish_version(station_directory(new) if stored is None else merge_directory(stored, new), path)


@dataclass
class DerivedTables:
    """The derived tables under a folder, as of the newest release."""

    root: str

    def parts(self, spark: SparkSession) -> list[Row]:
        """Folder, day and size of every part; one or a few per table and day."""
        release = read_version(spark, f"{self.root}/releases")
        return release.collect() if release is not None else []

    def read(self, spark: SparkSession, name: str, days: list | None = None) -> DataFrame:
        """A table, or only its rows of some days."""
        empty = spark.createDataFrame([], _schema(spark, name))
        folders = [part.folder for part in self.parts(spark) if part.table_name == name and (days is None or part.day in days)]
        return spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def write(self, rows: DataFrame, name: str, load: int) -> list[Row]:
        """Store rows as new parts, which no reader sees before they are released."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        part = Row("table_name", "day", "folder", "row_count", LOAD_COLUMN)
        day = {READINGS: F.col("ingest_date"), HOURS: F.to_date("hour_timestamp")}.get(name)
        if day is None:
            rows.write.parquet(folder)
            return [part(name, None, folder, rows.sparkSession.read.schema(rows.schema).parquet(folder).count(), load)]
        # Tasks write what they hold to its days; whole readings are too long to shuffle for it.
        rows.withColumn(_DAY, day).write.partitionBy(_DAY).parquet(folder)
        written = rows.sparkSession.read.schema(T.StructType().add(_DAY, "date")).parquet(folder)
        return [part(name, row[0], f"{folder}/{_DAY}={row[0]}", row[1], load) for row in written.groupBy(_DAY).count().collect()]

    def release(self, spark: SparkSession, parts: list[Row]) -> None:
        publish_version(spark.createDataFrame(parts, _PART).coalesce(1), f"{self.root}/releases")


def _schema(spark: SparkSession, name: str) -> T.StructType:
    raw = spark.createDataFrame([], RAW_READINGS)
    return {READINGS: lambda: raw, DIRECTORY: lambda: station_directory(raw), HOURS: lambda: hourly_rollup(stage_readings(raw))}[name]().schema


def build_derived(spark: SparkSession, history: RawHistory, load: LoadPaths, tables: DerivedTables) -> None:
    """Build all three tables from the whole raw history."""
    last = read_ledger(spark, load).agg(F.coalesce(F.max(LOAD_COLUMN), F.lit(-1))).first()[0]
    raw = history.read(spark, F.col(LOAD_COLUMN) <= last)
    directory = tables.write(station_directory(raw), DIRECTORY, last)
    # The directory has every station's number of readings, so the history isn't read again to count them.
    rows = spark.read.parquet(*(part.folder for part in directory)).agg(F.coalesce(F.sum("readings"), F.lit(0))).first()[0]
    tables.release(spark, [
        *tables.write(deduplicate_readings(raw, rows), READINGS, last), *directory,
        *tables.write(hourly_rollup(stage_readings(raw)), HOURS, last)])


def maintain_derived(spark: SparkSession, payloads: DataFrame, history: RawHistory, load: LoadPaths, tables: DerivedTables) -> DataFrame:
    """Load landed polls and bring the derived tables up to date; returns what changed in each.

    One row per table: its rows before and after, rows inserted, and stored
    rows that changed.  Text that isn't a number in a new reading's counts
    fails the run before anything is written.  A run that fails later leaves
    the derived tables as they were; the next one takes in all loads that they
    lack.  Without new readings nothing is written.
    """
    require_whole_counts(feed.readings_of(feed.parse_payloads(files_to_load(payloads, load))))
    load_landed_polls(spark, payloads, history, load)

    parts = tables.parts(spark)
    if not parts:
        raise ValueError("the derived tables have not been built yet")
    seen = max(part[LOAD_COLUMN] for part in parts)
    last = read_ledger(spark, load).agg(F.coalesce(F.max(LOAD_COLUMN), F.lit(-1))).first()[0]
    new = history.read(spark, F.col(LOAD_COLUMN).between(seen + 1, last), archived=False)
    days = [row[0] for row in new.select("ingest_date").distinct().collect()]
    before = {name: sum(part.row_count for part in parts if part.table_name == name) for name in (READINGS, DIRECTORY, HOURS)}
    inserted, changed = dict.fromkeys(before, 0), dict.fromkeys(before, 0)
    if days:
        # A set difference, in which nulls equal nulls.
        added = tables.write(new.subtract(tables.read(spark, READINGS, days)), READINGS, last)
        inserted[READINGS] = sum(part.row_count for part in added)

        stations = tables.read(spark, DIRECTORY)
        merged = merge_directory(stations, new).checkpoint()
        inserted[DIRECTORY] = merged.join(stations, "bike_point_id", "left_anti").count()
        changed[DIRECTORY] = merged.subtract(stations).count() - inserted[DIRECTORY]
        directory = tables.write(merged, DIRECTORY, last)

        touched = touched_hours(new).checkpoint()
        stored = tables.read(spark, HOURS, days)
        recomputed = recompute_hours(history.read(spark, F.col(LOAD_COLUMN) <= last).where(F.col("ingest_date").isin(days)), touched).checkpoint()
        inserted[HOURS] = without_hours(recomputed, stored).count()
        changed[HOURS] = recomputed.subtract(stored).count() - inserted[HOURS]
        hours = tables.write(without_hours(stored, touched).unionByName(recomputed), HOURS, last)

        kept = [part for part in parts if part.table_name == READINGS or part.table_name == HOURS and part.day not in days]
        tables.release(spark, [*kept, *added, *directory, *hours])
    return spark.createDataFrame([(name, rows, inserted[name], changed[name], rows + inserted[name]) for name, rows in before.items()], CHANGES)
