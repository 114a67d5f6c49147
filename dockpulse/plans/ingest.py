"""Load landed poll files into the raw reading history.

The raw history may be split into a read-only archive (earlier history,
for instance a copied table) and a live table this job appends to; readers
see their union.  A ledger of loaded file names makes reruns skip files
that an earlier run already loaded, and invalid files go to a quarantine
table with their reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.schemas import RAW_COLUMNS, RAW_READINGS
from dockpulse.sources import feed
from dockpulse.sources.tables import ensure_table, path_exists, publish_table

# Partition column that tells the loads of a table apart.
LOAD_COLUMN = "load_batch"
LEDGER = f"file_name string, landed_at timestamp_ntz, rows_loaded long, raw_rows_after long, loaded_at timestamp_ntz, {LOAD_COLUMN} long"


@dataclass
class RawHistory:
    """The raw reading history: archive folders plus one live table."""

    live_path: str
    archive_paths: list[str] = field(default_factory=list)

    def write_load(self, readings: DataFrame, load: int) -> None:
        """Store one load's readings; a repeated load replaces its own."""
        publish_table(readings.withColumn(LOAD_COLUMN, F.lit(load).cast("long")), self.live_path,
                      partition_by=(LOAD_COLUMN, "ingest_date"), dynamic=True)

    def read(self, spark: SparkSession, loads: Column | None = None, archived: bool = True) -> DataFrame:
        """All readings, or those of the loads that meet a condition; with the archive unless told otherwise."""
        frames = [spark.read.schema(RAW_READINGS).parquet(p).select(*RAW_COLUMNS) for p in self.archive_paths] if archived else []
        if path_exists(spark, self.live_path):
            live = spark.read.schema(T.StructType([*RAW_READINGS, T.StructField(LOAD_COLUMN, T.LongType())])).parquet(self.live_path)
            frames.append((live if loads is None else live.where(loads)).select(*RAW_COLUMNS))
        return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], RAW_READINGS)


@dataclass
class LoadPaths:
    """Where a loader keeps its ledger and quarantine."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantined_files"

    @property
    def staging_checks(self) -> str:
        return f"{self.root}/staging_checks"


def read_ledger(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """Every file that a load has taken in or set aside; created empty if missing."""
    ensure_table(spark.createDataFrame([], LEDGER), paths.ledger, partition_by=(LOAD_COLUMN,))
    return spark.read.schema(LEDGER).parquet(paths.ledger)


def files_to_load(payloads: DataFrame, paths: LoadPaths) -> DataFrame:
    """Landed files that no load has dealt with yet."""
    return payloads.join(read_ledger(payloads.sparkSession, paths), "file_name", "left_anti")


FILE_DETAILS = ("file_name", "fetched_at", "landed_at", "content_type", "reason")


def set_aside(checked: DataFrame, paths: LoadPaths, load: int, at: Column) -> None:
    """Keep the names of a load's invalid files, with the reason; a repeated load replaces its own."""
    publish_table(checked.where(~F.col("valid")).select(*FILE_DETAILS, at.alias("quarantined_at"), F.lit(load).cast("long").alias(LOAD_COLUMN)),
                  paths.quarantine, partition_by=(LOAD_COLUMN,), dynamic=True)


def load_landed_polls(spark: SparkSession, payloads: DataFrame, history: RawHistory, paths: LoadPaths,
                      at: dt.datetime | None = None) -> DataFrame:
    """Add valid files to the raw history, and set invalid ones aside, each file once.

    Every load has a number, one above the last in the ledger, and partitions
    of its own in each table.  The ledger, which names all files of a load, is
    written last: a run that fails before leaves the number free, and the next
    run replaces what it left.

    Returns this load's ledger rows: file, rows loaded and raw total after it
    (both null for an invalid file).
    """
    loaded_at = F.lit(at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    load, total = read_ledger(spark, paths).agg(F.coalesce(F.max(LOAD_COLUMN) + 1, F.lit(0)), F.max("raw_rows_after")).first()
    fresh = files_to_load(payloads, paths)
    # Checked once; what follows needs only the verdicts.
    checked = feed.validate_payloads(fresh).select(*FILE_DETAILS, "valid", "stations").checkpoint()

    history.write_load(feed.readings_of(feed.parse_payloads(fresh)), load)
    set_aside(checked, paths, load, loaded_at)
    if total is None:
        total = history.read(spark, F.col(LOAD_COLUMN) != load).count()
    counts = feed.running_totals(checked, F.lit(total)).unionByName(
        checked.where(~F.col("valid")).select("file_name", "landed_at"), allowMissingColumns=True)
    publish_table(counts.select("*", loaded_at.alias("loaded_at"), F.lit(load).alias(LOAD_COLUMN)),
                  paths.ledger, partition_by=(LOAD_COLUMN,), dynamic=True)
    return spark.read.schema(LEDGER).parquet(paths.ledger).where(F.col(LOAD_COLUMN) == load)
