"""Retiring old days of the raw history once their hourly figures are archived.

The raw history is kept in one folder per day, and a list names the days that
readers see.  A day is archived as mergeable sums, counts and maxima, so that
readings which arrive late can still be added exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.measures import merge_partials
from dockpulse.operators.rollup import finish, reading_partials
from dockpulse.operators.staging import stage_readings
from dockpulse.schemas import FACT_COLUMNS, FACT_KEYS, RAW_COLUMNS, RAW_READINGS
from dockpulse.sources.tables import publish_table, publish_version, read_version

_DAY = "ingest_date"
_LISTED = "day date, readings long, hourly_rows long, retired boolean"


@dataclass
class RetiringHistory:
    """A raw history by day, with an archive of the days that have been retired."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def archive(self) -> str:
        return f"{self.root}/archived_hours"

    def days(self, spark: SparkSession) -> DataFrame:
        """Every day ever stored: its readings and hourly rows when last looked at, and whether it is retired."""
        listed = read_version(spark, f"{self.root}/days")
        return spark.createDataFrame([], _LISTED) if listed is None else listed

    def add(self, readings: DataFrame) -> None:
        """Load readings; those of a retired day are added to its archived hours."""
        spark = readings.sparkSession
        retired = [row.day for row in self.days(spark).where("retired").collect()]
        late = F.col(_DAY).isin(retired)
        if retired:
            partials = reading_partials(stage_readings(readings.where(late)).withColumn(_DAY, F.to_date("ingested_at")), _DAY)
            archived = spark.read.parquet(self.archive).join(partials.select(_DAY).distinct(), _DAY, "left_semi")
            merged = archived.unionByName(partials).groupBy(*FACT_KEYS, _DAY).agg(*merge_partials())
            # Cut the lineage to the archived days before they are overwritten.
            publish_table(merged.checkpoint(), self.archive, partition_by=(_DAY,), dynamic=True)
        readings.where(~late).select(*RAW_COLUMNS).write.mode("append").partitionBy(_DAY).parquet(self.readings)

    def read(self, spark: SparkSession) -> DataFrame:
        """The readings of all days that are not retired."""
        retired = [row.day for row in self.days(spark).where("retired").collect()]
        return spark.read.schema(RAW_READINGS).parquet(self.readings).select(*RAW_COLUMNS).where(~F.col(_DAY).isin(retired))

    def hours(self, spark: SparkSession) -> DataFrame:
        """The hourly history of archive and readings together."""
        partials = reading_partials(stage_readings(self.read(spark)))
        if not self.days(spark).where("retired").isEmpty():
            partials = partials.unionByName(spark.read.parquet(self.archive).drop(_DAY))
        return finish(partials.groupBy(*FACT_KEYS).agg(*merge_partials())).select(*FACT_COLUMNS)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows, each equally often; nulls equal nulls."""
    both = one.withColumn("_n", F.lit(1)).unionByName(other.withColumn("_n", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def retire_days(spark: SparkSession, history: RetiringHistory, as_of: dt.datetime, keep_days: int = 3) -> DataFrame:
    """Retire the days more than ``keep_days`` before that of ``as_of``; returns one row per stored day.

    The readings' hourly figures are computed once.  A day's archive is
    written from them and compared with them before the day is taken off the
    list, which happens in one step.  A run that stops earlier leaves all
    readings in place.  Text that isn't a number in any count fails the run.
    The folders of retired days are no longer read and can be removed by
    whoever owns the storage.
    """
    if keep_days < 1:
        raise ValueError("at least one day has to be kept")
    before = as_of.date() - dt.timedelta(days=keep_days)
    known = history.days(spark).where("retired")
    raw = history.read(spark)
    # Storing the partials computes every count, so that junk fails here.
    partials = reading_partials(stage_readings(raw).withColumn(_DAY, F.to_date("ingested_at")), _DAY).checkpoint()
    readings = raw.groupBy(_DAY).agg(F.count("*").alias("readings"))
    # Install dates out of range fail when rows are finished; a figure from them has to be stored for that.
    hours = finish(partials, _DAY).groupBy(_DAY).agg(F.count("*").alias("hourly_rows"), F.max("install_timestamp").alias("_installed"))
    listed = readings.join(hours, _DAY).select(
        F.col(_DAY).alias("day"), "readings", "hourly_rows", (F.col(_DAY) < F.lit(before)).alias("retired"), "_installed").checkpoint().drop("_installed")
    if not listed.where("retired").isEmpty():
        old = partials.where(F.col(_DAY) < F.lit(before))
        publish_table(old, history.archive, partition_by=(_DAY,), dynamic=True)
        stored = spark.read.parquet(history.archive).join(listed.where("retired").select(F.col("day").alias(_DAY)), _DAY, "left_semi").select(old.columns)
        if not _same_rows(old, stored):
            raise RuntimeError("the archive differs from the readings; no day was retired")
        publish_version(known.unionByName(listed).coalesce(1), f"{history.root}/days")
    return known.unionByName(listed)
