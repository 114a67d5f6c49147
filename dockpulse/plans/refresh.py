"""One refresh run: load polls, rebuild and check the fact, then the snapshot.

The order follows a model build: a table is published before it is checked,
and a failed fact check stops the run before the snapshot is replaced, so
readers keep the previous snapshot.  Staging checks are reported but never
stop the run; each load is checked once and its results are kept, so that no
run reads old loads for them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import quality
from dockpulse.operators.rollup import hourly_fact, order_newest_first
from dockpulse.operators.snapshot import latest_snapshot
from dockpulse.operators.staging import stage_readings
from dockpulse.plans.ingest import LOAD_COLUMN, LoadPaths, RawHistory, load_landed_polls, read_ledger
from dockpulse.sources.tables import ensure_table, publish_table, publish_version, publish_view, read_version

# What the stored results call the readings from before the first load.
EARLIER = -1
_RESULTS = f"check_name string, column_name string, failures long, passed boolean, {LOAD_COLUMN} long"


@dataclass
class MartPaths:
    """Locations of the two marts of a refresh."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fct_bike_points"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/bike_point_availability_snapshot"


@dataclass
class RefreshResult:
    ledger: DataFrame | None
    staging_report: list
    fact_report: list
    snapshot_report: list


def _rows(report: DataFrame) -> list[dict]:
    return [row.asDict() for row in report.collect()]


def staging_report(spark: SparkSession, history: RawHistory, paths: LoadPaths) -> DataFrame:
    """The staging checks over the whole raw history, added up from the results of each load."""
    ensure_table(spark.createDataFrame([], _RESULTS), paths.staging_checks, partition_by=(LOAD_COLUMN,))
    results = spark.read.schema(_RESULTS).parquet(paths.staging_checks)
    last = results.agg(F.max(LOAD_COLUMN)).first()[0]
    loads = [row[0] for row in read_ledger(spark, paths).select(LOAD_COLUMN).distinct().collect()]
    number = F.col(LOAD_COLUMN)
    unchecked = {load: history.read(spark, number == load, archived=False) for load in loads if last is None or load > last}
    if last is None:
        unchecked[EARLIER] = history.read(spark, ~number.isin(loads))
    for load, readings in unchecked.items():
        found = quality.quality_report(stage_readings(readings), quality.STAGING_CHECKS)
        publish_table(found.withColumn(LOAD_COLUMN, F.lit(load).cast("long")), paths.staging_checks, partition_by=(LOAD_COLUMN,), dynamic=True)
    return (
        spark.read.schema(_RESULTS).parquet(paths.staging_checks).groupBy("check_name", "column_name")
        .agg(F.sum("failures").alias("failures"), F.every("passed").alias("passed"))
    )


def rebuild_marts(spark: SparkSession, history: RawHistory, marts: MartPaths, as_of: dt.datetime) -> tuple[list, list]:
    """Publish and check the fact, then the snapshot; returns both check reports."""
    publish_version(order_newest_first(hourly_fact(history.read(spark), as_of)), marts.fact)
    fact = read_version(spark, marts.fact)
    fact_report = _rows(quality.quality_report(fact, quality.FACT_CHECKS))
    quality.gate(fact_report, "fact")
    publish_version(latest_snapshot(fact), marts.snapshot)
    snapshot_report = _rows(quality.quality_report(read_version(spark, marts.snapshot), quality.SNAPSHOT_CHECKS))
    quality.gate(snapshot_report, "snapshot")
    return fact_report, snapshot_report


def refresh_marts(spark: SparkSession, payloads: DataFrame | None, history: RawHistory, load: LoadPaths,
                  marts: MartPaths, as_of: dt.datetime) -> RefreshResult:
    """Run one refresh at ``as_of``; raise :class:`quality.CheckFailed` on a
    failed gating check."""
    ledger = load_landed_polls(spark, payloads, history, load) if payloads is not None else None
    publish_view(stage_readings(history.read(spark)), "stg_bike_points")
    return RefreshResult(ledger, _rows(staging_report(spark, history, load)), *rebuild_marts(spark, history, marts, as_of))
