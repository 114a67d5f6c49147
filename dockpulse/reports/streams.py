"""Streaming jobs run in catch-up mode over the stored tables.

Each report starts its job with ``availableNow``, waits until everything
that has landed is processed, and returns the job's resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.ingest import LoadPaths, RawHistory
from dockpulse.plans.refresh import MartPaths
from dockpulse.reports.loading import INGEST_POLLS_SQL, REFRESH_AS_OF, REFRESH_MARTS_SQL
from dockpulse.reports.marts import HOURLY_HISTORY_SQL
from dockpulse.schemas import FACT_COLUMNS, RAW_COLUMNS
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources.tables import is_folder, read_version, table_path
from dockpulse.streaming import jobs


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _landing(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """Folder and file name pattern to stream a table from: it is one file among others, or a folder of files."""
    path = table_path(tables, name)
    return (path, None) if is_folder(spark, path) else (tables, f"{name}.parquet")


def stream_ingest_polls_report(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files appended to a raw table by the streaming loader."""
    prepare_session(spark)
    work = shared_work_dir(spark, "stream-ingest")
    payloads = jobs.payload_stream(spark, *_landing(spark, tables, "feed_payloads"))
    _await(*jobs.stream_ingest(payloads, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint", catch_up=True))
    return spark.read.parquet(f"{work}/raw").select(*RAW_COLUMNS)


def stream_refresh_marts_report(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot after the streaming refresh has taken in every landed file."""
    prepare_session(spark)
    work = shared_work_dir(spark, "stream-refresh")
    history = RawHistory(live_path=f"{work}/raw_live", archive_paths=[table_path(tables, "dock_readings")])
    marts = MartPaths(work)
    payloads = jobs.payload_stream(spark, *_landing(spark, tables, "feed_payloads"))
    _await(jobs.stream_refresh(payloads, history, LoadPaths(work), marts, f"{work}/checkpoint", as_of=REFRESH_AS_OF, catch_up=True))
    return read_version(spark, marts.snapshot)


def stream_hourly_rollup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Final state of the streaming hourly rollup over the reading history."""
    prepare_session(spark)
    work = shared_work_dir(spark, "stream-rollup")
    readings = jobs.reading_stream(spark, *_landing(spark, tables, "dock_readings"))
    _await(jobs.stream_hourly_rollup(readings, f"{work}/hourly", f"{work}/checkpoint", catch_up=True))
    return spark.read.parquet(f"{work}/hourly").select(*FACT_COLUMNS)


def stream_load_counts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per poll time counted by the streaming job."""
    prepare_session(spark)
    work = shared_work_dir(spark, "stream-counts")
    readings = jobs.reading_stream(spark, *_landing(spark, tables, "dock_readings"))
    _await(jobs.stream_load_counts(readings, f"{work}/counts", f"{work}/checkpoint", catch_up=True))
    return jobs.read_load_counts(spark, f"{work}/counts")


def stream_status_changes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly status-change alerts emitted by the streaming job."""
    prepare_session(spark)
    work = shared_work_dir(spark, "stream-alerts")
    readings = jobs.reading_stream(spark, *_landing(spark, tables, "dock_readings"))
    _await(jobs.stream_status_changes(readings, f"{work}/hourly", f"{work}/alerts", f"{work}/checkpoint", catch_up=True))
    return jobs.read_status_changes(spark, f"{work}/alerts")


STREAM_INGEST_POLLS_SQL = INGEST_POLLS_SQL
STREAM_REFRESH_MARTS_SQL = REFRESH_MARTS_SQL
STREAM_HOURLY_ROLLUP_SQL = HOURLY_HISTORY_SQL
STREAM_LOAD_COUNTS_SQL = "SELECT ingested_at, count(*) AS readings FROM dock_readings GROUP BY 1"
STREAM_STATUS_CHANGES_SQL = f"""
WITH h AS ({HOURLY_HISTORY_SQL}),
c AS (SELECT bike_point_id, hour_timestamp, availability_status FROM (
  SELECT *, row_number() OVER (PARTITION BY bike_point_id, hour_timestamp ORDER BY common_name ASC NULLS LAST,
    terminal_name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn FROM h) WHERE rn = 1),
p AS (SELECT *, lag(availability_status) OVER (PARTITION BY bike_point_id ORDER BY hour_timestamp) AS previous_status,
      row_number() OVER (PARTITION BY bike_point_id ORDER BY hour_timestamp) AS pos FROM c)
SELECT bike_point_id, hour_timestamp, previous_status, availability_status FROM p
WHERE pos = 1 OR previous_status IS DISTINCT FROM availability_status
"""
