"""Streams that stop and start again: nothing is lost or doubled."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from dockpulse.operators.rollup import hourly_history
from dockpulse.plans.ingest import LoadPaths, RawHistory
from dockpulse.plans.refresh import MartPaths
from dockpulse.reports import streams
from dockpulse.sources import feed
from dockpulse.sources.tables import read_version, scan_readings, scan_table, table_path
from dockpulse.streaming import jobs

AS_OF = dt.datetime(2026, 3, 16, 2)


@pytest.fixture
def work(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex}"


def _rows(frame):
    return spark_rows(frame)[1]


def test_status_changes_arrive_in_pieces(spark, tables_root, work):
    readings = scan_readings(spark, f"{tables_root}/sf0.001")
    # Within a day's lateness, later polls of an hour can withdraw a change that earlier ones made.
    pieces = [F.col("ingested_at") < "2026-03-12 10:30", F.col("ingested_at").between("2026-03-12 10:30", "2026-03-13 08:20"), F.col("ingested_at") > "2026-03-13 08:20"]
    logged = 0
    for piece in pieces:
        readings.where(piece).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        query = jobs.stream_status_changes(jobs.reading_stream(spark, f"{work}/landing"), f"{work}/hours", f"{work}/alerts", f"{work}/checkpoint", catch_up=True)
        query.awaitTermination()
        log = spark.read.parquet(f"{work}/alerts/log")
        assert log.count() > logged
        logged = log.count()
    found = _rows(jobs.read_status_changes(spark, f"{work}/alerts"))
    assert_same_rows(found, _rows(jobs.status_changes(hourly_history(readings))))

    # A batch that runs again replaces what it wrote.
    last = spark.read.parquet(f"{work}/hours").where("hour_timestamp > '2026-03-15'")
    again = jobs._changes_of_batch(spark, last, f"{work}/hours", f"{work}/alerts/edges").where("changed").drop("changed")
    assert_same_rows([row for row in found if row[1] > dt.datetime(2026, 3, 15)], _rows(again))


def test_a_restarted_refresh_loads_each_file_once(spark, tables_root, work):
    folder = f"{tables_root}/sf0.001"
    payloads = scan_table(spark, folder, "feed_payloads")
    history, marts = RawHistory(f"{work}/raw", [table_path(folder, "dock_readings")]), MartPaths(work)
    half = F.crc32("file_name") % 2 == 0
    for piece in (half, ~half, F.lit(False)):
        payloads.where(piece).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        jobs.stream_refresh(jobs.payload_stream(spark, f"{work}/landing"), history, LoadPaths(work), marts, f"{work}/checkpoint", AS_OF, catch_up=True).awaitTermination()
    assert_same_rows(_rows(history.read(spark, archived=False)), _rows(feed.readings_of(feed.parse_payloads(payloads))))
    invalid = feed.validate_payloads(payloads).where("not valid").select("file_name", "reason")
    assert_same_rows(_rows(spark.read.parquet(LoadPaths(work).quarantine).select("file_name", "reason")), _rows(invalid))
    assert read_version(spark, marts.snapshot).count() > 0


def test_a_restarted_ingest_appends_each_file_once(spark, tables_root, work):
    payloads = scan_table(spark, f"{tables_root}/sf0.001", "feed_payloads")
    half = F.crc32("file_name") % 2 == 0
    for piece in (half, ~half):
        payloads.where(piece).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        for query in jobs.stream_ingest(jobs.payload_stream(spark, f"{work}/landing"), f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint", catch_up=True):
            query.awaitTermination()
    columns = ["id", "ingested_at", "lat", "commonName"]
    assert_same_rows(_rows(spark.read.parquet(f"{work}/raw").select(columns)), _rows(feed.parse_payloads(payloads).select(columns)))


@pytest.fixture
def in_parts(spark, tables_root, scratch):
    """Tables that are folders of several files each."""
    folder = f"{scratch}/parts-{uuid.uuid4().hex}"
    for name in ("dock_readings", "feed_payloads"):
        scan_table(spark, f"{tables_root}/sf0.001", name).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("report", [
    streams.stream_hourly_rollup_report, streams.stream_load_counts_report, streams.stream_status_changes_report,
    streams.stream_ingest_polls_report, streams.stream_refresh_marts_report,
])
def test_a_table_in_several_files_is_streamed_whole(spark, tables_root, in_parts, report):
    expected = _rows(report(spark, f"{tables_root}/sf0.001"))
    assert expected
    assert_same_rows(_rows(report(spark, in_parts)), expected)
