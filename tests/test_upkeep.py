"""Tables that readers use while jobs replace them: every reader sees one whole state."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from dockpulse.operators.stations import station_directory
from dockpulse.plans import refresh, upkeep
from dockpulse.plans.ingest import LoadPaths, RawHistory
from dockpulse.schemas import RAW_READINGS
from dockpulse.sources.tables import publish_table, publish_version, read_version, scan_table, table_path


@pytest.fixture
def stores(spark, tables_root, scratch):
    folder, work = f"{tables_root}/sf0.001", f"{scratch}/upkeep-{uuid.uuid4().hex}"
    return (scan_table(spark, folder, "feed_payloads"), RawHistory(f"{work}/raw", [table_path(folder, "dock_readings")]),
            LoadPaths(work), upkeep.DerivedTables(work))


def _state(spark, tables):
    return {name: spark_rows(tables.read(spark, name))[1] for name in (upkeep.READINGS, upkeep.DIRECTORY, upkeep.HOURS)}


def _assert_rebuilt(spark, history, load, tables):
    anew = upkeep.DerivedTables(f"{tables.root}/anew-{uuid.uuid4().hex}")
    upkeep.build_derived(spark, history, load, anew)
    for name, rows in _state(spark, anew).items():
        assert_same_rows(_state(spark, tables)[name], rows)


def test_upkeep_equals_a_rebuild(spark, stores, monkeypatch):
    payloads, history, load, tables = stores
    upkeep.build_derived(spark, history, load, tables)
    first, before = F.crc32("file_name") % 2 == 0, _state(spark, tables)

    # A count that isn't a number, made up for the test.
    broken = payloads.withColumn("body", F.regexp_replace("body", r'("NbBikes", ?"value": ?)"\d+"', '$1"many"'))
    with pytest.raises(Exception, match="not a whole number"):
        upkeep.maintain_derived(spark, broken, history, load, tables)
    assert _state(spark, tables) == before and history.read(spark, archived=False).isEmpty()

    monkeypatch.setattr(upkeep.DerivedTables, "release", lambda *_: (_ for _ in ()).throw(OSError("lost before the release")))
    with pytest.raises(OSError):
        upkeep.maintain_derived(spark, payloads.where(first), history, load, tables)
    monkeypatch.undo()
    assert _state(spark, tables) == before

    changes = {row.table_name: row for row in upkeep.maintain_derived(spark, payloads, history, load, tables).collect()}
    _assert_rebuilt(spark, history, load, tables)
    for name, rows in _state(spark, tables).items():
        assert (changes[name].rows_before, changes[name].rows_after) == (len(before[name]), len(rows))
        assert changes[name].rows_inserted == len(rows) - len(before[name])
    again = upkeep.maintain_derived(spark, payloads, history, load, tables).collect()
    assert all(row.rows_inserted == row.rows_changed == 0 and row.rows_before == changes[row.table_name].rows_after for row in again)


def test_readers_see_whole_versions(spark, scratch):
    path = f"{scratch}/versions-{uuid.uuid4().hex}"
    assert read_version(spark, path) is None
    publish_version(spark.range(5), path)
    reader = read_version(spark, path)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish_version(failing, path)
    assert read_version(spark, path).count() == 5
    publish_version(spark.range(7), path)
    assert (reader.count(), read_version(spark, path).count()) == (5, 7)


def test_each_load_is_checked_once(spark, stores, monkeypatch):
    payloads, history, load, tables = stores
    as_of, marts = dt.datetime(2026, 3, 16, 2), refresh.MartPaths(tables.root)
    half = F.crc32("file_name") % 2 == 0
    refresh.refresh_marts(spark, payloads.where(half), history, load, marts, as_of)
    checked = []
    report = refresh.quality.quality_report
    monkeypatch.setattr(refresh.quality, "quality_report", lambda rows, checks: checked.append((checks, rows)) or report(rows, checks))
    found = refresh.refresh_marts(spark, payloads, history, load, marts, as_of).staging_report
    (rows,) = (rows for checks, rows in checked if checks is refresh.quality.STAGING_CHECKS)
    assert rows.count() == history.read(spark, F.col("load_batch") == 1, archived=False).count()
    whole = report(refresh.stage_readings(history.read(spark)), refresh.quality.STAGING_CHECKS).collect()
    assert sorted(tuple(row.values()) for row in found) == sorted(tuple(row) for row in whole)


def test_days_are_written_without_sorting_all_rows(spark, scratch):
    # A task keeps the files of its days open; days beyond the limit still get all their rows.
    days = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) + 6
    assert days > 31
    rows = spark.range(0, 5 * days, 1, 1).selectExpr("id", f"date_add(date'2026-01-01', cast(id % {days} as int)) as ingest_date")
    publish_table(rows, f"{scratch}/many-days", partition_by=("ingest_date",))
    stored = spark.read.parquet(f"{scratch}/many-days")
    assert sorted(map(tuple, stored.select("id", "ingest_date").collect())) == sorted(map(tuple, rows.collect()))


def test_rows_are_stored_by_the_tasks_that_hold_them(spark, scratch):
    rows = spark.range(0, 40, 1, 4).selectExpr("cast(id as string) as id", "date_add(date'2026-01-01', cast(id % 2 as int)) as ingest_date")
    parts = upkeep.DerivedTables(f"{scratch}/stored-{uuid.uuid4().hex}").write(rows, upkeep.READINGS, 3)
    assert sorted((part.day, part.row_count) for part in parts) == [(dt.date(2026, 1, 1), 20), (dt.date(2026, 1, 2), 20)]
    files: dict[str, set] = {}
    for part in parts:
        for row in spark.read.parquet(part.folder).select("id", F.input_file_name().alias("file")).collect():
            files.setdefault(row.file, set()).add(int(row.id))
    assert sorted(map(sorted, files.values())) == sorted(list(range(at + day, at + 10, 2)) for at in range(0, 40, 10) for day in (0, 1))


def test_the_history_is_not_read_to_count_it(spark, stores, monkeypatch):
    _, history, load, tables = stores
    given, deduplicate = [], upkeep.deduplicate_readings
    monkeypatch.setattr(upkeep, "deduplicate_readings", lambda raw, *rows: given.extend(rows) or deduplicate(raw, *rows))
    upkeep.build_derived(spark, history, load, tables)
    assert given == [history.read(spark).count()]


def test_the_directory_merges_equal_readings_before_sorting(spark):
    """Readings made up for the test: repeated ones, a tie between names, and one without a time."""
    at = [dt.datetime(2026, 3, day) for day in (1, 2, 3)]
    rows = [("a", "Old", at[0]), ("a", "Old", at[0]), ("a", "New", at[1]), ("a", "Newer", at[1]), ("b", None, at[0]), ("b", "Named", at[0]),
            ("c", "Dated", at[2]), ("c", "Undated", None), ("c", "Undated", at[0])]
    raw = spark.createDataFrame([(key, None, name, None, None, 0.5, None, when, at[0].date()) for key, name, when in rows], RAW_READINGS)
    found = station_directory(raw)
    assert sorted((row.bike_point_id, row.common_name, row.first_seen, row.last_seen, row.readings) for row in found.collect()) == [
        ("a", "New", at[0], at[1], 4), ("b", "Named", at[0], at[0], 2), ("c", "Undated", at[0], at[2], 3)]
    lowest = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest
