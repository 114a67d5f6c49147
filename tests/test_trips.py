"""Demand forecasts against what happened, and the retirement of old readings."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from dockpulse.operators.rollup import hourly_history
from dockpulse.operators.trips import demand_forecast
from dockpulse.plans import retire
from dockpulse.schemas import RAW_READINGS
from dockpulse.sources.tables import scan_readings, scan_table

AS_OF = dt.datetime(2026, 3, 16)


@pytest.mark.parametrize("day", [None, dt.date(2026, 3, 12), dt.date(2026, 3, 10)])
def test_the_forecast_beats_the_plain_mean(spark, tables_root, day):
    trips = scan_table(spark, f"{tables_root}/sf0.01", "bike_trips")
    found = demand_forecast(trips, day).collect()
    rows = trips.collect()
    first, day = min(row.started_at for row in rows).date(), day or max(row.started_at for row in rows).date()
    for station, time, expected in (("start_station_id", "started_at", "expected_hires"), ("end_station_id", "ended_at", "expected_returns")):
        ends = [(row[station], row[time]) for row in rows if row[station] is not None and row[time] is not None]
        known = Counter((name, at.hour) for name, at in ends if at.date() < day)
        happened = Counter((name, at.hour) for name, at in ends if at.date() == day)
        keys = [(row.bike_point_id, row.hour_timestamp.hour) for row in found]
        plain = sum((known[key] / (day - first).days - happened[key]) ** 2 for key in keys)
        assert sum((row[expected] - happened[key]) ** 2 for row, key in zip(found, keys)) < plain
        assert all(row[expected] >= 0 for row in found)
    assert set(keys) == {(row[name], hour) for row in rows for name, time in (("start_station_id", "started_at"), ("end_station_id", "ended_at"))
                         if row[name] is not None and row[time] is not None and row[time].date() < day for hour in range(24)}


def test_later_trips_change_no_forecast(spark, tables_root):
    trips, day = scan_table(spark, f"{tables_root}/sf0.001", "bike_trips"), dt.date(2026, 3, 13)
    early = trips.where(F.col("started_at") < "2026-03-13").withColumn("ended_at", F.when(F.col("ended_at") < "2026-03-13", F.col("ended_at")))
    assert_same_rows(spark_rows(demand_forecast(trips, day))[1], spark_rows(demand_forecast(early, day))[1])
    assert demand_forecast(trips, dt.date(2026, 3, 9)).count() == demand_forecast(trips.limit(0)).count() == 0


def test_retired_days_stay_in_the_hourly_history(spark, tables_root, scratch, monkeypatch):
    raw = scan_readings(spark, f"{tables_root}/sf0.001")
    late = (F.col("ingest_date") == "2026-03-10") & (F.minute("ingested_at") > 30)
    history = retire.RetiringHistory(f"{scratch}/retire-{uuid.uuid4().hex}")
    history.add(raw.where(~late))
    whole = spark_rows(hourly_history(raw.where(~late)))[1]

    monkeypatch.setattr(retire, "publish_version", lambda *_: (_ for _ in ()).throw(OSError("lost before the days were taken off the list")))
    with pytest.raises(OSError):
        retire.retire_days(spark, history, AS_OF)
    monkeypatch.undo()
    assert history.read(spark).count() == raw.where(~late).count()

    report = spark_rows(retire.retire_days(spark, history, AS_OF))[1]
    assert history.read(spark).select(F.min("ingest_date")).first()[0] == dt.date(2026, 3, 13)
    assert_same_rows(spark_rows(history.hours(spark))[1], whole)
    assert_same_rows(spark_rows(retire.retire_days(spark, history, AS_OF))[1], report)
    history.add(raw.where(late))
    assert_same_rows(spark_rows(history.hours(spark))[1], spark_rows(hourly_history(raw))[1])


@pytest.fixture
def few_readings(spark):
    """Readings made up for the test: one that came twice, and one without name, position or properties."""
    counts = [(key, value, None) for key, value in (("NbBikes", "3"), ("NbEmptyDocks", "4"), ("NbDocks", "7"), ("InstallDate", "1278947280000"))]
    rows = [("BikePoints_1", "Kiosk", 51.5, -0.1, counts, dt.datetime(2026, 3, day, 8)) for day in (10, 10, 11, 15)]
    rows.append(("BikePoints_2", None, None, None, None, dt.datetime(2026, 3, 10, 9)))
    return spark.createDataFrame([(at, None, name, None, lat, lon, props, when, when.date()) for at, name, lat, lon, props, when in rows], RAW_READINGS)


def test_old_days_are_archived_without_computing_them_again(spark, scratch, few_readings, monkeypatch):
    history, read, publish = retire.RetiringHistory(f"{scratch}/retire-{uuid.uuid4().hex}"), [], retire.publish_table
    history.add(few_readings)

    def damaged(frame, *args, **options):
        read.extend(frame.inputFiles())
        publish(frame.where("common_name is not null"), *args, **options)

    monkeypatch.setattr(retire, "publish_table", damaged)
    with pytest.raises(RuntimeError, match="archive differs"):
        retire.retire_days(spark, history, AS_OF)
    monkeypatch.undo()
    assert not read and history.read(spark).count() == 5

    days = sorted(map(tuple, retire.retire_days(spark, history, AS_OF).collect()))
    assert days == [(dt.date(2026, 3, 10), 3, 2, True), (dt.date(2026, 3, 11), 1, 1, True), (dt.date(2026, 3, 15), 1, 1, False)]
    assert_same_rows(spark_rows(history.hours(spark))[1], spark_rows(hourly_history(few_readings))[1])


def test_an_install_date_out_of_range_retires_nothing(spark, scratch, few_readings):
    history = retire.RetiringHistory(f"{scratch}/retire-{uuid.uuid4().hex}")
    far = F.transform("additionalProperties", lambda entry: entry.withField("value", F.when(entry.key == "InstallDate", str(2**62)).otherwise(entry.value)))
    history.add(few_readings.withColumn("additionalProperties", far))
    with pytest.raises(Exception, match="overflow"):
        retire.retire_days(spark, history, AS_OF).collect()
    assert history.read(spark).count() == 5 and history.days(spark).isEmpty()
