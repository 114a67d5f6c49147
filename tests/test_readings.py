"""Copies of readings, told apart by every column."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, spark_rows
from dockpulse.operators import readings
from dockpulse.operators.readings import copies_per_reading, daily_load_stats, deduplicate_readings, duplicate_readings
from dockpulse.schemas import RAW_READINGS

DAY = dt.date(2026, 3, 9)
TIME = dt.datetime(2026, 3, 9, 8, 0, 0, 123456)


def _reading(name="Quay", place="BikePoint", lat=51.5, properties=(("NbBikes", "3", None),), time=TIME):
    return ("a", None, name, place, lat, 0.1, None if properties is None else list(properties), time, DAY)


def test_readings_that_differ_slightly_are_no_copies(spark):
    rows = [
        _reading(), _reading(), _reading(lat=0.0), _reading(lat=-0.0), _reading(name=None, place="x"), _reading(name="x", place=None),
        _reading(properties=None), _reading(properties=()), _reading(properties=[("k", None, None)]), _reading(properties=[(None, "k", None)]),
        _reading(properties=[None]), _reading(properties=[("NbBikes", "3", TIME)]), _reading(properties=[("NbBikes", "3", TIME + dt.timedelta(microseconds=1))]),
        _reading(time=TIME + dt.timedelta(microseconds=1)), _reading(name='Quay","placeType":"BikePoint'),
    ]
    raw = spark.createDataFrame(rows, RAW_READINGS)
    assert_same_rows(spark_rows(duplicate_readings(raw))[1], [("a", TIME, 2), ("a", TIME, 2)])
    assert [tuple(row) for row in daily_load_stats(raw).collect()] == [(DAY, 15, 1, 2, 2, 2)]
    assert deduplicate_readings(raw).count() == 13
    assert_same_rows(spark_rows(deduplicate_readings(raw))[1], spark_rows(raw.dropDuplicates())[1])


def test_counting_copies_does_not_shuffle_properties(spark):
    raw = spark.createDataFrame([_reading()], RAW_READINGS)
    plan = copies_per_reading(raw)._jdf.queryExecution().optimizedPlan().toString()
    grouped = "".join(line for line in plan.splitlines() if "Aggregate" in line)
    assert "additionalProperties" not in grouped


def test_only_repeated_readings_are_compared_whole(spark, monkeypatch):
    raw = spark.createDataFrame([_reading(), _reading(), _reading(name="x")], RAW_READINGS)
    plan = deduplicate_readings(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "LeftAnti" in plan
    # With too many copies to hold in every task, the result is the same.
    monkeypatch.setattr(readings, "HELD_REPEATS", 0)
    assert_same_rows(spark_rows(deduplicate_readings(raw))[1], spark_rows(raw.dropDuplicates())[1])


def test_hashes_are_counted_in_small_parts(spark, monkeypatch):
    rows = [_reading(time=TIME + dt.timedelta(minutes=minute)) for minute in range(400)]
    raw = spark.createDataFrame([*rows, rows[7]], RAW_READINGS)
    monkeypatch.setattr(readings, "COUNTED_HASHES", 20)
    sizes = readings._dealt_hashes(raw).rdd.glom().map(len).collect()
    assert sum(sizes) == 401 and max(sizes) < 60
    assert_same_rows(spark_rows(duplicate_readings(raw))[1], [("a", rows[7][7], 2)])
