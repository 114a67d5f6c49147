"""Proximity groups equal a brute-force union-find over all station pairs."""

from __future__ import annotations

import math

import pytest

from dockpulse.operators import stations
from dockpulse.operators.proximity import proximity_groups
from dockpulse.sources.tables import scan_readings


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(1.0, h)))


def brute_force(rows, radius_m):
    placed = {i: (lat, lon) for i, lat, lon in rows if lat is not None and lon is not None}
    parent = {i: i for i in placed}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    ids = sorted(placed)
    for a in ids:
        for b in ids:
            if a < b and _haversine(placed[a], placed[b]) <= radius_m:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def _result(df):
    return {r["bike_point_id"]: (r["group_id"], r["group_size"]) for r in df.collect()}


def test_small_rows(spark):
    step = 40 / 111_195.0  # about 40 m of latitude
    rows = [
        # a chain of four stations 40 m apart: one group though its ends are 120 m apart
        ("c1", 51.5, -0.1), ("c2", 51.5 + step, -0.1), ("c3", 51.5 + 2 * step, -0.1), ("c4", 51.5 + 3 * step, -0.1),
        # identical coordinates share a group
        ("s9", 40.0, 10.0), ("s1", 40.0, 10.0),
        # a lone station, one without a position and one across the antimeridian pair
        ("lone", -33.0, 151.0), ("nopos", None, 1.0),
        ("w", 0.0, 179.99999), ("e", 0.0, -179.99999),
        # near a pole, where longitude degrees are tiny
        ("p1", 89.9999, 0.0), ("p2", 89.9999, 90.0),
    ]
    df = spark.createDataFrame(rows, "bike_point_id string, lat double, lon double")
    got = _result(proximity_groups(df, 50.0))
    assert got == brute_force(rows, 50.0)
    assert got["c4"] == ("c1", 4)
    assert got["s9"] == ("s1", 2)
    assert "nopos" not in got
    assert got["e"] == ("e", 2)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("radius_m", [50.0, 400.0])
def test_matches_brute_force_on_directory(spark, tables_root, table_set, radius_m):
    directory = stations.station_directory(scan_readings(spark, f"{tables_root}/{table_set}"))
    rows = [(r["bike_point_id"], r["lat"], r["lon"]) for r in directory.select("bike_point_id", "lat", "lon").collect()]
    got = _result(proximity_groups(directory, radius_m))
    assert got == brute_force(rows, radius_m)
    for station, (group_id, _) in got.items():
        assert got[group_id][0] == group_id
