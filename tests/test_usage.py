"""Usage groups against the best of all divisions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from dockpulse.operators import usage
from dockpulse.reports.availability import hour_of_day_profile_report, station_usage_groups_report

SCHEMA = "bike_point_id string, hour_of_day int, mean_availability_pct double"


def profiles(rows) -> dict[str, np.ndarray | None]:
    values: dict[str, dict] = {}
    for row in rows:
        values.setdefault(row["bike_point_id"], {})[row["hour_of_day"]] = row["mean_availability_pct"]
    found = {}
    for station, hours in values.items():
        known = [value for value in hours.values() if value is not None]
        found[station] = np.array([hours[h] if hours.get(h) is not None else sum(known) / len(known) for h in range(24)]) if known else None
    return found


def least_error(points: np.ndarray, groups: int) -> float:
    """The smallest sum of squared distances of any division, by dynamic programming over all subsets."""
    subsets = 1 << len(points)
    own = [0.0] * subsets
    for subset in range(1, subsets):
        chosen = points[[at for at in range(len(points)) if subset >> at & 1]]
        own[subset] = ((chosen - chosen.mean(axis=0)) ** 2).sum()
    best = own[:]
    for _ in range(groups - 1):
        split = best[:]
        for subset in range(1, subsets):
            part = subset
            while part:
                split[subset] = min(split[subset], own[part] + best[subset ^ part])
                part = part - 1 & subset
        best = split
    return best[-1]


def check(found: list, expected: dict[str, np.ndarray | None], groups: int, optimum: float | None = None) -> None:
    assert {row.bike_point_id for row in found} == set(expected) and len(found) == len(expected)
    members: dict[int, list] = {}
    for row in found:
        if expected[row.bike_point_id] is None:
            assert (row.usage_group, row.group_size, row.distance) == (None, None, None)
        else:
            members.setdefault(row.usage_group, []).append(row)
    assert set(members) <= set(range(groups))
    error = 0.0
    for rows in members.values():
        mean = np.mean([expected[row.bike_point_id] for row in rows], axis=0)
        for row in rows:
            distance = math.dist(expected[row.bike_point_id], mean)
            assert row.group_size == len(rows) and row.distance == pytest.approx(distance, abs=1e-6)
            error += distance ** 2
    if optimum is not None:
        assert error <= 1.1 * optimum + 1e-6


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_groups_of_stored_stations(spark, tables_root, table_set):
    folder = f"{tables_root}/{table_set}"
    expected = profiles(hour_of_day_profile_report(spark, folder).collect())
    points = np.array([profile for profile in expected.values() if profile is not None])
    check(station_usage_groups_report(spark, folder).collect(), expected, 5, least_error(points, 5) if len(points) <= 12 else None)


@pytest.mark.parametrize(("stations", "groups"), [(9, 3), (9, 5), (4, 5), (1, 5), (0, 5)])
def test_groups_of_made_up_stations(spark, stations, groups):
    random.seed(stations * 10 + groups)
    rows = [(f"S{station}", hour, random.choice([None, 0.0, 100.0, random.uniform(0, 100)]))
            for station in range(stations) for hour in random.sample(range(24), random.randint(1, 24))]
    rows += [("unknown", 3, None)] + [(f"copy of {station}", hour, value) for station, hour, value in rows if station == "S0"]
    expected = profiles([dict(zip(("bike_point_id", "hour_of_day", "mean_availability_pct"), row)) for row in rows])
    points = np.array([profile for profile in expected.values() if profile is not None])
    found = usage.usage_groups(spark.createDataFrame(rows, SCHEMA), groups).collect()
    check(found, expected, groups, least_error(points, groups) if len(points) else 0.0)


def test_all_starts_are_refined_together(spark):
    points = np.random.default_rng(5).uniform(0, 100, (60, 24))
    profiles = spark.createDataFrame([(point.tolist(),) for point in points], "profile array<double>").repartition(3)
    starts = [points[:3], points[10:14], np.vstack([points[20:22], np.full((1, 24), 1e6)])]
    for centres, sums in zip(starts, usage._group_sums(profiles, starts)):
        squares = ((points[:, None] - centres) ** 2).sum(axis=2)
        for group, (count, error, *total) in enumerate(sums):
            own = squares.argmin(axis=1) == group
            assert count == own.sum() and error == pytest.approx(squares[own, group].sum()) and total == pytest.approx(points[own].sum(axis=0))
