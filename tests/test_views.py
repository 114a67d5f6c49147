"""Map frames against a count of every station in every frame."""

from __future__ import annotations

import datetime as dt
import math
import random

from dockpulse.operators.views import stations_in_view

START = dt.datetime(2026, 3, 9)


def _tables(spark):
    """Stations, runs and frames made up for the test; many lie on the edges of tiles."""
    random.seed(4)
    ticks = [(tick, START + dt.timedelta(hours=tick)) for tick in range(3)]
    place = lambda: random.choice([random.uniform(-1, 1), random.randint(-9, 9) * 14.0625 / 2 ** random.randint(4, 12)])
    stations = [(tick, place(), place(), random.choice(["Empty", "Full", "Low"])) for tick, _ in ticks for _ in range(60)]
    views = []
    for view in range(150):
        south, west, size = place(), place(), 2.0 ** random.randint(-9, 9)
        views.append((view, START + dt.timedelta(minutes=random.randint(-30, 170)), random.choice([-1, 0, 3, 9, 12, 15, 22, 23]),
                      south, west, south + size * random.choice([1, 0, -0.1]), west + size))
    return ticks, stations, views


def _frames(spark):
    ticks, stations, views = _tables(spark)
    return ticks, stations, views, stations_in_view(
        spark.createDataFrame(views, "view_id long, shown_at timestamp_ntz, zoom int, south double, west double, north double, east double"),
        spark.createDataFrame(ticks, "tick_id long, started_at timestamp_ntz"),
        spark.createDataFrame(stations, "tick_id long, lat double, lon double, availability_status string"))


def test_frames_equal_a_plain_count(spark):
    ticks, stations, views, found = _frames(spark)
    expected = []
    for view, at, zoom, south, west, north, east in views:
        tick = max((tick for tick, started in ticks if started <= at), default=None)
        inside = [s for s in stations if s[0] == tick and south <= s[1] <= north and west <= s[2] <= east]
        size = 3600 / (256 * 2.0 ** zoom)
        tiles = len({(math.floor(s[1] / size), math.floor(s[2] / size)) for s in inside})
        counts = (len(inside), *(sum(s[3] == status for s in inside) for status in ("Empty", "Full")), tiles if 0 <= zoom <= 22 else None)
        expected.append((view, zoom, tick, *(counts if tick is not None else [None] * 4)))
    assert sorted(map(tuple, found.collect())) == expected


def test_tiles_are_counted_where_the_stations_are(spark):
    plan = _frames(spark)[-1]._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tile_lat" in line]
    assert "tile_lat" in plan
