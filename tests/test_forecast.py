"""The availability forecast equals a direct pandas evaluation of the model,
and it beats a flat last-value forecast on held-out hours of a daily cycle."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd
import pytest

from dockpulse.operators import rollup
from dockpulse.operators.forecast import forecast_availability
from dockpulse.sources.tables import scan_readings

HORIZON, DAMPING, MAX_GAP = 6, 0.8, 24


def _half_up(x, places=0):
    return float(decimal.Decimal(repr(float(x))).quantize(decimal.Decimal(1).scaleb(-places), decimal.ROUND_HALF_UP))


def _status(bikes, docks):
    if _half_up(bikes) == 0:
        return "Empty"
    if docks is not None and not math.isnan(docks) and _half_up(docks - bikes) <= 0:
        return "Full"
    ratio = bikes / docks if docks else None
    if ratio is not None and ratio > 0.7:
        return "High"
    if ratio is not None and ratio > 0.3:
        return "Medium"
    return "Low"


def brute_force(history: pd.DataFrame) -> dict:
    hours = (history.groupby(["bike_point_id", "hour_timestamp"], as_index=False)
             .agg(bikes=("avg_bikes_available", "mean"), docks=("avg_total_docks", "mean")))
    hours = hours[hours["bikes"].notna()]
    origin = history["hour_timestamp"].max()
    out = {}
    for station, rows in hours.groupby("bike_point_id"):
        rows = rows.sort_values("hour_timestamp")
        last = rows.iloc[-1]
        if (origin - last["hour_timestamp"]) / pd.Timedelta(hours=1) > MAX_GAP:
            continue
        profile = rows.groupby(rows["hour_timestamp"].dt.hour)["bikes"].mean().to_dict()
        base = profile[last["hour_timestamp"].hour]
        docks = last["docks"]
        for step in range(1, HORIZON + 1):
            when = origin + pd.Timedelta(hours=step)
            ahead = (when - last["hour_timestamp"]) / pd.Timedelta(hours=1)
            p = profile.get(when.hour, base)
            value = max(p + (last["bikes"] - base) * DAMPING ** ahead, 0.0)
            if not pd.isna(docks):
                value = min(value, max(docks, 0.0))
            bikes = _half_up(value, 1)
            out[(station, when.to_pydatetime(), step)] = (bikes, _status(bikes, docks), _half_up(p, 1), len(rows))
    return out


def _run(df):
    return {
        (r["bike_point_id"], r["forecast_hour"], r["horizon_hours"]):
            (r["forecast_bikes"], r["forecast_status"], r["profile_bikes"], r["history_hours"])
        for r in df.collect()
    }


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_matches_direct_evaluation(spark, tables_root, table_set):
    history = rollup.hourly_history(scan_readings(spark, f"{tables_root}/{table_set}"))
    got = _run(forecast_availability(history))
    expected = brute_force(history.toPandas())
    assert got.keys() == expected.keys()
    for key, (bikes, status, profile, n) in expected.items():
        g = got[key]
        # Means summed in another order can land on the other side of a
        # rounding boundary, so one step of the last place is allowed.
        assert abs(g[0] - bikes) <= 0.1 + 1e-9 and abs(g[2] - profile) <= 0.1 + 1e-9, (key, g, expected[key])
        assert g[3] == n
        if abs(g[0] - bikes) < 1e-9:
            assert g[1] == status


def test_beats_last_value_on_held_out_hours(spark):
    # Made-up station with a clean daily cycle over six days; the last six
    # hours are held out and forecast from the rest.
    start = dt.datetime(2026, 1, 1)
    rows = []
    for h in range(6 * 24):
        t = start + dt.timedelta(hours=h)
        bikes = float(round(10 + 8 * math.sin(2 * math.pi * t.hour / 24)))
        rows.append(("BikePoints_9", "Made-up Street", "000009", 51.5, -0.1, t, bikes, 20.0))
    columns = ("bike_point_id string, common_name string, terminal_name string, lat double, lon double, "
               "hour_timestamp timestamp_ntz, avg_bikes_available double, avg_total_docks double")
    train, held = rows[:-HORIZON], rows[-HORIZON:]
    forecast = forecast_availability(spark.createDataFrame(train, columns)).orderBy("horizon_hours").collect()
    actual = [r[6] for r in held]
    model_error = sum(abs(f["forecast_bikes"] - a) for f, a in zip(forecast, actual)) / HORIZON
    flat_error = sum(abs(train[-1][6] - a) for a in actual) / HORIZON
    assert [f["forecast_hour"] for f in forecast] == [r[5] for r in held]
    assert model_error < flat_error / 2


def _distance(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(1.0, h)))


def rebalancing_brute_force(forecast_rows, snapshot_rows):
    risk = {}
    for r in forecast_rows:
        if r["forecast_status"] in ("Empty", "Full"):
            key = (r["horizon_hours"], 0 if r["forecast_status"] == "Empty" else 1)
            if r["bike_point_id"] not in risk or key < risk[r["bike_point_id"]][0]:
                risk[r["bike_point_id"]] = (key, r)
    snap = {r["bike_point_id"]: r for r in snapshot_rows}
    out = {}
    for station, (_, r) in risk.items():
        if station not in snap:
            continue
        need = "bikes" if r["forecast_status"] == "Empty" else "docks"
        wanted = ("High",) if need == "bikes" else ("Low", "Empty")
        me = snap[station]
        best = None
        if me["lat"] is not None and me["lon"] is not None:
            for other in snap.values():
                if (other["bike_point_id"] in risk or other["availability_status"] not in wanted
                        or other["lat"] is None or other["lon"] is None):
                    continue
                d = _distance((me["lat"], me["lon"]), (other["lat"], other["lon"]))
                if best is None or d < best[0] - 1e-6 or (abs(d - best[0]) <= 1e-6 and other["bike_point_id"] < best[1]):
                    best = (d, other["bike_point_id"])
        out[station] = (need, r["horizon_hours"], best[1] if best else None)
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_rebalancing_matches_brute_force(spark, tables_root, table_set):
    from dockpulse.operators import snapshot as snap_op
    from dockpulse.operators.forecast import rebalancing_candidates
    from dockpulse.reports import REPORT_AS_OF

    raw = scan_readings(spark, f"{tables_root}/{table_set}")
    forecast = forecast_availability(rollup.hourly_history(raw))
    snapshot = snap_op.latest_snapshot(rollup.hourly_fact(raw, REPORT_AS_OF))
    got = {r["bike_point_id"]: (r["need"], r["horizon_hours"], r["partner_id"])
           for r in rebalancing_candidates(forecast, snapshot).collect()}
    assert got == rebalancing_brute_force(forecast.collect(), snapshot.collect())


def test_rebalancing_small_rows(spark):
    from dockpulse.operators.forecast import rebalancing_candidates

    # Made-up stations: A runs out of bikes at hour 2, B fills up at hour 1,
    # C is at risk too (so never a partner), D and E are High and Low helpers.
    t0 = dt.datetime(2026, 1, 1, 1)
    fc_rows = [
        ("A", t0, 1, 2.0, "Low"), ("A", t0 + dt.timedelta(hours=1), 2, 0.0, "Empty"),
        ("B", t0, 1, 20.0, "Full"), ("B", t0 + dt.timedelta(hours=1), 2, 0.0, "Empty"),
        ("C", t0, 1, 0.0, "Empty"),
        ("D", t0, 1, 15.0, "High"), ("E", t0, 1, 3.0, "Low"),
    ]
    forecast = spark.createDataFrame(
        fc_rows, "bike_point_id string, forecast_hour timestamp_ntz, horizon_hours int, forecast_bikes double, "
                 "forecast_status string")
    snap_rows = [
        ("A", "a", 51.5000, -0.1000, "Low"), ("B", "b", 51.5010, -0.1000, "High"),
        ("C", "c", 51.5001, -0.1000, "High"), ("D", "d", 51.5020, -0.1000, "High"),
        ("E", "e", 51.5030, -0.1000, "Low"),
    ]
    snapshot = spark.createDataFrame(
        snap_rows, "bike_point_id string, common_name string, lat double, lon double, availability_status string")
    got = {r["bike_point_id"]: (r["need"], r["horizon_hours"], r["partner_id"])
           for r in rebalancing_candidates(forecast, snapshot).collect()}
    assert got == {"A": ("bikes", 2, "D"), "B": ("docks", 1, "E"), "C": ("bikes", 1, "D")}
