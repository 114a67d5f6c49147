"""Reports that replay the refresh schedule recorded in refresh_ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import probes as pr
from dockpulse.operators import ticks as tk
from dockpulse.reports.marts import STAGED_READINGS_SQL, rollup_sql, snapshot_sql
from dockpulse.session import prepare_session
from dockpulse.sources.tables import scan_readings, scan_table


def _inputs(spark: SparkSession, tables: str):
    prepare_session(spark)
    return scan_readings(spark, tables), scan_table(spark, tables, "refresh_ticks")


def latest_two_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tick rows of the latest and the previous tick id."""
    last = ticks.select(F.max("tick_id")).scalar()
    before = ticks.where(F.col("tick_id") < last).select(F.max("tick_id")).scalar()
    return ticks.where(F.col("tick_id") == before), ticks.where(F.col("tick_id") == last)


# Readings joined to every run whose window holds them (fine for a check).
_TICK_FACT_SQL = rollup_sql(
    STAGED_READINGS_SQL.replace("FROM dock_readings", "FROM dock_readings, refresh_ticks t")
    .replace("SELECT id, url,", "SELECT tick_id, started_at AS as_of, id, url,"),
    "ingested_at >= as_of - INTERVAL 24 HOURS AND ingested_at <= as_of", by="tick_id, as_of,",
)
SNAPSHOT_AT_TICKS_SQL = snapshot_sql(_TICK_FACT_SQL, by="tick_id,")

MISSED_REFRESHES_SQL = """
WITH s AS (SELECT * FROM refresh_ticks WHERE trigger IN ('schedule', 'retry')),
m AS (SELECT unnest(generate_series(
        time_bucket(INTERVAL 20 MINUTES, min(scheduled_at) - INTERVAL 1 MICROSECOND) + INTERVAL 20 MINUTES,
        time_bucket(INTERVAL 20 MINUTES, max(scheduled_at)), INTERVAL 20 MINUTES)) AS scheduled_at FROM s)
SELECT m.scheduled_at, count(s.tick_id) AS runs,
  CAST(epoch_us(min(s.started_at)) - epoch_us(m.scheduled_at) AS DOUBLE) / 1e6 AS first_delay_seconds
FROM m LEFT JOIN s ON s.scheduled_at = m.scheduled_at GROUP BY m.scheduled_at
"""

STATUS_CHANGES_BETWEEN_TICKS_SQL = f"""
WITH snaps AS ({SNAPSHOT_AT_TICKS_SQL}),
a AS (SELECT * FROM snaps WHERE tick_id = (SELECT max(tick_id) FROM refresh_ticks)),
b AS (SELECT * FROM snaps WHERE tick_id = (SELECT max(tick_id) FROM refresh_ticks
                                          WHERE tick_id < (SELECT max(tick_id) FROM refresh_ticks)))
SELECT coalesce(b.bike_point_id, a.bike_point_id) AS bike_point_id, b.availability_status AS status_before,
  a.availability_status AS status_after, b.avg_bikes_available AS bikes_before, a.avg_bikes_available AS bikes_after
FROM b FULL OUTER JOIN a ON a.bike_point_id = b.bike_point_id
WHERE b.availability_status IS DISTINCT FROM a.availability_status
"""

CURRENT_STATUS_SINCE_SQL = f"""
WITH snaps AS ({SNAPSHOT_AT_TICKS_SQL}),
o AS (SELECT tick_id, started_at, row_number() OVER (ORDER BY started_at, tick_id) AS pos FROM refresh_ticks),
t AS (SELECT pos FROM o WHERE tick_id = (SELECT max(tick_id) FROM refresh_ticks)),
s AS (SELECT snaps.bike_point_id, snaps.availability_status, o.tick_id, o.started_at, o.pos FROM snaps JOIN o USING (tick_id)
      WHERE o.pos <= (SELECT pos FROM t)),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY bike_point_id, availability_status ORDER BY pos) AS grp FROM s)
SELECT bike_point_id, availability_status, arg_min(tick_id, pos) AS since_tick_id, min(started_at) AS since_started_at,
  count(*) AS ticks_in_status
FROM g GROUP BY bike_point_id, availability_status, grp HAVING max(pos) = (SELECT pos FROM t)
"""

PROBE_VIEW_AT_CLICK_SQL = f"""
WITH snaps AS ({SNAPSHOT_AT_TICKS_SQL}),
pt AS (
  SELECT p.probe_id, p.lat, p.lon,
    (SELECT t.tick_id FROM refresh_ticks t WHERE t.started_at <= p.clicked_at
     ORDER BY t.started_at DESC, t.tick_id DESC LIMIT 1) AS tick_id
  FROM map_probes p
), m AS (
  SELECT pt.probe_id, s.bike_point_id, s.avg_availability_pct, s.availability_status,
    row_number() OVER (PARTITION BY pt.probe_id ORDER BY s.bike_point_id) AS rn
  FROM pt JOIN snaps s ON s.tick_id = pt.tick_id AND round_even(s.lat, 6) = round_even(pt.lat, 6)
                       AND round_even(s.lon, 6) = round_even(pt.lon, 6)
)
SELECT pt.probe_id, pt.tick_id, m.bike_point_id, m.avg_availability_pct, m.availability_status
FROM pt LEFT JOIN (SELECT * FROM m WHERE rn = 1) AS m USING (probe_id)
"""


def snapshot_at_ticks_report(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot every recorded refresh run would have published."""
    raw, ticks = _inputs(spark, tables)
    return tk.snapshot_at_ticks(raw, ticks)


def missed_refreshes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled marks without a run and start delays of the rest."""
    _, ticks = _inputs(spark, tables)
    return tk.missed_refreshes(ticks)


def status_changes_between_ticks_report(spark: SparkSession, tables: str) -> DataFrame:
    """Status changes between the two latest refresh runs."""
    raw, ticks = _inputs(spark, tables)
    before, after = latest_two_ticks(ticks)
    return tk.status_changes_between(tk.snapshot_at_ticks(raw, before), tk.snapshot_at_ticks(raw, after))


def current_status_since_report(spark: SparkSession, tables: str) -> DataFrame:
    """Since which run each station has shown its status, at the latest run."""
    raw, ticks = _inputs(spark, tables)
    last = ticks.select(F.max("tick_id")).scalar()
    return tk.current_status_since(tk.snapshot_at_ticks(raw, ticks), ticks, last)


def probe_view_at_click_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each map click, the station and availability its user saw."""
    raw, ticks = _inputs(spark, tables)
    probes = scan_table(spark, tables, "map_probes")
    return pr.probe_view_at_click(probes, ticks, tk.snapshot_at_ticks(raw, ticks))
