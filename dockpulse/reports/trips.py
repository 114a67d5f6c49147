"""Reports over hire records and what the map showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import trips as tr
from dockpulse.operators import views as vw
from dockpulse.operators.ticks import snapshot_at_ticks
from dockpulse.reports.availability import ONE_PER_HOUR_SQL
from dockpulse.reports.marts import history_for
from dockpulse.reports.ticks import SNAPSHOT_AT_TICKS_SQL
from dockpulse.session import prepare_session
from dockpulse.sources.tables import scan_readings, scan_table

VAN_MOVES_SQL = """
SELECT later.trip_id, later.bike_id, earlier.end_station_id AS from_id, later.start_station_id AS to_id,
  earlier.ended_at AS left_after, later.started_at AS there_by
FROM (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY started_at, trip_id) AS place FROM bike_trips) AS later
JOIN (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY started_at, trip_id) AS place FROM bike_trips) AS earlier
  ON earlier.bike_id = later.bike_id AND earlier.place = later.place - 1
WHERE earlier.end_station_id <> later.start_station_id
"""


def _lost_sql(status: str, demand: str) -> str:
    return f"""
SELECT bike_point_id, sum(greatest(expected - {demand}, 0)) AS lost, count(*) AS hours, count(expected) AS comparable
FROM (
  SELECT a.*, coalesce(
    (SELECT avg(o.{demand}) FROM h AS o WHERE o.bike_point_id = a.bike_point_id AND o.availability_status <> '{status}' AND hour(o.at) = hour(a.at)),
    (SELECT avg(o.{demand}) FROM h AS o WHERE o.bike_point_id = a.bike_point_id AND o.availability_status <> '{status}')) AS expected
  FROM h AS a WHERE a.availability_status = '{status}'
) AS s GROUP BY 1"""


UNMET_DEMAND_SQL = f"""
WITH h AS MATERIALIZED (
  SELECT bike_point_id, hour_timestamp AS at, availability_status,
    (SELECT count(*) FROM bike_trips WHERE start_station_id = bike_point_id AND date_trunc('hour', started_at) = hour_timestamp) AS hires,
    (SELECT count(*) FROM bike_trips WHERE end_station_id = bike_point_id AND date_trunc('hour', ended_at) = hour_timestamp) AS returns
  FROM ({ONE_PER_HOUR_SQL}) AS one
),
e AS ({_lost_sql('Empty', 'hires')}), f AS ({_lost_sql('Full', 'returns')})
SELECT s.bike_point_id, coalesce(e.hours, 0) AS empty_hours, CASE WHEN e.hours IS NULL THEN 0 WHEN e.comparable > 0 THEN e.lost END AS lost_hires,
  coalesce(f.hours, 0) AS full_hours, CASE WHEN f.hours IS NULL THEN 0 WHEN f.comparable > 0 THEN f.lost END AS lost_returns
FROM (SELECT DISTINCT bike_point_id FROM h) AS s LEFT JOIN e USING (bike_point_id) LEFT JOIN f USING (bike_point_id)
"""

# Every frame is compared with every station of its run.
STATIONS_IN_VIEW_SQL = f"""
WITH snaps AS MATERIALIZED ({SNAPSHOT_AT_TICKS_SQL}),
v AS (
  SELECT *, 3600 / (256 * 2.0 ** zoom) AS size,
    (SELECT tick_id FROM refresh_ticks WHERE started_at <= shown_at ORDER BY started_at DESC, tick_id DESC LIMIT 1) AS tick_id
  FROM map_views
)
SELECT view_id, zoom, v.tick_id,
  CASE WHEN framed THEN count(s.bike_point_id) END AS stations,
  CASE WHEN framed THEN count(s.bike_point_id) FILTER (WHERE s.availability_status = 'Empty') END AS empty_stations,
  CASE WHEN framed THEN count(s.bike_point_id) FILTER (WHERE s.availability_status = 'Full') END AS full_stations,
  CASE WHEN framed AND zoom BETWEEN 0 AND 22 THEN count(DISTINCT (floor(s.lon / size), floor(s.lat / size))) FILTER (WHERE s.bike_point_id IS NOT NULL) END AS tiles
FROM (SELECT *, tick_id IS NOT NULL AND south + west + north + east IS NOT NULL AS framed FROM v) AS v
LEFT JOIN snaps AS s ON s.tick_id = v.tick_id AND s.lat BETWEEN south AND north AND s.lon BETWEEN west AND east
GROUP BY view_id, zoom, v.tick_id, framed
"""


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return scan_table(spark, tables, "bike_trips")


def van_moves_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bikes moved without being hired."""
    return tr.van_moves(_trips(spark, tables))


def unmet_demand_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hires and returns lost per station while it stood Empty or Full."""
    return tr.unmet_demand(history_for(spark, tables), _trips(spark, tables))


def demand_forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hires and returns to expect per station and hour on the day of the newest trip."""
    return tr.demand_forecast(_trips(spark, tables))


def stations_in_view_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations, and markers that hide each other, in every map frame shown."""
    prepare_session(spark)
    ticks = scan_table(spark, tables, "refresh_ticks")
    return vw.stations_in_view(scan_table(spark, tables, "map_views"), ticks, snapshot_at_ticks(scan_readings(spark, tables), ticks))
