"""Reports over the fact, the snapshot and the hourly history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.timefns import floor_hour
from dockpulse.operators import alternatives as al
from dockpulse.operators import availability as av
from dockpulse.operators import forecast as fc
from dockpulse.operators import rollup
from dockpulse.operators import usage as us
from dockpulse.operators.snapshot import latest_snapshot
from dockpulse.reports.marts import (
    STAGED_READINGS_SQL,
    AVAILABILITY_SNAPSHOT_SQL,
    HOURLY_FACT_SQL,
    HOURLY_HISTORY_SQL,
    fact_for,
    history_for,
    rollup_sql,
    snapshot_for,
)
from dockpulse.schemas import MEASURE_COLUMNS
from dockpulse.session import prepare_session
from dockpulse.sources.tables import scan_readings

# The station the single-station trend reports on: the network's hub.
TREND_STATION = "BikePoints_1"
TOP_K = 10
TILE_DEGREES = 0.01


def _with(fact: str = "", snap: str = "", hist: str = "") -> str:
    parts = []
    if fact:
        parts.append(f"fact AS ({fact})")
    if snap:
        parts.append(f"snap AS ({snap})")
    if hist:
        parts.append(f"hist AS ({hist})")
    return "WITH " + ",\n".join(parts) + "\n"


def _mean_tenths_sql(col: str) -> str:
    return (f"CAST(sum(CAST(round({col} * 10) AS BIGINT)) AS DOUBLE)"
            f" / nullif(CAST(count({col}) * 10 AS DOUBLE), 0)")


STATUS_DISTRIBUTION_SQL = _with(fact=HOURLY_FACT_SQL) + """
SELECT hour_timestamp, availability_status, count(*) AS fact_rows, count(DISTINCT bike_point_id) AS stations
FROM fact GROUP BY ALL
"""

SNAPSHOT_STATUS_COUNTS_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + """
SELECT l.availability_status, CAST(l.sort_order AS INTEGER) AS sort_order,
       CAST(coalesce(c.n, 0) AS BIGINT) AS stations
FROM (VALUES ('Empty', 1), ('Low', 2), ('Medium', 3), ('High', 4), ('Full', 5)) AS l(availability_status, sort_order)
LEFT JOIN (SELECT availability_status, count(*) AS n FROM snap GROUP BY 1) AS c USING (availability_status)
ORDER BY l.sort_order
"""

STATION_STATUS_HOURS_SQL = _with(fact=HOURLY_FACT_SQL) + """
SELECT bike_point_id,
  count(*) FILTER (WHERE availability_status = 'Empty') AS empty_hours,
  count(*) FILTER (WHERE availability_status = 'Low') AS low_hours,
  count(*) FILTER (WHERE availability_status = 'Medium') AS medium_hours,
  count(*) FILTER (WHERE availability_status = 'High') AS high_hours,
  count(*) FILTER (WHERE availability_status = 'Full') AS full_hours,
  count(*) AS fact_rows
FROM fact GROUP BY 1
"""

MOST_OFTEN_EMPTY_SQL = _with(fact=HOURLY_FACT_SQL) + f"""
SELECT CAST(row_number() OVER (ORDER BY empty_hours DESC, bike_point_id) AS INTEGER) AS rank,
       bike_point_id, empty_hours, fact_rows
FROM (SELECT bike_point_id, count(*) FILTER (WHERE availability_status = 'Empty') AS empty_hours,
             count(*) AS fact_rows FROM fact GROUP BY 1) AS s
WHERE empty_hours > 0
ORDER BY empty_hours DESC, bike_point_id LIMIT {TOP_K}
"""

EMPTY_OR_FULL_NOW_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + """
SELECT bike_point_id, common_name, lat, lon, availability_status,
       avg_bikes_available, avg_empty_docks, avg_total_docks
FROM snap WHERE availability_status IN ('Empty', 'Full')
"""

NETWORK_HOURLY_TOTALS_SQL = _with(fact=HOURLY_FACT_SQL) + """
SELECT *, CASE WHEN total_docks > 0 THEN round(total_bikes / total_docks * 100, 1) END AS network_availability_pct
FROM (SELECT hour_timestamp, count(DISTINCT bike_point_id) AS stations,
             CAST(sum(avg_bikes_available) AS DOUBLE) AS total_bikes,
             CAST(sum(avg_empty_docks) AS DOUBLE) AS total_empty_docks,
             CAST(sum(avg_total_docks) AS DOUBLE) AS total_docks
      FROM fact GROUP BY 1) AS t
"""

STALE_STATIONS_SQL = _with(fact=HOURLY_FACT_SQL, snap=AVAILABILITY_SNAPSHOT_SQL) + """
SELECT bike_point_id, common_name, hour_timestamp,
       CAST(date_diff('hour', hour_timestamp, (SELECT max(hour_timestamp) FROM fact)) AS BIGINT) AS hours_behind
FROM snap WHERE hour_timestamp < (SELECT max(hour_timestamp) FROM fact)
"""

OUT_OF_SERVICE_STATIONS_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + """
SELECT bike_point_id, common_name, is_installed, is_locked, is_temporary, availability_status, hour_timestamp
FROM snap WHERE is_installed = false OR is_locked = true
"""

MEAN_AVAILABILITY_SQL = _with(fact=HOURLY_FACT_SQL) + f"""
SELECT bike_point_id, {_mean_tenths_sql('avg_availability_pct')} AS mean_availability_pct, count(*) AS hourly_rows
FROM fact GROUP BY 1
"""

DAILY_AVAILABILITY_SQL = _with(hist=HOURLY_HISTORY_SQL) + f"""
SELECT bike_point_id, CAST(hour_timestamp AS DATE) AS day,
       {_mean_tenths_sql('avg_availability_pct')} AS mean_availability_pct,
       count(*) AS hourly_rows,
       count(*) FILTER (WHERE availability_status = 'Empty') AS empty_hours,
       count(*) FILTER (WHERE availability_status = 'Full') AS full_hours
FROM hist GROUP BY 1, 2
"""

NETWORK_DAILY_SUMMARY_SQL = _with(hist=HOURLY_HISTORY_SQL) + f"""
SELECT CAST(hour_timestamp AS DATE) AS day,
       count(DISTINCT bike_point_id) AS stations_reporting,
       count(*) AS hourly_rows,
       {_mean_tenths_sql('avg_availability_pct')} AS mean_availability_pct,
       round(CAST(count(*) FILTER (WHERE availability_status = 'Empty') AS DOUBLE) / count(*) * 100, 1)
         AS empty_share_pct,
       round(CAST(count(*) FILTER (WHERE availability_status = 'Full') AS DOUBLE) / count(*) * 100, 1)
         AS full_share_pct
FROM hist GROUP BY 1
"""

STATION_UTILISATION_RANKING_SQL = _with(hist=HOURLY_HISTORY_SQL) + """
SELECT bike_point_id, count(DISTINCT CAST(hour_timestamp AS DATE)) AS days_reported,
       count(*) FILTER (WHERE availability_status = 'Empty') AS empty_hours,
       count(*) FILTER (WHERE availability_status = 'Full') AS full_hours,
       round(CAST(count(*) FILTER (WHERE availability_status IN ('Empty', 'Full')) AS DOUBLE)
             / count(DISTINCT CAST(hour_timestamp AS DATE)), 2) AS short_hours_per_day
FROM hist GROUP BY 1
"""

HOUR_OF_DAY_PROFILE_SQL = _with(hist=HOURLY_HISTORY_SQL) + f"""
SELECT bike_point_id, CAST(hour(hour_timestamp) AS INTEGER) AS hour_of_day,
       CAST(sum(CAST(avg_bikes_available AS BIGINT)) AS DOUBLE) / nullif(CAST(count(avg_bikes_available) AS DOUBLE), 0) AS mean_bikes,
       {_mean_tenths_sql('avg_availability_pct')} AS mean_availability_pct,
       count(*) AS hourly_rows
FROM hist GROUP BY 1, 2
"""

EMPTY_FULL_EPISODES_SQL = _with(hist=HOURLY_HISTORY_SQL) + """
, hourly AS (
  SELECT bike_point_id, hour_timestamp, availability_status FROM (
    SELECT *, row_number() OVER (PARTITION BY bike_point_id, hour_timestamp
        ORDER BY common_name ASC NULLS LAST, terminal_name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn
    FROM hist) WHERE rn = 1 AND availability_status IN ('Empty', 'Full')
), runs AS (
  SELECT *, CAST(epoch(hour_timestamp) / 3600 AS BIGINT)
            - row_number() OVER (PARTITION BY bike_point_id, availability_status ORDER BY hour_timestamp) AS grp
  FROM hourly
)
SELECT bike_point_id, availability_status, min(hour_timestamp) AS start_hour, max(hour_timestamp) AS end_hour,
       CAST(date_diff('hour', min(hour_timestamp), max(hour_timestamp)) + 1 AS BIGINT) AS hours
FROM runs GROUP BY bike_point_id, availability_status, grp
"""

STATION_COUNT_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + "SELECT count(*) AS station_count FROM snap"

MAP_MARKERS_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + """
SELECT bike_point_id, common_name, lat, lon, avg_bikes_available, avg_availability_pct, availability_status,
  CASE availability_status WHEN 'High' THEN 'green' WHEN 'Medium' THEN 'orange' ELSE 'red' END AS colour,
  '<b>' || coalesce(common_name, 'None') || '</b><br>ID: ' || bike_point_id
  || '<br>Bikes Available: ' || coalesce(CAST(avg_bikes_available AS VARCHAR), 'nan')
  || '<br>Availability: ' || coalesce(CAST(avg_availability_pct AS VARCHAR), 'nan')
  || '%<br>Status: ' || availability_status AS label
FROM snap
"""

MAP_TILES_SQL = _with(snap=AVAILABILITY_SNAPSHOT_SQL) + f"""
SELECT CAST(floor(lon / {TILE_DEGREES}) AS BIGINT) AS tile_x, CAST(floor(lat / {TILE_DEGREES}) AS BIGINT) AS tile_y,
       count(*) AS stations, CAST(sum(avg_bikes_available) AS DOUBLE) AS bikes,
       CAST(sum(avg_total_docks) AS DOUBLE) AS docks,
       {_mean_tenths_sql('avg_availability_pct')} AS mean_availability_pct
FROM snap WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

TREND_SERIES_SQL = _with(fact=HOURLY_FACT_SQL) + """
SELECT bike_point_id, common_name, hour_timestamp, avg_bikes_available, avg_availability_pct
FROM fact ORDER BY bike_point_id, hour_timestamp
"""

STATION_TREND_SQL = _with(fact=HOURLY_FACT_SQL) + f"""
SELECT bike_point_id, common_name, hour_timestamp, avg_bikes_available, avg_availability_pct
FROM fact WHERE bike_point_id = '{TREND_STATION}' ORDER BY hour_timestamp
"""


def status_distribution_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations per availability status, hour by hour, last 24 hours."""
    return av.status_distribution(fact_for(spark, tables))


def snapshot_status_counts_report(spark: SparkSession, tables: str) -> DataFrame:
    """The map legend's station count per status."""
    return av.snapshot_status_counts(snapshot_for(spark, tables))


def station_status_hours_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, last-24-hour fact rows in each status."""
    return av.station_status_hours(fact_for(spark, tables))


def most_often_empty_report(spark: SparkSession, tables: str) -> DataFrame:
    """Top-10 stations by Empty hours in the last 24 hours."""
    return av.most_often_empty(fact_for(spark, tables), TOP_K)


def empty_or_full_now_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations riders cannot use right now."""
    return av.empty_or_full_now(snapshot_for(spark, tables))


def network_hourly_totals_report(spark: SparkSession, tables: str) -> DataFrame:
    """Network-wide hourly totals over the last 24 hours."""
    return av.network_hourly_totals(fact_for(spark, tables))


def stale_stations_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations still shown though they dropped out of the feed."""
    fact = fact_for(spark, tables)
    return av.stale_stations(fact, latest_snapshot(fact))


def out_of_service_stations_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations flagged not installed or locked."""
    return av.out_of_service_stations(snapshot_for(spark, tables))


def mean_availability_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's 24-hour mean availability."""
    return av.mean_availability(fact_for(spark, tables))


def daily_availability_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and day: mean availability, Empty and Full hours."""
    return av.daily_availability(history_for(spark, tables))


def network_daily_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of the whole history: stations reporting, mean availability
    and the share of station-hours Empty or Full."""
    return av.network_daily_summary(history_for(spark, tables))


def station_utilisation_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations ranked by hours Empty plus hours Full per reported day over
    the whole history, where bikes or docks run short most often."""
    return av.station_shortage_ranking(history_for(spark, tables))


def hour_of_day_profile_report(spark: SparkSession, tables: str) -> DataFrame:
    """Typical daily pattern per station."""
    return av.hour_of_day_profile(history_for(spark, tables))


def approx_availability_quantiles_report(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate availability percentiles per hour of the history."""
    return av.availability_quantiles(history_for(spark, tables))


def empty_full_episodes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of consecutive Empty or Full hours over the whole history."""
    return av.empty_full_episodes(history_for(spark, tables))


def station_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Number of stations on the map."""
    return av.station_count(snapshot_for(spark, tables))


def map_markers_report(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's map layer."""
    return av.map_markers(snapshot_for(spark, tables))


def map_tiles_report(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot aggregated into 0.01-degree tiles."""
    return av.map_tiles(snapshot_for(spark, tables), TILE_DEGREES)


def trend_series_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly trend of every station, by id then hour."""
    return av.trend_series(fact_for(spark, tables))


def station_trend_report(spark: SparkSession, tables: str) -> DataFrame:
    """The hub station's hourly trend, oldest first."""
    return av.station_trend(fact_for(spark, tables), TREND_STATION)


# The two refresh times compared by the fact-change report: the run at the
# end of the history and one fifty minutes earlier, off the hour.
CHANGES_BEFORE = dt.datetime(2026, 3, 15, 23, 10, 0)
CHANGES_AFTER = dt.datetime(2026, 3, 16, 0, 0, 0)

_FACT_BEFORE_SQL = rollup_sql(STAGED_READINGS_SQL, "ingested_at >= TIMESTAMP '2026-03-14 23:10:00'")
_FACT_AFTER_SQL = rollup_sql(STAGED_READINGS_SQL, "ingested_at >= TIMESTAMP '2026-03-15 00:00:00'")

FACT_CHANGES_BETWEEN_SQL = f"""
WITH b AS ({_FACT_BEFORE_SQL}), a AS ({_FACT_AFTER_SQL})
SELECT * FROM (
  SELECT
    CASE WHEN b.bike_point_id IS NULL AND b.hour_timestamp IS NULL THEN a.bike_point_id ELSE b.bike_point_id END AS bike_point_id,
    CASE WHEN b.hour_timestamp IS NULL THEN a.common_name ELSE b.common_name END AS common_name,
    CASE WHEN b.hour_timestamp IS NULL THEN a.terminal_name ELSE b.terminal_name END AS terminal_name,
    CASE WHEN b.hour_timestamp IS NULL THEN a.lat ELSE b.lat END AS lat,
    CASE WHEN b.hour_timestamp IS NULL THEN a.lon ELSE b.lon END AS lon,
    coalesce(b.hour_timestamp, a.hour_timestamp) AS hour_timestamp,
    CASE WHEN b.hour_timestamp IS NULL THEN 'added' WHEN a.hour_timestamp IS NULL THEN 'removed'
         WHEN struct_pack({', '.join(f'{c} := b.{c}' for c in MEASURE_COLUMNS)})
              IS DISTINCT FROM struct_pack({', '.join(f'{c} := a.{c}' for c in MEASURE_COLUMNS)}) THEN 'changed' END AS change,
    b.avg_bikes_available AS bikes_before, a.avg_bikes_available AS bikes_after,
    b.avg_availability_pct AS pct_before, a.avg_availability_pct AS pct_after
  FROM b FULL OUTER JOIN a
    ON b.bike_point_id IS NOT DISTINCT FROM a.bike_point_id AND b.common_name IS NOT DISTINCT FROM a.common_name
   AND b.terminal_name IS NOT DISTINCT FROM a.terminal_name AND b.lat IS NOT DISTINCT FROM a.lat
   AND b.lon IS NOT DISTINCT FROM a.lon AND b.hour_timestamp IS NOT DISTINCT FROM a.hour_timestamp
) WHERE change IS NOT NULL
"""


def fact_changes_between_report(spark: SparkSession, tables: str) -> DataFrame:
    """What changed in the hourly fact between two refresh times."""
    from dockpulse.operators.changes import fact_changes

    return fact_changes(fact_for(spark, tables, CHANGES_BEFORE), fact_for(spark, tables, CHANGES_AFTER))


def approx_station_count_by_day_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct stations per day of the raw history."""
    from dockpulse.operators.changes import approx_station_count_by_day
    from dockpulse.session import prepare_session
    from dockpulse.sources.tables import scan_readings

    prepare_session(spark)
    return approx_station_count_by_day(scan_readings(spark, tables))


ONE_PER_HOUR_SQL = f"""
SELECT * FROM ({HOURLY_HISTORY_SQL}) AS hist
QUALIFY row_number() OVER (PARTITION BY bike_point_id, hour_timestamp
  ORDER BY common_name NULLS LAST, terminal_name NULLS LAST, lat NULLS LAST, lon NULLS LAST) = 1
"""

# Every pair of stations in an hour is measured.
NEAREST_ALTERNATIVES_SQL = f"""
WITH h AS ({ONE_PER_HOUR_SQL}),
asking AS (SELECT * FROM h WHERE availability_status IN ('Empty', 'Full')),
pairs AS (
  SELECT a.bike_point_id, a.hour_timestamp, o.bike_point_id AS other,
    2 * 6371000.0 * asin(sqrt(least(1.0, sin(radians(o.lat - a.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - a.lon) / 2) ** 2))) AS meters
  FROM asking AS a JOIN h AS o ON o.hour_timestamp = a.hour_timestamp AND o.bike_point_id <> a.bike_point_id
    AND CASE a.availability_status WHEN 'Empty' THEN o.avg_bikes_available > 0 ELSE o.avg_empty_docks > 0 END
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND o.lat IS NOT NULL AND o.lon IS NOT NULL
),
nearest AS (
  SELECT bike_point_id, hour_timestamp, min(other) AS alternative_id, min(meters) AS distance_m
  FROM (SELECT *, min(meters) OVER (PARTITION BY bike_point_id, hour_timestamp) AS least_meters FROM pairs)
  WHERE meters <= least_meters + 1e-6 GROUP BY 1, 2
)
SELECT bike_point_id, hour_timestamp, availability_status, alternative_id, distance_m
FROM asking LEFT JOIN nearest USING (bike_point_id, hour_timestamp)
"""

# Each forecast is worked out from the hours up to its origin.
FORECAST_BACKTEST_SQL = f"""
WITH h AS MATERIALIZED (
  SELECT bike_point_id, hour_timestamp AS at, avg_bikes_available AS bikes, avg_total_docks AS docks
  FROM ({ONE_PER_HOUR_SQL}) WHERE avg_bikes_available IS NOT NULL
),
means AS (
  SELECT o.bike_point_id, o.at, hour(x.at) AS of_day, avg(x.bikes) AS profile
  FROM h AS o JOIN h AS x ON x.bike_point_id = o.bike_point_id AND x.at <= o.at GROUP BY ALL
),
pairs AS (
  SELECT o.*, t.bikes AS actual, date_diff('hour', o.at, t.at) AS hours_ahead, own.profile AS own_profile, coalesce(m.profile, own.profile) AS profile
  FROM h AS o JOIN h AS t ON t.bike_point_id = o.bike_point_id AND t.at > o.at AND t.at <= o.at + INTERVAL {fc.DEFAULT_HORIZON_HOURS} HOURS
  JOIN means AS own ON own.bike_point_id = o.bike_point_id AND own.at = o.at AND own.of_day = hour(o.at)
  LEFT JOIN means AS m ON m.bike_point_id = o.bike_point_id AND m.at = o.at AND m.of_day = hour(t.at)
),
forecasts AS (SELECT *, greatest(profile + (bikes - own_profile) * {fc.DEFAULT_DAMPING} ** hours_ahead, 0) AS forecast FROM pairs)
SELECT bike_point_id, hours_ahead::INTEGER AS hours_ahead, count(*) AS pairs, avg(abs(actual - bikes)) AS naive_error,
  avg(abs(actual - CASE WHEN docks IS NULL THEN forecast ELSE least(forecast, greatest(docks, 0)) END)) AS forecast_error
FROM forecasts GROUP BY 1, 2
"""


def nearest_alternatives_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every hour a station stood Empty or Full, the nearest that could serve its riders."""
    return al.nearest_alternatives(history_for(spark, tables))


def forecast_backtest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of the forecast on the whole history, per station and hours ahead."""
    return fc.forecast_backtest(history_for(spark, tables))


def station_usage_groups_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations grouped by their typical day."""
    return us.usage_groups(av.hour_of_day_profile(history_for(spark, tables)))


def availability_forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bikes and availability per station for the six hours after the
    newest hour of the history, from its hour-of-day profile and its last
    deviation from it."""
    prepare_session(spark)
    raw = scan_readings(spark, tables)
    newest_hour = raw.select(floor_hour(F.max("ingested_at"))).scalar()
    return fc.forecast_availability(rollup.hourly_history(raw), newest_hour)


def rebalancing_candidates_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations forecast to run out of bikes or docks in the coming six
    hours, with the nearest station that has spare bikes or docks now."""
    return fc.rebalancing_candidates(availability_forecast_report(spark, tables), snapshot_for(spark, tables))
