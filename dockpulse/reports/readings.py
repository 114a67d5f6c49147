"""Reports over the raw reading history and station identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import proximity as px
from dockpulse.operators import readings as rd
from dockpulse.operators import series
from dockpulse.operators import stations as st
from dockpulse.plans.upkeep import update_directory
from dockpulse.schemas import RAW_COLUMNS, RAW_READINGS
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources.tables import publish_table, read_version, scan_readings

STALE_MINUTES = 60


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return scan_readings(spark, tables)


def _prop(key: str) -> str:
    return f"""list_filter("additionalProperties", lambda p: p.key = '{key}')[1]"""


ALL_RAW = 'id, url, "commonName", "placeType", lat, lon, "additionalProperties", ingested_at, ingest_date'

DEDUPLICATED_READINGS_SQL = "SELECT DISTINCT * FROM dock_readings"

DUPLICATE_READINGS_SQL = f"""
SELECT id, ingested_at, count(*) AS copies FROM dock_readings GROUP BY {ALL_RAW} HAVING count(*) > 1
"""

DAILY_LOAD_STATS_SQL = f"""
SELECT ingest_date, count(*) AS readings, count(DISTINCT id) AS stations, count(DISTINCT ingested_at) AS poll_times,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dock_readings d2 WHERE d2.ingest_date = d.ingest_date)) AS duplicate_rows,
  count(*) FILTER (WHERE "additionalProperties" IS NULL OR len("additionalProperties") = 0) AS empty_property_lists
FROM dock_readings d GROUP BY ingest_date
"""

PROPERTY_KEY_CENSUS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, "additionalProperties" AS props FROM dock_readings),
e AS (SELECT rid, unnest(props, recursive := true) FROM r),
k AS (SELECT rid, key, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls FROM e GROUP BY rid, key)
SELECT key, CAST(sum(n) AS BIGINT) AS entries, count(*) AS readings, count(*) FILTER (WHERE n > 1) AS repeated_readings,
  CAST(sum(nulls) AS BIGINT) AS null_values,
  coalesce(key IN ('TerminalName', 'Installed', 'Locked', 'InstallDate', 'RemovalDate', 'Temporary', 'NbBikes',
                   'NbEmptyDocks', 'NbDocks', 'NbStandardBikes', 'NbEBikes'), false) AS known
FROM k GROUP BY key
"""

UNPARSEABLE_COUNTS_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT id, ingested_at, '{k}' AS property_key, {_prop(k)}.value AS value FROM dock_readings"
    for k in rd.COUNT_KEYS
) + """)
SELECT id, ingested_at, property_key, value, count(*) AS occurrences FROM v
WHERE value IS NOT NULL AND TRY_CAST(value AS INTEGER) IS NULL
GROUP BY ALL
"""

_COUNTS_SQL = f"""
SELECT id, ingested_at,
  TRY_CAST({_prop('NbBikes')}.value AS INTEGER) AS b, TRY_CAST({_prop('NbStandardBikes')}.value AS INTEGER) AS s,
  TRY_CAST({_prop('NbEBikes')}.value AS INTEGER) AS eb, TRY_CAST({_prop('NbEmptyDocks')}.value AS INTEGER) AS e,
  TRY_CAST({_prop('NbDocks')}.value AS INTEGER) AS d
FROM dock_readings
"""

_SERIES_SQL = f"""
SELECT id, ingest_date, ingested_at, {_prop('TerminalName')}.value AS terminal_name, CAST({_prop('NbBikes')}.value AS INTEGER) AS bikes,
  CAST({_prop('NbEBikes')}.value AS INTEGER) AS ebikes, CAST({_prop('NbEmptyDocks')}.value AS INTEGER) AS free_docks,
  CAST({_prop('NbDocks')}.value AS INTEGER) AS docks
FROM dock_readings
"""

DOCK_OUTAGE_PERIODS_SQL = f"""
WITH c AS ({_SERIES_SQL}),
u AS (
  SELECT id, terminal_name, docks AS usual FROM c WHERE docks IS NOT NULL GROUP BY id, terminal_name, docks
  QUALIFY row_number() OVER (PARTITION BY id, terminal_name ORDER BY count(DISTINCT ingested_at) DESC, docks DESC) = 1
),
t AS (
  SELECT id, terminal_name, ingested_at, max(bikes + free_docks) AS reported FROM c WHERE bikes + free_docks IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT t.*, usual - reported AS missing, lead(ingested_at) OVER w AS next_at,
    row_number() OVER w - row_number() OVER (PARTITION BY t.id, t.terminal_name, reported < usual ORDER BY ingested_at) AS run
  FROM t JOIN u ON t.id = u.id AND t.terminal_name IS NOT DISTINCT FROM u.terminal_name
  WINDOW w AS (PARTITION BY t.id, t.terminal_name ORDER BY ingested_at)
)
SELECT id AS bike_point_id, terminal_name, min(ingested_at) AS started_at, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at,
  max(missing) AS docks_missing
FROM o WHERE missing > 0 GROUP BY id, terminal_name, run
"""

BIKE_TURNOVER_SQL = f"""
WITH c AS (SELECT id, terminal_name, ingested_at, max(bikes) AS bikes FROM ({_SERIES_SQL}) WHERE bikes IS NOT NULL GROUP BY ALL),
d AS (SELECT *, bikes - lag(bikes) OVER (PARTITION BY id, terminal_name ORDER BY ingested_at) AS change FROM c)
SELECT id AS bike_point_id, date_trunc('hour', ingested_at) AS hour_timestamp, count(*) AS comparisons,
  coalesce(sum(change) FILTER (WHERE change > 0), 0) AS bikes_in, coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS bikes_out,
  max(abs(change)) AS largest_change
FROM d WHERE change IS NOT NULL GROUP BY 1, 2
"""

EBIKE_SHARE_TREND_SQL = f"""
SELECT id AS bike_point_id, ingest_date AS day, count(*) FILTER (WHERE usable) AS readings, avg(bikes) FILTER (WHERE usable) AS mean_bikes,
  avg(ebikes) FILTER (WHERE usable) AS mean_ebikes,
  sum(ebikes) FILTER (WHERE usable) / nullif(sum(bikes) FILTER (WHERE usable), 0) AS ebike_share
FROM (SELECT *, bikes IS NOT NULL AND ebikes IS NOT NULL AS usable FROM ({_SERIES_SQL})) AS c GROUP BY 1, 2
"""

DOCK_COUNT_ANOMALIES_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (
  SELECT id, ingested_at, 'over_capacity' AS anomaly FROM c WHERE b + e > d
  UNION ALL SELECT id, ingested_at, 'zero_docks' FROM c WHERE d = 0 AND (b > 0 OR e > 0)
  UNION ALL SELECT id, ingested_at, 'split_mismatch' FROM c WHERE s + eb <> b
)
SELECT id AS bike_point_id, anomaly, count(*) AS readings, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM k GROUP BY 1, 2
"""

STALE_SENSOR_READINGS_SQL = f"""
WITH r AS (
  SELECT id, ingested_at, {_prop('NbBikes')} AS e FROM dock_readings
), f AS (
  SELECT id, ingested_at,
    coalesce(e.modified IS NOT NULL AND e.modified < ingested_at - INTERVAL {STALE_MINUTES} MINUTES, false) AS stale,
    e.value IS NOT NULL AS has_value
  FROM r
), latest AS (SELECT id, max(ingested_at) AS t FROM f GROUP BY id)
SELECT f.id AS bike_point_id, count(*) AS readings, count(*) FILTER (WHERE stale) AS stale_readings,
  max(CASE WHEN has_value AND NOT stale THEN f.ingested_at END) AS last_fresh_at,
  bool_and(stale) FILTER (WHERE f.ingested_at = latest.t) AS stale_now
FROM f JOIN latest ON f.id = latest.id GROUP BY f.id
"""

_SLOT_SQL = "date_trunc('hour', ingested_at) + to_minutes(CAST(floor(minute(ingested_at) / 20) * 20 AS BIGINT))"

POLL_NETWORK_TOTALS_SQL = f"""
SELECT {_SLOT_SQL} AS slot, count(*) AS readings, count(DISTINCT id) AS stations,
  CAST(sum(CAST({_prop('NbBikes')}.value AS INTEGER)) AS BIGINT) AS bikes,
  CAST(sum(CAST({_prop('NbEmptyDocks')}.value AS INTEGER)) AS BIGINT) AS empty_docks,
  CAST(sum(CAST({_prop('NbDocks')}.value AS INTEGER)) AS BIGINT) AS docks
FROM dock_readings GROUP BY 1
"""

STATION_POLL_COVERAGE_SQL = f"""
SELECT id AS bike_point_id, min(slot) AS first_slot, max(slot) AS last_slot,
  CAST(date_diff('minute', min(slot), max(slot)) / 20 + 1 AS BIGINT) AS slots_expected,
  count(DISTINCT slot) AS slots_seen,
  CAST(date_diff('minute', min(slot), max(slot)) / 20 + 1 AS BIGINT) - count(DISTINCT slot) AS slots_missed
FROM (SELECT id, {_SLOT_SQL} AS slot FROM dock_readings) GROUP BY id
"""

_ATTRS_SQL = f"""
SELECT id, ingested_at, "commonName" AS common_name, {_prop('TerminalName')}.value AS terminal_name, lat, lon
FROM dock_readings
"""

STATION_RENAMES_SQL = f"""
WITH v AS (
  SELECT id, common_name, terminal_name, lat, lon, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
         count(*) AS readings
  FROM ({_ATTRS_SQL}) GROUP BY ALL
)
SELECT * FROM (
  SELECT id AS bike_point_id, common_name, terminal_name, lat, lon, first_seen, last_seen, readings,
         count(*) OVER (PARTITION BY id) AS variants FROM v
) WHERE variants >= 2
"""

STATION_DIRECTORY_SQL = f"""
WITH r AS (
  SELECT id, ingested_at, "commonName" AS common_name, {_prop('TerminalName')}.value AS terminal_name, lat, lon,
    {_prop('Installed')}.value AS installed, {_prop('Locked')}.value AS locked, {_prop('Temporary')}.value AS temporary,
    CASE WHEN {_prop('InstallDate')}.value <> '' THEN epoch_ms(CAST({_prop('InstallDate')}.value AS BIGINT)) END
      AS install_timestamp
  FROM dock_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, common_name ASC NULLS LAST,
      terminal_name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn,
    min(ingested_at) OVER (PARTITION BY id) AS first_seen, max(ingested_at) OVER (PARTITION BY id) AS last_seen,
    count(*) OVER (PARTITION BY id) AS readings
  FROM r
)
SELECT id AS bike_point_id, common_name, terminal_name, lat, lon, installed, locked, temporary, install_timestamp,
  first_seen, last_seen, readings
FROM ranked WHERE rn = 1
"""

STATION_ATTRIBUTE_VERSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({_ATTRS_SQL})),
o AS (
  SELECT *, lag(common_name) OVER w AS pc, lag(terminal_name) OVER w AS pt, lag(lat) OVER w AS pla,
    lag(lon) OVER w AS plo, row_number() OVER w AS rn
  FROM e WINDOW w AS (PARTITION BY id ORDER BY ingested_at, common_name ASC NULLS LAST,
    terminal_name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST)
), s AS (
  SELECT *, sum(CASE WHEN rn = 1 OR pc IS DISTINCT FROM common_name OR pt IS DISTINCT FROM terminal_name
                       OR pla IS DISTINCT FROM lat OR plo IS DISTINCT FROM lon THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY rn) AS version
  FROM o
), v AS (
  SELECT id, version, any_value(common_name) AS common_name, any_value(terminal_name) AS terminal_name,
    any_value(lat) AS lat, any_value(lon) AS lon, min(ingested_at) AS valid_from, count(*) AS entries
  FROM s GROUP BY id, version
)
SELECT id AS bike_point_id, common_name, terminal_name, lat, lon, valid_from,
  lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, entries
FROM v
"""


def deduplicated_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Store one copy of each distinct reading by day, and return them."""
    path = f"{shared_work_dir(spark, 'distinct')}/deduplicated_readings"
    publish_table(rd.deduplicate_readings(_raw(spark, tables)), path, partition_by=("ingest_date",))
    return spark.read.schema(RAW_READINGS).parquet(path).select(*RAW_COLUMNS)


def duplicate_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw readings stored more than once."""
    return rd.duplicate_readings(_raw(spark, tables))


def daily_load_stats_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day load statistics of the raw history."""
    return rd.daily_load_stats(_raw(spark, tables))


def property_key_census_report(spark: SparkSession, tables: str) -> DataFrame:
    """Census of property keys in the raw history."""
    return rd.property_key_census(_raw(spark, tables))


def unparseable_counts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count properties that would make the hourly fact fail."""
    return rd.unparseable_counts(_raw(spark, tables))


def dock_count_anomalies_report(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose counts contradict each other, per station and kind."""
    return rd.dock_count_anomalies(_raw(spark, tables))


def stale_sensor_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations whose bike count stopped updating (over 60 minutes old)."""
    return rd.stale_sensor_readings(_raw(spark, tables), STALE_MINUTES)


def poll_network_totals_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per 20-minute slot network totals over the whole history."""
    return rd.poll_network_totals(_raw(spark, tables))


def station_poll_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per station poll slots seen and missed."""
    return rd.station_poll_coverage(_raw(spark, tables))


def station_renames_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations seen under more than one name, terminal or position."""
    return st.station_renames(_raw(spark, tables))


def station_directory_report(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the raw history into a station directory, and return it."""
    path = f"{shared_work_dir(spark, 'directory')}/station_directory"
    update_directory(_raw(spark, tables), path)
    return read_version(spark, path)


def station_attribute_versions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Versions of each station's identity attributes with validity."""
    return st.station_attribute_versions(_raw(spark, tables))


def station_proximity_groups_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stations grouped into sites by links of at most 50 metres, over the
    latest position of each station in the directory."""
    directory = st.station_directory(_raw(spark, tables))
    return px.proximity_groups(directory, px.DEFAULT_RADIUS_M)


def dock_outage_periods_report(spark: SparkSession, tables: str) -> DataFrame:
    """Spans in which terminals had docks out of service."""
    return series.dock_outage_periods(_raw(spark, tables))


def bike_turnover_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bikes brought and taken per station and hour, from successive counts."""
    return series.bike_turnover(_raw(spark, tables))


def ebike_share_trend_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of e-bikes among available bikes per station and day."""
    return rd.ebike_share_trend(_raw(spark, tables))
