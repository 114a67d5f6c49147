"""Reports and jobs of the loader: landed files, refresh and history upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.plans import history as hist
from dockpulse.operators.rollup import require_whole_counts
from dockpulse.operators.runs import refresh_run_history
from dockpulse.plans import upkeep
from dockpulse.plans.ingest import LoadPaths, RawHistory, load_landed_polls, set_aside
from dockpulse.plans.refresh import MartPaths, refresh_marts
from dockpulse.plans.retire import RetiringHistory, retire_days
from dockpulse.reports import REPORT_AS_OF
from dockpulse.reports.marts import HOURLY_HISTORY_SQL, STAGED_READINGS_SQL, rollup_sql, snapshot_sql
from dockpulse.reports.readings import DEDUPLICATED_READINGS_SQL, STATION_DIRECTORY_SQL
from dockpulse.schemas import FACT_KEYS
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources import feed
from dockpulse.sources.tables import publish_version, read_version, scan_readings, scan_table, table_path

# A refresh after the landed polls of the next morning have arrived.
REFRESH_AS_OF = dt.datetime(2026, 3, 16, 2, 0, 0)
GRACE_SECONDS = 1200

_STATION = ('{"id": "VARCHAR", "url": "VARCHAR", "commonName": "VARCHAR", "placeType": "VARCHAR", '
            '"additionalProperties": [{"key": "VARCHAR", "value": "VARCHAR", "modified": "VARCHAR"}], '
            '"lat": "DOUBLE", "lon": "DOUBLE"}')

PAYLOAD_VALIDATION_SQL = """
WITH p AS (
  SELECT *, list_filter(string_split(body, chr(10)), lambda l: trim(l) <> '') AS lines FROM feed_payloads
), v AS (
  SELECT *,
    CASE WHEN content_type = 'application/x-ndjson'
         THEN len(list_filter(lines, lambda l: CASE WHEN coalesce(json_valid(l), false)
                                                    THEN json_type(l) <> 'OBJECT' ELSE true END)) = 0
         ELSE CASE WHEN coalesce(json_valid(body), false) THEN
                json_type(body) = 'ARRAY'
                AND len(list_filter(CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[])
                                         ELSE [] END, lambda e: json_type(e) <> 'OBJECT')) = 0
              ELSE false END
    END AS valid,
    CASE WHEN content_type = 'application/x-ndjson'
         THEN len(list_filter(lines, lambda l: NOT coalesce(json_valid(l), false))) > 0
         ELSE NOT coalesce(json_valid(body), false) END AS unparseable
  FROM p
)
SELECT file_name, content_type, valid,
  CASE WHEN valid THEN NULL WHEN unparseable THEN 'unparseable' ELSE 'bad_shape' END AS reason,
  CASE WHEN valid THEN CAST(CASE WHEN content_type = 'application/x-ndjson' THEN len(lines)
                                 ELSE json_array_length(CASE WHEN valid THEN body ELSE '[]' END) END AS BIGINT)
  END AS stations,
  CAST(epoch_us(landed_at) - epoch_us(fetched_at) AS DOUBLE) / 1e6 AS delay_seconds,
  CASE WHEN row_number() OVER w > 1 THEN first_value(file_name) OVER w END AS duplicate_of
FROM v
WINDOW w AS (PARTITION BY body, fetched_at ORDER BY landed_at, file_name
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_VALID_FILES_SQL = f"WITH pv AS ({PAYLOAD_VALIDATION_SQL})\n"

INGEST_POLLS_SQL = _VALID_FILES_SQL + f"""
, objs AS (
  SELECT f.file_name, f.fetched_at,
    CASE WHEN f.content_type = 'application/x-ndjson'
         THEN list_transform(list_filter(string_split(f.body, chr(10)), lambda l: trim(l) <> ''),
                             lambda l: from_json(l, '{_STATION}'))
         ELSE from_json(f.body, '[{_STATION}]') END AS objects
  FROM feed_payloads f JOIN pv USING (file_name) WHERE pv.valid
), s AS (SELECT file_name, fetched_at, unnest(objects) AS o FROM objs)
SELECT o.id AS id, o.url AS url, o.commonName AS "commonName", o.placeType AS "placeType", o.lat AS lat, o.lon AS lon,
  list_transform(o.additionalProperties, lambda e: {{'key': e.key, 'value': e.value,
     'modified': TRY_CAST(replace(e.modified, 'Z', '') AS TIMESTAMP)}}) AS "additionalProperties",
  CAST(fetched_at AS TIMESTAMP) AS ingested_at, CAST(fetched_at AS DATE) AS ingest_date
FROM s
"""

LOAD_COUNTS_SQL = _VALID_FILES_SQL + """
SELECT file_name, landed_at, stations AS rows_loaded,
  CAST((SELECT count(*) FROM dock_readings)
       + sum(stations) OVER (ORDER BY landed_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS raw_rows_after
FROM pv JOIN feed_payloads USING (file_name) WHERE valid
"""

POLL_DELIVERY_LAG_SQL = _VALID_FILES_SQL + f"""
, files AS (
  SELECT f.fetched_at, count(*) AS files, count(*) FILTER (WHERE pv.valid) AS valid_files,
    count(DISTINCT f.body) AS distinct_bodies, min(f.landed_at) AS first_landed_at, max(f.landed_at) AS last_landed_at
  FROM feed_payloads f JOIN pv USING (file_name) GROUP BY f.fetched_at
)
SELECT files.fetched_at, files, valid_files, distinct_bodies, coalesce(st.stations, 0) AS stations,
  first_landed_at, last_landed_at,
  CAST(epoch_us(last_landed_at) - epoch_us(files.fetched_at) AS DOUBLE) / 1e6 AS max_delay_seconds,
  CAST(epoch_us(last_landed_at) - epoch_us(files.fetched_at) AS DOUBLE) / 1e6 > {GRACE_SECONDS} AS late
FROM files LEFT JOIN (SELECT ingested_at, count(DISTINCT id) AS stations FROM (INGEST_ROWS) GROUP BY 1) AS st
  ON st.ingested_at = files.fetched_at
"""
POLL_DELIVERY_LAG_SQL = POLL_DELIVERY_LAG_SQL.replace("INGEST_ROWS", INGEST_POLLS_SQL)


_COMBINED_STAGED_SQL = STAGED_READINGS_SQL.replace(
    "FROM dock_readings",
    f"FROM (SELECT * FROM dock_readings UNION ALL SELECT * FROM ({INGEST_POLLS_SQL})) AS c",
)
# The hourly fact a refresh run rebuilds and checks, and the snapshot it
# publishes when the checks pass.
REFRESH_FACT_SQL = rollup_sql(
    _COMBINED_STAGED_SQL, f"ingested_at >= TIMESTAMP '{REFRESH_AS_OF.isoformat(sep=' ')}' - INTERVAL 24 HOURS"
)
REFRESH_MARTS_SQL = snapshot_sql(REFRESH_FACT_SQL)
UPSERT_HOURLY_HISTORY_SQL = rollup_sql(_COMBINED_STAGED_SQL)


def _changes_sql(name: str, before: str, after: str, key: str) -> str:
    """Rows inserted and changed between two states of a table with the given key."""
    new, old = (f"(SELECT {key} FROM ({state}))" for state in (after, before))
    count = lambda rows: f"(SELECT count(*) FROM ({rows}))"
    inserted = count(f"{new} EXCEPT {old}")
    return (f"SELECT '{name}' AS table_name, {count(before)} AS rows_before, {inserted} AS rows_inserted, "
            f"{count(f'({after}) EXCEPT ({before})')} - {inserted} AS rows_changed, {count(after)} AS rows_after")


_COMBINED_RAW = f"FROM (SELECT * FROM dock_readings UNION ALL SELECT * FROM ({INGEST_POLLS_SQL})) AS c"
MAINTAIN_DERIVED_TABLES_SQL = "\nUNION ALL\n".join(
    _changes_sql(name, state, state.replace("FROM dock_readings", _COMBINED_RAW), key)
    for name, state, key in (
        (upkeep.READINGS, DEDUPLICATED_READINGS_SQL, "*"), (upkeep.DIRECTORY, STATION_DIRECTORY_SQL, "bike_point_id"),
        (upkeep.HOURS, rollup_sql(STAGED_READINGS_SQL), ", ".join(FACT_KEYS))))


_RUN_READINGS_SQL = f"""
SELECT *, list_filter("additionalProperties", lambda p: p.key = 'TerminalName')[1].value AS terminal_name, date_trunc('hour', ingested_at) AS hour
FROM (
  SELECT id, "commonName", lat, lon, "additionalProperties", ingested_at, (SELECT min(pos) FROM runs WHERE started_at >= ingested_at) AS pos FROM dock_readings
  UNION ALL
  SELECT id, "commonName", lat, lon, "additionalProperties", ingested_at, files.pos
  FROM ({INGEST_POLLS_SQL.replace("SELECT o.id AS id,", "SELECT file_name, o.id AS id,")}) AS loaded JOIN files USING (file_name)
) AS readings
"""
# Every run reads all that it can see.
REFRESH_RUN_HISTORY_SQL = f"""
WITH runs AS (SELECT tick_id, started_at, row_number() OVER (ORDER BY started_at, tick_id) AS pos FROM refresh_ticks),
files AS (
  SELECT file_name, valid, stations, (SELECT min(pos) FROM runs WHERE started_at >= landed_at) AS pos
  FROM ({PAYLOAD_VALIDATION_SQL}) AS checked JOIN feed_payloads USING (file_name)
),
loads AS (SELECT pos, count(*) FILTER (WHERE valid) AS loaded, count(*) FILTER (WHERE NOT valid) AS rejected, sum(stations) AS rows_loaded FROM files GROUP BY pos),
readings AS MATERIALIZED ({_RUN_READINGS_SQL}),
facts AS (
  SELECT r.pos, r.tick_id, r.started_at, count(DISTINCT (id, "commonName", terminal_name, x.lat, x.lon, hour)) FILTER (WHERE x.pos IS NOT NULL) AS fact_rows,
    count(DISTINCT id) AS stations, coalesce(bool_or(x.pos IS NOT NULL AND id IS NULL)::INT + bool_or(x.pos IS NOT NULL AND "commonName" IS NULL)::INT
      + bool_or(x.pos IS NOT NULL AND x.lat IS NULL)::INT + bool_or(x.pos IS NOT NULL AND x.lon IS NULL)::INT, 0) AS failed_checks
  FROM runs AS r LEFT JOIN readings AS x ON x.pos <= r.pos AND x.ingested_at >= r.started_at - INTERVAL 24 HOURS GROUP BY ALL
),
published AS (SELECT *, max(CASE WHEN failed_checks = 0 THEN pos END) OVER (ORDER BY pos) AS shown FROM facts)
SELECT p.tick_id, p.started_at, coalesce(loaded, 0) AS files_loaded, coalesce(rejected, 0) AS files_rejected, coalesce(rows_loaded, 0) AS rows_loaded,
  p.fact_rows, p.failed_checks, s.tick_id AS shown_tick_id, s.stations AS shown_stations
FROM published AS p LEFT JOIN facts AS s ON s.pos = p.shown LEFT JOIN loads ON loads.pos = p.pos
"""

KEEP_DAYS = 3
RETIRE_RAW_DAYS_SQL = f"""
SELECT day, readings, hourly_rows, day < DATE '{REPORT_AS_OF.date()}' - {KEEP_DAYS} AS retired
FROM (SELECT ingest_date AS day, count(*) AS readings FROM dock_readings GROUP BY 1)
JOIN (SELECT CAST(hour_timestamp AS DATE) AS day, count(*) AS hourly_rows FROM ({HOURLY_HISTORY_SQL}) AS h GROUP BY 1) USING (day)
"""


def _payloads(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return scan_table(spark, tables, "feed_payloads")


def payload_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Validity, shape, stations, delay and repeats of each landed file; invalid ones are set aside."""
    payloads = _payloads(spark, tables)
    set_aside(feed.validate_payloads(payloads), LoadPaths(shared_work_dir(spark, "validation")), 0, F.localtimestamp())
    return feed.payload_validation(payloads)


def ingest_polls_report(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landed files into a new raw history and return its readings."""
    work = shared_work_dir(spark, "ingest")
    history = RawHistory(f"{work}/raw_bike_points")
    load_landed_polls(spark, _payloads(spark, tables), history, LoadPaths(work))
    return history.read(spark)


def load_counts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each valid landed file adds and the raw total after it."""
    return feed.load_counts(_payloads(spark, tables), scan_readings(spark, tables))


def poll_delivery_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed poll: files, usable files, stations and lateness."""
    return feed.poll_delivery_lag(_payloads(spark, tables), GRACE_SECONDS)


def refresh_marts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run one refresh over the stored history plus landed files and return
    the published snapshot."""
    prepare_session(spark)
    work = shared_work_dir(spark, "refresh")
    history = RawHistory(live_path=f"{work}/raw_bike_points", archive_paths=[table_path(tables, "dock_readings")])
    marts = MartPaths(work)
    refresh_marts(spark, _payloads(spark, tables), history, LoadPaths(work), marts, REFRESH_AS_OF)
    return read_version(spark, marts.snapshot)


def upsert_hourly_history_report(spark: SparkSession, tables: str) -> DataFrame:
    """Store the history of the stored readings, merge the landed polls into
    it and return the merged table."""
    prepare_session(spark)
    work = shared_work_dir(spark, "history")
    path = f"{work}/hourly_history"
    hist.backfill_history(scan_readings(spark, tables), path)
    new = feed.readings_of(feed.parse_payloads(_payloads(spark, tables)))
    history = RawHistory(live_path=f"{work}/raw_bike_points", archive_paths=[table_path(tables, "dock_readings")])
    hist.upsert_history(spark, path, history, new, load=0)
    return hist.read_history(spark, path)


def maintain_derived_tables_report(spark: SparkSession, tables: str) -> DataFrame:
    """Build the derived tables of the stored readings, take in the landed polls, and report what changed."""
    prepare_session(spark)
    work = shared_work_dir(spark, "upkeep")
    history = RawHistory(live_path=f"{work}/raw_bike_points", archive_paths=[table_path(tables, "dock_readings")])
    derived, load = upkeep.DerivedTables(work), LoadPaths(work)
    upkeep.build_derived(spark, history, load, derived)
    return upkeep.maintain_derived(spark, _payloads(spark, tables), history, load, derived)


def refresh_run_history_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the record of all refresh runs, set invalid files aside, and return the record."""
    payloads, raw = _payloads(spark, tables), scan_readings(spark, tables)
    work = shared_work_dir(spark, "runs")
    require_whole_counts(raw.unionByName(feed.readings_of(feed.parse_payloads(payloads))))
    set_aside(feed.validate_payloads(payloads), LoadPaths(work), 0, F.localtimestamp())
    publish_version(refresh_run_history(raw, payloads, scan_table(spark, tables, "refresh_ticks")), f"{work}/refresh_runs")
    return read_version(spark, f"{work}/refresh_runs")


def retire_raw_days_report(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the stored readings into a history of its own, and retire its old days."""
    prepare_session(spark)
    history = RetiringHistory(shared_work_dir(spark, "retire"))
    history.add(scan_readings(spark, tables))
    return retire_days(spark, history, REPORT_AS_OF, KEEP_DAYS)
