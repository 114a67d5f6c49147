"""Reports of the core marts: staging, hourly fact, snapshot, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import rollup, snapshot, staging
from dockpulse.plans.history import backfill_history, read_history
from dockpulse.reports import REPORT_AS_OF, REPORT_AS_OF_SQL
from dockpulse.schemas import PROPERTY_COLUMNS
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources.tables import publish_version, read_version, scan_readings

# Staging over the raw table, in DuckDB SQL (without the audit column): a
# property's value stands where its key is first found among the row's keys.
_PROPERTY_VALUES = ", ".join(
    f"props[list_position(keys, '{key}')].value AS {column}" for key, column in PROPERTY_COLUMNS)
STAGED_READINGS_SQL = f"""
SELECT id, url, common_name, place_type, lat, lon, {_PROPERTY_VALUES}, ingested_at
FROM (
  SELECT * RENAME ("commonName" AS common_name, "placeType" AS place_type, "additionalProperties" AS props),
    list_transform("additionalProperties", lambda p: p.key) AS keys
  FROM dock_readings
) AS keyed
"""

# The fact's averages by the staged count that each one comes from.
_AVERAGED = {
    "nb_bikes": "avg_bikes_available",
    "nb_standard_bikes": "avg_standard_bikes_available",
    "nb_ebikes": "avg_ebikes_available",
    "nb_empty_docks": "avg_empty_docks",
    "nb_docks": "avg_total_docks",
}


def rollup_sql(staged: str, where: str = "TRUE", by: str = "") -> str:
    """DuckDB SQL of the hourly rollup over a staged relation: means first, all else from them.

    ``by`` names further columns to group by, each followed by a comma.
    """
    means = ", ".join(f"avg({count}::INTEGER) AS {count}" for count in _AVERAGED)
    rounded = ", ".join(f"round({count}, 0) AS {name}" for count, name in _AVERAGED.items())
    flags = ", ".join(f"bool_or({flag} = 'true') AS is_{flag}" for flag in ("installed", "locked", "temporary"))
    return f"""
SELECT {by} bike_point_id, common_name, terminal_name, lat, lon, hour_timestamp, {rounded},
  if(nb_docks > 0, round(bike_share * 100, 1), 0.0) AS avg_availability_pct,
  if(nb_docks > 0, round(free_share * 100, 1), 0.0) AS avg_utilisation_pct,
  CASE WHEN nb_bikes = 0 THEN 'Empty' WHEN nb_empty_docks = 0 THEN 'Full' WHEN bike_share > 0.7 THEN 'High'
       WHEN bike_share > 0.3 THEN 'Medium' ELSE 'Low' END AS availability_status,
  is_installed, is_locked, is_temporary, install_timestamp
FROM (
  SELECT *, nb_bikes / nullif(nb_docks, 0) AS bike_share, nb_empty_docks / nullif(nb_docks, 0) AS free_share
  FROM (
    SELECT {by} id AS bike_point_id, common_name, terminal_name, lat, lon, date_trunc('hour', ingested_at) AS hour_timestamp,
      {means}, {flags}, epoch_ms(max(nullif(install_date, '')::BIGINT)) AS install_timestamp
    FROM ({staged}) AS s
    WHERE {where}
    GROUP BY {by} id, common_name, terminal_name, lat, lon, hour_timestamp
  ) AS means
) AS shares
"""


def snapshot_sql(fact: str, by: str = "") -> str:
    """DuckDB SQL of the newest-hour-per-station snapshot over a fact."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {by} bike_point_id
    ORDER BY hour_timestamp DESC, common_name ASC NULLS LAST, terminal_name ASC NULLS LAST,
             lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn
  FROM ({fact}) AS f
) WHERE rn = 1
"""


HOURLY_FACT_SQL = rollup_sql(STAGED_READINGS_SQL, f"ingested_at >= {REPORT_AS_OF_SQL} - INTERVAL 24 HOURS")
AVAILABILITY_SNAPSHOT_SQL = snapshot_sql(HOURLY_FACT_SQL)
HOURLY_HISTORY_SQL = rollup_sql(STAGED_READINGS_SQL)
HOURLY_FACT_DEDUPLICATED_SQL = rollup_sql(
    STAGED_READINGS_SQL.replace("FROM dock_readings", "FROM (SELECT DISTINCT * FROM dock_readings)"),
    f"ingested_at >= {REPORT_AS_OF_SQL} - INTERVAL 24 HOURS",
)


def fact_for(spark: SparkSession, tables: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The hourly fact of the stored readings at ``as_of``."""
    prepare_session(spark)
    return rollup.hourly_fact(scan_readings(spark, tables), as_of)


def snapshot_for(spark: SparkSession, tables: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The availability snapshot of the stored readings at ``as_of``."""
    return snapshot.latest_snapshot(fact_for(spark, tables, as_of))


def history_for(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly rollup over the whole stored history."""
    prepare_session(spark)
    return rollup.hourly_history(scan_readings(spark, tables))


def stage_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Staging relation over the whole raw table, published as a view."""
    prepare_session(spark)
    staged = staging.stage_readings(scan_readings(spark, tables))
    staged.createOrReplaceTempView("stg_bike_points")
    return staged


def hourly_fact_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the hourly fact of the last 24 hours before the report time, and return it."""
    path = f"{shared_work_dir(spark, 'fact')}/fct_bike_points"
    publish_version(rollup.order_newest_first(fact_for(spark, tables)), path)
    return read_version(spark, path)


def availability_snapshot_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the current availability of each station at the report time, and return it."""
    path = f"{shared_work_dir(spark, 'snapshot')}/bike_point_availability_snapshot"
    publish_version(snapshot_for(spark, tables), path)
    return read_version(spark, path)


def hourly_history_report(spark: SparkSession, tables: str) -> DataFrame:
    """Store the hourly rollup of every reading by day, without a cutoff, and return it."""
    prepare_session(spark)
    path = f"{shared_work_dir(spark, 'history')}/hourly_history"
    backfill_history(scan_readings(spark, tables), path)
    return read_history(spark, path)


def hourly_fact_deduplicated_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly fact after replayed and doubled readings are removed."""
    prepare_session(spark)
    raw = scan_readings(spark, tables)
    window = rollup.trailing_window(raw, REPORT_AS_OF)
    return rollup.hourly_rollup(staging.stage_readings(window.dropDuplicates()))
