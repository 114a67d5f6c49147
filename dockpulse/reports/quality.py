"""Data-quality reports of staging, the hourly fact and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import quality as q
from dockpulse.operators.snapshot import latest_snapshot
from dockpulse.operators.staging import stage_readings
from dockpulse.reports.marts import (
    AVAILABILITY_SNAPSHOT_SQL,
    HOURLY_FACT_SQL,
    STAGED_READINGS_SQL,
    fact_for,
    snapshot_for,
)
from dockpulse.session import prepare_session
from dockpulse.sources.tables import scan_readings

_ACCEPTED = "('Empty', 'Low', 'Medium', 'High', 'Full')"


def _not_null_sql(rel: str, col: str) -> str:
    return f"SELECT 'not_null' AS check_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {rel}"


def _accepted_sql(rel: str, col: str) -> str:
    return (f"SELECT 'accepted_values' AS check_name, '{col}' AS column_name, "
            f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN {_ACCEPTED}) AS failures FROM {rel}")


def _unique_sql(rel: str, col: str) -> str:
    return (f"SELECT 'unique' AS check_name, '{col}' AS column_name, (SELECT count(*) FROM (SELECT {col} FROM {rel} "
            f"WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures")


def _report_sql(ctes: str, parts: list[str]) -> str:
    return ctes + "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


FACT_QUALITY_REPORT_SQL = _report_sql(
    f"WITH fact AS ({HOURLY_FACT_SQL})\n",
    [_not_null_sql("fact", c) for c in ("bike_point_id", "common_name", "lat", "lon", "hour_timestamp")]
    + [_accepted_sql("fact", "availability_status")],
)

SNAPSHOT_QUALITY_REPORT_SQL = _report_sql(
    f"WITH snap AS ({AVAILABILITY_SNAPSHOT_SQL})\n",
    [_unique_sql("snap", "bike_point_id"), _not_null_sql("snap", "bike_point_id"),
     _accepted_sql("snap", "availability_status")],
)

STAGING_QUALITY_REPORT_SQL = _report_sql(
    f"WITH stg AS ({STAGED_READINGS_SQL})\n",
    [_not_null_sql("stg", c) for c in ("id", "common_name", "lat", "lon")],
)


def _findings_sql(rel: str, relation: str, checks: list[tuple[str, str]]) -> list[str]:
    out = []
    for name, col in checks:
        if name == "not_null":
            out.append(f"SELECT '{relation}' AS relation, 'not_null' AS check_name, '{col}' AS column_name, "
                       f"CAST(NULL AS VARCHAR) AS value, count(*) AS occurrences FROM {rel} WHERE {col} IS NULL "
                       f"HAVING count(*) > 0")
        elif name == "unique":
            out.append(f"SELECT '{relation}', 'unique', '{col}', CAST({col} AS VARCHAR), count(*) FROM {rel} "
                       f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")
        else:
            out.append(f"SELECT '{relation}', 'accepted_values', '{col}', CAST({col} AS VARCHAR), count(*) FROM {rel} "
                       f"WHERE {col} NOT IN {_ACCEPTED} GROUP BY {col}")
    return out


CHECK_FAILURES_SQL = (
    f"WITH fact AS ({HOURLY_FACT_SQL}), snap AS ({AVAILABILITY_SNAPSHOT_SQL})\n"
    + "\nUNION ALL\n".join(
        _findings_sql("fact", "fact", [(c.name, c.column) for c in q.FACT_CHECKS])
        + _findings_sql("snap", "snapshot", [(c.name, c.column) for c in q.SNAPSHOT_CHECKS])
    )
)


def fact_quality_report_report(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly fact's six declared checks."""
    return q.quality_report(fact_for(spark, tables), q.FACT_CHECKS)


def snapshot_quality_report_report(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot's three declared checks."""
    return q.quality_report(snapshot_for(spark, tables), q.SNAPSHOT_CHECKS)


def staging_quality_report_report(spark: SparkSession, tables: str) -> DataFrame:
    """Staging's four not-null checks over the whole raw table."""
    prepare_session(spark)
    return q.quality_report(stage_readings(scan_readings(spark, tables)), q.STAGING_CHECKS)


def check_failures_report(spark: SparkSession, tables: str) -> DataFrame:
    """Offending values found by the fact and snapshot checks."""
    fact = fact_for(spark, tables)
    return q.check_findings(fact, q.FACT_CHECKS, "fact").unionByName(
        q.check_findings(latest_snapshot(fact), q.SNAPSHOT_CHECKS, "snapshot")
    )
