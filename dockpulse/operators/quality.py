"""Declared data checks and their reports.

Each check finds offending rows or values; it passes when there are none.
A report runs all checks of a relation in as few passes as possible: the
not-null and accepted-values checks share one aggregation, and each unique
check adds one grouped count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.schemas import STATUSES


@dataclass(frozen=True)
class Check:
    """A declared check: ``not_null``, ``unique`` or ``accepted_values``."""

    name: str
    column: str
    values: tuple[str, ...] = ()


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


def accepted_values(column: str, values=STATUSES) -> Check:
    return Check("accepted_values", column, tuple(values))


FACT_CHECKS = (
    not_null("bike_point_id"), not_null("common_name"), not_null("lat"), not_null("lon"),
    not_null("hour_timestamp"), accepted_values("availability_status"),
)
SNAPSHOT_CHECKS = (unique("bike_point_id"), not_null("bike_point_id"), accepted_values("availability_status"))
STAGING_CHECKS = (not_null("id"), not_null("common_name"), not_null("lat"), not_null("lon"))


class CheckFailed(RuntimeError):
    """Raised when a gating check fails; carries the report rows."""

    def __init__(self, relation: str, report: list):
        self.relation = relation
        self.report = report
        failed = [f"{r['check_name']}({r['column_name']})={r['failures']}" for r in report if not r["passed"]]
        super().__init__(f"{relation} checks failed: {', '.join(failed)}")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _outside(column: str, values) -> F.Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside the list (exact text), with their counts."""
    return df.where(_outside(column, values)).groupBy(column).agg(F.count("*").alias("occurrences"))


def quality_report(df: DataFrame, checks) -> DataFrame:
    """One row per check: check_name, column_name, failures, passed."""
    single = [c for c in checks if c.name != "unique"]
    parts = []
    if single:
        aggs = []
        for i, c in enumerate(single):
            if c.name == "not_null":
                aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"f{i}"))
            else:
                aggs.append(F.count_distinct(F.when(_outside(c.column, c.values), F.col(c.column))).alias(f"f{i}"))
        counted = df.agg(*aggs)
        rows = F.array(*(
            F.struct(F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"),
                     F.col(f"f{i}").cast("long").alias("failures"))
            for i, c in enumerate(single)
        ))
        parts.append(counted.select(F.explode(rows).alias("r")).select("r.*"))
    for c in checks:
        if c.name == "unique":
            offending = check_unique(df, c.column)
            parts.append(offending.agg(F.count("*").alias("failures")).select(
                F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"), F.col("failures").cast("long")
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_findings(df: DataFrame, checks, relation: str) -> DataFrame:
    """Each offending item: relation, check, column, value text, occurrences."""
    parts = []
    for c in checks:
        label = [F.lit(relation).alias("relation"), F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name")]
        if c.name == "not_null":
            found = df.agg(F.count_if(F.col(c.column).isNull()).alias("occurrences")).where("occurrences > 0")
            parts.append(found.select(*label, F.lit(None).cast("string").alias("value"), "occurrences"))
        else:
            found = check_unique(df, c.column) if c.name == "unique" else check_accepted_values(df, c.column, c.values)
            parts.append(found.select(*label, F.col(c.column).cast("string").alias("value"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate(report_rows: list, relation: str) -> None:
    """Raise :class:`CheckFailed` when any collected report row failed."""
    if any(not r["passed"] for r in report_rows):
        raise CheckFailed(relation, report_rows)
