"""Counts, flags and the hourly measures built from them.

Hourly measures are kept as mergeable partials (sums, counts and maxima) so
the same finishing step serves a plain rollup, a merge of stored partials
and a replay over refresh runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging count columns and the short names of their partials.
COUNT_COLUMNS = (
    ("nb_bikes", "bikes"),
    ("nb_standard_bikes", "std"),
    ("nb_ebikes", "ebikes"),
    ("nb_empty_docks", "empty"),
    ("nb_docks", "docks"),
)
FLAG_COLUMNS = (("installed", "is_installed"), ("locked", "is_locked"), ("temporary", "is_temporary"))

HIGH_RATIO = 0.7
MEDIUM_RATIO = 0.3


def whole_number(text: Column, label: str) -> Column:
    """Parse count text as a 32-bit integer; fail the job on anything else.

    NULL stays NULL.  Surrounding white space is ignored; empty text, decimals
    and other junk raise an error naming the property.
    """
    parsed = text.try_cast("int")
    failure = F.raise_error(F.concat(F.lit(f"{label} is not a whole number: '"), text, F.lit("'")))
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(parsed, failure))


def epoch_millis(text: Column, label: str) -> Column:
    """Epoch-millisecond text as a long; empty text and NULL give NULL."""
    parsed = text.try_cast("long")
    failure = F.raise_error(F.concat(F.lit(f"{label} is not epoch milliseconds: '"), text, F.lit("'")))
    usable = text.isNotNull() & (text != F.lit(""))
    return F.when(usable, F.coalesce(parsed, failure))


def text_rank(text: Column, target: str = "true") -> Column:
    """0, 1 or 2 for text below, equal to or above ``target``; NULL kept.

    The greatest text of a group equals ``target`` exactly when the greatest
    rank is 1, so flags aggregate with a hash-friendly integer max.
    """
    return F.when(text < F.lit(target), 0).when(text == F.lit(target), 1).when(text > F.lit(target), 2)


def reading_inputs(staged_cols: dict[str, Column] | None = None) -> list[Column]:
    """Per-reading inputs of the partials, from staging columns."""
    out = []
    for column, short in COUNT_COLUMNS:
        out.append(whole_number(F.col(column), column).alias(f"_{short}"))
    for column, flag in FLAG_COLUMNS:
        out.append(text_rank(F.col(column)).alias(f"_{flag}"))
    out.append(epoch_millis(F.col("install_date"), "install_date").alias("_install_ms"))
    return out


def partial_aggregates() -> list[Column]:
    """Sums, counts and maxima over per-reading inputs (see reading_inputs)."""
    out = []
    for _, short in COUNT_COLUMNS:
        out.append(F.sum(f"_{short}").alias(f"{short}_sum"))
        out.append(F.count(f"_{short}").alias(f"{short}_n"))
    for _, flag in FLAG_COLUMNS:
        out.append(F.max(f"_{flag}").alias(f"{flag}_rank"))
    out.append(F.max("_install_ms").alias("install_ms"))
    return out


def merge_partials() -> list[Column]:
    """Combine partial rows of the same group into one."""
    out = []
    for _, short in COUNT_COLUMNS:
        out.append(F.sum(f"{short}_sum").alias(f"{short}_sum"))
        out.append(F.sum(f"{short}_n").alias(f"{short}_n"))
    for _, flag in FLAG_COLUMNS:
        out.append(F.max(f"{flag}_rank").alias(f"{flag}_rank"))
    out.append(F.max("install_ms").alias("install_ms"))
    return out


PARTIAL_COLUMNS = tuple(
    [name for _, short in COUNT_COLUMNS for name in (f"{short}_sum", f"{short}_n")]
    + [f"{flag}_rank" for _, flag in FLAG_COLUMNS]
    + ["install_ms"]
)


def _mean(short: str) -> Column:
    # Same as avg(): double(sum) / double(count), NULL when nothing counted.
    return F.when(F.col(f"{short}_n") > 0, F.col(f"{short}_sum").cast("double") / F.col(f"{short}_n").cast("double"))


def finished_measures() -> list[Column]:
    """The twelve hourly measures from merged partials.

    Percentages divide the unrounded averages; a docks average that is not
    positive gives 0 and a NULL numerator gives NULL.  Status takes the first
    of Empty, Full, High, Medium, else Low, with strict thresholds.
    """
    b, s, eb, e, d = (_mean(short) for _, short in COUNT_COLUMNS)
    ratio = F.try_divide(b, d)
    status = (
        F.when(b == 0, "Empty")
        .when(e == 0, "Full")
        .when(ratio > HIGH_RATIO, "High")
        .when(ratio > MEDIUM_RATIO, "Medium")
        .otherwise("Low")
    )
    return [
        F.round(b, 0).alias("avg_bikes_available"),
        F.round(s, 0).alias("avg_standard_bikes_available"),
        F.round(eb, 0).alias("avg_ebikes_available"),
        F.round(e, 0).alias("avg_empty_docks"),
        F.round(d, 0).alias("avg_total_docks"),
        F.when(d > 0, F.round(b / d * 100, 1)).otherwise(F.lit(0.0)).alias("avg_availability_pct"),
        F.when(d > 0, F.round(e / d * 100, 1)).otherwise(F.lit(0.0)).alias("avg_utilisation_pct"),
        status.alias("availability_status"),
        (F.col("is_installed_rank") == 1).alias("is_installed"),
        (F.col("is_locked_rank") == 1).alias("is_locked"),
        (F.col("is_temporary_rank") == 1).alias("is_temporary"),
        F.timestamp_millis(F.col("install_ms")).cast("timestamp_ntz").alias("install_timestamp"),
    ]
