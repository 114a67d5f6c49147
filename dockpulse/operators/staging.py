"""Flatten raw readings into the 19-column staging relation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.properties import first_value, property_keys
from dockpulse.functions.timefns import ntz
from dockpulse.schemas import PROPERTY_COLUMNS, STAGING_COLUMNS


def project_station_fields(raw: DataFrame) -> DataFrame:
    """Station fields with snake-case names, plus the property list."""
    return raw.select(
        "id", "url",
        F.col("commonName").alias("common_name"),
        F.col("placeType").alias("place_type"),
        "lat", "lon", "additionalProperties", "ingested_at",
    )


def flatten_properties(df: DataFrame, column: str = "additionalProperties",
                       keys=PROPERTY_COLUMNS) -> DataFrame:
    """One text column per property key: the first exact-key entry's value.

    The key list is built once per row and shared by all lookups; nothing is
    exploded, so the step is a narrow projection with no shuffle.
    """
    props = F.col(column)
    with_keys = df.withColumn("_keys", property_keys(props))
    picked = [first_value(props, F.col("_keys"), key).alias(name) for key, name in keys]
    others = [c for c in df.columns if c != column]
    return with_keys.select(*others, *picked)


def stamp_processed_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Audit time of the read: one value for the whole run."""
    stamp = F.localtimestamp() if at is None else ntz(at)
    return df.withColumn("processed_at", stamp)


def stage_readings(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Raw readings as the staging relation, one row per raw row."""
    flat = flatten_properties(project_station_fields(raw))
    return stamp_processed_time(flat, at).select(*STAGING_COLUMNS)
