"""Declared schemas and column lists shared by the jobs."""

from pyspark.sql import types as T

# One key/value property of a station reading.
PROPERTY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
])

# The raw reading history, one row per station entry per poll.
RAW_READINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("placeType", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("additionalProperties", T.ArrayType(PROPERTY)),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("ingest_date", T.DateType()),
])
RAW_COLUMNS = tuple(RAW_READINGS.fieldNames())

# Property keys picked into staging columns, in staging column order.
PROPERTY_COLUMNS = (
    ("TerminalName", "terminal_name"),
    ("Installed", "installed"),
    ("Locked", "locked"),
    ("InstallDate", "install_date"),
    ("RemovalDate", "removal_date"),
    ("Temporary", "temporary"),
    ("NbBikes", "nb_bikes"),
    ("NbEmptyDocks", "nb_empty_docks"),
    ("NbDocks", "nb_docks"),
    ("NbStandardBikes", "nb_standard_bikes"),
    ("NbEBikes", "nb_ebikes"),
)
PROPERTY_KEYS = tuple(key for key, _ in PROPERTY_COLUMNS)

STAGING_COLUMNS = (
    "id", "url", "common_name", "place_type", "lat", "lon",
    *(column for _, column in PROPERTY_COLUMNS),
    "ingested_at", "processed_at",
)

# Group key of the hourly fact: station attributes and hour.
FACT_KEYS = ("bike_point_id", "common_name", "terminal_name", "lat", "lon", "hour_timestamp")

MEASURE_COLUMNS = (
    "avg_bikes_available",
    "avg_standard_bikes_available",
    "avg_ebikes_available",
    "avg_empty_docks",
    "avg_total_docks",
    "avg_availability_pct",
    "avg_utilisation_pct",
    "availability_status",
    "is_installed",
    "is_locked",
    "is_temporary",
    "install_timestamp",
)
FACT_COLUMNS = FACT_KEYS + MEASURE_COLUMNS

# The five availability statuses, in legend order.
STATUSES = ("Empty", "Low", "Medium", "High", "Full")
