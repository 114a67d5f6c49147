"""Landed poll files: validation and parsing by the declared feed schema.

Each landed file is one row (``file_name, fetched_at, landed_at,
content_type, body``).  A file is valid when its whole body parses in the
declared shape: one JSON array of station objects for ``application/json``,
one station object per non-empty line for ``application/x-ndjson``.  Valid
files give one reading per station object, all or nothing per file.
Parsing is a narrow, per-row projection: no shuffle, no driver work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.functions.timefns import seconds_between
from dockpulse.schemas import RAW_COLUMNS

JSON_ARRAY = "application/json"
JSON_LINES = "application/x-ndjson"

# The feed's station object as it arrives: property times are ISO text.
STATION_OBJECT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("placeType", T.StringType()),
    T.StructField("additionalProperties", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified", T.StringType()),
    ]))),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])


def _lines(body: Column) -> Column:
    return F.filter(F.split(body, "\n"), lambda line: line.rlike(r"\S"))


def _enclosed(text: Column) -> Column:
    """The text's JSON as the first of two list elements.

    The parser stops after the first value and says nothing of what follows
    it.  Put into a list before a mark, a text gives exactly two elements if
    it is one whole value.  The mark is the text's digest, which the text
    cannot hold itself.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]'))), "$", "array<variant>")


def _whole_value(enclosed: Column, text: Column) -> Column:
    """The value of an enclosed text, or null if the text isn't one JSON value."""
    ends = F.try_variant_get(F.get(enclosed, F.lit(1)), "$", "string") == F.sha2(text, 256)
    return F.when((F.size(enclosed) == 2) & ends, F.get(enclosed, F.lit(0)))


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` (unparseable, bad_shape or NULL) and
    ``stations`` (station objects in a valid file, else NULL).

    Each body, or each line of a JSON-lines body, is parsed once; later
    steps refer to the parsed columns by name.
    """
    is_lines = F.col("content_type") == JSON_LINES
    parsed = payloads.select(
        "*",
        F.when(~is_lines, _enclosed(F.col("body"))).alias("_enclosed"),
        F.when(is_lines, F.transform(_lines(F.col("body")), _enclosed)).alias("_enclosed_lines"),
    ).select(
        *payloads.columns, _whole_value(F.col("_enclosed"), F.col("body")).alias("_whole"),
        F.zip_with("_enclosed_lines", _lines(F.col("body")), _whole_value).alias("_parsed_lines"),
    ).withColumn("_elements", F.try_variant_get(F.col("_whole"), "$", "array<variant>"))
    array_ok = F.schema_of_variant("_whole").startswith("ARRAY") & F.forall("_elements", _is_object)
    lines_parse = F.forall("_parsed_lines", lambda value: value.isNotNull())
    lines_ok = F.forall("_parsed_lines", lambda value: value.isNotNull() & _is_object(value))
    flags = parsed.select(
        *payloads.columns, "_elements", "_parsed_lines",
        F.when(is_lines, lines_ok).otherwise(F.coalesce(array_ok, F.lit(False))).alias("valid"),
        F.when(is_lines, ~lines_parse).otherwise(F.col("_whole").isNull()).alias("_unparseable"),
    )
    reason = F.when(F.col("valid"), F.lit(None).cast("string")).when(F.col("_unparseable"), "unparseable").otherwise("bad_shape")
    count = F.when(is_lines, F.size("_parsed_lines")).otherwise(F.size("_elements"))
    stations = F.when(F.col("valid"), count).cast("long")
    return flags.select(*payloads.columns, "valid", reason.alias("reason"), stations.alias("stations"))


def station_objects(validated: DataFrame) -> Column:
    """The parsed station objects of a validated file (empty if invalid)."""
    body = F.col("body")
    from_array = F.from_json(body, T.ArrayType(STATION_OBJECT))
    from_lines = F.transform(_lines(body), lambda line: F.from_json(line, STATION_OBJECT))
    objects = F.when(F.col("content_type") == JSON_LINES, from_lines).otherwise(from_array)
    return F.when(F.col("valid"), objects).otherwise(F.array().cast(T.ArrayType(STATION_OBJECT)))


def _utc_time(text: Column) -> Column:
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Readings of all valid files, in the raw history's nine columns.

    ``ingested_at`` is the file's fetch time and ``ingest_date`` its date.
    A file delivered twice under two names loads twice.
    """
    validated = validate_payloads(payloads)
    exploded = validated.select(
        "file_name", "fetched_at", F.explode(station_objects(validated)).alias("s")
    ).where(F.col("s").isNotNull())
    props = F.transform(
        F.col("s.additionalProperties"),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), _utc_time(e["modified"]).alias("modified")),
    )
    return exploded.select(
        F.col("s.id").alias("id"), F.col("s.url").alias("url"), F.col("s.commonName").alias("commonName"),
        F.col("s.placeType").alias("placeType"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
        props.alias("additionalProperties"),
        F.col("fetched_at").cast("timestamp_ntz").alias("ingested_at"),
        F.to_date("fetched_at").alias("ingest_date"),
        "file_name",
    )


def readings_of(parsed: DataFrame) -> DataFrame:
    """Parsed readings without the file name, as the raw table stores them."""
    return parsed.select(*RAW_COLUMNS)


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Per landed file: validity, reason, stations, delay and repeat delivery."""
    validated = validate_payloads(payloads)
    w = Window.partitionBy(F.xxhash64("body"), "body", "fetched_at").orderBy("landed_at", "file_name")
    first = F.first("file_name").over(w)
    return validated.select(
        "file_name", "content_type", "valid", "reason", "stations",
        seconds_between(F.col("landed_at"), F.col("fetched_at")).alias("delay_seconds"),
        F.when(F.row_number().over(w) > 1, first).alias("duplicate_of"),
    )


def poll_delivery_lag(payloads: DataFrame, grace_seconds: float = 1200.0) -> DataFrame:
    """Per poll (fetch time): files, usable files, stations and lateness."""
    validated = validate_payloads(payloads)
    per_file = validated.select(
        "fetched_at", "landed_at", "body", "valid",
        F.when(F.col("valid"), F.transform(station_objects(validated), lambda s: s["id"])).alias("ids"),
    )
    ids = per_file.select("fetched_at", F.explode("ids").alias("id")).where(F.col("id").isNotNull())
    stations = ids.groupBy("fetched_at").agg(F.countDistinct("id").alias("stations"))
    files = per_file.groupBy("fetched_at").agg(
        F.count("*").alias("files"),
        F.count_if("valid").alias("valid_files"),
        F.countDistinct("body").alias("distinct_bodies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    delay = seconds_between(F.col("last_landed_at"), F.col("fetched_at"))
    return files.join(stations, "fetched_at", "left").select(
        "fetched_at", "files", "valid_files", "distinct_bodies",
        F.coalesce("stations", F.lit(0)).cast("long").alias("stations"),
        "first_landed_at", "last_landed_at",
        delay.alias("max_delay_seconds"), (delay > F.lit(float(grace_seconds))).alias("late"),
    )


def load_counts(payloads: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows each valid file adds and the raw table's total after it.

    Files load in landed order, ties by name.
    """
    return running_totals(validate_payloads(payloads), raw.select(F.count("*")).scalar())


def running_totals(validated: DataFrame, base: Column) -> DataFrame:
    """Rows of each valid file, and ``base`` plus the rows up to it.

    Files are summed up within their landing day; only the days' totals are
    added up in one place.
    """
    files = validated.where(F.col("valid")).select(
        "file_name", "landed_at", F.col("stations").alias("rows_loaded"), F.to_date("landed_at").alias("day"))
    earlier_days = Window.orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy(F.col("day").alias("of_day")).agg(F.sum("rows_loaded").alias("rows")).select(
        "of_day", F.coalesce(F.sum("rows").over(earlier_days), F.lit(0)).alias("earlier"))
    so_far = Window.partitionBy("day").orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        files.withColumn("today", F.sum("rows_loaded").over(so_far))
        .join(days, F.col("day").eqNullSafe(F.col("of_day")))
        .select("file_name", "landed_at", "rows_loaded", (base + F.col("earlier") + F.col("today")).cast("long").alias("raw_rows_after"))
    )
