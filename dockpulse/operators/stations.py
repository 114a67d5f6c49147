"""Station identity over time: variants, directory and attribute versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.measures import epoch_millis
from dockpulse.functions.timefns import floor_hour, micros
from dockpulse.operators.ordering import nulls_last_key, next_in_order, previous_in_order
from dockpulse.operators.readings import with_property

ATTRIBUTES = ("common_name", "terminal_name", "lat", "lon")


def station_attributes(raw: DataFrame) -> DataFrame:
    """id, ingested_at and the four identity attributes of each reading."""
    named = with_property(raw.select("id", "commonName", "lat", "lon", "ingested_at", "additionalProperties"),
                          ("TerminalName", "terminal_name"))
    return named.select("id", "ingested_at", F.col("commonName").alias("common_name"), "terminal_name", "lat", "lon")


def station_renames(raw: DataFrame) -> DataFrame:
    """Variants of ids reported under two or more name/terminal/positions."""
    variants = station_attributes(raw).groupBy("id", *ATTRIBUTES).agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count("*").alias("readings"),
    )
    w = Window.partitionBy("id")
    counted = variants.withColumn("variants", F.count("*").over(w))
    return counted.where(F.col("variants") >= 2).select(
        F.col("id").alias("bike_point_id"), *ATTRIBUTES, "first_seen", "last_seen", "readings", "variants"
    )


def _latest_key(cols) -> F.Column:
    # Orders rows newest first, then attributes ascending with NULLs last;
    # the minimum of this struct is the row the directory keeps.
    fields = [(-micros(F.col("ingested_at"))).alias("k0")]
    fields += [f.alias(f"k{i + 1}") for i, f in enumerate(nulls_last_key(cols))]
    return F.struct(*fields)


def directory_partials(raw: DataFrame) -> DataFrame:
    """Mergeable per-station directory rows from raw readings."""
    props = with_property(
        raw.select("id", "commonName", "lat", "lon", "ingested_at", "additionalProperties"),
        ("TerminalName", "terminal_name"), ("Installed", "installed"), ("Locked", "locked"),
        ("Temporary", "temporary"), ("InstallDate", "install_date"),
    ).withColumnRenamed("commonName", "common_name")
    # Stations seldom change, so readings that agree in everything are merged by hash first; finding
    # the newest needs a sort.  Readings without a time come before all others, so they stay apart.
    states = props.groupBy("id", *ATTRIBUTES, "installed", "locked", "temporary", "install_date", F.isnull("ingested_at")).agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("ingested_at"), F.count("*").alias("readings"))
    latest = F.struct(
        _latest_key(["common_name", "terminal_name", "lat", "lon"]).alias("order"),
        F.struct(
            "common_name", "terminal_name", "lat", "lon", "installed", "locked", "temporary",
            F.timestamp_millis(epoch_millis(F.col("install_date"), "InstallDate")).cast("timestamp_ntz").alias("install_timestamp"),
        ).alias("row"),
    )
    return states.groupBy(F.col("id").alias("bike_point_id")).agg(
        F.min(latest).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.sum("readings").alias("readings"),
    )


DIRECTORY_COLUMNS = (
    "bike_point_id", "common_name", "terminal_name", "lat", "lon", "installed", "locked", "temporary",
    "install_timestamp", "first_seen", "last_seen", "readings",
)


def finish_directory(partials: DataFrame) -> DataFrame:
    return partials.select("bike_point_id", "latest.row.*", "first_seen", "last_seen", "readings").select(*DIRECTORY_COLUMNS)


def station_directory(raw: DataFrame) -> DataFrame:
    """Each station's latest attributes, first and last sighting and rows."""
    return finish_directory(directory_partials(raw))


def directory_as_partials(directory: DataFrame) -> DataFrame:
    """A stored directory in the mergeable form of :func:`directory_partials`."""
    order = F.struct(
        (-micros(F.col("last_seen"))).alias("k0"),
        *[f.alias(f"k{i + 1}") for i, f in enumerate(nulls_last_key(["common_name", "terminal_name", "lat", "lon"]))],
    )
    row = F.struct("common_name", "terminal_name", "lat", "lon", "installed", "locked", "temporary", "install_timestamp")
    return directory.select(
        "bike_point_id", F.struct(order.alias("order"), row.alias("row")).alias("latest"),
        "first_seen", "last_seen", "readings",
    )


def merge_directory(directory: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Upsert new readings into a directory: new stations are inserted,
    seen ones updated, none deleted; equal to a rebuild over all readings."""
    both = directory_as_partials(directory).unionByName(directory_partials(new_raw))
    merged = both.groupBy("bike_point_id").agg(
        F.min("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("readings").cast("long").alias("readings"),
    )
    return finish_directory(merged)


def _same(a: str, b: str) -> F.Column:
    return F.col(a).eqNullSafe(F.col(b))


def station_attribute_versions(raw: DataFrame) -> DataFrame:
    """Versions of each station's name, terminal and position.

    A version is a maximal run of consecutive distinct entries (by time,
    then attributes) with equal attributes.  Look-backs run per station and
    hour, so a station with very many entries is not one task.
    """
    entries = station_attributes(raw).distinct()
    order = ["ingested_at", *ATTRIBUTES]
    with_prev = previous_in_order(entries, "id", floor_hour(F.col("ingested_at")), order, order)
    same = (
        _same("common_name", "prev_common_name") & _same("terminal_name", "prev_terminal_name")
        & _same("lat", "prev_lat") & _same("lon", "prev_lon")
    )
    is_start = F.col("prev_ingested_at").isNull() | ~same
    starts = with_prev.select("id", *order, is_start.alias("_start"))
    carried = _carry_forward(starts, order)
    versions = carried.groupBy("id", "_version_from", "_version_attrs").agg(F.count("*").alias("entries")).select(
        "id", F.col("_version_from").alias("valid_from"), *(F.col("_version_attrs")[c].alias(c) for c in ATTRIBUTES),
        "entries",
    )
    with_next = next_in_order(versions, "id", floor_hour(F.col("valid_from")), ["valid_from", *ATTRIBUTES], ["valid_from"])
    return with_next.select(
        F.col("id").alias("bike_point_id"), *ATTRIBUTES, "valid_from",
        F.col("next_valid_from").alias("valid_to"), "entries",
    )


def _carry_forward(starts: DataFrame, order) -> DataFrame:
    """Tag every entry with the latest version start at or before it.

    Within an hour a running last-non-NULL does it; an hour's first entries
    take the last start of the nearest earlier hour, found from one summary
    row per station and hour.
    """
    start_key = F.when(F.col("_start"), F.struct(F.col("ingested_at").alias("t"), F.struct(*ATTRIBUTES).alias("a")))
    data = starts.withColumn("_bucket", floor_hour(F.col("ingested_at"))).withColumn("_sk", start_key)
    w = (Window.partitionBy("id", "_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = data.withColumn("_run", F.last("_sk", ignorenulls=True).over(w))
    per_hour = data.groupBy("id", "_bucket").agg(
        F.max_by("_sk", F.when(F.col("_start"), F.struct(*nulls_last_key(order)))).alias("_last")
    )
    wb = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    hour_carry = per_hour.select("id", "_bucket", F.last("_last", ignorenulls=True).over(wb).alias("_carry"))
    joined = running.join(hour_carry, ["id", "_bucket"], "left")
    chosen = F.coalesce(F.col("_run"), F.col("_carry"))
    return joined.select("id", chosen["t"].alias("_version_from"), chosen["a"].alias("_version_attrs"))
