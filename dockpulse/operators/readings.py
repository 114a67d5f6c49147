"""Reports over the raw reading history: copies, keys, counts and sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.measures import whole_number
from dockpulse.functions.properties import first_entry, first_value, property_keys
from dockpulse.functions.timefns import POLL_MINUTES, floor_slot, micros
from dockpulse.schemas import PROPERTY_KEYS, RAW_COLUMNS
from dockpulse.session import checkpoint_root

COUNT_KEYS = ("NbBikes", "NbStandardBikes", "NbEBikes", "NbEmptyDocks", "NbDocks")
# Repeated stations and times that every task can hold, some 200 MB; with more, all readings are compared.
HELD_REPEATS = 4_000_000
# Hashes that a task counts at a time, some 170 MB.
COUNTED_HASHES = 500_000


def with_property(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Add first exact-key property values as columns ``(key, name)``."""
    props = F.col("additionalProperties")
    keys = property_keys(props)
    tmp = df.withColumn("_keys", keys)
    return tmp.select(*df.columns, *(first_value(props, F.col("_keys"), k).alias(n) for k, n in pairs))


def _dealt_hashes(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """A hash of each reading's station and time, equal ones together, in parts that stay small however many there are.

    Nearly all differ, so counting them before the shuffle would only fill memory.
    """
    parts = (raw.count() if rows is None else rows) // COUNTED_HASHES + 1
    return raw.select(F.xxhash64("id", "ingested_at").alias("_hash")).repartition(parts, "_hash")


def _by_repeats(raw: DataFrame, rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Readings that are the only one of their station and time, and the others, which may have copies.

    Only hashes of station and time are shuffled to tell them apart.
    """
    checkpoint_root(raw.sparkSession)
    hashed = raw.select(*RAW_COLUMNS, F.xxhash64("id", "ingested_at").alias("_hash"))
    repeated = _dealt_hashes(raw, rows).groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash").checkpoint()
    if repeated.count() > HELD_REPEATS:
        return raw.select(*RAW_COLUMNS).where(F.lit(False)), raw.select(*RAW_COLUMNS)
    single, others = (hashed.join(F.broadcast(repeated), "_hash", how) for how in ("left_anti", "left_semi"))
    return single.select(*RAW_COLUMNS), others.select(*RAW_COLUMNS)


def deduplicate_readings(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per distinct reading, equal in every column (NULLs equal).

    The readings are counted first unless their number is given as ``rows``.
    """
    single, others = _by_repeats(raw, rows)
    return single.unionByName(others.dropDuplicates())


def _digest() -> Column:
    """A digest of a whole reading: equal for rows that are equal in every column, and else different."""
    # Adding zero makes a negative zero an ordinary one, as which it counts in comparisons.
    columns = [(F.col(name) + F.lit(0.0)).alias(name) if name in ("lat", "lon") else F.col(name) for name in RAW_COLUMNS]
    text = F.to_json(F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(text, 256))


def copies_per_reading(raw: DataFrame) -> DataFrame:
    """Each distinct reading's station, time and day, whether it lacks properties, and its number of identical rows.

    Readings are told apart by a digest, so that their long property lists
    are neither shuffled nor held in memory.
    """
    props = F.col("additionalProperties")
    short = ["id", "ingested_at", "ingest_date", (props.isNull() | (F.size(props) == 0)).alias("empty")]
    single, others = _by_repeats(raw)
    counted = others.select(*short, _digest().alias("_digest")).groupBy("id", "ingested_at", "ingest_date", "empty", "_digest")
    return single.select(*short, F.lit(1).cast("long").alias("copies")).unionByName(counted.agg(F.count("*").alias("copies")).drop("_digest"))


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Readings stored more than once, with their number of copies."""
    return copies_per_reading(raw).where(F.col("copies") > 1).select("id", "ingested_at", "copies")


def daily_load_stats(raw: DataFrame) -> DataFrame:
    """Per ingest day: rows, stations, poll times, duplicate rows, empty lists."""
    return copies_per_reading(raw).groupBy("ingest_date").agg(
        F.sum("copies").alias("readings"),
        F.countDistinct("id").alias("stations"),
        F.countDistinct("ingested_at").alias("poll_times"),
        (F.sum("copies") - F.count("*")).alias("duplicate_rows"),
        F.sum(F.when(F.col("empty"), F.col("copies")).otherwise(0)).cast("long").alias("empty_property_lists"),
    )


def property_key_census(raw: DataFrame) -> DataFrame:
    """Per key text: entries, readings having it, repeats and NULL values.

    Each reading is summarised per distinct key inside the row before the
    explode, so the shuffle carries one row per reading and key.
    """
    props = F.col("additionalProperties")
    keys = property_keys(props)
    per_key = F.transform(
        F.array_distinct(keys),
        lambda k: F.struct(
            k.alias("key"),
            F.size(F.filter(keys, lambda x: x.eqNullSafe(k))).alias("n"),
            F.size(F.filter(props, lambda e: e["key"].eqNullSafe(k) & e["value"].isNull())).alias("nulls"),
        ),
    )
    rows = raw.select(F.explode(per_key).alias("e")).select("e.*")
    return rows.groupBy("key").agg(
        F.sum("n").cast("long").alias("entries"),
        F.count("*").alias("readings"),
        F.count_if(F.col("n") > 1).alias("repeated_readings"),
        F.sum("nulls").cast("long").alias("null_values"),
    ).withColumn("known", F.coalesce(F.col("key").isin(*PROPERTY_KEYS), F.lit(False)))


def unparseable_counts(raw: DataFrame) -> DataFrame:
    """Count properties whose text is not a whole 32-bit number."""
    props = F.col("additionalProperties")
    keys = F.col("_keys")
    found = F.array(*(
        F.struct(F.lit(k).alias("property_key"), first_value(props, keys, k).alias("value")) for k in COUNT_KEYS
    ))
    offending = F.filter(found, lambda s: s["value"].isNotNull() & s["value"].try_cast("int").isNull())
    rows = raw.select("id", "ingested_at", props, property_keys(props).alias("_keys")).select(
        "id", "ingested_at", F.explode(offending).alias("o")
    )
    return rows.groupBy("id", "ingested_at", "o.property_key", "o.value").agg(F.count("*").alias("occurrences"))


def dock_count_anomalies(raw: DataFrame) -> DataFrame:
    """Per station and kind, readings whose counts contradict each other.

    Junk count text reads as missing here, so it never fires a kind.
    """
    pairs = [(k, f"_{k}") for k in COUNT_KEYS]
    counts = with_property(raw.select("id", "ingested_at", "additionalProperties"), *pairs)
    c = {k: F.col(f"_{k}").try_cast("int") for k in COUNT_KEYS}
    bikes, std, eb, empty, docks = c["NbBikes"], c["NbStandardBikes"], c["NbEBikes"], c["NbEmptyDocks"], c["NbDocks"]
    kinds = F.array(
        F.when(bikes + empty > docks, F.lit("over_capacity")),
        F.when((docks == 0) & ((bikes > 0) | (empty > 0)), F.lit("zero_docks")),
        F.when(std + eb != bikes, F.lit("split_mismatch")),
    )
    fired = counts.select("id", "ingested_at", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("anomaly"))
    return fired.groupBy(F.col("id").alias("bike_point_id"), "anomaly").agg(
        F.count("*").alias("readings"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def stale_sensor_readings(raw: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Per station: readings whose bike count was last modified too long ago.

    Readings are first combined per station and poll time, then per station
    with partial aggregation, so a station with many rows stays spread out.
    """
    props = F.col("additionalProperties")
    entry = first_entry(props, property_keys(props), "NbBikes")
    limit = F.col("ingested_at") - F.make_dt_interval(mins=F.lit(max_age_minutes))
    rows = raw.select("id", "ingested_at", entry.alias("_e")).select(
        "id", "ingested_at",
        F.coalesce(F.col("_e.modified").isNotNull() & (F.col("_e.modified") < limit), F.lit(False)).alias("_stale"),
        F.col("_e.value").isNotNull().alias("_has_value"),
    )
    per_time = rows.groupBy("id", "ingested_at").agg(
        F.count("*").alias("n"),
        F.count_if("_stale").alias("stale_n"),
        F.max(F.col("_has_value") & ~F.col("_stale")).alias("fresh"),
    )
    return per_time.groupBy(F.col("id").alias("bike_point_id")).agg(
        F.sum("n").cast("long").alias("readings"),
        F.sum("stale_n").cast("long").alias("stale_readings"),
        F.max(F.when(F.col("fresh"), F.col("ingested_at"))).alias("last_fresh_at"),
        F.max_by(F.col("stale_n") == F.col("n"), F.col("ingested_at")).alias("stale_now"),
    )


def poll_network_totals(raw: DataFrame) -> DataFrame:
    """Per 20-minute slot: readings, stations and summed counts."""
    counts = with_property(
        raw.select("id", "ingested_at", "additionalProperties"),
        ("NbBikes", "_b"), ("NbEmptyDocks", "_e"), ("NbDocks", "_d"),
    )
    slotted = counts.select(
        floor_slot(F.col("ingested_at")).alias("slot"), "id",
        whole_number(F.col("_b"), "NbBikes").alias("b"),
        whole_number(F.col("_e"), "NbEmptyDocks").alias("e"),
        whole_number(F.col("_d"), "NbDocks").alias("d"),
    )
    return slotted.groupBy("slot").agg(
        F.count("*").alias("readings"),
        F.countDistinct("id").alias("stations"),
        F.sum("b").cast("long").alias("bikes"),
        F.sum("e").cast("long").alias("empty_docks"),
        F.sum("d").cast("long").alias("docks"),
    )


def station_poll_coverage(raw: DataFrame) -> DataFrame:
    """Per station: poll slots expected between first and last, seen, missed."""
    slots = raw.select("id", floor_slot(F.col("ingested_at")).alias("slot")).distinct()
    per = slots.groupBy(F.col("id").alias("bike_point_id")).agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.count("*").alias("slots_seen")
    )
    span = (micros(F.col("last_slot")) - micros(F.col("first_slot"))) / (POLL_MINUTES * 60_000_000)
    expected = (F.floor(span) + 1).cast("long")
    return per.select(
        "bike_point_id", "first_slot", "last_slot",
        expected.alias("slots_expected"), "slots_seen",
        (expected - F.col("slots_seen")).alias("slots_missed"),
    )


def ebike_share_trend(raw: DataFrame) -> DataFrame:
    """Per station and day: mean bikes and e-bikes, and the e-bikes' share of all available bikes.

    Only readings that report both counts are used; repeated ones count each
    time.  The share is null when there were no bikes.
    """
    counts = with_property(raw.select("id", "ingest_date", "additionalProperties"), ("NbBikes", "_b"), ("NbEBikes", "_e"))
    bikes, ebikes = whole_number(F.col("_b"), "NbBikes"), whole_number(F.col("_e"), "NbEBikes")
    usable = counts.select("id", "ingest_date", bikes.alias("b"), ebikes.alias("e")).select(
        "id", "ingest_date", F.when(F.col("e").isNotNull(), F.col("b")).alias("b"), F.when(F.col("b").isNotNull(), F.col("e")).alias("e"))
    return usable.groupBy(F.col("id").alias("bike_point_id"), F.col("ingest_date").alias("day")).agg(
        F.count("b").alias("readings"), F.avg("b").alias("mean_bikes"), F.avg("e").alias("mean_ebikes"),
        F.try_divide(F.sum("e").cast("double"), F.sum("b").cast("double")).alias("ebike_share"))
