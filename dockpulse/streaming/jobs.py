"""Streaming forms of the loader, the refresh and the hourly rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.measures import finished_measures, partial_aggregates, reading_inputs
from dockpulse.operators.snapshot import one_row_per_hour
from dockpulse.operators.staging import stage_readings
from dockpulse.plans.ingest import LoadPaths, RawHistory
from dockpulse.plans.refresh import MartPaths, refresh_marts
from dockpulse.schemas import FACT_KEYS, RAW_READINGS
from dockpulse.sources import feed
from dockpulse.sources.tables import path_exists, publish_table

POLL_INTERVAL = "20 minutes"
LATENESS = "24 hours"

PAYLOAD_SCHEMA = "file_name string, fetched_at timestamp_ntz, landed_at timestamp_ntz, content_type string, body string"


def _trigger(writer, catch_up: bool):
    return writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=POLL_INTERVAL)


def _file_stream(spark: SparkSession, schema, folder: str, name_glob: str | None, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def payload_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Landed payload records arriving as Parquet files in ``folder``,
    oldest files first; ``name_glob`` picks file names."""
    return _file_stream(spark, PAYLOAD_SCHEMA, folder, name_glob, files_per_batch)


def reading_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Raw reading files arriving in ``folder`` as a stream."""
    return _file_stream(spark, RAW_READINGS, folder, name_glob, files_per_batch)


def stream_ingest(payloads: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
                  catch_up: bool = False):
    """Append each landed file's readings to the raw table exactly once.

    Parsing is a per-row projection, and the file sink commits each batch
    through its own log, so a restart neither repeats nor skips a file.
    Invalid files go to a quarantine table by a second query.
    """
    rows = feed.readings_of(feed.parse_payloads(payloads))
    raw_query = _trigger(
        rows.writeStream.format("parquet").partitionBy("ingest_date")
        .option("checkpointLocation", f"{checkpoint}/raw").option("path", raw_path),
        catch_up,
    ).start()
    invalid = feed.validate_payloads(payloads).where(~F.col("valid")).select(
        "file_name", "fetched_at", "landed_at", "content_type", "reason"
    )
    quarantine_query = _trigger(
        invalid.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine_path),
        catch_up,
    ).start()
    return raw_query, quarantine_query


def stream_refresh(payloads: DataFrame, history: RawHistory, load: LoadPaths, marts: MartPaths, checkpoint: str,
                   as_of: dt.datetime | None = None, catch_up: bool = False, results: list | None = None):
    """Run a whole refresh for each batch of landed files.

    The loader's ledger names the files it has dealt with, so a batch that is
    run again after a crash neither doubles nor loses a reading.  Invalid
    files are set aside, and a failed fact check keeps the previous snapshot.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        when = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        result = refresh_marts(batch.sparkSession, batch, history, load, marts, when)
        if results is not None:
            results.append(result)

    return _trigger(payloads.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint), catch_up).start()


def rollup_stream(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly station measures maintained over one-hour event-time windows.

    The watermark keeps window state only within the allowed lateness.
    """
    staged = stage_readings(readings).withColumn("_event", F.col("ingested_at").cast("timestamp"))
    inputs = staged.withWatermark("_event", lateness).select(
        F.col("id").alias("bike_point_id"), "common_name", "terminal_name", "lat", "lon",
        F.window("_event", "1 hour").alias("_w"), *reading_inputs(),
    )
    agg = inputs.groupBy("bike_point_id", "common_name", "terminal_name", "lat", "lon", "_w").agg(*partial_aggregates())
    return agg.select(
        "bike_point_id", "common_name", "terminal_name", "lat", "lon",
        F.col("_w.start").cast("timestamp_ntz").alias("hour_timestamp"), *finished_measures(),
    )


def _null_safe_keys(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_by_day(batch: DataFrame, table_path: str, keys=FACT_KEYS) -> None:
    """Merge changed hourly rows into a table partitioned by day.

    Only the days the batch touches are read and rewritten.  Re-running a
    batch writes the same rows again, so replays are harmless.
    """
    spark = batch.sparkSession
    changed = batch.dropDuplicates(list(keys)).withColumn("hour_date", F.to_date("hour_timestamp"))
    days = [r[0] for r in changed.select("hour_date").distinct().collect()]
    if not days:
        return
    if path_exists(spark, table_path):
        old = spark.read.parquet(table_path).where(F.col("hour_date").isin(days))
        merged = old.join(changed, _null_safe_keys(old, changed, keys), "left_anti").unionByName(changed)
    else:
        merged = changed
    # Cut the lineage to the stored days before they are overwritten.
    frozen = merged.checkpoint(eager=True)
    publish_table(frozen, table_path, partition_by=("hour_date",), dynamic=True)


def stream_hourly_rollup(readings: DataFrame, table_path: str, checkpoint: str, catch_up: bool = False,
                         lateness: str = LATENESS):
    """Keep a day-partitioned table of hourly station measures current as
    readings stream in; each batch rewrites only the days it changed."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_day(batch, table_path)

    query = rollup_stream(readings, lateness).writeStream.outputMode("update").foreachBatch(merge)
    return _trigger(query.option("checkpointLocation", checkpoint), catch_up).start()


def stream_load_counts(readings: DataFrame, table_root: str, checkpoint: str, catch_up: bool = False):
    """Readings per poll time, kept as per-batch counts summed on read.

    Each batch's counts replace that batch's own partition, so a re-run
    batch is not counted twice and no unbounded streaming state is kept.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("ingested_at").agg(F.count("*").alias("readings"))
        counts = counts.withColumn("load_batch", F.lit(batch_id).cast("long"))
        publish_table(counts, table_root, partition_by=("load_batch",), dynamic=True)

    query = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(query, catch_up).start()


def read_load_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The running count of readings per poll time."""
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], "ingested_at timestamp_ntz, readings long")
    return spark.read.parquet(table_root).groupBy("ingested_at").agg(F.sum("readings").cast("long").alias("readings"))


def status_changes(hourly: DataFrame) -> DataFrame:
    """Change rows of each station's hourly status (first hour included).

    The per-hour status is the first row by the snapshot tie-break; changes
    compare with the station's previous hour that has a row.
    """
    chosen = one_row_per_hour(hourly).select("bike_point_id", "hour_timestamp", "availability_status")
    wp = Window.partitionBy("bike_point_id").orderBy("hour_timestamp")
    with_prev = chosen.withColumn("previous_status", F.lag("availability_status").over(wp)).withColumn(
        "_first", F.row_number().over(wp) == 1
    )
    return with_prev.where(F.col("_first") | ~F.col("previous_status").eqNullSafe(F.col("availability_status"))).select(
        "bike_point_id", "hour_timestamp", "previous_status", "availability_status"
    )


EDGES = ("bike_point_id", "hour_timestamp", "availability_status")


def _changes_of_batch(spark: SparkSession, batch: DataFrame, rollup_path: str, edges_path: str) -> DataFrame:
    """What a batch's hours make of the change log: changes, and earlier ones that no longer hold.

    Only the days of the batch are read whole.  Of other days the first and
    the last hour of each station are enough to find an hour's neighbours.
    """
    touched = batch.select("bike_point_id", "hour_timestamp").distinct().withColumn("touched", F.lit(True)).checkpoint()
    days = [row[0] for row in touched.select(F.to_date("hour_timestamp")).distinct().collect()]
    of_days = F.col("hour_date").isin(days)
    hours = one_row_per_hour(spark.read.parquet(rollup_path).where(of_days)).select(*EDGES, "hour_date")
    first_last = [F.min_by(F.struct(*EDGES), "hour_timestamp"), F.max_by(F.struct(*EDGES), "hour_timestamp")]
    edges = hours.groupBy("bike_point_id", "hour_date").agg(F.array_distinct(F.array(*first_last)).alias("edges"))
    publish_table(edges.select(F.explode("edges").alias("edge"), "hour_date").select("edge.*", "hour_date"), edges_path, partition_by=("hour_date",), dynamic=True)
    known = hours.unionByName(spark.read.parquet(edges_path).where(~of_days)).drop("hour_date")
    stations = known.join(touched.select("bike_point_id").distinct(), "bike_point_id", "left_semi")
    in_time = Window.partitionBy("bike_point_id").orderBy("hour_timestamp")
    compared = stations.join(touched, ["bike_point_id", "hour_timestamp"], "left").select(
        *EDGES, F.lag("availability_status").over(in_time).alias("previous_status"), (F.row_number().over(in_time) == 1).alias("first"),
        (F.col("touched").isNotNull() | F.lag("touched").over(in_time).isNotNull()).alias("affected"))
    changed = F.col("first") | ~F.col("previous_status").eqNullSafe(F.col("availability_status"))
    return compared.where("affected").select("bike_point_id", "hour_timestamp", "previous_status", "availability_status", changed.alias("changed"))


def stream_status_changes(readings: DataFrame, rollup_root: str, alerts_root: str, checkpoint: str,
                          catch_up: bool = False, lateness: str = LATENESS):
    """Append each change of a station's hourly status to a log as readings arrive.

    A batch merges its hours into the rollup table and appends only what they
    change.  Later readings of an hour can withdraw a change; the newest row
    of an hour holds.  A batch that runs again replaces its own rows.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_day(batch, rollup_root)
        if not batch.isEmpty():
            changes = _changes_of_batch(batch.sparkSession, batch, rollup_root, f"{alerts_root}/edges")
            publish_table(changes.withColumn("load_batch", F.lit(batch_id).cast("long")), f"{alerts_root}/log", partition_by=("load_batch",), dynamic=True)

    query = rollup_stream(readings, lateness).writeStream.outputMode("update").foreachBatch(merge)
    return _trigger(query.option("checkpointLocation", checkpoint), catch_up).start()


def read_status_changes(spark: SparkSession, alerts_root: str) -> DataFrame:
    """The changes that hold: of each station's hour the newest row in the log, unless it withdraws the change."""
    columns = "bike_point_id string, hour_timestamp timestamp_ntz, previous_status string, availability_status string"
    if not path_exists(spark, f"{alerts_root}/log"):
        return spark.createDataFrame([], columns)
    log = spark.read.schema(f"{columns}, changed boolean, load_batch long").parquet(f"{alerts_root}/log")
    newest = log.groupBy("bike_point_id", "hour_timestamp").agg(F.max_by(F.struct("previous_status", "availability_status", "changed"), "load_batch").alias("row"))
    return newest.where("row.changed").select("bike_point_id", "hour_timestamp", "row.previous_status", "row.availability_status")
