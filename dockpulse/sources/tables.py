"""Table access: scan, create, append, overwrite and publish views.

Tables are Parquet folders.  The raw history is partitioned by
``ingest_date`` so time-bounded reads prune whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.schemas import RAW_READINGS


def table_path(root: str, name: str) -> str:
    """Location of a named table under a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read a named Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_readings(spark: SparkSession, root: str, name: str = "dock_readings") -> DataFrame:
    """The raw reading history, read with its declared schema."""
    return scan_table(spark, root, name, RAW_READINGS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster's file system, not a single file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def ensure_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("ingest_date",)) -> None:
    """Create an empty table shaped like ``df`` unless one exists."""
    if path_exists(df.sparkSession, path):
        return
    writer = df.limit(0).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  dynamic: bool = False) -> None:
    """Replace a table's contents, or with ``dynamic`` only the partitions present in ``df``.

    The overwrite is not atomic: a reader can see it half done.  Tables that
    are read while they are replaced use :func:`publish_version`.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Number, folder and completeness of each version of a published table."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("v=")]
    return [(int(folder.getName()[2:]), folder.toString(), fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))) for folder in folders]


def publish_version(df: DataFrame, path: str) -> None:
    """Replace a table as a whole, in one step for its readers.

    Each version is a folder of its own.  Readers switch to it when it is
    complete; a write that fails leaves them the version before.  Of two
    writers at the same time, one fails.  Earlier versions stay on disk for
    those still reading them, until someone removes them.
    """
    number = max((number for number, _, _ in _versions(df.sparkSession, path)), default=0) + 1
    df.write.parquet(f"{path}/v={number:012d}")


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a published table, or None before the first."""
    complete = [(number, folder) for number, folder, done in _versions(spark, path) if done]
    return spark.read.parquet(max(complete)[1]) if complete else None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query as a view that stores no data."""
    df.createOrReplaceTempView(name)
    return df
