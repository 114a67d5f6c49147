"""Session settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for exact results: timestamps are zone-less UTC,
# strict (ANSI) casts make junk count text fail the job, and JSON objects that
# repeat a key are valid.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Runtime re-planning: coalesce small shuffles, switch small join sides to
# broadcast from measured sizes, and split skewed join partitions.
_ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}

# Python workers receive at most so many bytes at a time, so that long texts
# don't add up in their memory.
_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}

# Tasks that write tables by day keep up to so many days' files open, instead of
# sorting all their rows by day in memory first.
_WRITERS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in {**_ADAPTIVE, **_REQUIRED, **_BATCHES, **_WRITERS}.items():
        spark.conf.set(key, value)
    master = spark.sparkContext.master or ""
    if spark.sparkContext.getCheckpointDir() is None and (_configured_root(spark) or master.startswith("local")):
        checkpoint_root(spark)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)


def shuffle_parts(spark: SparkSession) -> int:
    """The parts of a shuffle, for rows that multiply after it: parts whose number is stated aren't merged by their size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach.  Only a local-mode session without the setting gets a fresh
    folder of its own.
    """
    root = _configured_root(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="dockpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/dockpulse-{label}-{uuid.uuid4().hex[:12]}"
