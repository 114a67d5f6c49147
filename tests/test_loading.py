"""Loads can be repeated and split: the stored tables come out the same."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from dockpulse.plans import history as hist
from dockpulse.plans import ingest
from dockpulse.sources import feed
from dockpulse.sources.tables import scan_readings, scan_table, table_path


def _stored(spark, history, paths):
    """Readings, invalid files and ledger, without the times of the runs."""
    tables = (history.read(spark), spark.read.parquet(paths.quarantine).drop("quarantined_at"), spark.read.parquet(paths.ledger).drop("loaded_at"))
    return [spark_rows(table)[1] for table in tables]


def test_repeated_and_interrupted_loads_change_nothing(spark, tables_root, scratch, monkeypatch):
    payloads = scan_table(spark, f"{tables_root}/sf0.001", "feed_payloads")

    def fresh():
        root = f"{scratch}/load-{uuid.uuid4().hex}"
        return ingest.RawHistory(f"{root}/raw"), ingest.LoadPaths(root)

    history, paths = fresh()
    first = ingest.load_landed_polls(spark, payloads, history, paths)
    assert first.count() == payloads.count()
    expected = _stored(spark, history, paths)
    assert len(expected[0]) == feed.readings_of(feed.parse_payloads(payloads)).count() > 0
    assert len(expected[1]) > 0
    assert ingest.load_landed_polls(spark, payloads, history, paths).isEmpty()
    for actual, before in zip(_stored(spark, history, paths), expected):
        assert_same_rows(actual, before)

    history, paths = fresh()
    publish = ingest.publish_table

    def failing(frame, path, **options):
        if path == paths.ledger:
            raise OSError("lost before the ledger was written")
        publish(frame, path, **options)

    monkeypatch.setattr(ingest, "publish_table", failing)
    with pytest.raises(OSError):
        ingest.load_landed_polls(spark, payloads, history, paths)
    monkeypatch.undo()
    ingest.load_landed_polls(spark, payloads, history, paths)
    for actual, before in zip(_stored(spark, history, paths), expected):
        assert_same_rows(actual, before)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merged_loads_equal_a_rebuild(spark, tables_root, scratch, order):
    folder, work = f"{tables_root}/sf0.001", f"{scratch}/merge-{uuid.uuid4().hex}"
    stored = scan_readings(spark, folder)
    landed = feed.readings_of(feed.parse_payloads(scan_table(spark, folder, "feed_payloads")))
    hist.backfill_history(stored, f"{work}/merged")
    raw = ingest.RawHistory(f"{work}/raw", [table_path(folder, "dock_readings")])
    # Halves that split stations' hours: polls of one hour differ in their minutes.
    half = F.minute("ingested_at") % 40 >= 20
    for load in order:
        hist.upsert_history(spark, f"{work}/merged", raw, landed.where(half if load else ~half), load)
    hist.backfill_history(stored.unionByName(landed), f"{work}/rebuilt")
    assert_same_rows(spark_rows(hist.read_history(spark, f"{work}/merged"))[1], spark_rows(hist.read_history(spark, f"{work}/rebuilt"))[1])
