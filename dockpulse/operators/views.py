"""What map frames show: the stations in each, and how many markers hide each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.ticks import tick_at
from dockpulse.session import shuffle_parts

# A tile is as wide as a marker, ten of the map's pixels; the world is 256 pixels wide at zoom 0.
_TILE = 10 * 360.0 / 256
ZOOMS = (0, 22)

_FRAME = ["tick_id", "zoom", "south", "west", "north", "east"]


def _block(degrees: Column, level: Column) -> Column:
    """The tile of a zoom level that holds a latitude or longitude."""
    return F.floor(degrees / (F.lit(_TILE) / F.pow(F.lit(2.0), level))).cast("long")


def _blocks(low: Column, high: Column, level: Column) -> Column:
    return F.explode(F.sequence(_block(low, level), _block(high, level)))


def stations_in_view(views: DataFrame, ticks: DataFrame, tick_snapshots: DataFrame) -> DataFrame:
    """For each map frame: the stations in it, those Empty or Full, and the marker-sized tiles that hold them.

    A frame shows the snapshot of the latest refresh run before it.  Equal
    frames are counted once.  Frames and stations meet in blocks at least as
    large as the frame, so a frame is compared only with stations near it.
    Blocks are tiles of a lower zoom, so each tile of the frame lies in one
    block and is counted where the block's stations are.  Counts are null
    without a run or an edge.
    """
    shown = tick_at(views.select("view_id", F.col("shown_at").cast("timestamp_ntz").alias("shown_at"), "zoom", "south", "west", "north", "east"), ticks, "shown_at")
    complete = F.col("tick_id").isNotNull() & F.col("south").isNotNull() & F.col("west").isNotNull() & F.col("north").isNotNull() & F.col("east").isNotNull()
    extent = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"), F.lit(1e-4))
    # Coordinates lie within these edges; what a frame spans beyond them is empty.
    clipped = {name: F.greatest(F.least(F.col(name), F.lit(360.0)), F.lit(-360.0)) for name in _FRAME[2:]}
    frames = (
        shown.where(complete).select(_FRAME).distinct().where("south <= north and west <= east")
        .withColumn("level", F.least(F.floor(F.log2(F.lit(_TILE) / F.least(extent, F.lit(720.0)))), F.greatest("zoom", F.lit(ZOOMS[0]))).cast("int"))
    )
    level = F.col("level")
    in_blocks = frames.withColumn("y", _blocks(clipped["south"], clipped["north"], level)).withColumn("x", _blocks(clipped["west"], clipped["east"], level))
    stations = tick_snapshots.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("tick_id", "lat", "lon", "availability_status")
    placed = stations.join(frames.select("tick_id", "level").distinct(), "tick_id").withColumns({"y": _block(F.col("lat"), level), "x": _block(F.col("lon"), level)})
    block = ["tick_id", "level", "y", "x"]
    inside = placed.repartition(4 * shuffle_parts(views.sparkSession), *block).join(in_blocks, block).where(F.col("lat").between(F.col("south"), F.col("north")) & F.col("lon").between(F.col("west"), F.col("east")))
    tile = {f"tile_{name}": F.when(F.col("zoom").between(*ZOOMS), _block(F.col(name), F.col("zoom"))) for name in ("lat", "lon")}
    by_tile = inside.withColumns(tile).groupBy(*_FRAME, *block[1:], *tile).agg(
        F.count("*").alias("stations"), F.count_if(F.col("availability_status") == "Empty").alias("empty_stations"),
        F.count_if(F.col("availability_status") == "Full").alias("full_stations"))
    counted = by_tile.groupBy(_FRAME).agg(*(F.sum(name).alias(name) for name in ("stations", "empty_stations", "full_stations")), F.count("*").alias("tiles"))
    found = shown.join(counted, _FRAME, "left")
    value = lambda name: F.when(complete, F.coalesce(F.col(name), F.lit(0))).cast("long")
    return found.select("view_id", "zoom", "tick_id", *(value(name).alias(name) for name in ("stations", "empty_stations", "full_stations")),
                        F.when(F.col("zoom").between(*ZOOMS), value("tiles")).alias("tiles"))
