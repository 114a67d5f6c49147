"""Sites of stations that stand close together: transitive proximity groups.

Two stations are linked when their haversine distance is at most a radius;
a group is a connected component of these links.  The work is done in
three distributed steps, none of which forms all pairs of a group:

1. Stations are placed on the unit sphere as 3-D points and bucketed into
   small cubes whose diagonal, as a chord, is shorter than the radius.  All
   stations of one cube are within the radius of each other, so each cube
   becomes one node at once; identical coordinates always share a cube.
2. Candidate links are formed only between nodes' distinct positions in
   neighbouring cells of a coarser grid (cell side = the radius as a
   chord), and kept when the exact haversine distance is within the radius.
3. Connected components of the node graph by iterative minimum-label
   propagation with pointer jumping: each round every node takes the
   smallest label among itself and its neighbours, then the label of that
   label.  Labels only decrease, so the loop ends when a round changes
   nothing.  Each round's labels are checkpointed to cut the lineage.

A node's label is the smallest station id (in text order) it holds, so a
group's final label is its smallest station id.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.geo import EARTH_RADIUS_M, haversine_m

DEFAULT_RADIUS_M = 50.0
# Cube sides are shrunk by this factor so that rounding in the distance
# formula cannot push two stations of one cube past the radius.
_SAFETY = 0.999


def chord_m(arc_m: float) -> float:
    """Straight-line length of a great-circle arc of ``arc_m`` metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def _xyz(lat: F.Column, lon: F.Column):
    """Earth-centred Cartesian coordinates in metres."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return (EARTH_RADIUS_M * F.cos(phi) * F.cos(lmb),
            EARTH_RADIUS_M * F.cos(phi) * F.sin(lmb),
            EARTH_RADIUS_M * F.sin(phi))


def _cell(coords, side: float):
    return [F.floor(c / F.lit(side)).cast("long") for c in coords]


def _nodes(stations: DataFrame, radius_m: float) -> DataFrame:
    """bike_point_id, lat, lon and its node: the smallest id of its cube."""
    fine = chord_m(radius_m) * _SAFETY / math.sqrt(3.0)
    x, y, z = _cell(_xyz(F.col("lat"), F.col("lon")), fine)
    cubed = stations.select("bike_point_id", "lat", "lon", x.alias("_fx"), y.alias("_fy"), z.alias("_fz"))
    node = cubed.groupBy("_fx", "_fy", "_fz").agg(F.min("bike_point_id").alias("node"))
    return cubed.join(node, ["_fx", "_fy", "_fz"]).select("bike_point_id", "lat", "lon", "node")


def _links(nodes: DataFrame, radius_m: float) -> DataFrame:
    """Undirected node links (both directions) from positions within the radius."""
    coarse = chord_m(radius_m)
    spots = nodes.select("node", "lat", "lon").distinct()
    x, y, z = _cell(_xyz(F.col("lat"), F.col("lon")), coarse)
    spots = spots.select("node", "lat", "lon", x.alias("_cx"), y.alias("_cy"), z.alias("_cz"))
    offsets = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
        for a, b, c in itertools.product((-1, 0, 1), repeat=3)
    ])
    near = spots.select(
        F.col("node").alias("_n2"), F.col("lat").alias("_lat2"), F.col("lon").alias("_lon2"),
        F.explode(offsets).alias("_o"), "_cx", "_cy", "_cz",
    ).select(
        "_n2", "_lat2", "_lon2",
        (F.col("_cx") + F.col("_o.a")).alias("_cx"),
        (F.col("_cy") + F.col("_o.b")).alias("_cy"),
        (F.col("_cz") + F.col("_o.c")).alias("_cz"),
    )
    pairs = spots.join(near, ["_cx", "_cy", "_cz"]).where(
        (F.col("node") < F.col("_n2"))
        & (haversine_m(F.col("lat"), F.col("lon"), F.col("_lat2"), F.col("_lon2")) <= F.lit(float(radius_m)))
    )
    one_way = pairs.select(F.col("node").alias("src"), F.col("_n2").alias("dst")).distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_labels(nodes: DataFrame, links: DataFrame, checkpoint: bool = True) -> DataFrame:
    """node, label: the smallest node of each connected component.

    ``nodes`` has a ``node`` column; ``links`` has ``src`` and ``dst`` in
    both directions.
    """
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        offered = links.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.col("b.label")).alias("label")
        )
        if checkpoint:
            hop = hop.checkpoint(eager=True)
        changed = hop.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label"))
        labels = hop
        if changed.isEmpty():
            return labels


def proximity_groups(stations: DataFrame, radius_m: float = DEFAULT_RADIUS_M, checkpoint: bool = True) -> DataFrame:
    """bike_point_id, group_id, group_size for every station with a position.

    ``stations`` holds one row per station with ``bike_point_id``, ``lat``
    and ``lon``; stations without a position are left out.
    """
    placed = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("bike_point_id", "lat", "lon")
    nodes = _nodes(placed, radius_m)
    if checkpoint:
        nodes = nodes.checkpoint(eager=True)
    labels = connected_labels(nodes, _links(nodes, radius_m), checkpoint)
    grouped = nodes.join(labels, "node").select("bike_point_id", F.col("label").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("bike_point_id", "group_id", "group_size")
