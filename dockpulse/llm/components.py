"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.session import shared_work_dir


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows (node, label); ``links`` has columns a and b.

    Every round, a node takes the least label around it and then that label's
    own label, so the rounds grow with the logarithm of the longest chain.
    Each round's labels are a table in the shared folder, so that a lost
    executor repeats one round only.
    """
    spark = links.sparkSession
    work = shared_work_dir(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "0")
    rounds = 0
    while True:
        rounds += 1
        around = edges.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("least"))
        nearer = labels.join(around, "node").select("node", F.col("label").alias("before"), F.least("label", "least").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        following = stored(nearer.join(ahead, "label").select("node", "before", F.least("label", "ahead").alias("label")), str(rounds))
        labels = following.select("node", "label")
        if following.where("label < before").isEmpty():
            return labels
