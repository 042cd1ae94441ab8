"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.session import work_path


def _written(frame: DataFrame, label: str) -> DataFrame:
    path = work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _linked_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``larger_only``: only neighbours larger than the node; otherwise only smaller
    ones, and the node itself.
    """
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has two columns of long, ``a`` and ``b``.  Alternates two steps that
    keep the components and shorten the paths, until every node is linked to the
    smallest one of its component alone; the number of steps grows with the
    logarithm of the longest path.  Nodes without a link to another are left out.
    """
    links = _written(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = _written(_linked_to_smallest(_linked_to_smallest(links, larger_only=True), larger_only=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
