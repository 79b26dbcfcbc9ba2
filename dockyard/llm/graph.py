"""Groups of linked records: connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import write_and_read


def _attach(edges: DataFrame, up: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    ``up`` re-links the neighbours above the node, otherwise those below it and
    the node itself. Both keep what is connected to what.
    """
    if up:
        near = edges.union(edges.select("dst", "src"))
        least = near.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        moved = near.filter(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        least = edges.groupBy("src").agg(F.min("dst").alias("low"))
        moved = (edges.join(least, "src").select(F.explode(F.array(
            F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
            F.struct(F.col("src"), F.col("low").alias("dst")))).alias("e")).select("e.*"))
    return moved.filter(F.col("src") > F.col("dst")).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest member of each node's group, for all nodes that have a link.

    ``edges`` holds pairs of bigint ids, in any direction and repeated or not.
    Returns ``node`` and ``component``. Every pass writes its links to the work
    folder, so passes don't pile up in the lineage; the number of passes grows
    with the logarithm of the longest chain of links.
    """
    links = write_and_read(edges.select(F.greatest(a, b).cast("bigint").alias("src"), F.least(a, b).cast("bigint").alias("dst"))
                           .filter(F.col("src") > F.col("dst")).distinct(), "components")
    mark = None
    while True:
        links = write_and_read(_attach(_attach(links, up=True), up=False), "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        links.select("dst", "dst").distinct())
