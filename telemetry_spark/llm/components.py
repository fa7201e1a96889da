"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.sources.files import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (``node``, ``other``) with ``root``, the smallest of the node and all it is linked to.

    The minima are stored first: both sides of the join are then plain
    shuffles, and Spark can split a node that has very many links.
    """
    roots = links.groupBy("node").agg(F.min("other").alias("root"))
    return links.join(checkpointed(roots.select("node", F.least("node", "root").alias("root"))), "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for each linked node.

    ``a`` and ``b`` are whole numbers without nulls; repeated links and links
    of a node to itself change nothing.  A node that is linked to no other
    may be missing.  Each round first links the larger neighbours of a node
    to the smallest one, then the node and its smaller neighbours, until
    every component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the longest path, and no node or component
    has to fit into one task.
    """
    stars = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node > other").distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select("other", "node"))
        larger = checkpointed(
            _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        joined = _to_smallest(larger)
        ends = F.array("node", "other")
        stars = checkpointed(
            joined.select(F.explode(ends).alias("node"), F.col("root").alias("other")).filter("node > other").distinct()
        )
        mix = F.xxhash64("node", "other").cast("decimal(20, 0)")
        last, state = state, stars.agg(F.count("*"), F.sum(mix)).first()
        if state == last:
            return stars.select("node", F.col("other").alias("component"))
