"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of ``node`` and all its ``other`` ends. Counted per node before it meets the
    edges again, so a node with very many edges is split over tasks like any large join key."""
    lowest = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return edges.join(lowest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node, root; ``links`` has columns a and b.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest one it
    knows, then does the same with its smaller neighbours and itself. Each round is checkpointed. Links with
    a missing end and links to oneself are ignored.
    """
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.crc32(F.col("other").cast("string")))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("root")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _to_smallest(large.distinct())
        edges = (
            small.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(small.select("node", F.col("low").alias("other")))
            .where("node <> other").distinct().checkpoint()
        )
