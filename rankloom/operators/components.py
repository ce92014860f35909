"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.short_ids import shorten_ids
from rankloom.runtime import stored_copy


def _toward_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link the far ends of every node's links to the smallest node it can see."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    seen = links.join(smallest, "a").withColumn("low", F.least("a", "low"))
    if keep_larger_only:
        moved = seen.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = seen.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node the node is connected to.  Rows with a
    null end and links from a node to itself are ignored, so nodes that only
    have those are absent from the result.

    Each pass alternates two star contractions: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it sees.  The
    number of links never grows, a component ends as a star around its
    smallest node, and the passes needed grow with the logarithm of the
    component size.  Each pass is written to the shared checkpoint folder.
    """
    a, b = F.col("a"), F.col("b")
    down = stored_copy(
        links.filter("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or state[0] == 0:
            return down.select(a.alias("node"), b.alias("component")).union(
                down.select(b.alias("node"), b.alias("component")).distinct()
            )
        mark = state
        both = down.union(down.select(b.alias("a"), a.alias("b")))
        large = _toward_smallest(both, keep_larger_only=True)
        down = stored_copy(_toward_smallest(large, keep_larger_only=False), "links")


def graph_islands(edges: DataFrame) -> DataFrame:
    """``(node, island, island_nodes)`` for every id in ``edges (src, dst)``, whichever way its links point.

    ``island`` is the smallest id, by bytes, that links lead to; a node that
    only links to itself is an island of one.  Islands are found with short ids, because
    every pass brings all links of an island's first page to it.
    """
    links, names = shorten_ids(edges.select("src", "dst"))
    parts = connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    placed = names.join(parts.withColumnRenamed("node", "short"), "short", "left").select(
        "node", F.coalesce("component", "short").alias("part")
    )
    islands = placed.groupBy("part").agg(F.min("node").alias("island"), F.count("*").alias("island_nodes"))
    return placed.join(islands, "part").select("node", "island", "island_nodes")
