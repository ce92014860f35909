"""Fewest clicks from a start page to every page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.graph import node_ids
from rankloom.runtime import stored_copy

#: Levels after which the pages found so far are put into one table.
LEVELS_PER_TABLE = 16


def click_depth(edges: DataFrame, start: str) -> DataFrame:
    """``node, clicks, via`` for every id in ``edges (src, dst)``.

    ``clicks`` is the fewest links, followed forwards, from ``start`` to the node, and
    ``via`` the page before it on such a way, the smallest by bytes if there are
    several.  Both are null for pages that no click reaches, which are all pages if
    ``start`` is not in the graph; ``via`` is also null for ``start`` itself.

    Each level joins the links with the pages found last and stores only the new
    ones, so there are as many passes over the links as the deepest page has clicks.
    """
    links = stored_copy(edges.filter("src <> dst").select("src", "dst").distinct(), "clicks")
    nodes = node_ids(edges)
    first = nodes.filter(F.col("node") == start).select(
        "node", F.lit(0).alias("clicks"), F.lit(None).cast("string").alias("via")
    )
    levels, clicks = [stored_copy(first, "click-level")], 0
    while True:
        clicks += 1
        reached = links.join(levels[-1].select(F.col("node").alias("src")), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("src").alias("via"))
        seen = reduce(DataFrame.union, levels)
        new = reached.join(seen.select("node"), "node", "left_anti").select("node", F.lit(clicks).alias("clicks"), "via")
        new = stored_copy(new, "click-level")
        if new.isEmpty():
            return nodes.join(seen, "node", "left")
        if len(levels) == LEVELS_PER_TABLE:
            levels = [stored_copy(seen, "click-levels")]
        levels.append(new)
