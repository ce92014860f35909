"""How densely the pages around each page link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.short_ids import shorten_ids
from rankloom.runtime import stored_copy


def link_density(edges: DataFrame) -> DataFrame:
    """``node, neighbours, linked_pairs, density`` for every id in ``edges (src, dst)``.

    Neighbours are joined by a link in either direction; links from a page to itself do
    not count.  ``linked_pairs`` counts the pairs of a page's neighbours that are
    neighbours too, ``density`` is their share of all such pairs (null below two neighbours).

    Every pair of neighbours is kept once, at the end with fewer neighbours.  No page then
    keeps more than the square root of twice the number of pairs, however many link to it,
    and three mutual neighbours are met once, where two such short lists overlap.
    """
    a, b = F.col("src"), F.col("dst")
    links, names = shorten_ids(edges.select("src", "dst"))
    pairs = stored_copy(
        links.filter(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "neighbours"
    )
    counts = pairs.select(F.col("a").alias("short")).union(pairs.select("b")).groupBy("short").agg(
        F.count("*").alias("neighbours")
    )
    # Numbers, which pack better than short ids, stand for pages in the lists; they are stored,
    # so that a repeated task finds the same ones.
    nodes = stored_copy(
        names.join(counts, "short", "left").select(
            "short", "node", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.monotonically_increasing_id().alias("number")
        ),
        "numbered-nodes",
    )
    place = F.struct("neighbours", "number")
    ends = pairs.join(nodes.select(F.col("short").alias("a"), place.alias("one")), "a").join(
        nodes.select(F.col("short").alias("b"), place.alias("two")), "b"
    )
    kept = ends.select(F.least("one", "two")["number"].alias("number"), F.greatest("one", "two")["number"].alias("other"))
    lists = stored_copy(kept.groupBy("number").agg(F.collect_list("other").alias("others")), "neighbour-lists")
    met = lists.select("number", "others", F.explode("others").alias("other")).join(
        lists.select(F.col("number").alias("other"), F.col("others").alias("further")), "other"
    ).select("number", "other", F.array_intersect("others", "further").alias("common")).filter("size(common) > 0")
    size = F.size("common").cast("long")
    corners = F.concat(
        F.array(*[F.struct(F.col(end).alias("number"), size.alias("n")) for end in ("number", "other")]),
        F.transform("common", lambda third: F.struct(third.alias("number"), F.lit(1).cast("long").alias("n"))),
    )
    linked = met.select(F.inline(corners)).groupBy("number").agg(F.sum("n").alias("linked_pairs"))
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return nodes.join(linked, "number", "left").select(
        "node", "neighbours", F.coalesce("linked_pairs", F.lit(0)).alias("linked_pairs")
    ).withColumn("density", F.when(F.col("neighbours") > 1, F.col("linked_pairs") / possible))
