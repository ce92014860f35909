"""Rankings of graphs made smaller first: without dead ends, or with whole hosts as nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.ids import url_host
from rankloom.operators.dead_ends import removal_rounds
from rankloom.operators.graph import node_ids
from rankloom.plans.propagation import link_ranks
from rankloom.runtime import GraphDataError, stored_copy


def _need_iterations(iterations: int) -> None:
    if iterations <= 0:
        raise GraphDataError(f"ranking needs at least one iteration, got {iterations}")


def rank_without_dead_ends(edges: DataFrame, iterations: int) -> DataFrame:
    """Rank what remains of ``edges (src, dst)`` once no node is a dead end: ``node, removed_round, rank``.

    Rank never drains from the remaining graph, as every node of it has an
    out-link there.  One row per id: ``removed_round`` is null for those that
    remain, ``rank`` is null for removed ones and for those that no remaining
    link leads to.
    """
    _need_iterations(iterations)
    links = stored_copy(edges.groupBy("src", "dst").agg(F.count("*").alias("links")), "folded-links")
    removed = removal_rounds(links)
    # A link to a remaining node comes from one: its source still has that link.
    left = links.join(removed.select(F.col("node").alias("dst")), "dst", "left_anti")
    ranks = link_ranks(left, iterations, counts="links")
    return node_ids(links).join(removed, "node", "left").join(ranks, "node", "left").select(
        "node", F.col("removed_round").cast("int").alias("removed_round"), "rank"
    )


def rank_hosts(edges: DataFrame, iterations: int) -> DataFrame:
    """Rank web hosts by the links between their pages: ``host, rank, linking_hosts``.

    Links are counted per pair of hosts before anything else, so the ranking
    works on a graph of hosts.  Links within a host count; links with an end that
    is no web address are left out.  One row per host that is linked to, with the
    number of other hosts that link to it.
    """
    _need_iterations(iterations)
    hosts = edges.select(url_host(F.col("src")).alias("src"), url_host(F.col("dst")).alias("dst"))
    counted = hosts.filter("src is not null and dst is not null").groupBy("src", "dst").agg(F.count("*").alias("links"))
    links = stored_copy(counted, "host-links")
    others = F.count(F.when(F.col("src") != F.col("dst"), 1)).alias("linking_hosts")
    linking = links.groupBy(F.col("dst").alias("host")).agg(others)
    ranks = link_ranks(links, iterations, counts="links").withColumnRenamed("node", "host")
    return ranks.join(linking, "host").select("host", "rank", "linking_hosts")
