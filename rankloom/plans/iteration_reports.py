"""Reports that watch the rank computation iteration by iteration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.ordering import top_k, top_per_group
from rankloom.operators.short_ids import shorten_ids
from rankloom.plans.propagation import LinkGraph
from rankloom.runtime import cut_lineage


def _union(parts: list[DataFrame], spark, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def rank_mass_by_iteration(
    edges: DataFrame, iterations: int, num_nodes: int | None = None, **options
) -> DataFrame:
    """``iteration, total_rank, dangling_rank, root_rank`` for k = 1..iterations.

    ``dangling_rank`` is the part of ``y_k`` held by nodes without out-links
    (lost in the next step); ``root_rank`` is the part of ``x_{k-1}`` held by
    sources nothing links to (re-sent unchanged every step).
    """
    graph = LinkGraph(shorten_ids(edges.select("src", "dst"))[0], num_nodes, **options)
    try:
        # Roots receive nothing, so x_k keeps their seed for every k: their
        # mass is summed once from x_0.
        root_rank = (
            graph.carry(None)
            .join(graph.sources.filter(F.col("is_root")).select("src"), "src", "left_semi")
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("root_rank"))
            .first()["root_rank"]
        )
        senders = graph.sources.select(F.col("src").alias("node"), F.lit(True).alias("sends"))
        parts = []
        for k, _, y in graph.iterate(iterations):
            row_y = (
                y.join(senders, "node", "left")
                .agg(
                    F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
                    F.coalesce(F.sum(F.when(F.col("sends").isNull(), F.col("rank"))), F.lit(0.0)).alias(
                        "dangling_rank"
                    ),
                )
                .first()
            )
            parts.append((k, row_y["total_rank"], row_y["dangling_rank"], root_rank))
    finally:
        graph.release()
    return edges.sparkSession.createDataFrame(
        parts, "iteration INT, total_rank DOUBLE, dangling_rank DOUBLE, root_rank DOUBLE"
    )


def _change(prev: DataFrame, cur: DataFrame, keep_previous: bool = False) -> DataFrame:
    """``d`` per node in either vector (a missing row counts as 0); ``a`` is the previous rank."""
    joined = prev.select("node", F.col("rank").alias("a")).join(
        cur.select("node", F.col("rank").alias("b")), "node", "full"
    )
    d = F.abs(F.coalesce(F.col("b"), F.lit(0.0)) - F.coalesce(F.col("a"), F.lit(0.0))).alias("d")
    return joined.select(d, "a") if keep_previous else joined.select(d)


def iteration_change(
    edges: DataFrame, iterations: int = 10, num_nodes: int | None = None, **options
) -> DataFrame:
    """``iteration, l1_change, max_change, changed_nodes`` between ``y_{k-1}`` and ``y_k``."""
    graph = LinkGraph(shorten_ids(edges.select("src", "dst"))[0], num_nodes, **options)
    parts = []
    try:
        prev = None
        for k, _, y in graph.iterate(iterations):
            if prev is not None:
                agg = _change(graph.placed(prev), graph.placed(y)).agg(
                    F.coalesce(F.sum("d"), F.lit(0.0)).alias("l1_change"),
                    F.coalesce(F.max("d"), F.lit(0.0)).alias("max_change"),
                    F.count(F.when(F.col("d") != 0, 1)).alias("changed_nodes"),
                ).select(F.lit(k).cast("int").alias("iteration"), "*")
                parts.append(cut_lineage(agg))
            prev = y
    finally:
        graph.release()
    return _union(
        parts,
        edges.sparkSession,
        "iteration INT, l1_change DOUBLE, max_change DOUBLE, changed_nodes BIGINT",
    )


def convergence_iterations(
    edges: DataFrame,
    max_iterations: int = 50,
    tolerance: float = 1e-6,
    num_nodes: int | None = None,
    **options,
) -> DataFrame:
    """``iterations, change``: first k in 2..max with relative change <= tolerance.

    ``change_k = max |y_k - y_{k-1}| / max y_{k-1}``.  Iteration stops at the
    first k that meets the tolerance; ``iterations`` is null when none does,
    and ``change`` is then the last value.
    """
    graph = LinkGraph(shorten_ids(edges.select("src", "dst"))[0], num_nodes, **options)
    found, last = None, None
    try:
        prev = None
        for k, _, y in graph.iterate(max_iterations):
            if prev is not None:
                # One pass gives both the largest move and the largest previous rank.
                row = _change(graph.placed(prev), graph.placed(y), keep_previous=True).agg(
                    F.max("d").alias("d"), F.max("a").alias("m")
                ).first()
                diff, top = row["d"] or 0.0, row["m"] or 0.0
                last = diff / top if top else 0.0
                if last <= tolerance:
                    found = k
                    break
            prev = y
    finally:
        graph.release()
    return edges.sparkSession.createDataFrame([(found, last)], "iterations INT, change DOUBLE")


def top_contributors(
    edges: DataFrame,
    iterations: int = 3,
    targets: int = 10,
    sources_per_target: int = 5,
    num_nodes: int | None = None,
    **options,
) -> DataFrame:
    """Who gave the top-ranked nodes their rank in the last iteration.

    ``node, node_rank, position, source, share``: for each of the ``targets``
    best nodes of ``y_K``, its ``sources_per_target`` largest senders, where a
    sender's share is ``copies * x_{K-1}(u) / d(u)``.  The target list is a
    fixed-size top-k, so broadcasting it is bounded.
    """
    graph = LinkGraph(edges.select("src", "dst"), num_nodes, **options)
    try:
        last_x, last_y = None, None
        for _, x, y in graph.iterate(iterations):
            last_x, last_y = x, y
        if last_y is None:
            return edges.sparkSession.createDataFrame(
                [], "node STRING, node_rank DOUBLE, position INT, source STRING, share DOUBLE"
            )
        best = top_k(last_y, [F.col("rank").desc(), F.col("node").asc()], targets).select(
            F.col("node").alias("dst"), F.col("rank").alias("node_rank")
        )
        # Links hold one row per distinct (src, dst) with its number of copies.
        into = graph.links.join(F.broadcast(best), "dst").select(
            "src", "dst", "node_rank", F.col("mult").alias("copies")
        )
        shares = into.join(last_x.select("src", "out_degree", "rank"), "src").select(
            F.col("dst").alias("node"),
            "node_rank",
            F.col("src").alias("source"),
            (F.col("copies") * F.col("rank") / F.col("out_degree")).alias("share"),
        )
        out = top_per_group(
            shares, ["node"], [F.col("share").desc(), F.col("source").asc()], sources_per_target
        ).select("node", "node_rank", "position", "source", "share")
        return cut_lineage(out)
    finally:
        graph.release()
