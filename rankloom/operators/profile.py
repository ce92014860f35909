"""Structure reports over an edge table: node roles, copies, loops, look-alikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.ids import with_folded_ids
from rankloom.runtime import cut_lineage


def node_roles(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree, loops`` for every id of the graph.

    Copies are folded first, then every distinct pair contributes one row for
    its source and one for its target; both steps aggregate map-side.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("node"),
                    F.col("n").alias("out_n"),
                    F.lit(0).cast("long").alias("in_n"),
                    F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0).alias("loop_n"),
                ),
                F.struct(
                    F.col("dst").alias("node"),
                    F.lit(0).cast("long").alias("out_n"),
                    F.col("n").alias("in_n"),
                    F.lit(0).cast("long").alias("loop_n"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return sides.groupBy("node").agg(
        F.sum("out_n").alias("out_degree"),
        F.sum("in_n").alias("in_degree"),
        F.sum("loop_n").alias("loops"),
    )


def root_nodes(edges: DataFrame) -> DataFrame:
    """Ids that send links but receive none, with their out-degree."""
    return node_roles(edges).filter((F.col("in_degree") == 0)).select("node", "out_degree")


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Ids that receive links but send none, with their in-degree."""
    return node_roles(edges).filter(F.col("out_degree") == 0).select("node", "in_degree")


def self_loops(edges: DataFrame) -> DataFrame:
    """Ids with links to themselves: ``node, loops, out_degree``."""
    return node_roles(edges).filter(F.col("loops") > 0).select("node", "loops", "out_degree")


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Pairs on two or more lines: ``src, dst, copies, first_line``."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line"))
        .filter(F.col("copies") >= 2)
    )


def graph_counts(edges: DataFrame) -> DataFrame:
    """One row of observed counts: edges, nodes, sources, targets, roots,
    dangling, self_loops, repeated_edges."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("node"),
                    F.lit(1).alias("s"),
                    F.lit(0).alias("d"),
                    F.col("n").alias("edges"),
                    F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0).alias("loops"),
                    F.lit(1).cast("long").alias("pairs"),
                ),
                F.struct(
                    F.col("dst").alias("node"),
                    F.lit(0).alias("s"),
                    F.lit(1).alias("d"),
                    F.lit(0).cast("long").alias("edges"),
                    F.lit(0).cast("long").alias("loops"),
                    F.lit(0).cast("long").alias("pairs"),
                ),
            )
        ).alias("x")
    ).select("x.*")
    per_node = sides.groupBy("node").agg(
        F.max("s").alias("s"),
        F.max("d").alias("d"),
        F.sum("edges").alias("edges"),
        F.sum("loops").alias("loops"),
        F.sum("pairs").alias("pairs"),
    )
    return per_node.agg(
        _total("edges").alias("edges"),
        F.count("*").alias("nodes"),
        _total("s").alias("sources"),
        _total("d").alias("targets"),
        _total(F.when((F.col("s") == 1) & (F.col("d") == 0), 1)).alias("roots"),
        _total(F.when((F.col("d") == 1) & (F.col("s") == 0), 1)).alias("dangling"),
        _total("loops").alias("self_loops"),
        (_total("edges") - _total("pairs")).alias("repeated_edges"),
    )


def _total(c) -> "F.Column":
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def graph_profile(edges: DataFrame, num_nodes: int, num_edges: int, iterations: int) -> DataFrame:
    """Declared header values beside the observed counts of the body."""
    return graph_counts(edges).select(
        F.lit(num_nodes).cast("long").alias("declared_nodes"),
        F.lit(num_edges).cast("long").alias("declared_edges"),
        F.lit(iterations).cast("int").alias("iterations"),
        "edges",
        "nodes",
        "sources",
        "targets",
        "roots",
        "dangling",
        "self_loops",
        "repeated_edges",
    )


def header_check(edges: DataFrame, num_nodes: int, num_edges: int, iterations: int) -> DataFrame:
    """One row per check (nodes, edges, iterations): declared, observed, ok."""
    counts = graph_counts(edges)
    checks = F.array(
        F.struct(
            F.lit("nodes").alias("check"),
            F.lit(num_nodes).cast("long").alias("declared"),
            F.col("nodes").cast("long").alias("observed"),
            (F.col("nodes") == F.lit(num_nodes)).alias("ok"),
        ),
        F.struct(
            F.lit("edges").alias("check"),
            F.lit(num_edges).cast("long").alias("declared"),
            F.col("edges").cast("long").alias("observed"),
            (F.col("edges") == F.lit(num_edges)).alias("ok"),
        ),
        F.struct(
            F.lit("iterations").alias("check"),
            F.lit(iterations).cast("long").alias("declared"),
            F.lit(None).cast("long").alias("observed"),
            F.lit(iterations >= 1).alias("ok"),
        ),
    )
    return counts.select(F.explode(checks).alias("c")).select("c.*")


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """``out_degree, sources, edges``: how many sources have each out-degree."""
    degrees = edges.groupBy("src").agg(F.count("*").alias("out_degree"))
    return degrees.groupBy("out_degree").agg(F.count("*").alias("sources")).select(
        "out_degree", "sources", (F.col("out_degree") * F.col("sources")).alias("edges")
    )


def shared_edges(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs present in both edge tables, with their count in each."""
    a = left.groupBy("src", "dst").agg(F.count("*").alias("lines_count"))
    b = right.groupBy("src", "dst").agg(F.count("*").alias("pairs_count"))
    return a.join(b, ["src", "dst"]).select("src", "dst", "lines_count", "pairs_count")


def lookalike_ids(edges: DataFrame) -> DataFrame:
    """Groups of distinct ids with the same folded form: ``folded, ids, edges``.

    Folding runs once per distinct id.  The edge count of a group counts an
    edge once even when both of its ends belong to the group: edges by source
    member plus edges by target member, minus edges whose two ends fold to
    the same group.
    """
    from rankloom.operators.graph import node_ids

    folded = with_folded_ids(node_ids(edges).select("node")).persist()
    shared = folded.groupBy("folded").agg(F.count("*").alias("members")).filter(F.col("members") >= 2)
    members = folded.join(shared.select("folded"), "folded").persist()
    groups = members.groupBy("folded").agg(F.sort_array(F.collect_list("node")).alias("ids"))
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n")).persist()
    by_src = pairs.join(members.withColumnRenamed("node", "src"), "src").select(
        "folded", "dst", "n"
    )
    src_side = by_src.groupBy("folded").agg(F.sum("n").alias("a"))
    by_dst = pairs.join(members.withColumnRenamed("node", "dst"), "dst").select("folded", "n")
    dst_side = by_dst.groupBy("folded").agg(F.sum("n").alias("b"))
    both = (
        by_src.join(
            members.select(F.col("node").alias("dst"), F.col("folded").alias("dst_folded")), "dst"
        )
        .filter(F.col("folded") == F.col("dst_folded"))
        .groupBy("folded")
        .agg(F.sum("n").alias("c"))
    )
    report = (
        groups.join(src_side, "folded", "left")
        .join(dst_side, "folded", "left")
        .join(both, "folded", "left")
        .select(
            "folded",
            "ids",
            (
                F.coalesce(F.col("a"), F.lit(0))
                + F.coalesce(F.col("b"), F.lit(0))
                - F.coalesce(F.col("c"), F.lit(0))
            ).alias("edges"),
        )
    )
    # The report is small; store it and free the id and pair caches it used.
    report = cut_lineage(report)
    for cached in (folded, members, pairs):
        cached.unpersist()
    return report
