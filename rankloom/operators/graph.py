"""Structural operators over an edge table ``(src, dst)``.

Edges form a bag: a repeated row is another link and a self-loop is a link,
and both count toward degrees and carry their own share of rank.  Ids are
compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.runtime import GraphDataError


NULL_ID_MESSAGE = "edge table holds a null src or dst"


def require_ids(edges: DataFrame) -> None:
    """Raise if an edge has a null id: text cannot hold one and joins would drop it."""
    if edges.filter(F.col("src").isNull() | F.col("dst").isNull()).limit(1).count():
        raise GraphDataError(NULL_ID_MESSAGE)


def checked_ids(edges: DataFrame) -> DataFrame:
    """``src, dst`` that fail the job when an id is null, checked in the same scan.

    Unlike :func:`require_ids` this costs no pass of its own: the test is a
    projection that whole-stage code generation fuses into the first stage
    of whatever consumes the edges.
    """
    bad = F.col("src").isNull() | F.col("dst").isNull()
    guarded = F.when(bad, F.raise_error(F.lit(NULL_ID_MESSAGE))).otherwise(F.col("src"))
    return edges.select(guarded.alias("src"), "dst")


def build_adjacency(edges: DataFrame) -> DataFrame:
    """``node, outlinks``: every target of each source, one entry per edge, sorted by bytes.

    The list of a source is one row by definition of the format; repeated
    targets are first counted (partial aggregation folds copies before the
    shuffle) and expanded again per source.
    """
    counted = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return counted.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst", F.col("n").cast("int"))))).alias(
            "outlinks"
        )
    )


def in_links(edges: DataFrame) -> DataFrame:
    """``node, inlinks``: every source of each target, one entry per edge, sorted by bytes."""
    counted = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return counted.groupBy(F.col("dst").alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("src", F.col("n").cast("int"))))).alias(
            "inlinks"
        )
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree``: edges leaving each source, repeats and self-loops counted."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree``: edges arriving at each target, repeats and self-loops counted."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree"))


def node_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids among sources and targets, as ``node``."""
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def count_nodes(edges: DataFrame) -> int:
    return node_ids(edges).count()


def seed_ranks(edges: DataFrame, num_nodes: int | None = None) -> DataFrame:
    """``node, rank``: rank 1/N for every distinct source.

    N is the declared node count when given (trusted as is), else the number of
    distinct ids among sources and targets.  No edges give no rows.
    """
    if num_nodes is None:
        num_nodes = count_nodes(edges)
        if num_nodes == 0:
            return edges.select(F.col("src").alias("node"), F.lit(None).cast("double").alias("rank")).limit(0)
    if num_nodes <= 0:
        raise GraphDataError(f"node count must be positive, got {num_nodes}")
    return edges.select(F.col("src").alias("node")).distinct().select(
        "node", (F.lit(1.0) / F.lit(float(num_nodes))).alias("rank")
    )


def attach_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """``node, rank, outlinks``: each source's current rank beside its out-links.

    An inner join: a node without out-links (dangling) or without a rank
    drops out.  Out-links are sorted by bytes.
    """
    return adjacency.join(ranks, "node", "inner").select(
        "node", "rank", F.sort_array("outlinks").alias("outlinks")
    )


def state_edges(state_rows: DataFrame) -> DataFrame:
    """``line_no, src, dst, position`` for every out-link entry of a state.

    ``position`` is the 1-based place of the entry in its line.  Expects the
    parsed state with its ``line_no``.
    """
    return state_rows.select(
        "line_no", F.col("node").alias("src"), F.posexplode("outlinks").alias("pos", "dst")
    ).select("line_no", "src", "dst", (F.col("pos") + 1).cast("int").alias("position"))
