"""Eight bytes in place of an id, for jobs that move every id many times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.runtime import stored_copy


def short_id(column: str, seed: int) -> Column:
    """A 64-bit hash of an id; null stays null."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.lit(seed), column))


def shorten_ids(edges: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``edges`` with short ids in ``src`` and ``dst``, and the table ``short, node`` of what they stand for.

    That table also names the ids in column ``node`` of ``others``.
    No two ids share a short one: should two hashes be equal, all are drawn anew with another seed.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    ends = ends if others is None else ends.union(others.select("node"))
    nodes = stored_copy(ends.filter("node is not null").distinct(), "ids")
    seed = 0
    while True:
        names = nodes.select(short_id("node", seed).alias("short"), "node")
        if not names.groupBy("short").count().filter("count > 1").limit(1).count():
            break
        seed += 1
    return edges.withColumns({end: short_id(end, seed) for end in ("src", "dst")}), names


def full_ids(rows: DataFrame, names: DataFrame, column: str = "node") -> DataFrame:
    """``rows`` with the ids that the short ones in ``column`` stand for."""
    named = names.select(F.col("short").alias(column), F.col("node").alias("full_id"))
    others = [F.col("full_id").alias(column) if c == column else c for c in rows.columns]
    return rows.join(named, column).select(*others)
