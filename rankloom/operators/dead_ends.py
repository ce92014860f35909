"""Nodes that fall away when dead ends are removed until none is left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.runtime import shuffle_partitions, stored_copy

#: Rounds taken one by one before chains of links are shortened.
ROUNDS_AT_ONCE = 8


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _peel(links: DataFrame, ends: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Follow ``links (src, dst, steps, least)`` back from ``ends (node, removed_round)``.

    A node goes once all its targets have gone: ``steps`` rounds after the last
    of them, and not before round ``least``.  Each round joins only the links into
    nodes that went in the round before.  The links are dealt by target once and
    kept so, and their numbers per source are stored: a round moves only what it
    removes.  Returns the removed nodes, part by
    part, and what is known of the others if ``ROUNDS_AT_ONCE`` were too few.
    """
    targets = stored_copy(links.groupBy("src").agg(F.count("*").alias("targets")), "target-counts")
    links = links.repartition(shuffle_partitions(links.sparkSession), "dst").persist()
    try:
        return _follow(links, targets, ends)
    finally:
        links.unpersist()


def _follow(links: DataFrame, targets: DataFrame, ends: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    removed, gone = [ends], []
    for _ in range(ROUNDS_AT_ONCE):
        into = links.join(removed[-1].withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.count("*").alias("n"),
            F.max(F.greatest(F.col("removed_round") + F.col("steps"), "least")).alias("removed_round"),
        )
        gone.append(stored_copy(into, "gone-targets"))
        touched = _union(gone).join(gone[-1].select("src"), "src", "left_semi").groupBy("src").agg(
            F.sum("n").alias("n"), F.max("removed_round").alias("removed_round")
        )
        free = touched.join(targets, "src").filter("n = targets").select(F.col("src").alias("node"), "removed_round")
        free = stored_copy(free, "removed-nodes")
        if free.isEmpty():
            return removed, None
        removed.append(free)
    return removed, _union(gone).groupBy("src").agg(F.max("removed_round").alias("known"))


def _shorten(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let links into chains lead to the chains' ends; return them and the chains.

    A node with one target follows it: it goes ``steps`` rounds after ``dst``, and
    not before ``least``.  Each pass doubles how far such nodes see, so a chain
    of any length takes as many passes as its length has binary digits.  A chain
    that runs in a circle never ends; its nodes stay.
    """
    followers = links.groupBy("src").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("dst", "steps", "least")]
    ).filter("n = 1 and src <> dst").drop("n")
    chains = stored_copy(followers.withColumn("hops", F.lit(1).cast("long")), "chains")
    longest = chains.count()
    while True:
        on = chains.select(F.col("src").alias("dst"), *[F.col(c).alias(f"next_{c}") for c in ("dst", "steps", "least", "hops")])
        ahead = chains.join(on, "dst", "left")
        more = F.col("next_dst").isNotNull() & (F.col("hops") <= longest)
        if ahead.filter(more).isEmpty():
            break
        chains = stored_copy(ahead.select(
            "src",
            F.when(more, F.col("next_dst")).otherwise(F.col("dst")).alias("dst"),
            F.when(more, F.col("steps") + F.col("next_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(more, F.greatest("least", F.col("next_least") + F.col("steps"))).otherwise(F.col("least")).alias("least"),
            F.when(more, F.col("hops") + F.col("next_hops")).otherwise(F.col("hops")).alias("hops"),
        ), "chains")
    ended = chains.filter(F.col("hops") <= longest).drop("hops")
    by_target = ended.select(F.col("src").alias("dst"), *[F.col(c).alias(f"end_{c}") for c in ("dst", "steps", "least")])
    rest = links.join(chains.select("src"), "src", "left_anti").join(by_target, "dst", "left").select(
        "src",
        F.coalesce("end_dst", "dst").alias("dst"),
        (F.col("steps") + F.coalesce("end_steps", F.lit(0))).alias("steps"),
        F.greatest("least", F.coalesce(F.col("end_least") + F.col("steps"), F.lit(0))).alias("least"),
    )
    merged = rest.groupBy("src", "dst").agg(F.max("steps").alias("steps"), F.max("least").alias("least"))
    return stored_copy(merged, "short-links"), ended


def removal_rounds(links: DataFrame) -> DataFrame:
    """``node, removed_round`` of every node that goes when dead ends are removed round after round.

    ``links (src, dst)`` has each link once.  In round r all nodes without a
    link among the remaining ones go, with every link into them.  Nodes that
    stay, such as one that links to itself, have no row.

    Eight rounds at a time are taken one by one.  If they were too few,
    chains of nodes with a single target left are shortened, so that the number of
    rounds follows the branching of the graph and not the length of its chains.
    """
    links = links.select("src", "dst", F.lit(1).alias("steps"), F.lit(0).alias("least"))
    sources = links.select(F.col("src").alias("node")).distinct()
    ends = links.select(F.col("dst").alias("node")).distinct().join(sources, "node", "left_anti")
    removed = [stored_copy(ends.withColumn("removed_round", F.lit(1)), "dead-ends")]
    shortened = []
    while True:
        found, known = _peel(links, removed[-1])
        removed += found[1:]
        if known is None:
            break
        settled = stored_copy(_union(removed).select("node"), "removed-nodes")
        followed = settled.join(removed[-1].select("node"), "node", "left_anti")
        links = (
            links.join(settled.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(followed.withColumnRenamed("node", "dst"), "dst", "left_anti")
            .join(known, "src", "left")
            .select("src", "dst", "steps", F.greatest("least", F.coalesce("known", F.lit(0))).alias("least"))
        )
        links, chains = _shorten(links)
        shortened.append(chains)
    rounds = _union(removed)
    for chains in reversed(shortened):
        ends = rounds.select(F.col("node").alias("dst"), "removed_round")
        rounds = stored_copy(rounds.union(chains.join(ends, "dst").select(
            F.col("src").alias("node"), F.greatest(F.col("removed_round") + F.col("steps"), "least").alias("removed_round")
        )), "removed-nodes")
    return rounds
