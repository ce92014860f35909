"""Reports over a rank table ``(node, rank)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.ids import url_host
from rankloom.operators.ordering import global_positions, top_k, top_per_group



def by_rank() -> list:
    """Highest rank first, ties by ascending node bytes."""
    return [F.col("rank").desc(), F.col("node").asc()]


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """``position, node, rank`` of the ``n`` highest ranks, ties by node bytes."""
    return top_k(ranks, by_rank(), n).select("position", "node", "rank")


def rank_by_degree_band(ranks: DataFrame, in_degrees: DataFrame) -> DataFrame:
    """Ranks summarised by ``band = floor(log2(in_degree))``.

    The band is the bit length of the degree minus one, computed exactly from
    its binary text rather than a floating-point logarithm.
    """
    joined = ranks.join(in_degrees, "node")
    band = (F.length(F.bin(F.col("in_degree"))) - 1).cast("int")
    return joined.groupBy(band.alias("band")).agg(
        F.count("*").alias("nodes"),
        F.min("in_degree").alias("min_in_degree"),
        F.max("in_degree").alias("max_in_degree"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def rank_by_host(ranks: DataFrame) -> DataFrame:
    """``host, nodes, total_rank, max_rank`` per URL host; non-URL ids form the null host."""
    return ranks.groupBy(url_host(F.col("node")).alias("host")).agg(
        F.count("*").alias("nodes"), F.sum("rank").alias("total_rank"), F.max("rank").alias("max_rank")
    )


def top_ranked_per_host(ranks: DataFrame, k: int = 3) -> DataFrame:
    """``host, position, node, rank``: the ``k`` best-ranked nodes of every URL host."""
    hosted = ranks.select("node", "rank", url_host(F.col("node")).alias("host")).filter(
        F.col("host").isNotNull()
    )
    return top_per_group(hosted, ["host"], by_rank(), k).select("host", "position", "node", "rank")


def rank_percentiles(ranks: DataFrame) -> DataFrame:
    """``node, rank, position, percentile`` with position 1 for the highest rank."""
    count = ranks.count()
    placed = global_positions(ranks.select("node", "rank"), by_rank())
    pct = (
        F.lit(0.0)
        if count <= 1
        else (F.col("position") - 1).cast("double") / F.lit(float(count - 1))
    )
    return placed.select("node", "rank", "position", pct.alias("percentile"))


def degree_rank_correlation(ranks: DataFrame, in_degrees: DataFrame) -> DataFrame:
    """``nodes, pearson``: correlation of in-degree and rank over ranked nodes."""
    joined = ranks.join(in_degrees, "node", "left").select(
        "rank", F.coalesce(F.col("in_degree"), F.lit(0)).cast("double").alias("deg")
    )
    agg = joined.agg(
        F.count("*").alias("nodes"),
        F.covar_pop("deg", "rank").alias("cov"),
        F.stddev_pop("deg").alias("sd_deg"),
        F.stddev_pop("rank").alias("sd_rank"),
    ).withColumn("r", F.try_divide(F.col("cov"), F.col("sd_deg") * F.col("sd_rank")))
    valid = (F.col("nodes") >= 2) & (F.col("sd_deg") > 0) & (F.col("sd_rank") > 0) & F.col("r").isNotNull()
    return agg.select(
        F.col("nodes").cast("long").alias("nodes"),
        F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))).alias("pearson"),
    )


def rank_run_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``node, old_rank, new_rank, status, change`` comparing two rank tables."""
    o = old.select("node", F.col("rank").alias("old_rank"))
    n = new.select("node", F.col("rank").alias("new_rank"))
    status = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "removed")
        .when(F.col("old_rank") == F.col("new_rank"), "same")
        .otherwise("changed")
    )
    return o.join(n, "node", "full").select(
        "node",
        "old_rank",
        "new_rank",
        status.alias("status"),
        (F.col("new_rank") - F.col("old_rank")).alias("change"),
    )


def rank_convergence_by_host(history: DataFrame, iterations: int, tolerance: float = 1e-6) -> DataFrame:
    """When the total rank of every URL host stops moving over a rank history.

    ``history`` holds ``iteration, node, rank`` for k = 1..``iterations``.  For
    each host, ``t_k`` is the sum of its nodes' ranks in iteration k (0 when
    none is ranked) and ``change_k = |t_k - t_{k-1}| / max(t_k, t_{k-1})``
    (0 when both are 0), for k = 2..iterations.  One row per host:
    ``settled_at`` is the smallest k from which every change up to the last
    iteration is at most ``tolerance`` (null when the last change is above
    it), ``final_change`` is the last change and ``total_rank`` the last total.

    Each (host, k) total is sent to k and k + 1, so one grouped sum pairs every
    total with its predecessor: there is no window over a host's rows and no
    host-by-iteration grid.
    """
    hosted = history.select("iteration", url_host(F.col("node")).alias("host"), "rank").filter(
        F.col("host").isNotNull()
    )
    totals = hosted.groupBy("host", "iteration").agg(F.sum("rank").alias("t"))
    sent = totals.select(
        "host",
        F.explode(
            F.array(
                F.struct(F.col("iteration").alias("k"), F.col("t").alias("cur"), F.lit(0.0).alias("prev")),
                F.struct((F.col("iteration") + 1).alias("k"), F.lit(0.0).alias("cur"), F.col("t").alias("prev")),
            )
        ).alias("s"),
    ).select("host", "s.*")
    paired = (
        sent.filter((F.col("k") >= 2) & (F.col("k") <= iterations))
        .groupBy("host", "k")
        .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
    )
    top = F.greatest("cur", "prev")
    change = F.when(top > 0, F.abs(F.col("cur") - F.col("prev")) / top).otherwise(F.lit(0.0))
    per_host = paired.select("host", "k", "cur", change.alias("change")).groupBy("host").agg(
        F.max(F.when(F.col("change") > tolerance, F.col("k"))).alias("last_moving"),
        F.max(F.when(F.col("k") == iterations, F.col("change"))).alias("final_change"),
        F.max(F.when(F.col("k") == iterations, F.col("cur"))).alias("total_rank"),
    )
    settled = (
        F.when(F.col("last_moving").isNull(), F.lit(2))
        .when(F.col("last_moving") < iterations, F.col("last_moving") + 1)
        .cast("int")
    )
    return per_host.select(
        "host",
        settled.alias("settled_at"),
        F.coalesce(F.col("final_change"), F.lit(0.0)).alias("final_change"),
        F.coalesce(F.col("total_rank"), F.lit(0.0)).alias("total_rank"),
    )
