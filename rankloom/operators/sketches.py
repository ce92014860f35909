"""Approximate summaries that stay cheap on very large graphs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use ``percentile_approx``; both aggregate partially on every task, so only
small fixed-size sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size 2^16 buckets: relative standard error about 0.4%, so a 2% bound is five sigma.
HLL_LG_K = 16
# Rank accuracy of percentile_approx: errors stay within 1/ACCURACY of the count.
QUANTILE_ACCURACY = 20_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_edges(edges: DataFrame) -> DataFrame:
    """``edges`` exact, with estimates of distinct pairs and distinct sources (capped at edges)."""
    # A length prefix makes the pair key unambiguous whatever the ids hold.
    pair = F.concat(F.length("src").cast("string"), F.lit(":"), F.col("src"), F.col("dst"))
    agg = edges.agg(
        F.count("*").alias("edges"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, HLL_LG_K)).alias("pairs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("src", HLL_LG_K)).alias("sources"),
    )
    return agg.select(
        "edges",
        F.least(F.col("pairs"), F.col("edges")).cast("long").alias("distinct_edges_estimate"),
        F.least(F.col("sources"), F.col("edges")).cast("long").alias("distinct_sources_estimate"),
    )


def approx_node_count(edges: DataFrame) -> DataFrame:
    """``nodes_estimate``: estimated distinct ids among sources and targets."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    sketch = F.hll_sketch_agg("id", HLL_LG_K)
    return ids.agg(F.hll_sketch_estimate(sketch).cast("double").alias("nodes_estimate"))


def approx_quantiles(values: DataFrame, column: str, out_name: str, out_type: str) -> DataFrame:
    """One row per q in ``QUANTILES``: ``quantile, <out_name>``."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = values.agg(F.percentile_approx(column, QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return agg.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.value").cast(out_type).alias(out_name),
    )


def out_degree_quantiles(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("src").agg(F.count("*").alias("out_degree"))
    return approx_quantiles(degrees, "out_degree", "out_degree", "long")


def rank_quantiles(ranks: DataFrame) -> DataFrame:
    return approx_quantiles(ranks, "rank", "rank", "double")


def heavy_targets(edges: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Targets receiving at least ``fraction`` of all links: ``node, in_degree_estimate``.

    Counts are exact here: a grouped count with map-side partial aggregation
    already sends at most one row per target and task, and an exact count is
    inside every error bound.
    """
    total = edges.count()
    degrees = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree_estimate"))
    return degrees.filter(F.col("in_degree_estimate") >= F.lit(fraction * total))
