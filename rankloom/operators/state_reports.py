"""Health report of a saved ranking state before a run resumes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_graph_profile(state: DataFrame) -> DataFrame:
    """One row: lines, links, empty_lines, targets, missing_targets, unlinked,
    self_links, rank_total, max_degree.

    Lines and the distinct out-link entries are unioned into one id table so a
    single grouped pass finds targets without a line and lines nobody names.
    """
    line_rows = state.select(
        F.col("node").alias("id"),
        F.lit(1).alias("has_line"),
        F.lit(0).alias("named"),
        F.lit(1).cast("long").alias("lines"),
        F.size("outlinks").cast("long").alias("links"),
        F.when(F.size("outlinks") == 0, 1).otherwise(0).cast("long").alias("empty"),
        F.size(F.filter("outlinks", lambda x: x == F.col("node"))).cast("long").alias("self_links"),
        F.col("rank").alias("rank"),
        F.size("outlinks").cast("long").alias("degree"),
    )
    entries = (
        state.select(F.explode("outlinks").alias("id"))
        .distinct()
        .select(
            "id",
            F.lit(0).alias("has_line"),
            F.lit(1).alias("named"),
            F.lit(0).cast("long").alias("lines"),
            F.lit(0).cast("long").alias("links"),
            F.lit(0).cast("long").alias("empty"),
            F.lit(0).cast("long").alias("self_links"),
            F.lit(None).cast("double").alias("rank"),
            F.lit(None).cast("long").alias("degree"),
        )
    )
    per_id = line_rows.unionByName(entries).groupBy("id").agg(
        F.max("has_line").alias("has_line"),
        F.max("named").alias("named"),
        F.sum("lines").alias("lines"),
        F.sum("links").alias("links"),
        F.sum("empty").alias("empty"),
        F.sum("self_links").alias("self_links"),
        F.sum("rank").alias("rank"),
        F.max("degree").alias("degree"),
    )

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_id.agg(
        total("lines").alias("lines"),
        total("links").alias("links"),
        total("empty").alias("empty_lines"),
        total("named").alias("targets"),
        total(F.when((F.col("named") == 1) & (F.col("has_line") == 0), 1)).alias("missing_targets"),
        total(F.when((F.col("has_line") == 1) & (F.col("named") == 0), 1)).alias("unlinked"),
        total("self_links").alias("self_links"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_total"),
        F.max("degree").cast("long").alias("max_degree"),
    )
