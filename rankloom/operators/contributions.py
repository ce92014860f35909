"""One rank iteration expressed over state rows ``(node, rank, outlinks)``.

These operators mirror the map and reduce halves of a rank iteration and the
upsert between iterations.  The iterative job in :mod:`rankloom.plans.propagation`
computes the same result on flat edges without building arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_contributions(state: DataFrame) -> DataFrame:
    """``src, dst, contribution``: rank / d once per out-link entry.

    A line with no out-links yields nothing; ``try_divide`` keeps a zero
    degree from raising under ANSI mode.
    """
    return state.select(
        F.col("node").alias("src"),
        F.try_divide(F.col("rank"), F.size("outlinks")).alias("contribution"),
        F.explode("outlinks").alias("dst"),
    ).select("src", "dst", "contribution")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``node, rank``: the plain sum of shares arriving at each target, no damping."""
    return contributions.groupBy(F.col("dst").alias("node")).agg(
        F.sum("contribution").alias("rank")
    )


def merge_ranks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: a new rank wins, an unmatched old rank stays, an unseen node is added."""
    return old.alias("o").join(new.alias("n"), "node", "full").select(
        "node", F.coalesce(F.col("n.rank"), F.col("o.rank")).alias("rank")
    )
