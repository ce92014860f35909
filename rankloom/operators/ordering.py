"""Distributed ordering helpers: global positions and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankloom.runtime import cut_lineage


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be a total order).

    The rows are range-partitioned and sorted in parallel; each row's index
    inside its sorted partition is kept, the sorted table is materialised so
    both uses below see the same partitions, and the offset of every
    partition (one row per partition) is added back by a broadcast join.
    Nothing is gathered on one task.
    """
    mono = F.monotonically_increasing_id()
    part = F.spark_partition_id()
    indexed = cut_lineage(
        df.orderBy(*order).select(
            "*",
            part.alias("_part"),
            (mono - F.shiftleft(part.cast("long"), 33)).alias("_idx"),
        )
    )
    sizes = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return indexed.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns], (F.col("_off") + F.col("_idx") + 1).alias(name)
    )


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so even a group holding a third of all rows sends at most k rows
    per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with positions 1..k (a distributed top-k)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("int"))
