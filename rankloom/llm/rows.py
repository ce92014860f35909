"""Helpers shared by the corpus operators: texts, row keys, checked broadcasts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of at most three short columns that may be sent to every executor (tens of megabytes).
BROADCAST_ROWS = 500_000


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """A key that only rows of equal id and equal text share (null is a value of its own)."""
    return F.md5(
        F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.lit("\n"), text_or_empty(text_column))
    )


def small_side(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows are few; else leave the join to shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def rows_with_key(docs: DataFrame, keys: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` whose document key is in ``keys (document_key)``, repeated rows once.

    One shuffle on the key serves both the join and the removal of repeated rows.
    """
    keyed = docs.select(docs["*"], document_key(id_column, text_column).alias("__document_key"))
    wanted = keys.select(F.col("document_key").alias("__document_key"))
    return keyed.join(wanted, "__document_key", "left_semi").dropDuplicates(["__document_key"]).drop("__document_key")


def release_memory() -> None:
    """Give freed Arrow memory back to the system; Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
