"""Exact duplicate texts, with frequent texts removed before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.rows import document_key, rows_with_key, text_or_empty
from rankloom.runtime import stored_copy

#: Counters of a frequency summary: texts above 1/4097 of all rows are always found.
COUNTERS = 4096


def trim_counters(counts: Counter, size: int) -> Counter:
    """Reduce a Misra-Gries summary to ``size`` counters by lowering all of them equally."""
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def summarise_digests(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One Misra-Gries summary of all digests of a partition."""
    counts: Counter = Counter()
    for batch in batches:
        seen = batch.column("digest").value_counts()
        counts.update(dict(zip(seen.field(0).to_pylist(), seen.field(1).to_pylist())))
        counts = trim_counters(counts, size)
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"]
    )


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Digests above ``1 / (counters + 1)`` of the rows, with exact size and the row that stays.

    Partition summaries are merged into one of at most ``counters`` entries,
    whose true counts are then taken over all rows; the result never has more
    rows than that, so it is safe to broadcast.
    """
    spark = digests.sparkSession
    merged = (
        digests.select("digest")
        .mapInArrow(lambda batches: summarise_digests(batches, counters), "digest binary, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"))
        .limit(counters + 1)
        .collect()
    )
    candidates = trim_counters(Counter({bytes(row["digest"]): row["n"] for row in merged}), counters)
    rows = spark.createDataFrame([(bytearray(key),) for key in candidates], "digest binary")
    return (
        digests.join(F.broadcast(rows), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("size"), F.max(F.struct("id", "row")).alias("keep"))
        .filter(F.col("size") > digests.count() / (counters + 1))
    )


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """Say for every row of ``docs`` which row of equal text stays.

    Returns ``id_column, keep_id, group_size, kept, text_sha256,
    document_key``, one row per input row.  Texts are compared whole and
    unchanged; a null text counts as empty.  Of equal texts the largest id
    stays (a null id is the smallest); of rows equal in both, exactly one.
    Other columns of ``docs`` are neither read nor returned, and an empty
    table gives an empty result.

    The text is read once, to write a table of digests.  The frequent ones
    are settled while that table is scanned; only the rest is shuffled, so a
    group that meets in one task holds at most ``1 / (counters + 1)`` of the rows.
    """
    digests = stored_copy(
        docs.select(
            F.col(id_column).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(text_or_empty(text_column), 256)).alias("digest"),
            document_key(id_column, text_column).alias("document_key"),
        ),
        "digests",
    )
    frequent = stored_copy(frequent_digests(digests, counters), "frequent-digests")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.filter("size is null").select(
        "id", "row", "digest", "document_key",
        F.count("*").over(group).alias("size"),
        F.max(F.struct("id", "row")).over(group).alias("keep"),
    )
    return (
        marked.filter("size is not null").select(rest.columns).union(rest).select(
            F.col("id").alias(id_column),
            F.col("keep.id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("row") == F.col("keep.row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "document_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_column, text_column).filter("kept").select("document_key")
    return rows_with_key(docs, kept, id_column, text_column)
