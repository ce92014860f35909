"""Benchmark items contained in corpus documents, by MinHash sketches and exact shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.rows import document_key, small_side, text_or_empty
from rankloom.runtime import stored_copy

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _shingled(table: DataFrame, text: Column, words: int) -> DataFrame:
    """One row per word shingle position, with the words (``_words``) and the position (``_at``)."""
    cut = table.withColumn("_words", F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), ""))
    return cut.filter(F.size("_words") >= words).withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.size("_words") - words))
    )


def _run(words: int) -> list[Column]:
    return [F.col("_words")[F.col("_at") + i] for i in range(words)]


def item_shingles(items: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Distinct shingles of every distinct item, with the number the item has (``n``)."""
    texts = items.select(F.col(id_column).alias("item_id"), text_or_empty(text_column).alias("item_text")).distinct()
    keyed = texts.withColumn("item", F.md5(F.concat_ws("\n", F.col("item_id").cast("string"), "item_text")))
    shingles = _shingled(keyed, F.col("item_text"), words).select(
        "item", "item_id", F.concat_ws(" ", *_run(words)).alias("shingle"), F.xxhash64(*_run(words)).alias("hash")
    )
    return shingles.distinct().withColumn("n", F.count("*").over(Window.partitionBy("item")))


def minhash_sketches(shingles: DataFrame, min_containment: float) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size class needs.

    Items are partitioned by size into classes of n up to 2n - 1 shingles.  A
    document with a share ``min_containment`` of an item's shingles misses at
    most the rest; one hash more than a class's largest rest can miss is therefore
    enough for the sketch to meet every such document.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    needed = F.floor(largest * F.lit(1 - min_containment) + F.lit(1e-9)) + 1
    order = F.row_number().over(Window.partitionBy("item").orderBy("hash"))
    return shingles.withColumn("order", order).filter(F.col("order") <= needed).select("hash").distinct()


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Find the items of which a document holds most word shingles.

    Returns ``id_column, item_id, containment, shingles_found, item_shingles,
    document_key``, one row per document and item with a containment of at
    least ``min_containment``.  Words are runs of letters, marks and digits,
    lower-cased.  Null and empty texts, and those with fewer words than a shingle,
    hold nothing and are held by nothing.  Repeated rows give one row, a null id
    is an id of its own, and other columns are ignored.

    One pass over the corpus looks for the MinHash sketches of the items; only
    documents that meet a sketch are cut into shingles again and compared exactly.
    """
    shingles = stored_copy(
        item_shingles(items, item_id_column, item_text_column, shingle_words), "item-shingles"
    )
    sketches = stored_copy(minhash_sketches(shingles, min_containment), "item-sketches")
    keyed = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        document_key(id_column, text_column).alias("document_key"),
    )
    hashes = _shingled(keyed, F.col("text"), shingle_words).select(
        "document_key", F.xxhash64(*_run(shingle_words)).alias("hash")
    )
    suspects = stored_copy(
        hashes.join(small_side(sketches), "hash").select("document_key").distinct(), "suspect-documents"
    )
    met = _shingled(keyed.join(small_side(suspects), "document_key", "left_semi"), F.col("text"), shingle_words).select(
        "document_key", "id", F.concat_ws(" ", *_run(shingle_words)).alias("shingle")
    )
    return (
        met.join(small_side(shingles), "shingle")
        .distinct()
        .groupBy("document_key", "id", "item", "item_id", "n")
        .agg(F.count("*").alias("found"))
        .filter(F.col("found") >= F.col("n") * min_containment - 1e-9)
        .select(
            F.col("id").alias(id_column),
            "item_id",
            (F.col("found") / F.col("n")).alias("containment"),
            F.col("found").alias("shingles_found"),
            F.col("n").alias("item_shingles"),
            "document_key",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold no item of the benchmark, with all their columns."""
    found = stored_copy(
        contained_items(docs, items, id_column, text_column)
        .select(F.col("document_key").alias("__document_key"))
        .distinct(),
        "contaminated-documents",
    )
    keyed = docs.select(docs["*"], document_key(id_column, text_column).alias("__document_key"))
    return keyed.join(small_side(found), "__document_key", "left_anti").drop("__document_key")
