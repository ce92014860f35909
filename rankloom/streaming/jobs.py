"""Streaming jobs that keep graph tables current while input arrives.

Every job reads a streaming DataFrame, keeps running counts, where it has any, in
Spark's checkpointed state store (stateful aggregation) and hands each micro-batch
to a :class:`BatchLog`, so a stopped job resumes from its checkpoint with no
lost or doubled rows.  The ``*_stream`` functions at the bottom run a job
over a stored table until every row has arrived and return the final table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.text import first_two_tokens, has_two_tokens, parse_rank, tokens
from rankloom.plans.propagation import link_ranks
from rankloom.runtime import is_folder, scratch_path, stored_bytes
from rankloom.streaming.batch_log import BatchLog

EDGE_ROWS = "line_no BIGINT, src STRING, dst STRING"
REJECTED_LINES = "line_no BIGINT, text STRING"
HELD_LINES = "line_no BIGINT, text STRING"
LINK_COUNTS = "src STRING, dst STRING, links BIGINT"
# Iterations of the ranking that follows a stream of links.
STREAM_ITERATIONS = 3
# Micro-batches that a stored table arrives in, however many files it has.
ARRIVALS = 4


# -- degree, adjacency and rank tables -----------------------------------------


def start_degree_table(edges: DataFrame, side: str, log: BatchLog, checkpoint: str, trigger=None):
    """Keep ``node, <side>_degree`` current: a running count per id, changed rows logged per batch."""
    key = "src" if side == "out" else "dst"
    name = f"{side}_degree"
    counts = edges.groupBy(F.col(key).alias("node")).agg(F.count("*").alias(name))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"degrees": batch})

    return _start(counts, sink, checkpoint, trigger)


def read_degree_table(log: BatchLog, side: str) -> DataFrame:
    name = f"{side}_degree"
    return log.latest("degrees", f"node STRING, {name} BIGINT", ["node"])


def _counted(links: DataFrame) -> DataFrame:
    return links.groupBy("src", "dst").agg(F.count("*").alias("links"))


def start_adjacency_table(edges: DataFrame, log: BatchLog, checkpoint: str, trigger=None):
    """Log every batch's links, each distinct one once with its count.

    A new link of a source with many adds one row; its list is put together on reading.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"links": _counted(batch)})

    return _start(edges, sink, checkpoint, trigger, mode="append")


def read_adjacency_table(log: BatchLog) -> DataFrame:
    """``node, outlinks`` over all links so far: sorted, with repeated links and links to itself."""
    links = log.read("links", LINK_COUNTS).groupBy("src", "dst").agg(F.sum("links").cast("int").alias("n"))
    repeated = links.select(F.col("src").alias("node"), F.expr("array_repeat(dst, n)").alias("targets"))
    return repeated.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("targets"))).alias("outlinks"))


def start_link_ranking(edges: DataFrame, log: BatchLog, checkpoint: str, iterations: int, trigger=None):
    """Rank all links so far anew after every batch.

    The links of a batch are logged before its ranks.  A job stopped in between finds them
    there when the batch comes again, and only ranks.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"links": _counted(batch)})
        if not log.is_committed(batch_id, "link-ranks"):
            ranks = link_ranks(log.read("links", LINK_COUNTS), iterations, counts="links")
            log.write(batch_id, {"link-ranks": ranks})

    return _start(edges, sink, checkpoint, trigger, mode="append")


def read_link_ranks(log: BatchLog) -> DataFrame:
    """``node, rank`` as of the last batch that was ranked."""
    return log.last("link-ranks", "node STRING, rank DOUBLE")


def start_rank_table(lines: DataFrame, log: BatchLog, checkpoint: str, trigger=None):
    """Upsert ``node, rank, file`` from arriving result lines; the greatest (file, line_no) wins.

    Lines without a node and a readable rank go to the rejected lines.
    """
    toks = tokens(F.col("text"))
    parsed = lines.select(
        "file",
        "line_no",
        "text",
        F.get(toks, 0).alias("node"),
        parse_rank(F.get(toks, 1)).alias("rank"),
    )
    ok = F.col("node").isNotNull() & F.col("rank").isNotNull()
    best = (
        parsed.filter(ok)
        .groupBy("node")
        .agg(F.max(F.struct("file", "line_no", "rank")).alias("w"))
        .select("node", F.col("w.rank").alias("rank"), F.col("w.file").alias("file"), F.col("w.line_no").alias("line_no"))
    )
    rejected = parsed.filter(~ok).select("file", "line_no", "text")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"ranks": batch})

    def reject_sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"rejected": batch})

    return (
        _start(best, sink, checkpoint + "/ranks", trigger),
        _start(rejected, reject_sink, checkpoint + "/rejected", trigger, mode="append"),
    )


def read_rank_table(log: BatchLog) -> DataFrame:
    rows = log.latest("ranks", "node STRING, rank DOUBLE, file STRING, line_no BIGINT", ["node"])
    return rows.select("node", "rank", "file")


# -- graph file lines to an edge table ----------------------------------------------


def start_edge_ingest(lines: DataFrame, log: BatchLog, checkpoint: str, trigger=None):
    """Append parsed edges of arriving graph lines, holding back the header.

    The two smallest line numbers seen so far are held as header candidates
    (at most two rows, kept with each batch); a held line that is displaced
    by a smaller arrival is released as a body line.  Body lines with fewer
    than two tokens go to the rejected lines.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id, "held"):
            return
        done = log.committed("held")
        earlier = [b for b in done if b < batch_id]
        held_before = (
            spark.read.schema(HELD_LINES).parquet(done[max(earlier)])
            if earlier
            else spark.createDataFrame([], HELD_LINES)
        )
        rows = batch.select("line_no", "text")
        smallest = rows.select("line_no").orderBy("line_no").limit(2).collect()
        candidates = sorted([r[0] for r in smallest] + [r[0] for r in held_before.select("line_no").collect()])
        keep = candidates[:2]
        pool = rows.unionByName(held_before)
        held = pool.filter(F.col("line_no").isin(keep))
        body = pool.filter(~F.col("line_no").isin(keep)) if keep else pool
        src, dst, _ = first_two_tokens(F.col("text"))
        is_edge = has_two_tokens(F.col("text"))
        log.write(
            batch_id,
            {
                "held": held,
                "edges": body.filter(is_edge).select("line_no", src.alias("src"), dst.alias("dst")),
                "rejected": body.filter(~is_edge).select("line_no", "text"),
            },
        )

    return _start(lines, sink, checkpoint, trigger, mode="append")


def read_edge_table(log: BatchLog) -> DataFrame:
    return log.read("edges", EDGE_ROWS).select("line_no", "src", "dst")


def _start(df: DataFrame, sink, checkpoint: str, trigger=None, mode: str = "update"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# -- whole-table runs ---------------------------------------------------------------------


def stored_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table read as a stream of its files, in about ``ARRIVALS`` micro-batches of one size.

    Every batch costs a few seconds, and some jobs go over all earlier rows after
    each.  With a batch per file, that would grow with the square of the table.

    Streams read folders: a table that is a folder is read itself, one that is
    a single file through the folder that holds it.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    share = max(1, math.ceil(stored_bytes(spark, path) / ARRIVALS))
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", share)
    if is_folder(spark, path):
        return files.parquet(path)
    return files.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(handles) -> None:
    for h in handles if isinstance(handles, tuple) else (handles,):
        h.awaitTermination()


def out_degrees_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "out-degrees")
    log = BatchLog(spark, root + "/table")
    edges = stored_stream(spark, tables_dir, "link_pairs")
    _run(start_degree_table(edges, "out", log, root + "/checkpoint"))
    return read_degree_table(log, "out")


def in_degrees_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "in-degrees")
    log = BatchLog(spark, root + "/table")
    edges = stored_stream(spark, tables_dir, "link_pairs")
    _run(start_degree_table(edges, "in", log, root + "/checkpoint"))
    return read_degree_table(log, "in")


def adjacency_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "adjacency")
    log = BatchLog(spark, root + "/table")
    edges = stored_stream(spark, tables_dir, "link_pairs")
    _run(start_adjacency_table(edges, log, root + "/checkpoint"))
    return read_adjacency_table(log)


def ranks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the edge table after three iterations, kept current while its links arrive."""
    root = scratch_path(spark, "link-ranks")
    log = BatchLog(spark, root + "/table")
    edges = stored_stream(spark, tables_dir, "link_pairs")
    _run(start_link_ranking(edges, log, root + "/checkpoint", STREAM_ITERATIONS))
    return read_link_ranks(log)


def rank_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "rank-files")
    log = BatchLog(spark, root + "/table")
    lines = stored_stream(spark, tables_dir, "rank_lines")
    _run(start_rank_table(lines, log, root + "/checkpoint"))
    return read_rank_table(log)


def edges_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "edges")
    log = BatchLog(spark, root + "/table")
    lines = stored_stream(spark, tables_dir, "link_lines")
    _run(start_edge_ingest(lines, log, root + "/checkpoint"))
    return read_edge_table(log)
