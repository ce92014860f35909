"""File-to-file jobs: graph file in, state files between iterations, result folders out.

Each job takes its input as a line table (so it runs the same on text read
by :mod:`rankloom.sources.lines` and on lines already stored in a table) and
the output paths as arguments.  Nothing is deleted: result folders refuse an
existing path, a new state takes the place of the earlier one, which is moved
aside, and stored tables are written as new numbered versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.contributions import rank_contributions, sum_contributions
from rankloom.operators.graph import build_adjacency
from rankloom.operators.short_ids import full_ids, shorten_ids
from rankloom.plans.propagation import LinkGraph, link_ranks
from rankloom.runtime import (
    GraphDataError,
    latest_version,
    mark_complete,
    next_version,
    shuffle_partitions,
    stored_copy,
)
from rankloom.sources.graph import read_graph, read_graph_once, write_graph
from rankloom.sources.ranks import read_unique_ranks, read_written_ranks, write_ranks
from rankloom.sources.state import (
    check_state,
    check_state_lines,
    parse_state_lines,
    read_state,
    read_state_file,
    write_state,
)


def rank_graph_file(lines: DataFrame, output_path: str, on_malformed: str = "error", **options) -> DataFrame:
    """The whole ranking job: N and K from the header, ``y_K`` written as a result folder.

    ``on_malformed`` is that of :func:`read_graph`.  Returns the ranks read back
    from the written folder (``node, rank``).
    """
    if on_malformed == "error":
        ranks = graph_ranks(lines, **options)
    else:
        header, edges = read_graph(lines, on_malformed)
        ranks = link_ranks(edges, header.num_iterations, header.num_nodes, **options)
    write_ranks(ranks, output_path)
    return read_written_ranks(lines.sparkSession, output_path)


def graph_ranks(lines: DataFrame, **options) -> DataFrame:
    """``y_K`` of a graph line table with its declared N and K, without writing files."""
    header, edges, check = read_graph_once(lines)
    return link_ranks(edges, header.num_iterations, header.num_nodes, check, **options)


def seed_state_file(lines: DataFrame, state_path: str) -> DataFrame:
    """Write the first ranking state of a graph: every source, 1/N, its sorted out-links.

    Returns the state read back.
    """
    header, edges = read_graph(lines)
    seed = 1.0 / header.num_nodes
    state = build_adjacency(edges).select("node", F.lit(seed).alias("rank"), "outlinks")
    write_state(state, state_path)
    return read_state_file(lines.sparkSession, state_path)


def iterate_state_file(state_lines: DataFrame, output_path: str) -> DataFrame:
    """One iteration from state text to a ``node<TAB>rank`` result folder.

    Every line must have a node and a readable rank; lines without out-links
    send nothing.  Returns the written ranks read back.
    """
    ranks = sum_contributions(rank_contributions(read_state(state_lines)))
    write_ranks(ranks, output_path)
    return read_written_ranks(state_lines.sparkSession, output_path)


def refresh_state(state_lines: DataFrame, rank_lines: DataFrame) -> DataFrame:
    """State rows with ranks upserted from a result folder; new nodes are not added."""
    parsed = parse_state_lines(state_lines)
    check_state(parsed)
    ranks = read_unique_ranks(rank_lines)
    state = parsed.select("node", F.col("rank").alias("old_rank"), "outlinks")
    return state.join(ranks, "node", "left").select(
        "node",
        F.coalesce(F.col("rank"), F.col("old_rank")).alias("rank"),
        F.sort_array("outlinks").alias("outlinks"),
    )


def refresh_state_file(state_lines: DataFrame, rank_lines: DataFrame, state_path: str) -> DataFrame:
    """Upsert a result folder's ranks into the state and put the result at ``state_path``."""
    write_state(refresh_state(state_lines, rank_lines), state_path)
    return read_state_file(state_lines.sparkSession, state_path)


def resume_rank_run(
    state_lines: DataFrame, state_path: str, output_path: str, iterations: int, **options
) -> DataFrame:
    """Go on with a stopped run: ``iterations`` more steps from a saved state to a result folder.

    Nodes start from their saved ranks.  Of a node on several lines, all
    out-links count and the last line's rank.  After every iteration but the
    last, the state at ``state_path`` is replaced by one with the new ranks, from
    which the run could be resumed again.  Returns the written ranks.
    """
    if iterations <= 0:
        raise GraphDataError(f"a run needs at least one iteration to resume, got {iterations}")
    parsed = parse_state_lines(state_lines)
    check_state_lines(parsed)
    state = stored_copy(
        parsed.groupBy("node").agg(
            F.max_by("rank", "line_no").alias("rank"), F.flatten(F.collect_list("outlinks")).alias("outlinks")
        ),
        "resumed-state",
    )
    links, names = shorten_ids(state.select(F.col("node").alias("src"), F.explode("outlinks").alias("dst")), state)
    # Dealt once by the ids that ranks come with, the lists of links stay in place while their ranks change.
    state = state.join(names, "node").repartition(shuffle_partitions(state.sparkSession), "short").persist()
    graph = LinkGraph(links, start=state.select(F.col("short").alias("node"), "rank"), **options)
    try:
        for k, _, ranks in graph.iterate(iterations):
            if k < iterations:
                received = ranks.select(F.col("node").alias("short"), F.col("rank").alias("received"))
                write_state(
                    state.join(received, "short", "left").withColumn("rank", F.coalesce("received", "rank")), state_path
                )
        write_ranks(full_ids(ranks, names), output_path)
    finally:
        graph.release()
        state.unpersist()
    return read_written_ranks(state_lines.sparkSession, output_path)


def rank_history_file(lines: DataFrame, output_root: str, **options) -> DataFrame:
    """Run the declared iterations, writing ``y_k`` to ``<output_root>/iter<k>`` for every k.

    Returns ``iteration, node, rank`` for k = 1..K; K <= 0 writes nothing.
    """
    spark = lines.sparkSession
    header, edges = read_graph(lines)
    k_total = header.num_iterations
    if k_total <= 0:
        return spark.createDataFrame([], "iteration INT, node STRING, rank DOUBLE")
    links, names = shorten_ids(edges.select("src", "dst"))
    names = names.repartition(shuffle_partitions(spark), "short").persist()
    graph = LinkGraph(links, header.num_nodes, **options)
    width = max(2, len(str(k_total)))
    folders = []
    try:
        for k, _, y in graph.iterate(k_total):
            folder = f"{output_root.rstrip('/')}/iter{k:0{width}d}"
            write_ranks(full_ids(y, names), folder)
            folders.append((k, folder))
    finally:
        graph.release()
        names.unpersist()
    parts = [
        read_written_ranks(spark, folder).select(F.lit(k).cast("int").alias("iteration"), "node", "rank")
        for k, folder in folders
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_graph_file(edges: DataFrame, path: str, iterations: int = 3) -> tuple[DataFrame, DataFrame]:
    """Write an edge table as a graph file; returns ``(lines, rejected_rows)``."""
    return write_graph(edges, path, iterations)


def ingest_graph_file(lines: DataFrame, store_root: str) -> DataFrame:
    """Validate a graph file and store its edges and header as Parquet tables.

    Everything is checked before anything is written.  Each run writes a new
    version ``<store_root>/<n>/{edges,header}`` and marks it complete last, so
    readers (:func:`stored_graph`) always see one whole run: a rerun replaces
    the stored tables rather than appending to them.
    """
    spark = lines.sparkSession
    header, edges = read_graph(lines)
    target = next_version(spark, store_root)
    edges.write.mode("errorifexists").parquet(f"{target}/edges")
    header.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{target}/header")
    mark_complete(spark, target)
    return spark.read.parquet(f"{target}/edges")


def stored_graph(spark: SparkSession, store_root: str) -> tuple[DataFrame, DataFrame]:
    """The newest complete ``(header, edges)`` tables written by :func:`ingest_graph_file`."""
    target = latest_version(spark, store_root)
    return spark.read.parquet(f"{target}/header"), spark.read.parquet(f"{target}/edges")
