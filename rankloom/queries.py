"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet
tables ``link_lines`` (a graph file's lines), ``link_pairs`` (an edge table),
``state_lines`` (a saved ranking state) and ``rank_lines`` (a result folder's
lines), and returns a DataFrame.  Jobs that write files put them in a fresh
folder under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom import operators as ops
from rankloom.operators import profile, rank_reports, sketches
from rankloom.plans import files, iteration_reports, reduced_graphs
from rankloom.plans.propagation import link_ranks as _link_ranks
from rankloom.plans.propagation import link_rank_step as _link_rank_step
from rankloom.plans.propagation import rank_history as _rank_history
from rankloom.runtime import scratch_path
from rankloom.sources import graph as graph_src
from rankloom.operators.clicks import click_depth as click_depth_of
from rankloom.operators.components import graph_islands as graph_islands_of
from rankloom.operators.neighbours import link_density

# Iterations used by the jobs over the edge table, which has no header.
PAIRS_ITERATIONS = 3
HISTORY_ITERATIONS = 5
CHANGE_ITERATIONS = 10
CONVERGENCE_LIMIT = 50
# Iterations that a run stopped midway still has to do.
REMAINING_ITERATIONS = 5
# Page from which clicks are counted.
START_PAGE = "https://hub.example.org/index"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "link_lines")


def _graph(spark, tables_dir, on_malformed="error"):
    return graph_src.read_graph(_lines(spark, tables_dir), on_malformed)


def _edges(spark, tables_dir):
    return _graph(spark, tables_dir)[1]


def _pairs(spark, tables_dir):
    return ops.checked_ids(table(spark, tables_dir, "link_pairs").select("src", "dst"))


def _rank_pairs(spark, tables_dir):
    """The edge table for jobs that propagate ranks; ``LinkGraph`` itself rejects null ids."""
    return table(spark, tables_dir, "link_pairs").select("src", "dst")


def _state_lines(spark, tables_dir):
    return table(spark, tables_dir, "state_lines")


def _rank_lines(spark, tables_dir):
    return table(spark, tables_dir, "rank_lines")


def _file_ranks(spark, tables_dir):
    return files.graph_ranks(_lines(spark, tables_dir))


def _pairs_ranks(spark, tables_dir):
    return _link_ranks(_rank_pairs(spark, tables_dir), PAIRS_ITERATIONS)


# -- graph file readers ------------------------------------------------------


def read_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def read_graph_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_src.read_graph_header(_lines(spark, tables_dir)).to_frame(spark)


def read_graph_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir, "truncate")[1]


def malformed_graph_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_src.malformed_graph_lines(_lines(spark, tables_dir))


# -- structure of the graph file ---------------------------------------------


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    header, edges = _graph(spark, tables_dir)
    return profile.graph_profile(edges, header.num_nodes, header.num_edges, header.num_iterations)


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    header, edges = _graph(spark, tables_dir)
    return profile.header_check(edges, header.num_nodes, header.num_edges, header.num_iterations)


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.out_degrees(_edges(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.in_degrees(_edges(spark, tables_dir))


def root_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.root_nodes(_edges(spark, tables_dir))


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dangling_nodes(_edges(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.self_loops(_edges(spark, tables_dir))


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.repeated_edges(_edges(spark, tables_dir))


def top_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _edges(spark, tables_dir)
    total = edges.count()
    top = rank_reports.top_k(
        ops.out_degrees(edges), [F.col("out_degree").desc(), F.col("node").asc()], 20
    )
    return top.select(
        "position", "node", "out_degree", (F.col("out_degree") / F.lit(float(total))).alias("share")
    )


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.out_degree_histogram(_edges(spark, tables_dir))


def lookalike_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.lookalike_ids(_edges(spark, tables_dir))


def shared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shared_edges(_edges(spark, tables_dir), _pairs(spark, tables_dir))


def seed_ranks_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    header, edges = _graph(spark, tables_dir)
    return ops.seed_ranks(edges, header.num_nodes)


# -- sketches -----------------------------------------------------------------


def approx_distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_edges(_edges(spark, tables_dir))


def approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_node_count(_edges(spark, tables_dir))


def out_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.out_degree_quantiles(_edges(spark, tables_dir))


def heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_targets(_edges(spark, tables_dir))


def rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.rank_quantiles(_pairs_ranks(spark, tables_dir))


# -- edge table ----------------------------------------------------------------


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_adjacency(_pairs(spark, tables_dir))


def in_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.in_links(_pairs(spark, tables_dir))


def seed_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seed_ranks(_pairs(spark, tables_dir))


# -- ranking -------------------------------------------------------------------


def link_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the edge table after three undamped iterations, N counted from its ids."""
    return _pairs_ranks(spark, tables_dir)


def rank_graph_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file job over the graph file: header N and K, result folder written and read back."""
    return files.rank_graph_file(_lines(spark, tables_dir), scratch_path(spark, "ranks"))


def submit_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command-line job over the graph file: the graph ends silently at its first malformed line."""
    return files.rank_graph_file(_lines(spark, tables_dir), scratch_path(spark, "ranks"), "truncate")


def link_rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One further propagation of the edge table's three-iteration ranks over its edges.

    Every ranked node with out-links splits its rank evenly over them and the
    shares are summed per target; unlike a fourth iteration, nodes without a
    rank (the roots) send nothing.
    """
    pairs = _rank_pairs(spark, tables_dir)
    return _link_rank_step(pairs, _link_ranks(pairs, PAIRS_ITERATIONS))


def rank_without_dead_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the graph file once its dead ends, and those their removal creates, are gone."""
    header, edges = _graph(spark, tables_dir)
    return reduced_graphs.rank_without_dead_ends(edges, header.num_iterations)


def rank_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of whole web hosts by the links between the pages of the graph file."""
    header, edges = _graph(spark, tables_dir)
    return reduced_graphs.rank_hosts(edges, header.num_iterations)


def rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rank_history(_rank_pairs(spark, tables_dir), HISTORY_ITERATIONS)


def rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_reports.rank_percentiles(_pairs_ranks(spark, tables_dir))


def top_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_reports.top_ranked(_file_ranks(spark, tables_dir), 100)


def rank_by_degree_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    header, edges = graph_src.read_graph(lines)
    ranks = _link_ranks(edges, header.num_iterations, header.num_nodes)
    return rank_reports.rank_by_degree_band(ranks, ops.in_degrees(edges))


def degree_rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    header, edges = graph_src.read_graph(lines)
    ranks = _link_ranks(edges, header.num_iterations, header.num_nodes)
    return rank_reports.degree_rank_correlation(ranks, ops.in_degrees(edges))


def rank_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_reports.rank_by_host(_file_ranks(spark, tables_dir))


def graph_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node of the graph file, its island (the smallest id on it) and how many nodes that has."""
    return graph_islands_of(_edges(spark, tables_dir))


def click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest clicks from the start page to every page of the graph file, and the page before it on the way."""
    return click_depth_of(_edges(spark, tables_dir), START_PAGE)


def link_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely the neighbours of every page of the graph file link to each other."""
    return link_density(_edges(spark, tables_dir))


def rank_convergence_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL host of the graph file, the iteration from which its total rank stays put."""
    header, edges = _graph(spark, tables_dir)
    history = _rank_history(edges, header.num_iterations, header.num_nodes)
    return rank_reports.rank_convergence_by_host(history, header.num_iterations)


def top_ranked_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_reports.top_ranked_per_host(_file_ranks(spark, tables_dir), 3)


def rank_mass_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    header, edges = _graph(spark, tables_dir)
    return iteration_reports.rank_mass_by_iteration(edges, header.num_iterations, header.num_nodes)


def iteration_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iteration_reports.iteration_change(_rank_pairs(spark, tables_dir), CHANGE_ITERATIONS)


def convergence_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iteration_reports.convergence_iterations(_rank_pairs(spark, tables_dir), CONVERGENCE_LIMIT)


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iteration_reports.top_contributors(_rank_pairs(spark, tables_dir), PAIRS_ITERATIONS)


# -- state and result files ------------------------------------------------------


def seed_state_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.seed_state_file(_lines(spark, tables_dir), scratch_path(spark, "state"))


def iterate_state_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.iterate_state_file(_state_lines(spark, tables_dir), scratch_path(spark, "ranks"))


def resume_rank_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ranks of the run that stopped with the saved state, after its remaining iterations."""
    return files.resume_rank_run(
        _state_lines(spark, tables_dir), scratch_path(spark, "state"), scratch_path(spark, "ranks"), REMAINING_ITERATIONS
    )


def refresh_state_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.refresh_state_file(
        _state_lines(spark, tables_dir), _rank_lines(spark, tables_dir), scratch_path(spark, "state")
    )


def rank_history_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.rank_history_file(_lines(spark, tables_dir), scratch_path(spark, "history"))


def write_graph_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = table(spark, tables_dir, "link_pairs").select("src", "dst")
    lines, _ = files.write_graph_file(pairs, scratch_path(spark, "graph"), PAIRS_ITERATIONS)
    return lines


def ingest_graph_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.ingest_graph_file(_lines(spark, tables_dir), scratch_path(spark, "store"))
