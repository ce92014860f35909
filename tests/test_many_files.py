"""Tables and text that are spread over many files, unreadable ranks, and the command-line job."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rankloom import __main__ as command
from rankloom import queries
from rankloom.sources.graph import read_graph, write_graph
from rankloom.streaming import jobs

PAIRS = [(f"n{i % 40}", f"n{i % 7}") for i in range(600)]
# Made-up state and result of a graph with three nodes; a sends to b twice and to c once.
STATE = ["a 0.3 b b c ", "b 0.5 a ", "c 0.2 "]
RANKS = ["a\t0.25", "gone\t0.5"]


@pytest.fixture()
def tables(spark, scratch_dir):
    def store(name, rows, schema, parts=6):
        spark.createDataFrame(rows, schema).repartition(parts).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    lines = ["40 600", "2", *(f"{a} {b}" for a, b in PAIRS)]
    store("link_pairs", PAIRS, "src string, dst string")
    store("link_lines", list(enumerate(lines)), "line_no long, text string")
    store("state_lines", list(enumerate(STATE)), "line_no long, text string")
    store("rank_lines", [("part-r-00000", i, t) for i, t in enumerate(RANKS)], "file string, line_no long, text string")
    return scratch_dir


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_streams_equal_batch_results(spark, tables):
    assert rows(jobs.out_degrees_stream(spark, tables)) == rows(
        spark.createDataFrame(PAIRS, "src string, dst string").groupBy("src").count()
    )
    assert rows(jobs.edges_stream(spark, tables).select("src", "dst")) == sorted(PAIRS, key=repr)
    assert jobs.in_degrees_stream(spark, tables).count() == 7
    assert jobs.adjacency_stream(spark, tables).count() == 40
    assert jobs.rank_files_stream(spark, tables).count() == 2


def test_written_graph_starts_with_its_header(spark, tables, scratch_dir):
    edges = spark.read.parquet(f"{tables}/link_pairs.parquet").union(
        spark.createDataFrame([("a b", "c"), ("", "d")], "src string, dst string")
    )
    path = os.path.join(scratch_dir, "graph")
    lines, rejected = write_graph(edges.repartition(9), path, 3)
    assert [r["text"] for r in lines.orderBy("line_no").limit(2).collect()] == ["40 600", "3"]
    assert rows(rejected) == [("", "d"), ("a b", "c")]
    header, back = read_graph(lines)
    assert header.num_nodes == 40 and rows(back.select("src", "dst")) == sorted(PAIRS, key=repr)
    empty, _ = write_graph(edges.limit(0), os.path.join(scratch_dir, "none"), 1)
    assert [r["text"] for r in empty.orderBy("line_no").collect()] == ["0 0", "1"]


def test_graph_lines_are_made_in_many_tasks(spark, scratch_dir):
    task = F.udf(lambda _: str(TaskContext.get().partitionId())).asNondeterministic()
    edges = spark.range(0, 8, 1, 4).select(task("id").alias("src"), F.lit("x").alias("dst"))
    lines, _ = write_graph(edges, os.path.join(scratch_dir, "graph"), 1)
    assert {r["text"] for r in lines.filter("line_no > 1").collect()} == {"0 x", "1 x", "2 x", "3 x"}
