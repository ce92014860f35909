import math
import os

import pytest

from rankloom.plans.files import rank_graph_file, rank_history_file, seed_state_file
from rankloom.runtime import GraphDataError
from rankloom.sources import graph as graph_src
from rankloom.sources.graph import read_graph, read_graph_file, read_graph_header, write_graph


def put(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def edges_of(spark, folder, text, **kw):
    header, edges = read_graph_file(spark, put(folder, "g.txt", text), **kw)
    return header, sorted((r.src, r.dst) for r in edges.collect())


@pytest.mark.parametrize("body, bad", [("A B\nX\nB C\n", 3), ("X\n", 2), ("\nA B\n", 2), ("A B\n\n \n", None), ("", None)])
def test_ranking_refuses_lines_that_it_would_lose(spark, scratch_dir, body, bad):
    lines = spark.createDataFrame(list(enumerate(f"3 3\n1\n{body}".split("\n"))), "line_no long, text string")
    lines.write.parquet(os.path.join(scratch_dir, "lines"))
    for number, table in enumerate((lines, spark.read.parquet(os.path.join(scratch_dir, "lines")))):
        out = os.path.join(scratch_dir, f"out{number}")
        if bad is None:
            assert rank_graph_file(table, out).count() == body.count("B")
        else:
            with pytest.raises(GraphDataError, match=f"line_no {bad}"):
                rank_graph_file(table, out)
            assert not os.path.exists(out)


def test_mixed_whitespace_and_wrong_edge_count(spark, scratch_dir):
    header, edges = edges_of(spark, scratch_dir, "2 1\n1\nA\tB\r\nB   A \n\n")
    assert edges == [("A", "B"), ("B", "A")]
    assert (header.num_nodes, header.num_edges, header.num_iterations) == (2, 1, 1)


def test_extra_tokens_ignored_and_hash_is_an_id(spark, scratch_dir):
    _, edges = edges_of(spark, scratch_dir, "4 2\n1\nA B 9.5\n# note\n")
    assert edges == [("#", "note"), ("A", "B")]


@pytest.mark.parametrize("middle", ["", "X"])
def test_malformed_line_fails_by_default_and_truncates_on_request(spark, scratch_dir, middle):
    text = f"3 3\n1\nA B\n{middle}\nB C\nC A\n"
    with pytest.raises(GraphDataError, match="line_no"):
        edges_of(spark, scratch_dir, text)
    _, edges = edges_of(spark, scratch_dir, text, on_malformed="truncate")
    assert edges == [("A", "B")]


def test_leading_whitespace_is_ignored(spark, scratch_dir):
    _, edges = edges_of(spark, scratch_dir, "2 1\n1\n A B\n")
    assert edges == [("A", "B")]


@pytest.mark.parametrize("text", ["", "x y\n1\n", "2\n1\n", "2 1\nA B\n", "0 1\n1\nA B\n"])
def test_bad_headers_fail(spark, scratch_dir, text):
    with pytest.raises(GraphDataError):
        edges_of(spark, scratch_dir, text)


def test_edge_that_looks_like_a_header_survives(spark, scratch_dir):
    _, edges = edges_of(spark, scratch_dir, "2 2\n1\n2 2\n1 2\n")
    assert edges == [("1", "2"), ("2", "2")]


def test_links_reach_the_writing_task_packed(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(graph_src, "PACKED_LINES", 100)
    pairs = [(f"https://example.org/é/{i % 40}", f"https://example.org/page/{i * i % 97}") for i in range(1000)]
    edges = spark.createDataFrame(pairs, "src string, dst string").coalesce(1)
    lines, _ = graph_src.write_graph(edges, f"{scratch_dir}/graph", 3)
    texts = [r["text"] for r in lines.orderBy("line_no").collect()]
    assert texts[1] == "3" and texts[2:] == [" ".join(pair) for pair in pairs]
    packed = graph_src.packed_lines(edges.selectExpr("concat_ws(' ', src, dst) as text").coalesce(1))
    sizes = packed.selectExpr("sum(size)", "sum(length(packed))").first()
    assert sizes[1] * 5 < sizes[0]
