import math

import pytest
from graphs import GOLDEN, edges_frame
from pyspark.sql import functions as F

from rankloom import operators as ops
from rankloom.plans.propagation import link_rank_step

EIGHTH = 1 / 8


@pytest.fixture()
def f8(spark):
    return edges_frame(spark, GOLDEN["everything"][0])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_adjacency_keeps_copies_and_loops(f8):
    assert rows(ops.build_adjacency(f8)) == [("A", ["A", "B", "B", "Z"]), ("B", ["A", "Z"]), ("R", ["A"])]


def test_in_links(f8):
    assert rows(ops.in_links(f8)) == [("A", ["A", "B", "R"]), ("B", ["A", "A"]), ("Z", ["A", "B"])]


def test_degrees(f8):
    assert rows(ops.out_degrees(f8)) == [("A", 4), ("B", 2), ("R", 1)]
    assert rows(ops.in_degrees(f8)) == [("A", 3), ("B", 2), ("Z", 2)]


def test_seed(f8):
    assert rows(ops.seed_ranks(f8, 8)) == [("A", EIGHTH), ("B", EIGHTH), ("R", EIGHTH)]
    assert rows(ops.seed_ranks(f8)) == [("A", 0.25), ("B", 0.25), ("R", 0.25)]
    with pytest.raises(ValueError):
        ops.seed_ranks(f8, 0)


def test_state_contributions_and_merge(spark, f8):
    state = ops.attach_ranks(ops.build_adjacency(f8), ops.seed_ranks(f8, 8))
    assert rows(state) == [
        ("A", EIGHTH, ["A", "B", "B", "Z"]),
        ("B", EIGHTH, ["A", "Z"]),
        ("R", EIGHTH, ["A"]),
    ]
    contrib = ops.rank_contributions(state)
    assert rows(contrib) == [
        ("A", "A", 1 / 32),
        ("A", "B", 1 / 32),
        ("A", "B", 1 / 32),
        ("A", "Z", 1 / 32),
        ("B", "A", 1 / 16),
        ("B", "Z", 1 / 16),
        ("R", "A", 1 / 8),
    ]
    step = ops.sum_contributions(contrib)
    assert rows(step) == [("A", 7 / 32), ("B", 1 / 16), ("Z", 3 / 32)]
    merged = ops.merge_ranks(ops.seed_ranks(f8, 8), step)
    assert rows(merged) == [("A", 7 / 32), ("B", 1 / 16), ("R", 1 / 8), ("Z", 3 / 32)]
    again = ops.attach_ranks(ops.build_adjacency(f8), merged)
    assert rows(again) == [("A", 7 / 32, ["A", "B", "B", "Z"]), ("B", 1 / 16, ["A", "Z"]), ("R", 1 / 8, ["A"])]
    flat = {r.node: r.rank for r in link_rank_step(f8, ops.seed_ranks(f8, 8)).collect()}
    assert all(math.isclose(flat[n], v) for n, v in rows(step))


def test_empty_outlinks_send_nothing(spark):
    state = spark.createDataFrame([("A", 0.5, []), ("B", 0.5, ["A"])], "node STRING, rank DOUBLE, outlinks ARRAY<STRING>")
    assert rows(ops.rank_contributions(state)) == [("B", "A", 0.5)]


def test_state_edges_positions(spark):
    state = spark.createDataFrame(
        [(7, "A", ["B", "A", "B"]), (9, "C", [])], "line_no BIGINT, node STRING, outlinks ARRAY<STRING>"
    )
    assert rows(ops.state_edges(state)) == [(7, "A", "A", 2), (7, "A", "B", 1), (7, "A", "B", 3)]


def test_hub_adjacency_is_complete(spark):
    # A source whose copies and fan-out dominate the table.
    edges = [("hub", f"t{i % 50}") for i in range(5000)] + [("x", "hub")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    adj = dict(ops.build_adjacency(df).select("node", F.size("outlinks")).collect())
    assert adj == {"hub": 5000, "x": 1}


def test_null_ids_fail_the_consuming_job(spark):
    checked_ids = ops.checked_ids
    bad = spark.createDataFrame([("A", "B"), ("A", None), (None, "C")], "src STRING, dst STRING")
    with pytest.raises(Exception, match="null src or dst"):
        ops.build_adjacency(checked_ids(bad)).collect()
    good = spark.createDataFrame([("A", "B"), ("A", "B"), ("B", "A")], "src STRING, dst STRING")
    assert sorted(map(tuple, checked_ids(good).collect())) == [("A", "B"), ("A", "B"), ("B", "A")]
