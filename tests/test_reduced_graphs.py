"""Dead-end removal and host ranking against hand-worked and brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from rankloom.operators.dead_ends import removal_rounds
from rankloom.plans.reduced_graphs import rank_hosts, rank_without_dead_ends
from rankloom.runtime import GraphDataError


def frame(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


def brute_rounds(links):
    """Round in which each node goes, by taking all dead ends away again and again."""
    left, gone, number = set(links), {}, 0
    nodes = {node for link in links for node in link}
    while True:
        number += 1
        ends = nodes - gone.keys() - {src for src, _ in left}
        if not ends:
            return gone
        gone |= dict.fromkeys(ends, number)
        left = {(src, dst) for src, dst in left if dst not in ends}


def rounds(spark, links):
    rows = removal_rounds(frame(spark, sorted(set(links)))).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["removed_round"] for r in rows}


def test_rounds_of_random_graphs(spark):
    pick = random.Random(5)
    links = []
    for graph in range(6):  # sparse graphs side by side, links mostly towards higher numbers
        for _ in range(60):
            a = pick.randrange(40)
            b = min(39, a + pick.randrange(1, 4)) if pick.random() < 0.97 else pick.randrange(40)
            links.append((f"{graph}-{a}", f"{graph}-{b}"))
    want = brute_rounds(links)
    assert max(want.values()) > 8
    assert rounds(spark, links) == want


def test_long_chains_and_circles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(700)]
    side = [("s0", "c0"), ("s0", "c690"), ("s1", "s0"), ("s1", "c699")]
    circle = [("r0", "r1"), ("r1", "r2"), ("r2", "r0"), ("into", "r0"), ("both", "into"), ("both", "c650"), ("x", "x")]
    links = chain + side + circle
    want = brute_rounds(links)
    assert want["c0"] == 701 and want["s1"] == 703 and not want.keys() & {"r0", "into", "both", "x"}
    assert rounds(spark, links) == want


def test_rounds_do_not_read_the_links_again(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(node):
        read.add(1)
        return node

    links = [(f"c{i}", f"c{i + 1}") for i in range(7)]
    counted_links = frame(spark, links).select(counted("src").alias("src"), "dst")
    assert {r["node"]: r["removed_round"] for r in removal_rounds(counted_links).collect()} == brute_rounds(links)
    assert read.value <= 4 * len(links)


def test_ranks_without_dead_ends(spark):
    # a and b link to each other; c is a root; d and e fall away one after the other.
    edges = frame(spark, [("a", "b"), ("b", "a"), ("b", "a"), ("b", "d"), ("d", "e"), ("c", "a"), ("c", "e")])
    got = {r["node"]: (r["removed_round"], r["rank"]) for r in rank_without_dead_ends(edges, 2).collect()}
    third = pytest.approx(1 / 3)
    assert got == {"a": (None, pytest.approx(2 / 3)), "b": (None, pytest.approx(2 / 3)), "c": (None, None),
                   "d": (2, None), "e": (1, None)}
    one = {r["node"]: r["rank"] for r in rank_without_dead_ends(edges, 1).collect()}
    assert one["b"] == third
    with pytest.raises(GraphDataError):
        rank_without_dead_ends(edges, 0)


def test_a_graph_that_falls_away_whole(spark):
    got = rank_without_dead_ends(frame(spark, [("a", "b"), ("b", "c")]), 3).collect()
    assert sorted(tuple(r) for r in got) == [("a", 3, None), ("b", 2, None), ("c", 1, None)]
    assert rank_without_dead_ends(frame(spark, []), 3).collect() == []


def test_hosts_with_mixed_case(spark):
    edges = frame(spark, [
        ("http://A.example/1", "https://b.example/x"),
        ("http://a.EXAMPLE/2", "http://a.example/1"),  # within a host
        ("https://B.example:80/y", "http://a.example"),
        ("https://c.example#z", "http://b.example?q"),
        ("wiki/page", "http://a.example/1"),  # no host on one side
    ])
    got = {r["host"]: (r["rank"], r["linking_hosts"]) for r in rank_hosts(edges, 1).collect()}
    # Three hosts: a sends half its rank to b and half to itself.
    assert got == {"a.example": (pytest.approx(1 / 6 + 1 / 3), 1), "b.example": (pytest.approx(1 / 6 + 1 / 3), 2)}
    with pytest.raises(GraphDataError):
        rank_hosts(edges, -1)
