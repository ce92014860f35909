"""Click depth and density of neighbours against brute-force versions on small random graphs."""

import itertools
import random

import pytest

from rankloom.operators import clicks, components, neighbours
from rankloom.operators.clicks import click_depth
from rankloom.operators.neighbours import link_density


def frame(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


def brute_clicks(links, start):
    nodes = {node for link in links for node in link}
    depth = {start: 0} if start in nodes else {}
    level = list(depth)
    while level:
        level = {dst for src, dst in links if src in level and dst not in depth}
        depth |= dict.fromkeys(level, max(depth.values()) + 1)
    via = {node: min((s for s, d in links if d == node and depth.get(s) == depth[node] - 1), default=None) for node in depth}
    return {(node, depth.get(node), via.get(node)) for node in nodes}


def test_clicks_of_random_graphs_and_deep_pages(spark, monkeypatch):
    monkeypatch.setattr(clicks, "LEVELS_PER_TABLE", 3)
    pick = random.Random(2)
    links = [(f"é{pick.randrange(40)}", f"é{pick.randrange(40)}") for _ in range(60)]
    links += [("é1", "d0")] + [(f"d{i}", f"d{i + 1}") for i in range(7)] + [("d4", "d0"), ("x", "x"), ("x", "é1")]
    want = brute_clicks(links, "é1")
    assert ("x", None, None) in want
    rows = [tuple(r) for r in click_depth(frame(spark, links * 2), "é1").collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_clicks_without_a_start_page(spark):
    assert sorted(click_depth(frame(spark, [("a", "b")]), "c").collect()) == [("a", None, None), ("b", None, None)]
    assert click_depth(frame(spark, []), "c").collect() == []


def test_density_of_random_graphs(spark):
    pick = random.Random(4)
    links = [(str(pick.randrange(25)), str(pick.randrange(25))) for _ in range(110)]
    links += [("hub", str(i)) for i in range(25)] + [("1", "hub"), ("alone", "alone"), ("p", "q"), ("q", "p")]
    around = {node: set() for link in links for node in link}
    for a, b in links:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    rows = link_density(frame(spark, links)).collect()
    assert len(rows) == len(around)
    for node, neighbours, linked, density in rows:
        pairs = [b in around[a] for a, b in itertools.combinations(around[node], 2)]
        assert (neighbours, linked) == (len(around[node]), sum(pairs))
        assert density == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    assert link_density(frame(spark, [])).collect() == []


def test_islands_are_found_with_short_ids_and_named_by_their_smallest_id(spark, monkeypatch):
    seen, find = [], components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda links: seen.append(links.dtypes) or find(links))
    links = [("é", "b"), ("c", "b"), ("Z", "c"), ("y", "x"), ("alone", "alone")]
    rows = {tuple(r) for r in components.graph_islands(frame(spark, links)).collect()}
    assert rows == {(n, "Z", 4) for n in "ébcZ"} | {(n, "x", 2) for n in "xy"} | {("alone", "alone", 1)}
    assert seen == [[("a", "bigint"), ("b", "bigint")]]


def test_pairs_of_neighbours_are_stored_with_short_ids(spark, monkeypatch):
    stored, store = {}, neighbours.stored_copy
    monkeypatch.setattr(neighbours, "stored_copy", lambda df, label: stored.update({label: df.dtypes}) or store(df, label))
    assert link_density(frame(spark, [("a", "b"), ("b", "c"), ("c", "a")])).count() == 3
    assert stored["neighbours"] == [("a", "bigint"), ("b", "bigint")]
