"""Short ids in place of long ones: every id is found again, equal hashes or not."""

import re

import pytest
from graphs import GOLDEN, edges_frame
from pyspark.sql import functions as F

from rankloom.operators import short_ids
from rankloom.plans import propagation


def test_equal_hashes_are_drawn_anew(spark, monkeypatch):
    """The first hash used here gives two ids the same value."""
    hashed = short_ids.short_id

    def poor(column, seed):
        return F.length(column).cast("long") if seed == 0 else hashed(column, seed)

    monkeypatch.setattr(short_ids, "short_id", poor)
    spec, n, expected = GOLDEN["everything"]
    ranks = {r["node"]: r["rank"] for r in propagation.link_ranks(edges_frame(spark, spec), 3, n).collect()}
    assert ranks == {node: pytest.approx(float(rank)) for node, rank in expected[3].items()}


def test_ranks_move_with_short_ids(spark, monkeypatch):
    """However long the ids are, an iteration joins and groups by eight bytes."""
    seen = []
    step = propagation.LinkGraph.next_step

    def watched(graph, ranks):
        seen.append((dict(ranks.dtypes)["node"], dict(graph.links.dtypes)["dst"]))
        return step(graph, ranks)

    monkeypatch.setattr(propagation.LinkGraph, "next_step", watched)
    edges = edges_frame(spark, re.sub(r"(\w)", r"https://example.org/\1", GOLDEN["ordinary"][0]))
    assert propagation.link_ranks(edges, 2).count() == 4
    assert seen == [("bigint", "bigint")]
