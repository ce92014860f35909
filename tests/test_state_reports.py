"""State-file reports, the state refresh and rank quantiles against brute-force evaluations."""

import bisect
import os
import random
import re

import pytest

from rankloom.operators import sketches
from rankloom.plans.files import refresh_state, refresh_state_file, resume_rank_run
from rankloom.runtime import GraphDataError

# Made-up state lines: repeats, a self-link, a line without out-links, a target
# with no line of its own, tabs and doubled spaces, E-notation ranks.
STATE_TEXT = [
    "A 0.25 B B A ",
    "B 0.5 C ",
    "C 0.125 ",
    "D\t1.25E-1  A  X ",
    "  E 5.0E-4 D",
]


def state_lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no BIGINT, text STRING")


def brute_state(texts):
    rows = []
    for t in texts:
        tok = re.split(r"[ \t\n\x0b\f\r]+", t.strip(" \t\n\x0b\f\r"))
        rows.append((tok[0], float(tok[1]), tok[2:]))
    return rows


def brute_profile(texts):
    rows = brute_state(texts)
    nodes = {n for n, _, _ in rows}
    named = {v for _, _, out in rows for v in out}
    return {
        "lines": len(rows),
        "links": sum(len(out) for _, _, out in rows),
        "empty_lines": sum(1 for _, _, out in rows if not out),
        "targets": len(named),
        "missing_targets": len(named - nodes),
        "unlinked": len(nodes - named),
        "self_links": sum(out.count(n) for n, _, out in rows),
        "rank_total": sum(r for _, r, _ in rows),
        "max_degree": max(len(out) for _, _, out in rows),
    }


def rank_lines(spark, rows):
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, text STRING")


def test_refresh_upserts_known_nodes_only(spark, scratch_dir):
    ranks = rank_lines(
        spark,
        [
            ("part-r-00000", 0, "A\t0.3"),
            ("part-r-00001", 0, "C\t2.5E-2"),
            ("part-r-00001", 1, "Z\t0.9"),  # not in the state, so not added
        ],
    )
    path = os.path.join(scratch_dir, "state")
    refreshed = refresh_state_file(state_lines(spark, STATE_TEXT), ranks, path)
    got = {r["node"]: (r["rank"], r["outlinks"]) for r in refreshed.collect()}
    want = {}
    new_rank = {"A": 0.3, "C": 0.025}
    for node, rank, out in brute_state(STATE_TEXT):
        want[node] = (new_rank.get(node, rank), sorted(out, key=lambda s: s.encode()))
    assert got.keys() == want.keys()
    for node, (rank, out) in want.items():
        assert got[node][0] == pytest.approx(rank, rel=1e-12)
        assert got[node][1] == out


def test_refresh_rejects_a_node_on_two_rank_lines(spark):
    ranks = rank_lines(spark, [("part-r-00000", 0, "A\t0.3"), ("part-r-00000", 1, "A\t0.4")])
    with pytest.raises(GraphDataError):
        refresh_state(state_lines(spark, STATE_TEXT), ranks).collect()


def test_rank_quantiles_within_their_rank_bound(spark):
    rng = random.Random(7)
    # Made-up ranks: a long tail, many exact repeats and a few huge values.
    values = [rng.paretovariate(1.2) * 1e-6 for _ in range(30_000)]
    values += [2.5e-5] * 3_000 + [1.0] * 5
    ranks = spark.createDataFrame([(f"n{i}", v) for i, v in enumerate(values)], "node STRING, rank DOUBLE")
    ranks = ranks.repartition(7)
    ordered = sorted(values)
    n = len(ordered)
    got = {r["quantile"]: r["rank"] for r in sketches.rank_quantiles(ranks).collect()}
    assert sorted(got) == sketches.QUANTILES
    for q, v in got.items():
        first = bisect.bisect_left(ordered, v) + 1
        last = bisect.bisect_right(ordered, v)
        assert first <= last, f"{v} is not one of the ranks"
        target = q * n
        gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert gap <= 0.001 * n, (q, v, first, last, target)
