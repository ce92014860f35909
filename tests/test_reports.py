"""Reports checked against brute-force evaluations on small made-up graphs."""

import math
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankloom import queries
from rankloom.operators import profile, rank_reports, sketches
from rankloom.plans import iteration_reports


def brute_ranks(edges, iterations, n=None):
    nodes = {s for s, _ in edges} | {d for _, d in edges}
    n = n or len(nodes)
    deg = Counter(s for s, _ in edges)
    targets = {d for _, d in edges}
    x = {s: 1.0 / n for s in deg}
    ys = []
    for _ in range(iterations):
        y = Counter()
        for s, d in edges:
            y[d] += x[s] / deg[s]
        ys.append(dict(y))
        x = {s: (y[s] if s in targets else 1.0 / n) for s in deg}
    return ys


def fold(i):
    f = unicodedata.normalize("NFC", i).lower()
    f = f[:-1] if f.endswith("/") else f
    return (f.lstrip("0") or "0") if f.isascii() and f.isdigit() else f


def test_lookalike_groups_match_brute_force(spark):
    # Made-up ids: composed and decomposed accents, case, leading zeros, trailing slash.
    edges = [
        ("Café", "café"),
        ("007", "7"),
        ("7/", "x"),
        ("ABC/", "abc"),
        ("abc", "ABC/"),
        ("y", "Y"),
        ("0", "00"),
        ("plain", "other"),
    ]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r.folded: (r.ids, r.edges) for r in profile.lookalike_ids(df).collect()}
    ids = {s for s, _ in edges} | {d for _, d in edges}
    groups = {}
    for i in ids:
        groups.setdefault(fold(i), []).append(i)
    want = {}
    for f, members in groups.items():
        if len(members) >= 2:
            m = set(members)
            touching = sum(1 for s, d in edges if s in m or d in m)
            want[f] = (sorted(members, key=lambda v: v.encode()), touching)
    assert got == want


def test_convergence_matches_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "c")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    row = iteration_reports.convergence_iterations(df, 50).first()
    ys = brute_ranks(edges, 50)
    want = None
    for k in range(2, 51):
        prev, cur = ys[k - 2], ys[k - 1]
        keys = set(prev) | set(cur)
        change = max(abs(cur.get(v, 0) - prev.get(v, 0)) for v in keys) / max(prev.values())
        if change <= 1e-6:
            want = (k, change)
            break
    assert want is not None and row.iterations == want[0]
    assert math.isclose(row.change, want[1], rel_tol=1e-6, abs_tol=1e-15)


def test_oscillation_never_converges(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "A"), ("C", "A")], "src STRING, dst STRING")
    row = iteration_reports.convergence_iterations(df, 10).first()
    assert row.iterations is None and row.change > 0.1


def test_mass_accounting_laws(spark):
    edges = [("R", "A"), ("A", "A"), ("A", "B"), ("A", "B"), ("A", "Z"), ("B", "A"), ("B", "Z")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    rows = iteration_reports.rank_mass_by_iteration(df, 3, 8).orderBy("iteration").collect()
    ys = brute_ranks(edges, 3, 8)
    for r, y in zip(rows, ys):
        assert math.isclose(r.total_rank, sum(y.values()))
        assert math.isclose(r.dangling_rank, y["Z"])
        assert math.isclose(r.root_rank, 1 / 8)


def test_percentiles_and_top_per_host(spark):
    ranks = spark.createDataFrame(
        [
            ("https://a.example/x", 0.5),
            ("https://A.example:80/y", 0.5),
            ("http://a.example?q", 0.1),
            ("https://a.example#f", 0.05),
            ("ftp://b", 0.9),
            ("HTTP://c", 0.2),
        ],
        "node STRING, rank DOUBLE",
    )
    pos = {r.node: (r.position, r.percentile) for r in rank_reports.rank_percentiles(ranks).collect()}
    assert pos["ftp://b"] == (1, 0.0)
    assert pos["https://A.example:80/y"] == (2, 0.2)
    assert pos["https://a.example/x"] == (3, 0.4)
    assert pos["https://a.example#f"] == (6, 1.0)
    top = [tuple(r) for r in rank_reports.top_ranked_per_host(ranks).orderBy("host", "position").collect()]
    assert top == [
        ("a.example", 1, "https://A.example:80/y", 0.5),
        ("a.example", 2, "https://a.example/x", 0.5),
        ("a.example", 3, "http://a.example?q", 0.1),
    ]
    hosts = {r.host: r.nodes for r in rank_reports.rank_by_host(ranks).collect()}
    assert hosts == {"a.example": 4, None: 2}


def test_percentiles_spread_over_many_partitions(spark):
    ranks = spark.range(5000).select(
        F.format_string("n%05d", "id").alias("node"), (F.col("id") % 97).cast("double").alias("rank")
    ).repartition(13)
    got = sorted((r.position, r.node) for r in rank_reports.rank_percentiles(ranks).collect())
    rows = sorted(((i % 97, f"n{i:05d}") for i in range(5000)), key=lambda t: (-t[0], t[1]))
    assert [p for p, _ in got] == list(range(1, 5001))
    assert [n for _, n in got] == [n for _, n in rows]


def test_correlation_is_null_when_constant(spark):
    ranks = spark.createDataFrame([("a", 0.1), ("b", 0.1)], "node STRING, rank DOUBLE")
    deg = spark.createDataFrame([("a", 1), ("b", 3)], "node STRING, in_degree BIGINT")
    assert rank_reports.degree_rank_correlation(ranks, deg).first().pearson is None


def test_estimates_against_exact_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    edges = queries.read_graph(spark, tables)
    exact_pairs = edges.select("src", "dst").distinct().count()
    exact_sources = edges.select("src").distinct().count()
    exact_nodes = edges.select(F.explode(F.array("src", "dst"))).distinct().count()
    est = sketches.approx_distinct_edges(edges).first()
    assert abs(est.distinct_edges_estimate - exact_pairs) <= 0.02 * exact_pairs
    assert abs(est.distinct_sources_estimate - exact_sources) <= 0.02 * exact_sources
    assert est.edges == edges.count()
    nodes = sketches.approx_node_count(edges).first().nodes_estimate
    assert abs(nodes - exact_nodes) <= 0.02 * exact_nodes
    degrees = sorted(r[0] for r in edges.groupBy("src").count().select("count").collect())
    for r in sketches.out_degree_quantiles(edges).collect():
        target = math.ceil(r.quantile * len(degrees))
        positions = [i + 1 for i, d in enumerate(degrees) if d == r.out_degree]
        assert min(abs(p - target) for p in positions) <= 0.01 * len(degrees)
    m = edges.count()
    indeg = Counter(r.dst for r in edges.select("dst").collect())
    heavy = {r.node: r.in_degree_estimate for r in sketches.heavy_targets(edges).collect()}
    assert {n for n, c in indeg.items() if c >= 0.01 * m} <= set(heavy)
    assert all(indeg[n] >= 0.009 * m and abs(indeg[n] - c) <= 0.001 * m for n, c in heavy.items())


def test_host_convergence_from_a_made_up_history(spark):
    # Made-up hosts: one settles at k = 3, one keeps moving, one appears late, one never moves.
    rows = [
        (1, "http://a.example/1", 0.5), (2, "http://a.example/1", 0.25),
        (3, "http://a.example/1", 0.25), (4, "http://a.example/1", 0.25),
        (1, "https://B.example/x", 0.1), (2, "https://b.example/y", 0.2),
        (3, "https://b.example/y", 0.1), (4, "https://b.example/y", 0.2),
        (3, "http://c.example", 0.4), (4, "http://c.example", 0.4),
        (1, "http://d.example/", 0.3), (2, "http://d.example/", 0.3),
        (3, "http://d.example/", 0.3), (4, "http://d.example/", 0.3),
        (4, "wiki/page", 9.0),
    ]
    history = spark.createDataFrame(rows, "iteration INT, node STRING, rank DOUBLE")
    got = {r["host"]: r for r in rank_reports.rank_convergence_by_host(history, 4).collect()}
    assert set(got) == {"a.example", "b.example", "c.example", "d.example"}
    assert got["a.example"]["settled_at"] == 3 and got["a.example"]["final_change"] == 0.0
    assert got["b.example"]["settled_at"] is None
    assert got["b.example"]["final_change"] == pytest.approx(0.5)
    assert got["c.example"]["settled_at"] == 4 and got["c.example"]["total_rank"] == pytest.approx(0.4)
    assert got["d.example"]["settled_at"] == 2
