import math
from fractions import Fraction

import pytest
from graphs import GOLDEN, edges_frame
from pyspark.sql import functions as F

from rankloom.plans.propagation import LinkGraph, link_ranks, link_rank_step, rank_history


def as_dict(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def assert_ranks(got: dict, want: dict):
    assert set(got) == set(want)
    for node, value in want.items():
        assert math.isclose(got[node], float(value), rel_tol=1e-12), (node, got[node], value)


@pytest.mark.parametrize("name", sorted(GOLDEN))
@pytest.mark.parametrize("k", [1, 2, 3])
def test_golden_graph(spark, name, k):
    spec, n, expected = GOLDEN[name]
    assert_ranks(as_dict(link_ranks(edges_frame(spark, spec), k, n)), expected[k])


@pytest.mark.parametrize("name", ["everything", "ordinary", "loop_and_copy"])
def test_split_sources_give_same_ranks(spark, name):
    spec, n, expected = GOLDEN[name]
    got = link_ranks(edges_frame(spark, spec), 3, n, split_threshold=1, num_partitions=3)
    assert_ranks(as_dict(got), expected[3])


def test_lineage_cut_less_often_gives_same_ranks(spark):
    spec, n, expected = GOLDEN["everything"]
    got = link_ranks(edges_frame(spark, spec), 3, n, checkpoint_every=2)
    assert_ranks(as_dict(got), expected[3])


def test_zero_iterations_return_seed(spark):
    got = as_dict(link_ranks(edges_frame(spark, "A>B"), 0, 2))
    assert got == {"A": 0.5}


def test_node_count_defaults_to_distinct_ids(spark):
    spec, _, expected = GOLDEN["ordinary"]
    assert_ranks(as_dict(link_ranks(edges_frame(spark, spec), 2)), expected[2])


def test_empty_graph_gives_no_rows(spark):
    empty = spark.createDataFrame([], "src STRING, dst STRING")
    assert link_ranks(empty, 3).count() == 0


def test_null_ids_are_rejected(spark):
    bad = spark.createDataFrame([("A", None)], "src STRING, dst STRING")
    with pytest.raises(ValueError):
        link_ranks(bad, 1)


def test_history_matches_final_ranks(spark):
    spec, n, expected = GOLDEN["everything"]
    hist = rank_history(edges_frame(spark, spec), 3, n)
    for k in (1, 2, 3):
        assert_ranks(as_dict(hist.filter(F.col("iteration") == k)), expected[k])


def test_single_step_from_any_vector(spark):
    spec, n, expected = GOLDEN["everything"]
    seed = spark.createDataFrame([("A", 1 / 8), ("B", 1 / 8), ("R", 1 / 8)], "node STRING, rank DOUBLE")
    assert_ranks(as_dict(link_rank_step(edges_frame(spark, spec), seed)), expected[1])


def test_long_run_keeps_plan_small(spark):
    spec, n, _ = GOLDEN["oscillation"]
    graph = LinkGraph(edges_frame(spark, spec), n)
    try:
        last = None
        for _, x, y in graph.iterate(50):
            last = (x, y)
        plan = last[1]._jdf.queryExecution().optimizedPlan().toString()
        assert len(plan) < 2000
        got = as_dict(last[1])
    finally:
        graph.release()
    # The oscillation has period two: even iterations give 1/3 each.
    assert got == pytest.approx({"A": 1 / 3, "B": 1 / 3, "C": 1 / 3})


def test_no_python_in_the_iteration_plan(spark):
    spec, n, _ = GOLDEN["everything"]
    graph = LinkGraph(edges_frame(spark, spec), n, split_threshold=1)
    try:
        _, _, y = next(graph.iterate(1))
        plan = graph.next_step(y)._jdf.queryExecution().executedPlan().toString()
    finally:
        graph.release()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_exact_fractions_for_reference(spark):
    spec, n, expected = GOLDEN["root_adds_rank"]
    got = as_dict(link_ranks(edges_frame(spark, spec), 3, n))
    assert Fraction(got["B"]).limit_denominator(1000) == expected[3]["B"]


def brute_step(edges: list[tuple[str, str]], ranks: dict) -> dict:
    """One propagation by hand: each ranked source splits its rank over all its edges."""
    degree: dict = {}
    for src, _ in edges:
        degree[src] = degree.get(src, 0) + 1
    out: dict = {}
    for src, dst in edges:
        if src in ranks:
            out[dst] = out.get(dst, 0) + Fraction(ranks[src]) / degree[src]
    return out


@pytest.mark.parametrize("name", ["everything", "loop_and_copy", "dangling_drains", "root_adds_rank"])
def test_step_from_final_ranks_matches_brute_force(spark, name):
    from graphs import edge_list

    spec, n, expected = GOLDEN[name]
    edges = edges_frame(spark, spec)
    final = link_ranks(edges, 2, n)
    got = as_dict(link_rank_step(edges, final))
    assert_ranks(got, brute_step(edge_list(spec), expected[2]))


def test_link_partitions_grow_with_the_links(spark, monkeypatch):
    from rankloom.plans import propagation

    spec, n, expected = GOLDEN["everything"]
    monkeypatch.setattr(propagation, "LINKS_PER_PARTITION", 1)
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        graph = LinkGraph(edges_frame(spark, spec), n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    try:
        # Seven edge lines fold into six distinct links, one partition each.
        assert graph.num_pairs == 6
        assert graph.partitions == 6
        assert graph.links.rdd.getNumPartitions() == 6
        y = None
        for _, _, y in graph.iterate(3):
            pass
        assert_ranks(as_dict(y), expected[3])
    finally:
        graph.release()


def shuffles(df):
    """Number of exchanges in a plan; cached tables are its leaves."""
    found, left = 0, [df._jdf.queryExecution().executedPlan().executedPlan()]
    while left:
        step = left.pop()
        found += "Exchange" in step.nodeName()
        left += [step.children().apply(i) for i in range(step.children().size())]
    return found


def test_kept_ranks_meet_links_and_earlier_ranks_without_a_shuffle(spark):
    spec, n, _ = GOLDEN["everything"]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    graph = LinkGraph(edges_frame(spark, spec), n)
    try:
        (_, _, before), (_, _, now) = graph.iterate(2)
        assert graph.placed(before).count() == graph.placed(now).count() > 0
        assert shuffles(graph.placed(before).join(graph.placed(now), "node", "full")) == 0
        assert shuffles(graph.next_step(now)) == 1  # only the shares, by target
    finally:
        graph.release()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
