"""Agreement of learned text quality with labels it never saw, and odd rows."""

import os

import pytest

from rankloom.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels")]


def test_agrees_with_labels(tables):
    docs, labels = tables
    scored = quality.score_quality(docs)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").select("kept", "quality", "score").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.05 * len(bad)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark, tables):
    some = tables[0].select("doc_id", "text").limit(300)
    prose = "The river was low that summer, and the mill stood still. Nobody came to ask why. " * 3
    odd = spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, " \n\t "), (-4, prose), (-4, prose), (None, prose), (-5, "echo " * 200_000)], some.schema
    )
    clashing = some.union(odd).selectExpr("*", "1 as score", "'x' as votes", "true as kept")
    result = quality.score_quality(clashing)
    assert result.columns == ["doc_id", "score", "kept", "votes"]
    found = result.filter("coalesce(doc_id, -9) < 0").collect()
    kept = sorted((r["doc_id"] or 0, r["kept"]) for r in found)
    assert kept == [(-5, False), (-4, True), (-4, True), (-3, False), (-2, False), (-1, False), (0, True)]
    assert quality.score_quality(some.limit(0)).collect() == []


def test_accuracies_find_the_rare_fault_class():
    clean, shouting, one_slip = "+" * 10, "+++--+++++", "+++++++++-"
    chances = quality.estimate_posteriors({clean: 900, shouting: 90, one_slip: 3})
    assert chances[clean] > 0.9 and chances[shouting] < 0.1
    assert quality.estimate_posteriors({}) == {}
