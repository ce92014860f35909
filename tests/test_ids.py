"""Id folding: the built-in path for ASCII ids agrees with the Unicode helper."""

import os

from rankloom.functions.ids import _fold_one, with_folded_ids
from rankloom.queries import read_graph

# Made-up ids: case, trailing slashes, zero padding, empty-ish and non-ASCII forms.
IDS = [
    "A", "a", "Wiki/Page/", "wiki/page", "007", "7", "0", "000", "0/", "00a", "/", "//",
    "http://Host.example/", "12/", "x0", "caf\u00e9", "cafe\u0301", "CAF\u00c9/", "\u212a",
    "\u0130stanbul", "\u00df", "\uff11\uff12", "0\u0660", "",
]


def test_split_folding_equals_python_folding(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "node STRING")
    got = {r["node"]: r["folded"] for r in with_folded_ids(df).collect()}
    assert got == {i: _fold_one(i) for i in IDS}


def test_split_folding_on_every_sample_id(spark, data_dir):
    edges = read_graph(spark, os.path.join(data_dir, "sf0.001"))
    ids = edges.selectExpr("src AS node").union(edges.selectExpr("dst AS node")).distinct()
    got = {r["node"]: r["folded"] for r in with_folded_ids(ids).collect()}
    assert got == {i: _fold_one(i) for i in got}
