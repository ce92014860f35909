"""The whole corpus pipeline on a small made-up table with null, repeated and empty rows."""

import os

import corpus_pipeline


def test_all_stages_on_odd_rows(spark, tmp_path):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    some = source.limit(60).persist()
    empty = [(None, None, None, None, None), (9001, "", "en", "x", 0), (9002, None, "en", "x", None)]
    docs = some.union(some.limit(5)).union(spark.createDataFrame(empty, source.schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept and kept <= {r["doc_id"] for r in some.collect()}
    assert len({(r["doc_id"], r["piece"]) for r in pieces}) == len(pieces)
    assert all(len(r["ids"]) == r["length"] <= 4096 for r in pieces)
    texts = {r["text"] for r in some.collect() if r["doc_id"] in kept}
    assert len(texts) == len(kept)


def test_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "some item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
