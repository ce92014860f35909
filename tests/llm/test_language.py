"""Held-out accuracy and odd rows of language identification."""

import os
import zlib

from pyspark.sql import functions as F

from rankloom.llm import language


def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_accuracy_and_fold(spark):
    docs = documents(spark)
    rows = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark):
    some = documents(spark).select("doc_id", "text", "lang").limit(200)
    odd = spark.createDataFrame(
        [(-1, None, "en"), (-2, "", None), (-3, "12 + 3!", "de"), (-4, "½ ² Ⅷ", "en"), (None, "the cat and the dog of the house", "en")],
        some.schema,
    )
    found = {r["doc_id"]: r for r in language.identify_languages(some.union(odd)).filter("coalesce(doc_id, -9) < 0").collect()}
    assert [found[i]["lang_pred"] for i in (-1, -2, -3, -4)] == ["und"] * 4
    assert found[None]["lang_pred"] != "und"
    kept = language.drop_unidentified(some.union(odd))
    assert kept.columns == some.columns
    assert kept.filter(F.col("doc_id") < 0).count() == 0 and kept.count() >= 199


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in language.identify_languages(docs).collect()] == [("und", 0.0)]
    assert language.identify_languages(docs.limit(0)).collect() == []
