"""Language of held-out documents, and odd texts."""

import os

from pyspark.sql import functions as F

from syncwright.llm.languages import document_languages, fit_centroids, held_out, predict_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = document_languages(spark, folder).where("held_out").withColumnRenamed("doc_id", "id")
    docs = spark.read.parquet(folder + "/documents.parquet")
    rows = got.join(docs, got.id == docs.doc_id).select("lang", "lang_pred", "score", "rejected").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert not any(r.rejected for r in rows)


def test_odd_texts(spark):
    learn = spark.createDataFrame(
        [(1, "the cat sat on the mat with the hat", "en"), (2, "der hund und die katze und das haus", "de"), (3, "x", None), (4, None, "fr"), (5, "12", "es")],
        "doc_id long, text string, lang string",
    )
    texts = ["The hat, the MAT", "das haus UND der hund", None, "", "123 ... \n", "—“”", "漢字漢字", "the " * 200_000]
    docs = spark.createDataFrame([(i, t, "s", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, score double")
    got = {r.row.doc_id: r for r in predict_languages(docs, fit_centroids(learn)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "und", "en"]
    assert got[6].lang_pred != "und" and got[6].rejected
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in predict_languages(docs, fit_centroids(learn.limit(0))).collect()} == {"und"}


def test_a_language_without_labels_is_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.where("doc_id IS NOT NULL AND length(text) >= 200")
    for left_out in ("de", "es"):
        learn = docs.where(F.col("lang") != left_out).where(~held_out("doc_id"))
        found = predict_languages(docs.where(held_out("doc_id") | (F.col("lang") == left_out)), fit_centroids(learn))
        share = {r.new: r.share for r in found.groupBy((F.col("row.lang") == left_out).alias("new")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
        assert share[True] > 0.9 and share[False] < 0.02, (left_out, share)
