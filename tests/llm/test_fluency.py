"""The language model: true probabilities, and better ones than word counts give."""

import os

import numpy as np

from syncwright.llm.fluency import HALF, TOKENS, contexts, document_fluency, fit_model, fresh_model, predict, score_texts, tokens, views


def test_probabilities_add_up_to_one():
    m = views(fresh_model())
    m["lower0"] += np.random.default_rng(0).normal(size=(HALF, HALF)).astype(np.float32)
    context = np.repeat([[5, 9, TOKENS, 3]], HALF, axis=0)
    _, p, q = predict(m, context, np.arange(HALF))
    assert abs((p[0] * q.sum(axis=1)).sum() - 1) < 1e-4


def test_beats_word_counts_and_prefers_ordered_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text")
    learn, test = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    rows = score_texts(test, fit_model(learn)).collect()
    seen = np.bincount(np.concatenate([contexts(tokens(r.text.encode()))[1] for r in learn.collect()]), minlength=TOKENS) + 1.0
    alone = np.log(seen / seen.sum())
    plain = sum(alone[contexts(tokens(r.row.text.encode()))[1]].sum() for r in rows)
    assert sum(r.log_probability for r in rows) > plain
    assert len(document_fluency(spark, folder).take(5)) == 5


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "one", 0), (None, "w " * 50000, 0)], "doc_id long, text string, n_words int")
    got = score_texts(docs, fit_model(docs)).collect()
    assert [(r.n_words, r.log_probability < 0) for r in got] == [(0, False), (0, False), (1, True), (50000, True)]
    assert score_texts(docs.limit(0), fit_model(docs.limit(0))).collect() == []
