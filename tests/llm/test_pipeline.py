"""The whole pipeline on tables that the test writes."""

import random

import corpus_pipeline


def test_each_stage_acts_and_clean_documents_stay(spark, out_dir):
    rnd = random.Random(8)
    syllables = {"en": ["th", "ing", "er", "wh", "sh", "ou"], "de": ["sch", "ung", "ei", "tz", "pf", "äu"]}
    text = lambda lang, n: " ".join("".join(rnd.choice(syllables[lang]) for _ in range(rnd.randrange(2, 5))) for _ in range(n))
    docs = [(i, text(lang, 80), lang, "ab"[i % 2], 0) for i in range(40) for lang in [["en", "de"][i % 3 == 0]]]
    question, shared = text("en", 15), text("de", 30)
    docs += [
        (100, docs[3][1] + " more", "en", "a", 0), (101, docs[4][1], "en", "b", 0), (102, "123 456", "en", "a", 0), (103, None, None, "a", 0),
        (104, f"{text('en', 60)} {question} {text('en', 60)}", "en", "a", 0),
        (105, f"{shared} {text('de', 50)}", "de", "b", 0), (106, f"{text('de', 50)} {shared}", "de", "b", 0), (None, text("en", 70), "en", None, 0),
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(out_dir + "/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(out_dir + "/benchmark.parquet")
    made = corpus_pipeline.run(spark, out_dir).collect()
    assert {100, 101, 102, 103, 104}.isdisjoint({r.doc_id for r in made})
    late = next((r for r in made if r.doc_id == 106), None)
    assert late is None or (shared[5:-5] not in late.text and late.n_chars == len(late.text))
    docs = corpus_pipeline.read(spark, out_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, out_dir))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in docs.collect()} == {*range(40), 105, 106, None}


def test_one_of_near_copies_and_of_repeated_rows_stays(spark, out_dir):
    words = [f"w{i}" for i in range(128)]
    # 100 of 124 runs of five words agree (0.806).
    docs = [(1, " ".join(words[:104])), (2, " ".join(words)), (3, "one row twice"), (3, "one row twice"), (4, None), (4, None), (5, "alone"), (None, "no id"), (None, "no id")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, out_dir).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 3, 4, 5]


def test_a_unique_text_is_not_lost_with_a_copy(spark, out_dir):
    text = "one text that two documents hold word for word"
    rows = [(1, text), (2, text), (2, "and another one that only this document holds"), (3, text)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), out_dir)
    assert {tuple(r) for r in kept.collect()} >= {rows[0], rows[2]} and kept.where("doc_id = 3").isEmpty()


def test_mix_of_a_table_with_its_own_columns(spark, out_dir):
    docs = spark.createDataFrame([(i, "some words", "a", "x", "y") for i in range(6)], "doc_id long, text string, source string, epoch string, take_words string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, out_dir)
    mixed.write.parquet(f"{out_dir}/mix")
    assert mixed.columns == ["doc_id", "text", "source", "epoch", "take_words"] and {r.epoch for r in mixed.collect()} <= {1, 2}


def test_empty_tables(spark, out_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(out_dir + "/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(out_dir + "/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
