"""Prepare the documents of a training corpus, stage by stage.

Each stage takes the documents its predecessor kept and returns those to go on with; what
is between two stages is written as a table, so a lost executor or a later failure never
repeats finished work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.byte_repeats import remove_repeated_bytes
from syncwright.llm.contamination import find_passages
from syncwright.llm.languages import fit_centroids, predict_languages
from syncwright.llm.mixing import mix_sources
from syncwright.llm.near_copies import group_near_copies
from syncwright.llm.texts import read
from syncwright.session import cut_lineage, settled

#: Documents are near copies when at least this share, in hundredths, of their runs of so many words agree.
COPY_WORDS = 5
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language the labelled ones teach, NULL and empty texts too."""
    return predict_languages(docs, fit_centroids(docs)).where("NOT rejected").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents without a doc_id stay, and so do texts without words; of rows that repeat a
    doc_id with the same text one stays. Where a doc_id has several texts, they go only when
    all of them are copies.
    """
    groups = group_near_copies(docs, words=COPY_WORDS, percent=COPY_PERCENT).where("doc_id IS NOT NULL")
    judged = groups.groupBy("doc_id").agg(F.min(F.expr("component_id <> doc_id")).alias("copy"), F.count(F.lit(1)).alias("n"))
    judged = cut_lineage(judged.where("copy OR n > 1"))
    once = docs.join(judged.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(judged.where("NOT copy").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings that earlier documents hold; documents of which nothing is left go;
    NULL and empty texts stay as they are."""
    cut = remove_repeated_bytes(docs)
    # A cut may fall inside a character; the rest of that character goes too.
    text = F.when(F.col("n_removed") > 0, F.expr("replace(make_valid_utf8(cast(kept AS string)), '�', '')")).otherwise(F.col("row.text"))
    kept = cut.where("n_removed = 0 OR n_removed < n_bytes").withColumn("new_text", text)
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; NULL and empty texts hold none."""
    return find_passages(docs, read(spark, tables_dir, "benchmark")).where("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, one row per time a document is taken: ``epoch`` counts the times,
    ``take_words`` is the number of its words to take, all of them but for the last document
    of a source. These two take the place of columns with the same names. Documents without
    words are never taken."""
    mixed = mix_sources(docs).where("taken > 0")
    times = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    each = mixed.withColumn("epoch", F.explode(times))
    given = [F.col(f"row.{c}") for c in docs.columns if c not in ("epoch", "take_words")]
    return each.select(*given, "epoch", F.least("size", F.expr("taken - (epoch - 1) * size")).alias("take_words"))


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_text", cut_repeated_text),
    ("benchmarks", drop_benchmark_passages),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settled(spark, partial(stage, spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
