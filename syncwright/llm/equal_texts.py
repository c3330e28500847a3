"""Find documents with equal texts by sorting all texts.

Texts are dealt to tasks by ranges of their content, whose limits Spark samples, and sorted
there outside of memory, so that equal texts are neighbours. Each text is compared with the
one before it in full.

The range also holds the document's id. A text that a third of all documents share is thus
dealt over many tasks; each counts its own part, and the parts, at most a few for each task,
are put together afterwards.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright.llm.texts import read
from syncwright.session import cut_lineage

#: Characters of a text that are sampled for the limits of ranges; a hash of all of it follows.
HEAD = 32
#: Rows handed back to Spark at once.
ROWS = 10_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; NULL becomes an empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _counted(task: int, number: int, texts: list[tuple[bytes, list]], at_edge: bool) -> Iterator[tuple]:
    """Rows of the documents of one place in the order: each text with the ids that hold it."""
    for i, (text, ids) in enumerate(texts):
        digest = hashlib.sha256(text).digest()
        part = (task << 40) + number + i if at_edge else None
        for j, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), j == 0, digest, part, text if at_edge and j == 0 else None


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Compare sorted texts with their neighbours. Texts at a place where the task's range
    begins or ends may go on in another task and are marked with ``part``."""
    task, place, texts, number, first = TaskContext.get().partitionId(), None, [], 0, True
    for batch in batches:
        for doc_id, head, code, text in zip(*batch.columns):
            here, text = (head.as_py(), code.as_py()), text.as_py()
            if here != place:
                yield from _counted(task, number, texts, first)
                first, number = first and place is None, number + len(texts)
                place, texts = here, []
            if not texts or texts[-1][0] != text:
                texts.append((text, []))
            texts[-1][1].append(doc_id.as_py())
    yield from _counted(task, number, texts, True)


def group_equal_texts(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns for each row of ``docs`` its ``doc_id``, ``keep_id`` (the largest doc_id of its
    group, or the smallest), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the
    lower-cased text in UTF-8). One row of each group is kept: of rows that repeat the
    doc_id to keep, one; a row without a doc_id only where no row of its group has one.
    A NULL text counts as empty. Other columns don't matter; an empty table gives none.
    """
    id_type = docs.schema["doc_id"].dataType
    made = docs.sparkSession.createDataFrame(
        [], "group_size long, first boolean, digest binary, part long, part_text binary"
    ).schema
    schema = StructType().add("doc_id", id_type).add("keep_id", id_type)
    for field in made:
        schema = schema.add(field)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, rows = to_arrow_schema(schema), []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for row in _neighbours(batches):
            rows.append(row)
            if len(rows) == ROWS:
                yield batch()
                rows = []
        if rows:
            yield batch()

    texts = docs.select("doc_id", lower_ascii(docs["text"]).alias("text"))
    texts = texts.select("doc_id", F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("code"), F.col("text").cast("binary").alias("text"))
    best_first = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange("head", "code", "doc_id").sortWithinPartitions("head", "code", "text", best_first)
    found = cut_lineage(ordered.mapInArrow(compare, schema))

    same = Window.partitionBy("part_text")
    best = F.max("keep_id") if keep_largest else F.min("keep_id")
    parts = found.where("part_text IS NOT NULL").select(
        "part", best.over(same).alias("whole_keep"), F.sum("group_size").over(same).alias("whole_size")
    )
    # Each task has two places at the edges of its range, so this table stays small.
    joined = found.join(F.broadcast(parts), "part", "left")
    keep = F.when(F.col("part").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
        "digest",
    )


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among those with an equal text; the largest doc_id stays."""
    found = group_equal_texts(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
