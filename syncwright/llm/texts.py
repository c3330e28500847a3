"""What the text operators share: tables, word patterns, tokenisers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Words of letters and digits; every character beyond ASCII counts as a letter.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_PLAIN = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def count_words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of letters and digits with A-Z in lower case, of a text in UTF-8."""
    return text.translate(_PLAIN).split() if text else []


def per_text(
    docs: DataFrame, make: Callable[[], Callable], schema: str, *more: str, keep: list[str] | None = None
) -> DataFrame:
    """Run a Python function on each text, in the tasks that read the documents.

    ``make()`` is called once per task and returns the function; it gets the text in
    UTF-8 (None for NULL) and the values of the columns ``more``, and returns one value
    for each field of ``schema``. The result has these fields beside ``row``, a struct
    with the columns ``keep`` of ``docs``, all by default, so names never clash. Only text
    goes to Python objects.
    """
    fields = docs.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(fields), make()
        for batch in batches:
            results = [work(*values) for values in zip(*(column.to_pylist() for column in batch.columns[1:]))]
            columns = zip(*results) if results else [[] for _ in arrow]
            made = [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["row", *arrow.names])

    packed = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), docs["text"].cast("binary").alias("text"), *more
    )
    return packed.mapInArrow(run, StructType([packed.schema["row"], *fields]))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
