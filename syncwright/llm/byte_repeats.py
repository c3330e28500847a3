"""Remove byte strings that earlier documents hold, by prefix-free parsing.

A rolling hash over a few bytes picks the triggers at which a text is cut: in every
window the place with the smallest hash. Texts that agree are cut alike, whatever stands
around them. The phrases between triggers, each with enough of the text behind it to hold
whole windows, form the dictionary that is compared; a phrase met many times costs no
more than its copies' places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.repeats import byte_bounds, covered, hashes, repeated_spans
from syncwright.llm.texts import per_text, read

WINDOW = 50
TRIGGER = 8


def triggers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rolling hash of the ``TRIGGER`` bytes from each place on."""
    n = max(0, len(data) - TRIGGER + 1)
    order = np.full(len(data), 0xFFFFFFFF, np.uint32)
    order[:n] = hashes(data, start[:n], start[:n] + TRIGGER) >> np.uint64(32)
    return order


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take out each byte covered by a string of ``window`` bytes that also starts in a
    document with a smaller doc_id.

    ``docs`` has doc_id and text. Returns its columns in a struct ``row``, with n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes). All strings
    are judged on the input. Rows with the same doc_id leave each other alone, and a row
    without one is neither cut nor a reason to cut; NULL texts are empty.
    """
    found = repeated_spans(docs, window, bytes, byte_bounds, triggers, (0, window - TRIGGER))

    def make():
        def one(text, spans):
            data = np.frombuffer(text or b"", np.uint8)
            gone = covered(len(data), spans)
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            return len(data), int(gone.sum()), runs, data[~gone].tobytes()

        return one

    made = per_text(found, make, "n_bytes long, n_removed long, n_spans long, kept binary", "spans")
    return made.select("row.row", "n_bytes", "n_removed", "n_spans", "kept")


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of earlier ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
