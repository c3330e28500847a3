"""Remove passages that earlier documents hold, by naming runs and pairs of words.

A text is rewritten as in recompression: runs of one word become one symbol, then every
word is of one of two kinds and neighbours of the first and the second kind become one
symbol. Names and kinds are fingerprints of the words, so all tasks name alike without
asking each other, and equal passages get equal symbols but for their very ends. The
symbols with the smallest names bring passages together, and their words are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.repeats import covered, hashes, repeated_spans, word_bounds
from syncwright.llm.texts import mixed, per_text, read

WINDOW = 13


def one_line(text: bytes) -> bytes:
    """The words of a text, each followed by one line break."""
    words = text.split()
    return b"\n".join(words) + b"\n" if words else b""


def symbols(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of the symbols starting at each word, smallest first.

    Where a word stands depends on its neighbours only. A word inside a run comes after
    all symbols, and is picked where a run fills a window; the second word of a pair last.
    """
    word = hashes(data, start, end)
    kind = (mixed(word) & np.uint64(1)).astype(bool)
    in_run = np.zeros(len(word), bool)
    in_run[1:] = word[1:] == word[:-1]
    in_pair = np.zeros(len(word), bool)
    in_pair[1:] = ~kind[:-1] & kind[1:] & ~in_run[1:]
    name = mixed(word + np.uint64(3) * np.append(word[1:], np.uint64(0))) >> np.uint64(33)
    name[in_run] = (mixed(word[in_run]) >> np.uint64(33)) | np.uint64(1 << 31)
    name[in_pair] = 0xFFFFFFFF
    return name.astype(np.uint32)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take out each word covered by ``window`` consecutive words that also stand in a
    document with a smaller doc_id.

    ``docs`` has doc_id and text; words are what stands between ASCII white space. Returns
    the columns in a struct ``row``, with n_words, n_removed and kept (the words left, with
    single spaces). All windows are judged on the input. Rows with the same doc_id leave
    each other alone, and a row without one is neither cut nor a reason to cut.
    """
    found = repeated_spans(docs, window, one_line, word_bounds, symbols, (1, window - 2))

    def make():
        def one(text, spans):
            words = (text or b"").split()
            gone = covered(len(words), spans)
            return len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g) if spans else b" ".join(words)

        return one

    return per_text(found, make, "n_words long, n_removed long, kept binary", "spans").select("row.row", "n_words", "n_removed", "kept")


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
