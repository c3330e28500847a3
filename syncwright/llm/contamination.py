"""Find passages of benchmark items in documents.

All windows of the items are searched at once (Wu and Manber's multi-pattern search,
with words for characters). A table says for each pair of neighbouring words how far
the search may move on because no window ends there, so most words are never looked
at. Where a window may end, its last two words pick a bucket, the first two words pick
the windows of that bucket worth testing, and those are compared word by word.

Items travel with the query in blocks of bounded size; documents are read once and
pass through all blocks without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.texts import per_text, plain_words, read

WINDOW = 10
MAX_BLOCK_BYTES = 32 << 20


def window_tables(items: list[tuple], window: int) -> list[tuple]:
    """Search tables of the items' windows, one (length, shifts, buckets) per window length.

    Items with fewer words than a window are one window of their own length.
    """
    by_length: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(item)
    tables = []
    for size, windows in sorted(by_length.items()):
        edge = min(2, size)
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, list]] = {}
        for words, holders in windows.items():
            for end in range(edge, size + 1):
                pair = words[end - edge : end]
                shifts[pair] = min(size - end, shifts.get(pair, size))
            buckets.setdefault(words[-edge:], {}).setdefault(words[:edge], []).append((list(words), holders))
        tables.append((size, shifts, buckets))
    return tables


def search(words: list[bytes], tables: list[tuple]) -> tuple[bytearray | None, set]:
    """Mark the words inside occurring windows; None if there are none. Also gives the items."""
    hit, items = None, set()
    for size, shifts, buckets in tables:
        edge = min(2, size)
        end, most = size, size - edge + 1
        while end <= len(words):
            pair = tuple(words[end - edge : end])
            shift = shifts.get(pair, most)
            if shift:
                end += shift
                continue
            start = end - size
            for candidate, holders in buckets[pair].get(tuple(words[start : start + edge]), ()):
                if words[start:end] == candidate:
                    hit = hit or bytearray(len(words))
                    hit[start:end] = b"\1" * size
                    items |= holders
            end += 1
    return hit, items


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_block_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """Search every document for windows of ``window`` consecutive words of benchmark items.

    ``docs`` has text, ``benchmark`` has item_id and text. Returns the columns of ``docs``
    in a struct ``row``, with n_words, n_hit (words
    inside an occurring window), hit (one byte per word, 1 inside an occurring
    window; NULL if there is none) and items (ids of the items with occurring windows as
    strings, sorted). NULL texts have no words; items without words occur nowhere, and
    an item without an id marks words but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / max_block_bytes))
    found = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = [(r.item, bytes(r.text)) for r in part.collect() if r.text]
        first = block == 0

        def make(rows=rows, first=first):
            tables = window_tables(rows, window)

            def one(text, hit=None, seen=()):
                words = plain_words(text)
                now, items = search(words, tables)
                if hit and now:
                    now = bytes(a | b for a, b in zip(hit, now))
                hit = bytes(now) if now else hit
                return len(words), (hit or b"").count(1), hit, sorted({*items, *seen} - {None})

            return one

        schema = "n_words long, n_hit long, hit binary, items array<string>"
        if first:
            found = per_text(docs, make, schema)
        else:
            again = found.select("row", "hit", "items", "row.text")
            found = per_text(again, make, schema, "hit", "items").select("row.row", "n_words", "n_hit", "hit", "items")
    return found


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"),
    )
