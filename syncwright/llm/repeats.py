"""Find strings that a document shares with an earlier one, exactly.

A window is a fixed number of consecutive tokens, words or bytes. For each window of
each document the question is whether a document with a smaller id holds it too.
Sending every window through a shuffle would multiply the text by the window length,
so windows travel together: each picks an anchor among its tokens by looking at its
content only, neighbouring windows mostly pick the same one, and a run of them is sent
as one piece of text. Equal windows pick equal anchors and so meet in the same task,
where all windows of all pieces are compared.

Anchors come from a parse of the text that depends on nearby tokens only; the callers
bring their own.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.texts import mixed

#: Text handled at once in a task, text per group of pieces, and pieces kept before they are sent.
CHUNK_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
HELD_BYTES = 24 << 20
LEVEL = 6

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_KEPT = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
SPACE = 10
PIECES = np.dtype([("doc", "<i8"), ("key", "<u2"), ("start", "<i4"), ("bytes", "<i4")])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of ``BASE`` and of its inverse, kept from call to call."""
    if len(_KEPT[0]) < n:
        for i, base in enumerate((BASE, UNBASE)):
            p = np.full(max(n, 1 << 16), base)
            p[0] = 1
            _KEPT[i] = np.multiply.accumulate(p)
    return _KEPT[0][:n], _KEPT[1]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the slices start:end of a byte array."""
    powers, back = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    return mixed((sums[end] - sums[start]) * back[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; every word is followed by one ``SPACE``."""
    end = np.flatnonzero(data == SPACE)
    return np.concatenate([[0], end[:-1] + 1]).astype(np.int64) if len(end) else end, end


def byte_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = np.arange(len(data))
    return start, start + 1


def window_anchors(order: np.ndarray, window: int, first: int, last: int) -> np.ndarray:
    """For each window the token with the smallest order, the leftmost of equals, of
    those from ``first`` to ``last`` counted from the window's start; as order << 32 | token."""
    low = (order.astype(np.uint64) << np.uint64(32)) | np.arange(len(order), dtype=np.uint64)
    wide, step = last - first + 1, 1
    while 2 * step <= wide:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < wide:
        low = np.minimum(low[: -(wide - step)], low[wide - step :])
    return low[first : first + len(order) - window + 1]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def pieces_of(texts: list[tuple], window: int, bounds: Callable, anchors: Callable, reach: tuple[int, int], groups: int):
    """Cut documents (id, key, normalised text) into pieces; gives (group, pieces, their text)."""
    data = np.frombuffer(b"".join(t for _, _, t in texts), np.uint8)
    start, end = bounds(data)
    if len(start) < window:
        return
    of_byte = np.cumsum([0, *(len(t) for _, _, t in texts)])
    of_token = np.searchsorted(start, of_byte)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(of_token))
    anchor = window_anchors(anchors(data, start, end), window, *reach)
    n = len(anchor)
    inside = doc[:n] == doc[window - 1 : window - 1 + n]
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    begins = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.append(new[1:], True) & inside)
    group = (mixed(anchor[begins] >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    by_group = np.argsort(group, kind="stable")
    begins, ends, group = begins[by_group], ends[by_group], group[by_group]
    made = np.zeros(len(begins), PIECES)
    made["doc"] = np.array([i for i, _, _ in texts], np.int64)[doc[begins]]
    made["key"] = np.array([k for _, k, _ in texts], np.uint16)[doc[begins]]
    made["start"] = begins - of_token[doc[begins]]
    last = ends + window - 1
    stop = end[last] + (1 if bounds is word_bounds else 0)
    made["bytes"] = stop - start[begins]
    edges = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(edges, np.append(edges[1:], len(group))):
        yield int(group[a]), made[a:b], data[_ranges(start[begins[a:b]], made["bytes"][a:b].astype(np.int64))]


def _packed(parts: list[tuple]) -> bytes:
    """Field by field and compressed, as small as the shuffle can have it."""
    made, text = np.concatenate([p for p, _ in parts]), np.concatenate([t for _, t in parts])
    raw = b"".join([np.int64(len(made)).tobytes(), *(np.frombuffer(made[f].tobytes(), np.uint8).reshape(len(made), -1).T.tobytes() for f in PIECES.names), text.tobytes()])
    return np.int64(len(raw)).tobytes() + pa.Codec("zstd", LEVEL).compress(raw, asbytes=True)


def _unpacked(blob: bytes) -> tuple:
    raw = pa.decompress(blob[8:], decompressed_size=int(np.frombuffer(blob[:8], np.int64)[0]), codec="zstd", asbytes=True)
    made, at = np.zeros(int(np.frombuffer(raw[:8], np.int64)[0]), PIECES), 8
    for f in PIECES.names:
        size = PIECES[f].itemsize * len(made)
        turned = np.frombuffer(raw[at : at + size], np.uint8).reshape(PIECES[f].itemsize, -1).T.copy()
        made[f], at = turned.view(PIECES[f]).ravel(), at + size
    return made, np.frombuffer(raw[at:], np.uint8)


def repeated(blobs: list[bytes], window: int, bounds: Callable) -> pd.DataFrame:
    """Spans of tokens inside windows that a smaller id holds too, of one group of pieces."""
    parts = [_unpacked(b) for b in blobs]
    made, data = np.concatenate([p for p, _ in parts]), np.concatenate([t for _, t in parts])
    edge = np.concatenate([[0], np.cumsum(made["bytes"].astype(np.int64))])
    found, tokens, a = [], [], 0
    while a < len(made):  # a part at a time, since fingerprints take many times the text
        b = max(a + 1, int(np.searchsorted(edge, edge[a] + CHUNK_BYTES)) - 1)
        part = data[edge[a] : edge[b]]
        start, end = bounds(part)
        first = np.searchsorted(start, edge[a : b + 1] - edge[a])
        tokens.append(np.diff(first))
        at = _ranges(first[:-1], tokens[-1] - window + 1)
        found.append(hashes(part, start[at], end[at + window - 1]))
        a = b
    h, windows = np.concatenate(found), np.concatenate(tokens) - window + 1
    piece = np.repeat(np.arange(len(made), dtype=np.int32), windows)
    order = np.argsort(h)
    doc = made["doc"][piece[order]]
    edges = np.flatnonzero(np.diff(h[order], prepend=~h[order[:1]]))
    first = np.minimum.reduceat(doc, edges)
    at = np.sort(order[doc > np.repeat(first, np.diff(np.append(edges, len(order))))])
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (piece[at[1:]] != piece[at[:-1]])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(at))[: len(begins)] - 1
    p = piece[at[begins]]
    token = made["start"][p] + at[begins] - (np.cumsum(windows) - windows)[p]
    length = at[ends] - at[begins] + window
    return pd.DataFrame({"doc_id": made["doc"][p], "key": made["key"][p].astype(np.int32), "span": token.astype(np.int64) << 32 | length})


def repeated_spans(docs: DataFrame, window: int, normalise: Callable, bounds: Callable, anchors: Callable, reach: tuple[int, int]) -> DataFrame:
    """Join ``docs`` (doc_id, text and more) with the spans each shares with smaller ids.

    Returns the columns of ``docs`` in a struct ``row``, ``text`` and ``spans`` (start << 32 |
    length in tokens, unordered; NULL without any). Rows with the same id are not compared
    with each other, and rows without an id with none.
    """
    key = F.pmod(F.crc32(docs["text"].cast("binary")), F.lit(65536)).cast("int")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].cast("long").alias("doc_id"), key.alias("key"))
    texts = keyed.where("doc_id IS NOT NULL AND row.text <> ''").select("doc_id", "key", F.col("row.text").cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_BYTES))

    def cut(batches):
        held, size = defaultdict(list), 0

        def sent():
            rows = [(g, _packed(parts)) for g, parts in held.items()]
            held.clear()
            for i in range(0, len(rows), 64):
                g, blob = zip(*rows[i : i + 64])
                yield pa.RecordBatch.from_arrays([pa.array(g, pa.int32()), pa.array(blob, pa.binary())], names=["group", "pieces"])

        def chunks():
            chunk, length = [], 0
            for batch in batches:
                for i, k, t in zip(*(c for c in batch.columns)):
                    t = normalise(t.as_py())
                    chunk.append((i.as_py(), k.as_py(), t))
                    length += len(t)
                    if length >= CHUNK_BYTES:
                        yield chunk
                        chunk, length = [], 0
            if chunk:
                yield chunk

        for chunk in chunks():
            for g, made, text in pieces_of(chunk, window, bounds, anchors, reach, groups):
                held[g].append((made, text))
                size += text.nbytes
            if size >= HELD_BYTES:
                yield from sent()
                size = 0
        yield from sent()

    pieces = texts.mapInArrow(cut, "group int, pieces binary").repartition(groups, "group")
    spans = pieces.groupBy("group").applyInPandas(
        lambda frame: repeated(list(frame["pieces"]), window, bounds), "doc_id long, key int, span long"
    )
    spans = spans.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).agg(F.collect_list("span").alias("spans"))
    joined = keyed.join(spans, (keyed["doc_id"] == spans["_id"]) & (keyed["key"] == spans["_key"]), "left")
    return joined.select("row", "row.text", "spans")


def covered(n: int, spans: list[int] | None) -> np.ndarray:
    """Which of n tokens the spans cover."""
    s = np.array(spans or [], np.int64)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, s >> 32, 1)
    np.add.at(steps, (s >> 32) + (s & 0xFFFFFFFF), -1)
    return np.cumsum(steps[:-1]) > 0
