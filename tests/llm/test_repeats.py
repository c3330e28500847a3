"""Removal of repeated strings against a comparison of all windows."""

import random

import pytest

from syncwright.llm import repeats
from syncwright.llm.byte_repeats import remove_repeated_bytes
from syncwright.llm.word_repeats import remove_repeated_passages


def by_hand(docs, window, split, glue):
    tokens = [split((t or "").encode()) for _, t, _ in docs]
    holder = {}
    for (i, _, _), t in zip(docs, tokens):
        for p in range(len(t) - window + 1 if i is not None else 0):
            w = tuple(t[p : p + window])
            holder[w] = min(i, holder.get(w, i))
    out = []
    for (i, _, _), t in zip(docs, tokens):
        gone = [False] * len(t)
        for p in range(len(t) - window + 1 if i is not None else 0):
            if holder[tuple(t[p : p + window])] < i:
                gone[p : p + window] = [True] * window
        runs = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, glue(x for x, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def made_up(seed, words, sizes):
    """Documents that share pieces of each other, with long runs and odd rows."""
    rnd = random.Random(seed)
    docs = []
    for i in range(60):
        text = [rnd.choice(words) for _ in range(rnd.choice(sizes))]
        for _ in range(rnd.randrange(3)):
            other = rnd.choice(docs)[1].split(" ") if docs else []
            a = rnd.randrange(len(other) + 1)
            p = rnd.randrange(len(text) + 1)
            text[p:p] = other[a : a + rnd.randrange(40)]
        text += [words[0]] * rnd.choice([0, 0, 5, 30])
        docs.append((rnd.randrange(1000) * 100 + i, " ".join(text), None))
    docs += [(7, docs[0][1], None), (7, docs[1][1], None), (8, docs[0][1], None), (8, docs[0][1], None)]
    return docs + [(None, docs[2][1], None), (3, None, None), (4, "", None), (5, " \n\t", None), (6, "é" * 60, None), (9, "é" * 90, None)]


@pytest.mark.parametrize("size", [1 << 22, 900])
def test_words(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "GROUP_BYTES", size)
    docs = made_up(1, ["a", "b", "c", "dd", "eé"], [3, 20, 60])
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string, spans string"), 6).collect()
    rows = sorted(((r.row.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in got), key=repr)
    want = by_hand(docs, 6, bytes.split, b" ".join)
    assert rows == sorted(((i, n, g, k) for i, n, g, _, k in want), key=repr)


@pytest.mark.parametrize("size", [1 << 22, 900])
def test_bytes(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "GROUP_BYTES", size)
    docs = made_up(2, ["lorem", "ip", "sum", "dolorés", "x"], [1, 20, 60])
    got = remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string, key int"), 20).collect()
    rows = sorted(((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=repr)
    assert rows == by_hand(docs, 20, list, bytes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).collect() == [] == remove_repeated_passages(docs).collect()
