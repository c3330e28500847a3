"""Passage search against a comparison of all windows."""

import random

from syncwright.llm.contamination import find_passages
from syncwright.llm.texts import plain_words


def by_hand(text, items, window):
    w = plain_words(text and text.encode())
    hit, found = set(), set()
    for item, t in items:
        p = plain_words(t and t.encode())
        n = min(window, len(p))
        for i in range(len(p) - n + 1 if n else 0):
            for j in range(len(w) - n + 1):
                if w[j : j + n] == p[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(item)
    return len(w), len(hit), sorted(str(x) for x in found if x is not None)


def test_equals_comparison_of_all_windows(spark):
    rnd = random.Random(3)
    text = lambda n, k: " ".join(rnd.choice("a B é d.e -f"[:k].split(" ") or ["a"]) for _ in range(n))
    items = [(i, text(rnd.randrange(1, 14), 9)) for i in range(12)]
    items += [(20, None), (21, ""), (None, "zz yy xx ww"), (22, "zz yy xx ww"), (22, "zz yy xx ww"), (9, "Only-One"), (30, "r " * 12)]
    docs = [(i, text(rnd.randrange(60), 9), i) for i in range(60)]
    docs += [(100, None, 0), (101, "", 0), (102, "x zz YY, xx ww only one", 0), (None, "r " * 500, 0), (5, "r " * 9, 0)]
    d = spark.createDataFrame(docs, "doc_id long, text string, hit int")
    b = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):
        got = find_passages(d, b, window=5, max_block_bytes=size).collect()
        assert len(got) == len(docs)
        for r in got:
            assert (r.n_words, r.n_hit, r["items"]) == by_hand(r.row.text, items, 5)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_passages(d, b).collect()] == [(2, 0)]
    assert find_passages(d.limit(0), b).collect() == []
