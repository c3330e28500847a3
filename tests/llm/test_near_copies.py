"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np

from syncwright.llm import near_copies
from syncwright.llm.near_copies import (
    COORDINATES, COUNTER_BITS, Tree, close_points, count_shingles, group_near_copies, page_keys, shingles,
)


def shingle_set(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def by_hand(docs, n, percent):
    sets = [shingle_set(t, n) if i is not None else set() for i, t in docs]
    ids = [i for i, _ in docs]
    group = list(ids)
    linked = [
        (a, b) for a in range(len(docs)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while True:
        was = list(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if was == group:
            return sorted(((i, len(shingle_set(t, n)), g) for (i, t), g in zip(docs, group)), key=repr)


def test_equals_all_pairs(spark):
    rnd = random.Random(4)
    docs = []
    for g in range(30):
        words = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([3, 9, 14, 30, 90, 250]))]
        for _ in range(rnd.randrange(1, 9)):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"n{rnd.randrange(9999)}"
            copy += [f"e{i}" for i in range(rnd.randrange(len(words) // 8 + 1))]
            docs.append((len(docs) * 7 % 1009, " ".join(copy).upper() if rnd.random() < 0.2 else " ".join(copy)))
    docs += [(2000, docs[0][1]), (2000, docs[0][1]), (2001, None), (2002, ""), (2003, "Éa é"), (2004, "éa é"), (None, docs[5][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, entry int")
    got = group_near_copies(table).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == by_hand(docs, 4, 85)


def test_similar_sets_share_a_page():
    rnd = np.random.default_rng(6)
    often = rnd.integers(0, 9, 1 << COUNTER_BITS).astype(np.uint8)
    for _ in range(3000):
        n = int(rnd.integers(2, 400))
        s = rnd.integers(0, 2**64, n, dtype=np.uint64)
        gone = int(rnd.integers(0, 15 * n // 100 + 1))
        new = int(rnd.integers(0, max(0, (100 * (n - gone) - 85 * n) // 85) + 1))
        t = np.concatenate([s[gone:], rnd.integers(0, 2**64, new, dtype=np.uint64)])
        if gone + new:
            assert np.intersect1d(page_keys(np.unique(s), 85, often), page_keys(np.unique(t), 85, often)).size


def test_counts_cover_every_document(spark):
    docs = [(i, "the same four words" if i % 3 else None) for i in range(90)]
    often = count_shingles(spark.createDataFrame(docs, "doc_id long, text string").repartition(7), 4)
    place = int(shingles(b"the same four words", 4)[0]) >> (64 - COUNTER_BITS)
    assert often[place] == int(4 * np.log2(61)) and np.count_nonzero(often) == 1


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_trees_find_every_close_pair():
    rnd = np.random.default_rng(9)
    for n, m in ((1, 1), (3, 40), (100, 257)):
        sides = []
        for k in (n, m):
            points = rnd.poisson(rnd.choice([0.3, 2, 400], (k, 1)), (k, COORDINATES)).astype(np.uint32)
            points[: k // 2] = points[0] + rnd.integers(0, 2, (k // 2, COORDINATES), dtype=np.uint32)
            sides.append((points, points.sum(1)))
        (x, sx), (y, sy) = sides
        y[: len(y) // 3] = x[0]
        sy = y.sum(1)
        shared = np.minimum(x[:, None], y[None]).sum(2)
        want = set(zip(*np.nonzero(185 * shared >= 85 * (sx[:, None].astype(int) + sy))))
        i, j = close_points(Tree(x, sx), Tree(y, sy), 85)
        assert set(zip(i, j)) == want and len(i) == len(want)
    x = rnd.poisson(3, (90, COORDINATES)).astype(np.uint8)
    x[::2, :120] = 255  # the largest counts that a byte holds
    i, j = close_points(Tree(x, x.sum(1)), Tree(x, x.sum(1)), 85)
    shared, sizes = np.minimum(x[:, None], x[None]).sum(2), x.sum(1).astype(int)
    assert set(zip(i, j)) == set(zip(*np.nonzero(185 * shared >= 85 * (sizes[:, None] + sizes))))


def test_large_pages_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    docs = []
    for i in range(60):  # three families on common pages, one of them linked in a chain
        words = base[:30] + [f"f{i % 3}x{k}" for k in range(30)]
        words[30 + rnd.randrange(30)] = f"n{i}"
        docs.append((i, " ".join(words[: 60 - i % 7])))
    got = group_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == by_hand(docs, 4, 85)


def test_near_copies_on_many_pages_are_compared_once(spark, monkeypatch):
    asked, verified = [], near_copies._verified

    def counted(pairs, *rest):
        asked.append((pairs.count(), pairs.distinct().count()))
        return verified(pairs, *rest)

    monkeypatch.setattr(near_copies, "_verified", counted)
    docs = []
    for i in range(24):  # alike in 80 of 100 words, so no two are linked
        docs.append((i, " ".join([f"w{k}" for k in range(80)] + [f"n{i}x{k}" for k in range(14)])))
    docs += [(100 + i, " ".join(f"v{k}" for k in range(i, 90 + i))) for i in range(12)]
    got = group_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == by_hand(docs, 4, 85)
    assert asked[0][1] and all(rows <= 2 * distinct for rows, distinct in asked)


def test_pairs_are_told_once(monkeypatch):
    monkeypatch.setattr(near_copies, "HELD_PAIRS", 16)
    found = [(np.array([i % 3, 5]), np.array([7, i % 3])) for i in range(40)] + [(np.arange(20), np.arange(20) + 1)]
    told = [tuple(p) for f in near_copies._each_once(iter(found)) for p in f.to_numpy()]
    assert set(told) == {(min(p), max(p)) for a, b in found for p in zip(a.tolist(), b.tolist())}
    assert len(told) <= 26
