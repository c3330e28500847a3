"""Mixing: targets against a step-by-step share-out, and what each source gives."""

import re
from collections import defaultdict

from syncwright.llm.mixing import mix_sources


def shares(sizes, weights=(3, 1, 2), epochs=1.5, most=2):
    """Share out by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, out = epochs * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(w[s] for s in open_)
        full = {s for s in open_ if unit * w[s] >= most * sizes[s]}
        if not full:
            return out | {s: unit * w[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, _key int")
    return mix_sources(docs).select("row.*", "*").drop("row").toDF(
        "doc_id", "text", "source", "own_size", "own_key", "size", "source_size", "target", "taken"
    ).collect()


def test_sources_come_near_their_targets(spark):
    rows = [(i, "ab cd e " * (i % 7), ["b", "a", None, "c", "d"][min(i % 9, 4)], "x", i) for i in range(400)]
    rows += [(1000, None, "a", None, None), (1001, "", "empty", None, None), (None, "no id", "b", None, None)]
    rows += [(7, "twice the same row " * 40, "c", None, 1)] * 2
    got = mix(spark, rows)
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    expected = shares(sizes)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - expected[s]) <= 3
    assert sorted(map(str, got)) == sorted(map(str, mix(spark, rows[::-1])))


def test_better_documents_come_first(spark):
    good, poor = "words of usual length here ", "a b c d e "
    rows = [(i, (good if i % 2 else poor) * 4, "abc"[i // 2 % 3], None, i) for i in range(1800)]
    got = [r for r in mix(spark, rows) if r.source == "b"]
    share = {t: sum(r.taken for r in got if (r.text[0] == "w") == t) for t in (True, False)}
    assert share[True] > 1.2 * share[False]


def test_target_just_below_a_full_epoch(spark):
    got = mix(spark, [(i, "word", "a" if i < 166 else "b", None, i) for i in range(266)])
    taken = {s: sum(r.taken for r in got if r.source == s) for s in "ab"}
    targets = {r.source: r.target for r in got}
    assert targets["b"] == 99.75 and taken == {s: round(t) for s, t in targets.items()}


def test_very_long_text(spark):
    rows = [(1, "many words " * 150_000, "a", None, 1), (2, "few", "a", None, 1)]
    assert {r.doc_id: r.size for r in mix(spark, rows)} == {1: 300_000, 2: 1}


def test_empty_table(spark):
    assert mix(spark, []) == []
