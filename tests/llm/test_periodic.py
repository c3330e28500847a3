import random

import numpy as np

from syncwright.llm.periodic import find_repeated_words, periodic_runs, repeated_words, summarise_runs


def all_runs(words, shortest):
    """Every run, by comparing the words with themselves moved by each period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(shortest, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_equals_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(70))]
        if len(words) > 4 and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = rng.randint(1, max(1, (len(words) - a) // 2))
            words = words[:a] + [words[a + i % p] for i in range(len(words) - a)]
        shortest = rng.choice([2, 4, 7, 12])
        assert periodic_runs(np.array(words, np.int64), shortest) == all_runs(words, shortest)


def test_very_long_text_of_one_word():
    n, runs, kept = repeated_words(b"no " * 400_000)
    assert (n, runs, kept) == (400_000, [{"start": 0, "length": 400_000, "period": 1}], b"no")


def test_odd_rows(spark):
    chorus = "la di da " * 5
    rows = [(1, f"so {chorus}end"), (1, f"so {chorus}end"), (2, None), (3, " \t\n"), (None, "one two three"), (4, "é é " * 12)]
    # ``runs`` and ``row`` are columns of the table too.
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, runs int, row string")
    found = {(r.row.doc_id, r.row.runs): r for r in find_repeated_words(docs).collect()}
    assert found[1, 7].collapsed == "so la di da end"
    assert [tuple(r) for r in found[1, 7].runs] == [(1, 15, 3)]
    assert found[2, 7].collapsed == found[3, 7].collapsed == "" and found[2, 7].n_words == 0
    assert [tuple(r) for r in found[4, 7].runs] == [(0, 12, 1)]
    summary = summarise_runs(docs).collect()
    assert len(summary) == 6
    assert {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summary} == {
        (1, 1, 1, 15, 3, 5000), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
        (None, 0, None, None, None, None), (4, 1, 0, 12, 1, 12000),
    }
    assert summarise_runs(docs.where("false")).count() == 0
