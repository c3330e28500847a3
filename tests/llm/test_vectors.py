"""Links between vectors against a comparison of all pairs."""

import math
import os

import numpy as np

from syncwright.llm import vectors


def by_hand(rows, least):
    ok = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v) / np.linalg.norm(v) if ok(v) and label is not None and i is not None else None for i, v, label in rows]
    linked = [[j for j, b in enumerate(unit) if a is not None and b is not None and i != j and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= least] for i, a in enumerate(unit)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked[i])], key=lambda k: (rows[k][0] is None, rows[k][0])) for i in range(len(rows))]
    return sorted(((r[0], len(linked[i]), rows[group[i]][0]) for i, r in enumerate(rows)), key=repr)


def test_equals_all_pairs(spark, monkeypatch):
    rnd = np.random.default_rng(5)
    rows, n = [], 0
    for _ in range(25):
        centre = rnd.normal(size=16)
        for _ in range(12):
            rows.append((n, (centre + rnd.normal(size=16) * rnd.choice([0.05, 0.12, 0.2])).tolist(), n % 2))
            n += 1
    rows += [(1000 + i, rows[3][1], 1) for i in range(5)] + [(1000, rows[3][1], 1)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [math.nan] * 16, 1), (2003, [1.0, None], 1), (2004, rows[0][1], None)]
    rows += [(2005, [1.0], 1), (2006, [2.0], 1), (2007, [], 1), (2008, [math.inf] * 16, 1), (None, rows[0][1], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    for part in (2048, 7):
        monkeypatch.setattr(vectors, "PART_ROWS", part)
        got = vectors.link_vectors(table, 0.97).collect()
        assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=repr) == by_hand(rows, 0.97)
        assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_single_vectors_and_small_batches(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5, 0.1], 1)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in vectors.link_vectors(one).collect()] == [(1, 0, 1, True)]
    rnd = np.random.default_rng(8)
    rows = [(i, rnd.normal(size=64).tolist(), 1) for i in range(21)] + [(99, [1.0] * 500, 1), (98, [1.0] * 500, 1)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = vectors.link_vectors(spark.createDataFrame(rows, one.schema)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=repr) == by_hand(rows, vectors.MIN_COSINE)


def test_steps_hold_each_vector_once(spark, monkeypatch):
    rnd = np.random.default_rng(9)
    rows = [(i, rnd.normal(size=64).tolist(), i % 2) for i in range(2000)]
    steps, real = [], vectors.cut_lineage
    monkeypatch.setattr(vectors, "cut_lineage", lambda df: steps.append(real(df)) or steps[-1])
    monkeypatch.setattr(vectors, "PART_ROWS", 200)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert vectors.link_vectors(table).count() == len(rows)
    written = sum(os.path.getsize(f.removeprefix("file://")) for step in steps for f in step.inputFiles())
    assert written < 2 * len(rows) * 64 * 4
