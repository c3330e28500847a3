import hashlib
from collections import Counter, defaultdict

import pytest

from syncwright.llm.equal_texts import group_equal_texts


def expected(rows, largest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        for n, doc_id in enumerate(sorted(ids, key=lambda i: i != keep)):
            out[(doc_id, keep, len(ids), n == 0, hashlib.sha256(text).digest())] += 1
    return out


@pytest.mark.parametrize("largest", [True, False])
def test_groups_of_odd_rows(spark, largest):
    rows = [(i, "Common text") for i in range(0, 3000, 3)] + [(i, "common TEXT") for i in range(1, 3000, 3)]
    rows += [(5000, "Éa"), (5001, "éa"), (5002, "ÉA"), (5003, None), (5004, ""), (None, "alone"), (None, "ALONE"), (None, "Éa")]
    rows += [(6000, "twice"), (6000, "twice"), (6000, "other"), (6001, "x" * 300_000), (6002, "X" * 300_000), (6003, "x" * 300_001)]
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "doc_id long, text string, part int, digest string")
    found = group_equal_texts(docs.repartition(7), largest).collect()
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == expected(rows, largest)


def test_empty_table(spark):
    assert group_equal_texts(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_a_common_text_is_dealt_over_tasks(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same', concat('text ', id)) AS text")
    found = group_equal_texts(docs)
    same = found.where("group_size > 1").collect()
    assert len(same) == 1334 and {r.keep_id for r in same} == {3999} and sum(r.kept for r in same) == 1
