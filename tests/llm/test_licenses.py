"""License search against a plain search word by word."""

import re

from syncwright.llm.licenses import CONTAINMENT, NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text):
    w = words(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    shares = {}
    for label, notice in NOTICES:
        n, length = set(words(notice)), len(words(notice))
        lines = [words(line) for line in (text or "").split("\n")]
        passages = [w[i : i + length] for i in range(max(1, len(w) - length + 1))]
        for part in [line for line in lines if len(line) <= 2 * length] + passages:
            if (share := len(n & set(part)) / len(n)) >= CONTAINMENT:
                shares[label] = max(share, shares.get(label, 0))
    base = sorted({x for _, x in places})
    at = [i for i, _ in places]
    score = 1.0 if base else max(shares.values(), default=0.0)
    return len(w), len(at), min(at, default=None), max(at, default=None), base, sorted({*base, *shares}), round(score, 9)


def test_equals_search_by_hand(spark):
    texts = [n for _, n in NOTICES] + [
        None, "", " \n ", "Under the MIT-License. under The mit license", "cc by nc cc by nc\ncc-by-nc", "xcc by nc", "cc by ncé",
        "thunder the mit license", "apache license, version 2.0 and apache license version 20", "É under the MIT\n\nlicense é",
        "public general gnu the under licensed is version 3 this", "the license under this license version", "of the " * 5000 + "cc by nc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "\U0001F600" * 6 + " x y z under the mit license", "é\U0001F600 cc by nc \U0001F600 cc by nc",
        "The band released its album under the old name. Later he lost his driver license.",
        "On " + "a long way " * 20 + "this was released under the MIT license and " + "so on " * 20,
        "By obtaining this software any person is hereby granted permission, free of charge, to copy associated documentation files and of",
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, has string, score int")
    got = find_licenses(docs).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        made = (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, round(r.score, 9))
        assert made == by_hand(texts[r.row.doc_id]), texts[r.row.doc_id]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_notices_that_run_over_lines(spark):
    # Made up for the test from the usual layouts of license texts.
    texts = {
        "mit": "Copyright (c) the authors\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\nin the Software without restriction',
        "bsd": "All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code",
        "gpl-3": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "": "Permission is granted to any person\n" + "and so on with other things\n" * 9 + "free of charge, hereby obtaining a copy of this software\n"
        + "and so on with other things\n" * 9 + "and associated documentation files",
    }
    docs = spark.createDataFrame([(label, t) for label, t in texts.items()], "doc_id string, text string")
    assert {r.row.doc_id: ",".join(r.labels) for r in find_licenses(docs).collect()} == {label: label for label in texts}
