"""Find license notices in documents.

Two searches run over the whole text. Fixed phrases are counted wherever their
words stand one after the other. Known notices are found by an exact set-similarity
join between the lines of a text and the notices: a line matches when it holds at
least a given share of a notice's distinct words and is not much longer. Words are put in order of how many
documents hold them, rarest first. A line that reaches the share must hold one of the
rarest words of the notice (prefix), must have enough words (length), and must still
be able to reach it behind the first word in common (position); only lines that pass
all three are compared in full.

A notice may also run over several lines or stand within a long one. So passages of as many
words as the notice has are compared too, wherever lines break, around each of the notice's
rarest words.

The notices are a short list and travel with the query, so each document is judged
where it is read and nothing is shuffled but the word counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.texts import PLAIN_WORD, count_words, plain_words, read

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual wordings of license notices, with the label of the license.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
CONTAINMENT = 0.8
#: A line counts as a whole up to so many times a notice's words; in longer ones they may be scattered.
LINE_LENGTHS = 2

_WORD = PLAIN_WORD[:-1]
_GAP = _WORD.replace("[^", "[")


def _any_phrase(phrases) -> str:
    """Pattern of any of the phrases: its words, whatever stands between words, no longer words at its ends."""
    return rf"(?i)(?<!{_WORD})(?:" + "|".join(f"{_GAP}+".join(p.split()) for p in phrases) + rf")(?!{_WORD})"


def _line_words(line: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(PLAIN_WORD), F.lit(0)))


def notice_words(docs: DataFrame, notices) -> list[str]:
    """Words of the notices, those that the fewest documents hold first."""
    words = sorted({w.decode() for _, text in notices for w in plain_words(text.encode())})
    held = F.array_intersect(F.split(F.lower("text"), _GAP + "+"), F.array(*map(F.lit, words)))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Add to each document what its text says about licenses.

    Returns the columns of ``docs`` in a struct ``row``, with n_words; n_base, the
    number of places with a phrase; first_word and last_word, the smallest and largest
    word number where one starts (NULL without any); base_labels, the sorted labels of
    the phrases; matches, the distinct (label, share) of notices found; labels, those of phrases
    and notices; and score, the largest share found, 1 for a phrase. A NULL text is empty.
    """
    order = notice_words(docs, notices)
    rank = {w: i for i, w in enumerate(order)}
    known = []
    for label, text in notices:
        words = sorted({w.decode() for w in plain_words(text.encode())}, key=rank.get)
        need = math.ceil(containment * len(words) - 1e-9)
        known.append((label, words, need, words[: len(words) - need + 1]))
    lengths = [len(plain_words(text.encode())) for _, text in notices]
    rare = sorted({w for _, _, _, prefix in known for w in prefix}, key=rank.get)

    text = F.coalesce("row.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_any_phrase(rare)))
    # The words of a line that occur in notices, rarest first, and the number of all its words.
    word_sets = F.transform(
        lines, lambda x: F.struct(F.array_intersect(F.lit(order), _line_words(x)).alias("held"), count_words(x, PLAIN_WORD).alias("n"))
    )

    def share(held: Column, words: list[str], need: int, prefix: list[str]) -> Column:
        """Share of a notice's words in a line, 0 where a filter rules the notice out."""
        first = F.get(F.array_intersect(F.lit(prefix), held), F.lit(0))
        left = F.size(held) - F.array_position(held, first) + 1
        possible = (F.size(held) >= need) & first.isNotNull() & (left >= need)
        return F.when(possible, F.size(F.array_intersect(held, F.lit(words))) / len(words)).otherwise(0.0)

    def found(line: Column) -> Column:
        shares = [F.when(line["n"] <= LINE_LENGTHS * n, share(line["held"], *of)).otherwise(0.0) for n, (_, *of) in zip(lengths, known)]
        return F.array(*[F.struct(F.lit(label).alias("label"), x.alias("share")) for x, (label, *_) in zip(shares, known)])

    def passage_share(all_words: Column, length: int, words: list[str], need: int, prefix: list[str]) -> Column:
        """Largest share of a notice's words in ``length`` words that follow each other."""
        held = lambda passage: F.size(F.array_intersect(passage, F.lit(words)))
        places = F.filter(F.transform(all_words, lambda w, i: F.when(w.isin(prefix), i)), lambda i: i.isNotNull())
        around = F.transform(places, lambda i: F.slice(all_words, F.greatest(i - length + 2, F.lit(1)), F.lit(2 * length - 1)))
        around = F.filter(around, lambda part: held(part) >= need)
        starts = lambda part: F.sequence(F.lit(1), F.greatest(F.size(part) - length + 1, F.lit(1)))
        best = F.transform(around, lambda part: F.array_max(F.transform(starts(part), lambda i: held(F.slice(part, i, F.lit(length))))))
        return F.coalesce(F.array_max(best), F.lit(0)) / len(words)

    def found_in_passages(all_words: Column) -> Column:
        # Most notices are ruled out by the words of the whole text.
        def one(held: Column) -> Column:
            shares = [F.when(share(held, *of) > 0, passage_share(all_words, n, *of)).otherwise(0.0) for n, (_, *of) in zip(lengths, known)]
            return F.array(*[F.struct(F.lit(label).alias("label"), x.alias("share")) for x, (label, *_) in zip(shares, known)])

        return F.flatten(F.transform(F.array(F.array_intersect(F.lit(order), all_words)), one))

    texts = F.when(text.rlike(_any_phrase(rare)), F.array(F.regexp_extract_all(F.lower(text), F.lit(PLAIN_WORD), F.lit(0)))).otherwise(F.array().cast("array<array<string>>"))
    in_lines, in_passages = F.flatten(F.transform(word_sets, found)), F.flatten(F.transform(texts, found_in_passages))
    matches = F.filter(F.array_union(in_lines, in_passages), lambda m: m["share"] >= containment - 1e-9)
    before_first = F.regexp_extract(text, "(?s)^(.*?)" + _any_phrase(phrases), 1)
    before_last = F.regexp_extract(text, "(?s)^(.*)" + _any_phrase(phrases), 1)
    by_label = {label: [p for p in phrases if phrases[p] == label] for label in phrases.values()}
    labels = F.array_compact(F.array(*[F.when(text.rlike(_any_phrase(p)), label) for label, p in sorted(by_label.items())]))
    places = sum((F.regexp_count(text, F.lit(_any_phrase([p]))) for p in phrases), F.lit(0))
    r = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    r = r.withColumn("has", text.rlike(_any_phrase(phrases)))
    return r.select(
        "row",
        count_words(text, PLAIN_WORD).alias("n_words"),
        F.when(F.col("has"), places).otherwise(0).cast("long").alias("n_base"),
        F.when(F.col("has"), count_words(before_first, PLAIN_WORD)).alias("first_word"),
        F.when(F.col("has"), count_words(before_last, PLAIN_WORD)).alias("last_word"),
        F.when(F.col("has"), labels).otherwise(F.array().cast("array<string>")).alias("base_labels"),
        matches.alias("matches"),
    ).withColumn(
        "labels", F.array_sort(F.array_union("base_labels", F.transform("matches", lambda m: m["label"])))
    ).withColumn(
        "score", F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)))
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select(
        "row.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
