"""Find passages that repeat back to back, such as a line said over and over, exactly.

A run is a stretch of words that repeats itself every ``period`` words, at least twice,
and that no neighbouring word carries on. Each text is examined on its own, by a suffix
array over its words:

* Suffixes are sorted by doubling: ranks of 1, 2, 4, ... words. The same ranks tell how
  many words two suffixes share.
* Where a passage of d words stands twice in a row and the word after it breaks the
  repetition, the suffixes at its start and d words on share exactly d words. They meet
  in an interval of the suffix array whose suffixes share d words and lie on different
  sides of a place where neighbours share no more. So at each such place every suffix of
  the smaller side looks d words ahead and back for a partner on the other side.
* A square found so is the end of its run; moving it back word by word, while the words
  d apart agree, gives the start. Squares of several periods that end together and belong
  to one run are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.texts import per_text

#: Words a run has at least.
SHORTEST_RUN = 12


def _longer_ranks(rank: np.ndarray, width: int) -> np.ndarray:
    """Ranks of twice as many words from the ranks of ``width`` words."""
    after = np.zeros(len(rank), np.int64)
    after[:-width] = rank[width:] + 1
    return np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]


def _shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes a and b share; ``ranks[k]`` ranks 2**k words."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        at, other = a + shared, b + shared
        inside = np.maximum(at, other) < len(ranks[k])
        same = np.zeros(len(a), bool)
        same[inside] = ranks[k][at[inside]] == ranks[k][other[inside]]
        shared += same.astype(np.int64) << k
    return shared


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place between neighbours of the suffix array, the first and last suffix of
    the interval in which no two neighbours share fewer words."""
    n = len(shared)
    first, last, open_places = np.zeros(n, np.int64), np.full(n, n, np.int64), []
    for k, words in enumerate(shared.tolist()):
        while open_places and open_places[-1][1] > words:
            last[open_places.pop()[0]] = k
        first[k] = open_places[-1][0] + 1 if open_places else 0
        open_places.append((k, words))
    return first, last


def _squares(ranks: list[np.ndarray], repeated: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(end, period) of squares of ``least`` words or more that the next word breaks."""
    n = len(ranks[0])
    order = repeated[np.argsort(ranks[-1][repeated])]
    place = np.full(2 * n, -1, np.int64)
    place[order] = np.arange(len(order))
    shared = _shared_words(ranks, order[:-1], order[1:])
    first, last = _sides(shared)
    split = np.flatnonzero((shared >= least) & (2 * shared <= n))
    first, last, depth = first[split], last[split], shared[split]
    left = split + 1 - first <= last - split
    start, stop = np.where(left, first, split + 1), np.where(left, split + 1, last + 1)
    size = stop - start
    node = np.repeat(np.arange(len(split)), size)
    at = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + start[node]
    suffix, words = order[at], depth[node]
    found = []
    for square, partner in ((suffix, suffix + words), (suffix - words, suffix - words)):
        other = np.where(partner >= 0, place[partner], -1)
        meets = (other >= first[node]) & (other <= last[node]) & ((other < start[node]) | (other >= stop[node]))
        found.append(np.stack([square[meets] + 2 * words[meets], words[meets]]))
    ends, periods = np.unique(np.concatenate(found, axis=1), axis=1)
    return list(zip(ends.tolist(), periods.tolist()))


def _run_start(words: np.ndarray, start: int, period: int) -> int:
    """Move ``start`` back while the word before it equals the word ``period`` further on."""
    step = 16
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of ``shortest`` words or more, by start
    and period; ``words`` holds a small number for each word.

    A run of at least ``shortest`` words repeats a passage of more than a quarter of that
    many, its period or a multiple of it, so shorter shared passages are not looked at.
    """
    least = max(1, shortest // 4 + 1)
    if len(words) < shortest:
        return []
    ranks, repeated = [words.astype(np.int64)], None
    while (often := np.bincount(ranks[-1])[ranks[-1]] > 1).any():
        if repeated is None and 1 << len(ranks) > least:
            repeated = np.flatnonzero(often)
        ranks.append(_longer_ranks(ranks[-1], 1 << (len(ranks) - 1)))
    if repeated is None:
        return []
    runs: dict[int, list[tuple[int, int]]] = {}
    for end, period in _squares(ranks, repeated, least):
        known = runs.setdefault(end, [])
        if any(period % q == 0 and end - 2 * period >= start for start, q in known):
            continue
        start = _run_start(words, end - 2 * period, period)
        shorter = (q for q in range(1, min(least, period)) if period % q == 0 and (words[start : end - q] == words[start + q : end]).all())
        known.append((start, next(shorter, period)))
    return sorted((s, end - s, q) for end, known in runs.items() for s, q in known if end - s >= shortest)


def repeated_words(text: bytes | None, shortest: int = SHORTEST_RUN) -> tuple[int, list, bytes]:
    """Number of words of a text, its runs, and the text with each run said once."""
    words = text.split() if text else []
    number: dict[bytes, int] = {}
    found = periodic_runs(np.array([number.setdefault(w, len(number)) for w in words], np.int64), shortest)
    again = np.zeros(len(words), bool)
    for start, length, period in found:
        again[start + period : start + length] = True
    kept = [words[i] for i in np.flatnonzero(~again)] if found else words
    return len(words), [{"start": s, "length": n, "period": p} for s, n, p in found], b" ".join(kept)


def find_repeated_words(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Runs of each document's text, of at least ``shortest`` words.

    Returns ``row`` (the columns of ``docs``), ``n_words``, ``runs`` (structs of start,
    length and period in words, by start and period) and ``collapsed``, the text's words
    without those that only repeat a run, joined by one space. NULL and blank texts have no
    words, no runs and an empty ``collapsed``. Rows are never compared with each other, so
    repeated rows each give their own result; an empty table gives an empty result.
    """
    schema = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = per_text(docs, lambda: lambda text: repeated_words(text, shortest), schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the text
    without repetition. Ties for the longest go to the smallest start, then period."""
    found = find_repeated_words(docs)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS before, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
