"""Tell the language of documents.

A text becomes a vector of its letter trigrams, weighted by how rare they are
(TF-IDF) and normalised. The labelled documents of each language are grouped into a
few clusters, since one language has several kinds of text, and a new text gets the
language of the nearest centroid by cosine. A text too far from all of them is
rejected. How far is too far is learned for each language from its labelled documents,
each compared with centroids made without it; and for texts of each size, from pieces
of these documents, since a short text lies farther from every centroid.

The centroids are fitted on a bounded sample, ``per_language`` labelled documents of
each language, picked by a hash of the id. Every document is then judged in the task
that reads it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.texts import per_text, read
from syncwright.session import cut_lineage

FEATURES = 4096
PER_LANGUAGE = 500
CLUSTERS = 4
FOLDS = 5
#: Letters of the pieces that labelled documents are cut into, and classes of texts by distinct trigrams.
PIECES = [32, 64, 128, 256, 512, 1024, 2048]
KINDS = FEATURES.bit_length() + 1
#: A text is rejected below MARGIN times the score that all but LOWEST of the labelled documents reach.
LOWEST = 0.01
MARGIN = 0.8
#: The bound where no labelled document tells one.
MIN_COSINE = 0.05
UNKNOWN = "und"

#: Lower-cases A-Z; other ASCII characters are spaces, those beyond ASCII stay.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    left = text.translate(_LETTERS).split()
    return any(w[0] < 128 for w in left) or any(c.isalpha() for c in b" ".join(left).decode("utf-8", "ignore"))


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the letter trigrams, hashed to ``FEATURES`` places, damped by the square root."""
    t = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(t) < 3:
        return np.zeros(FEATURES, np.float32)
    h = (t[:-2] * np.uint32(0x9E3779B1) + t[1:-1] * np.uint32(0x85EBCA77) + t[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    return np.sqrt(np.bincount(h, minlength=FEATURES)).astype(np.float32)


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far apart."""
    chosen = [0]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([_unit(vectors[nearest == i].sum(axis=0)) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def _kind(counts: np.ndarray) -> int:
    """Class of a text by its distinct trigrams; one that only repeats a word counts as short."""
    return int(np.count_nonzero(counts)).bit_length()


def fit_bounds(sample: DataFrame, idf: np.ndarray, folds: dict) -> dict:
    """Lowest score to accept, for each language a list by the class of the text.

    ``folds`` has the centroids of a language made without the documents of a fold, by
    (language, fold); ``sample`` has text, lang and fold. Each document counts with the
    lowest score of its pieces of each class.
    """
    weighted = {k: (c * idf).T.copy() for k, c in folds.items()}

    def make():
        def one(text, lang, fold):
            own, lowest = weighted.get((lang, fold)), [None] * KINDS
            if own is None or not has_letter(text):
                return (lowest,)
            letters = b" ".join(text.translate(_LETTERS).split())
            for size in PIECES:
                for at in range(0, len(letters) - size + 1, size):
                    counts = trigram_counts(letters[at : at + size])
                    score, kind = float((counts @ own).max() / np.linalg.norm(counts * idf)), _kind(counts)
                    lowest[kind] = score if lowest[kind] is None else min(score, lowest[kind])
            return (lowest,)

        return one

    found = per_text(sample, make, "lowest array<double>", "lang", "fold", keep=["lang"]).select("row.lang", "lowest").collect()
    bounds = {}
    for lang in {r.lang for r in found}:
        bound = [MIN_COSINE]
        for scores in zip(*(r.lowest for r in found if r.lang == lang)):
            known = [x for x in scores if x is not None]
            # Without labelled texts of a class the bound of the class before holds.
            bound.append(max(MIN_COSINE, MARGIN * float(np.quantile(known, LOWEST))) if known else bound[-1])
        bounds[lang] = bound[1:]
    return bounds


def fit_centroids(labelled: DataFrame, per_language: int = PER_LANGUAGE, clusters: int = CLUSTERS) -> tuple:
    """(languages, idf, centroids, bounds) from documents with doc_id, text and lang.

    Uses about ``per_language`` documents of each language; NULL languages and texts
    without a letter teach nothing.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count"))
    # One row per language; documents are picked by hash, so reruns pick the same ones.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / float(2**53)
    sample = known.join(F.broadcast(counts), "lang").where(place < F.col("share"))
    # Copies of a text are in one fold.
    sample = cut_lineage(sample.select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")))

    def make():
        return lambda text: (trigram_counts(text).astype(np.float16).tobytes() if has_letter(text) else None,)

    rows = per_text(sample, make, "vector binary", keep=["lang", "fold"]).where("vector IS NOT NULL").select("row.*", "vector").collect()
    if not rows:
        return [], np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), {}
    lang, fold = np.array([r.lang for r in rows]), np.array([r.fold for r in rows])
    vectors = np.stack([np.frombuffer(bytes(r.vector), np.float16) for r in rows]).astype(np.float32)
    order = np.lexsort([*vectors[:, :8].T, lang])
    lang, fold, vectors = lang[order], fold[order], vectors[order]
    idf = np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(vectors * idf)
    names, centroids, folds = [], [], {}
    for name in np.unique(lang):
        found = cluster(vectors[lang == name], clusters)
        names += [str(name)] * len(found)
        centroids.append(found)
        for i in np.unique(fold[lang == name]):
            others = vectors[(lang == name) & (fold != i)]
            if len(others):
                folds[str(name), int(i)] = cluster(others, clusters)
    return names, idf, np.concatenate(centroids), fit_bounds(sample, idf, folds)


def predict_languages(docs: DataFrame, model: tuple) -> DataFrame:
    """Judge every text. Returns the columns of ``docs`` in a struct ``row``, with
    lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected.

    ``und`` stands for a NULL text or one without a letter, which is rejected like a
    text whose score is below the bound of the language for texts of its size. Only ``text`` is
    looked at.
    """
    names, idf, centroids, bounds = model
    weighted = (centroids * idf).T.copy()

    def make():
        def one(text):
            if not names or not has_letter(text):
                return UNKNOWN, 0.0, True
            counts = trigram_counts(text)
            scores = counts @ weighted / max(float(np.linalg.norm(counts * idf)), 1e-12)
            best = int(scores.argmax())
            score = min(1.0, max(0.0, float(scores[best])))
            return names[best], score, score < bounds[names[best]][_kind(counts)]

        return one

    return per_text(docs, make, "lang_pred string, score double, rejected boolean")


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, by the CRC-32 of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = fit_centroids(docs.where("doc_id IS NOT NULL").where(~held_out("doc_id")))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "rejected")
