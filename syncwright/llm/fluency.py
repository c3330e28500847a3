"""Score documents with a small language model that reads from both sides.

The model predicts every word from the two words before and the two after it, with the
word itself masked; the sum of the log-probabilities says how usual a text is. Words are
hashed to a fixed number of tokens, and a token is predicted in two steps, its upper and
then its lower half, which keeps the output layer small.

The model learns from every document. Each task trains a copy on the texts it reads, and
copies are averaged by the number of words they saw; a first round over a tenth of the
documents gives the copies of the second a common start. Averages are taken part by part
and in two steps, so no task or driver ever holds more than a few copies of one part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.repeats import hashes, word_bounds
from syncwright.llm.texts import per_text, read
from syncwright.llm.word_repeats import one_line

HALF = 64  # tokens are numbered by two halves of this size
TOKENS = HALF * HALF
WIDTH = 16
AROUND = (-2, -1, 1, 2)
BATCH = 2048
RATE = 0.5
ROUNDS = (0.1, 1.0)
PARTS = 16
FAN_IN = 256
SHAPES = {"words": (len(AROUND), TOKENS + 1, WIDTH), "upper": (WIDTH, HALF), "lower": (WIDTH, HALF), "upper0": (HALF,), "lower0": (HALF, HALF)}


def fresh_model() -> np.ndarray:
    """All weights in one array: small random vectors, and zero where the output layers start from."""
    rnd = np.random.default_rng(1)
    sizes = {"words": 0.1, "upper": 0.1, "lower": 0.1}
    return np.concatenate([(rnd.normal(size=s) * sizes.get(n, 0)).ravel() for n, s in SHAPES.items()]).astype(np.float32)


def views(weights: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name], at = weights[at : at + size].reshape(shape), at + size
    return out


def tokens(text: bytes | None) -> np.ndarray:
    """Token numbers of the words, with two empty places (``TOKENS``) on either side."""
    data = np.frombuffer(one_line(text or b""), np.uint8)
    found = (hashes(data, *word_bounds(data)) >> np.uint64(52)).astype(np.int64) if len(data) else np.zeros(0, np.int64)
    return np.pad(found, 2, constant_values=TOKENS)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(m: dict, context: np.ndarray, upper: np.ndarray) -> tuple:
    """Hidden layer and the probabilities of the upper half, and of the lower half given it."""
    hidden = np.tanh(sum(m["words"][k][context[:, k]] for k in range(len(AROUND))))
    return hidden, _softmax(hidden @ m["upper"] + m["upper0"]), _softmax(hidden @ m["lower"] + m["lower0"][upper])


def contexts(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([t[2 + k : len(t) - 2 + k] for k in AROUND], axis=1), t[2 : len(t) - 2]


def _subtract(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract each row of values from a row of the table; rows may repeat."""
    places = (rows[:, None] * table.shape[1] + np.arange(table.shape[1])).ravel()
    table -= np.bincount(places, values.ravel(), table.size).reshape(table.shape).astype(np.float32)


def train(m: dict, context: np.ndarray, target: np.ndarray, rate: float = RATE) -> None:
    """One step of gradient descent."""
    upper, lower = np.divmod(target, HALF)
    hidden, p, q = predict(m, context, upper)
    rows = np.arange(len(target))
    p[rows, upper] -= 1
    q[rows, lower] -= 1
    step = np.float32(rate / len(target))
    back = (p @ m["upper"].T + q @ m["lower"].T) * (1 - hidden**2)
    m["upper"] -= step * (hidden.T @ p)
    m["lower"] -= step * (hidden.T @ q)
    m["upper0"] -= step * p.sum(axis=0)
    # A row is touched by few words of a batch, so it may move further than the shared layers.
    _subtract(m["lower0"], upper, step * HALF / 4 * q)
    for k in range(len(AROUND)):
        _subtract(m["words"][k], context[:, k], step * HALF / 4 * back)


def _average(frame: pd.DataFrame) -> pd.DataFrame:
    seen = frame["seen"].to_numpy(float)
    total = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(seen, frame["weights"]))
    return pd.DataFrame({"part": frame["part"][:1], "seen": [int(seen.sum())], "weights": [(total / seen.sum()).astype(np.float32).tobytes()]})


def _learned(docs: DataFrame, learn) -> np.ndarray | None:
    """Run ``learn`` over the texts of each task and average the arrays it returns by the
    words it saw; None if there are no words."""

    def run(batches):
        seen, made = learn(contexts(tokens(text.as_py())) for batch in batches for text in batch.column(0))
        if seen:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(PARTS), pa.int32()), "task": pa.array([TaskContext.get().partitionId()] * PARTS, pa.int32()),
                "seen": pa.array([seen] * PARTS, pa.int64()), "weights": pa.array([p.tobytes() for p in np.array_split(made, PARTS)], pa.binary()),
            })

    copies = docs.where("text IS NOT NULL").select(F.col("text").cast("binary")).mapInArrow(run, "part int, task int, seen long, weights binary")
    schema = "part int, seen long, weights binary"
    some = copies.groupBy("part", F.col("task") % FAN_IN).applyInPandas(lambda _, f: _average(f), schema)
    parts = sorted(some.groupBy("part").applyInPandas(_average, schema).collect())
    return np.concatenate([np.frombuffer(bytes(p.weights), np.float32) for p in parts]) if parts else None


def _frequencies(texts) -> tuple[int, np.ndarray]:
    counts = np.zeros(TOKENS, np.int64)
    for _, target in texts:
        counts += np.bincount(target, minlength=TOKENS)
    return int(counts.sum()), (counts / max(1, counts.sum())).astype(np.float32)


def _trained(texts, start: np.ndarray) -> tuple[int, np.ndarray]:
    copy, seen, kept, size = start.copy(), 0, [], 0
    m = views(copy)

    def use():
        context, target = (np.concatenate(x) for x in zip(*kept))
        order = np.random.default_rng(seen).permutation(len(target))
        for i in range(0, len(order), BATCH):
            train(m, context[order[i : i + BATCH]], target[order[i : i + BATCH]])

    for text in texts:
        kept.append(text)
        size += len(text[1])
        if size >= 32 * BATCH:
            use()
            seen, kept, size = seen + size, [], 0
    if size:
        use()
    return seen + size, copy


def fit_model(docs: DataFrame, rounds=ROUNDS) -> np.ndarray:
    """Weights learned from the texts of ``docs`` (doc_id, text); NULL texts teach nothing.

    The output layers start from how often each token occurs in the whole corpus.
    """
    weights = fresh_model()
    often = _learned(docs, _frequencies)
    if often is None:
        return weights
    often = (often + 1e-7).reshape(HALF, HALF)
    views(weights)["upper0"][:] = np.log(often.sum(axis=1))
    views(weights)["lower0"][:] = np.log(often / often.sum(axis=1, keepdims=True))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("round")), 11) / float(2**53)
    below = 0.0
    for upto in rounds:
        share = docs.where((place >= below) & (place < upto))
        trained = _learned(share, lambda texts, start=weights: _trained(texts, start))
        weights, below = weights if trained is None else trained, upto
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """Returns the columns ``keep`` of ``docs``, all by default, in a struct ``row``, with n_words and log_probability,
    the sum over all words of the natural logarithm; 0 for a text without words."""

    def make():
        m = views(weights)

        def one(text):
            context, target = contexts(tokens(text))
            total = 0.0
            for i in range(0, len(target), BATCH):
                upper, lower = np.divmod(target[i : i + BATCH], HALF)
                _, p, q = predict(m, context[i : i + BATCH], upper)
                rows = np.arange(len(upper))
                total += float(np.log(np.maximum(p[rows, upper] * q[rows, lower], 1e-30)).sum())
            return len(target), total

        return one

    return per_text(docs, make, "n_words long, log_probability double", keep=keep)


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the text of each document is in its corpus."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, fit_model(docs), ["doc_id"]).select(
        "row.doc_id", "n_words", "log_probability", F.try_divide("log_probability", "n_words").alias("per_word")
    )
