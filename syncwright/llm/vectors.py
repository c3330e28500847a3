"""Link embeddings that are nearly the same.

Vectors of one label are dealt into packs, each a table row that holds a whole matrix.
Every two packs of a label meet once, in a nested-loop join that reads the packs where
they lie: nothing is copied for the comparison, so the disk needed grows with the input
alone. A matrix product in single precision finds the pairs that may be close enough;
those it can't tell for certain are compared in double precision.

Equal vectors are joined first and count as one with a weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.texts import read
from syncwright.operators.components import connected_components
from syncwright.operators.lookups import checked_broadcast
from syncwright.session import cut_lineage, settled

MIN_COSINE = 0.98
#: Vectors in a pack; fewer of those that are longer than ``PART_SIZE`` numbers.
PART_ROWS = 4096
PART_SIZE = 128
PAIRS_AT_ONCE = 1 << 20
PACK = "size int, part int, parts int, ids binary, weights binary, vectors binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def pack(frame: pd.DataFrame, kind: str) -> pd.DataFrame:
    """One row that holds all vectors of ``frame``, by id."""
    frame = frame.sort_values("id")
    vectors = np.stack(frame["vector"].to_list()).astype(kind)
    row = frame[["label", "size", "part", "parts"]].head(1)
    return row.assign(ids=frame["id"].to_numpy().tobytes(), weights=frame["weight"].to_numpy().tobytes(), vectors=vectors.tobytes())


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``, pair by pair; ``root`` holds the first member of each one's group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def linked_pairs(x: np.ndarray, y: np.ndarray, min_cosine: float):
    """Rows of the unit vectors ``x`` and ``y`` with a cosine of at least ``min_cosine``, some at a time."""
    # No single-precision product of unit vectors is further off than this.
    doubt = (x.shape[1] + 8) * float(np.finfo(np.float32).eps)
    single, turned = x.astype(np.float32), y.astype(np.float32).T
    step = max(1, PAIRS_AT_ONCE // len(y))
    for start in range(0, len(x), step):
        cosine = single[start : start + step] @ turned
        i, j = (cosine >= min_cosine - doubt).nonzero()
        unsure = np.flatnonzero(cosine[i, j] < min_cosine + doubt)
        i += start
        keep = np.ones(len(i), bool)
        some = max(1, PAIRS_AT_ONCE // x.shape[1])
        for s in range(0, len(unsure), some):
            u = unsure[s : s + some]
            keep[u] = (x[i[u]] * y[j[u]]).sum(axis=1) >= min_cosine
        yield i[keep], j[keep]


def compare(row, kind: str, min_cosine: float) -> pd.DataFrame:
    """Links between two packs, or inside one if the other is missing.

    Returns (id, links, other): the weight of the linked vectors, and one edge of a
    forest that links whatever the pairs link.
    """
    def unpack(ids, weights, vectors):
        return np.frombuffer(ids, np.int64), np.frombuffer(weights, np.int64), _unit(np.frombuffer(vectors, kind).reshape(-1, row.size).astype(float))

    ids, weights, x = unpack(row.ids, row.weights, row.vectors)
    alone, n = row.other_ids is None, len(ids)
    y = x
    if not alone:
        other_ids, other_weights, y = unpack(row.other_ids, row.other_weights, row.other_vectors)
        ids, weights = np.concatenate([ids, other_ids]), np.concatenate([weights, other_weights])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in linked_pairs(x, y, min_cosine):
        if alone:
            i, j = i[i < j], j[i < j]
        else:
            j = j + n
        np.add.at(links, i, weights[j])
        np.add.at(links, j, weights[i])
        merge(root, i, j)
    # Groups go by their smallest id, which may lie in either pack.
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, ids)
    told = links > 0
    return pd.DataFrame({"id": ids[told], "links": links[told], "other": lowest[root][told]})


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``min_cosine``.

    ``vectors`` has vec_id, embedding and label. Returns one row per row: vec_id,
    n_links (other rows linked directly), component_id (smallest vec_id reachable by
    links) and kept (vec_id = component_id). Rows without a label or vec_id, and vectors
    that are NULL, empty, zero or hold a NULL or non-finite number, link with nothing.
    Vectors of different lengths are never linked.
    """
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    e = F.col("embedding").cast(f"array<{kind}>")
    fit = F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = F.coalesce(fit, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    v = vectors.select("vec_id", "label", F.when(usable, e).alias("vector"))
    # Equal vectors share a digest, which is shorter to send than they are.
    v = v.withColumn("digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256)))
    fitting = v.where("vector IS NOT NULL").withColumn("size", F.size("vector"))
    members = [F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")]

    numbers = F.count(F.lit(1)) * F.greatest(F.lit(1), F.col("size") / PART_SIZE)
    parts = fitting.groupBy("label", "size").agg(F.ceil(numbers / PART_ROWS).cast("int").alias("parts"))
    dealt = fitting.groupBy("label", "size", "vector").agg(*members).join(checked_broadcast(parts), ["label", "size"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int"))
    label = f"label {vectors.schema['label'].dataType.simpleString()}"
    packs = cut_lineage(dealt.groupBy("label", "size", "part").applyInPandas(lambda frame: pack(frame, kind), f"{label}, {PACK}"))
    many = packs.where("parts > 1")
    others = many.select(*[F.col(c).alias(f"other_{c}") for c in many.columns]).hint("shuffle_replicate_nl")
    met = many.join(others, (F.col("label") == F.col("other_label")) & (F.col("size") == F.col("other_size")) & (F.col("part") < F.col("other_part")))
    met = met.unionByName(packs, allowMissingColumns=True)

    def compare_all(frames):
        for frame in frames:
            for row in frame.itertuples():
                yield compare(row, kind, min_cosine)

    sides = ["ids", "weights", "vectors"]
    found = cut_lineage(met.select("size", *sides, *[f"other_{c}" for c in sides]).mapInPandas(compare_all, "id long, links long, other long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "id"), "id")
    # Written as a table, so that Spark can split the join where one vector has very many copies.
    classes = fitting.groupBy("label", "digest").agg(*members)
    linked = cut_lineage(classes.join(links, "id", "left").select(
        F.col("label").alias("_label"), F.col("digest").alias("_digest"),
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"),
    ))
    joined = v.drop("vector").join(linked, (v["label"] == linked["_label"]) & (v["digest"] == linked["_digest"]), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return settled(spark, lambda: link_vectors(read(spark, tables_dir, "embeddings")))
