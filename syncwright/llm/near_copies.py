"""Group documents whose word shingles nearly agree, through R-trees of count vectors.

The shingles of a document are hashed into groups; the number in each group is a point
whose coordinates bound the overlap of two documents from above, by the sum of the smaller
ones. An R-tree over such points leaves out whole boxes of documents at once, by the same
sum over their upper corners.

One tree over a corpus would prune little: in so many dimensions boxes of unrelated texts
overlap. So each tree holds a page of documents that share one of their rarest shingles: of
two similar documents, the few shingles of each that come first in a common order must
meet. The order is by how often shingles occur in the corpus, counted in a table of fixed
size, so passages that very many documents share open no pages. Any order gives the same
groups; a good one only saves comparisons.

Documents with the same shingles are one entry. The entries of a page lie in blocks of
bounded size, each with its own tree, so a large page is spread over many tasks. First each
entry is compared with one of a few leaders of its page, which joins most groups of copies; then the trees of each page that still holds several groups are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.texts import mixed, per_text, read
from syncwright.llm.repeats import hashes, word_bounds
from syncwright.operators.components import connected_components
from syncwright.session import cut_lineage, settled

WORDS = 4
PERCENT = 85
COORDINATES = 128
LEADERS = 32
#: Entries in a block, about, and in a leaf of its tree.
BLOCK = 1024
LEAF = 16
#: Pairs that a task holds back to tell each once.
HELD_PAIRS = 1 << 20
#: The table of counts has 2**COUNTER_BITS places, sent in PARTS; one task adds up FAN_IN of them.
COUNTER_BITS = 20
PARTS = 16
FAN_IN = 64


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles; a shorter text is one shingle."""
    found = text.lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b"\n".join(found) + b"\n", np.uint8)
    start, end = word_bounds(data)
    last = min(words, len(found)) - 1
    return np.unique(hashes(data, start[: len(start) - last], end[last:]))


def _places(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur, as a power of 2**0.25, by the upper bits of their fingerprints.

    Each task counts the texts it reads; the counts are added up part by part, in two steps.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[_places(shingles(text.as_py(), words))] += 1
        task = TaskContext.get().partitionId()
        for part, c in enumerate(np.split(counts, PARTS)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "task": pa.array([task], pa.int32()), "counts": [pa.compress(c.tobytes(), "zstd", asbytes=True)]})

    size = 8 * (1 << COUNTER_BITS) // PARTS

    def add(f: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(pa.decompress(c, size, "zstd", asbytes=True), np.int64) for c in f["counts"])
        return pd.DataFrame({"part": f["part"][:1], "counts": [pa.compress(total.tobytes(), "zstd", asbytes=True)]})

    schema = "part int, counts binary"
    counted = docs.where("text IS NOT NULL").select(F.col("text").cast("binary")).mapInArrow(count, "part int, task int, counts binary")
    some = counted.groupBy("part", F.col("task") % FAN_IN).applyInPandas(lambda _, f: add(f), schema)
    often = np.zeros(1 << COUNTER_BITS, np.uint8)
    for r in some.groupBy("part").applyInPandas(add, schema).collect():
        total = np.frombuffer(pa.decompress(bytes(r.counts), size, "zstd", asbytes=True), np.int64)
        np.split(often, PARTS)[r.part][:] = 4 * np.log2(1 + total)
    return often


def page_keys(s: np.ndarray, percent: int, often: np.ndarray) -> np.ndarray:
    """Keys of the index pages of a set: two different sets at least ``percent`` alike share one.

    Such sets share at least that part of each, so each may leave out all but as many
    shingles as the other can lack, and one more, in an order common to all sets.
    """
    if 100 * len(s) < percent * (len(s) + 1):  # no other set is that much alike
        return s[:0]
    return s[np.argsort(often[_places(s)], kind="stable")[: len(s) * (100 - percent) // 100 + 1]]


def _set_id(s: np.ndarray) -> int:
    return int(mixed(np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s))]))[:1].view(np.int64)[0])


def _possible(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these summed sizes can be ``percent`` alike if they share at most so many shingles."""
    return (100 + percent) * shared >= percent * sizes


def _overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sums of the smaller coordinates, along the last axis."""
    low = np.minimum(x, y, order="C")
    if low.dtype != np.uint8:
        return low.sum(-1, dtype=np.int64)
    # Eight counts of a byte are added at a time, as four sums of 16 bits in a word.
    words, bytes_ = low.view(np.uint64), np.uint64(0x00FF00FF00FF00FF)
    sums = ((words & bytes_) + ((words >> np.uint64(8)) & bytes_)).sum(-1)
    return ((sums * np.uint64(0x0001000100010001)) >> np.uint64(48)).astype(np.int64)


class Tree:
    """R-tree of one block: ``points`` are counts by group of shingles, ``sizes`` their sums.

    It is loaded by halving each node along its widest coordinate. Level d has 2**d nodes;
    of each the largest counts and the smallest size are kept, all that the bound needs.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(len(points) / LEAF)))
        # Places left over hold a point that is never close to another.
        self.points = np.concatenate([points, np.zeros_like(points[:1])])
        self.sizes = np.append(sizes.astype(np.int64), 1 << 40)
        order = np.minimum(np.arange(LEAF << self.depth), len(points))
        for d in range(self.depth):
            nodes = order.reshape(1 << d, -1)
            inside = self.points[nodes]
            widest = (inside.max(1) - inside.min(1)).argmax(1)
            along = np.take_along_axis(inside, widest[:, None, None], 2)[..., 0]
            order = np.take_along_axis(nodes, along.argsort(1, kind="stable"), 1)
        self.leaves = order.reshape(-1, LEAF)
        levels = [order.reshape(1 << d, -1) for d in range(self.depth + 1)]
        self.corners = [self.points[nodes].max(1) for nodes in levels]
        self.least = [self.sizes[nodes].min(1) for nodes in levels]


def close_points(x: Tree, y: Tree, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in x, in y) of all points whose bound allows sets ``percent`` alike."""
    i = j = np.zeros(1, np.int64)
    for step in range(max(x.depth, y.depth) + 1):
        dx, dy = min(step, x.depth), min(step, y.depth)
        shared = _overlap(x.corners[dx][i], y.corners[dy][j])
        open_ = _possible(shared, x.least[dx][i] + y.least[dy][j], percent)
        i, j = i[open_], j[open_]
        if step < x.depth:
            i, j = np.concatenate([2 * i, 2 * i + 1]), np.tile(j, 2)
        if step < y.depth:
            i, j = np.tile(i, 2), np.concatenate([2 * j, 2 * j + 1])
    found = [(i[:0], j[:0])]
    for at in range(0, len(i), 128):  # leaves at a time, for memory
        a, b = x.leaves[i[at : at + 128]], y.leaves[j[at : at + 128]]
        shared = _overlap(x.points[a][:, :, None], y.points[b][:, None])
        pair, p, q = np.nonzero(_possible(shared, x.sizes[a][:, :, None] + y.sizes[b][:, None], percent))
        found.append((a[pair, p], b[pair, q]))
    return tuple(np.concatenate(side) for side in zip(*found))


def follow(entries: np.ndarray, points: np.ndarray, sizes: np.ndarray, leaders: tuple, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an entry and the first leader that its bound allows a link with. A leader
    takes one before itself, so no pair comes twice."""
    names, their_points, their_sizes = leaders
    fit = _possible(_overlap(points[:, None], their_points[None]), sizes[:, None] + their_sizes, percent)
    fit &= ~np.maximum.accumulate(entries[:, None] == names, 1)
    some = fit.any(1)
    return entries[some], names[fit.argmax(1)[some]]


def _without_repeated_pages(members: DataFrame) -> DataFrame:
    """Members (page, n, entry) of one page for each set of entries.

    Near copies share most of their rare shingles, so the same entries meet on many pages.
    """
    inside = [F.count(F.lit(1)), F.min("entry"), F.max("entry"), F.bit_xor(F.xxhash64("entry"))]
    pages = members.groupBy("page").agg(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(inside)]).alias("inside"))
    one = pages.groupBy("inside").agg(F.min("page").alias("page"))
    return cut_lineage(members.join(cut_lineage(one.select("page")), "page"))


def _blocks(members: DataFrame, points: DataFrame) -> DataFrame:
    """Entries (page, own, n, entry, component) of each page in blocks of bounded size, by entry.

    ``n`` is at least the number of rows with the same page and ``own``.
    """
    part = F.pmod(F.xxhash64("entry"), F.ceil(F.col("n") / BLOCK)).alias("part")
    row = F.struct("entry", "component", "size", "point")
    rows = members.join(points, "entry").groupBy("page", "own", part).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return rows.select("page", "own", "part", F.xxhash64("page", "own", "part").alias("block"), "rows.entry", "rows.component", "rows.size", "rows.point")


def _matrix(points: np.ndarray) -> np.ndarray:
    """Points as rows; their counts take one byte or four, see ``packed_point``."""
    return np.stack([np.frombuffer(p, f"<u{len(p) // COORDINATES}") for p in points])


def packed_point(s: np.ndarray) -> bytes:
    counts = np.bincount((s & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)
    return counts.astype("u1" if counts.max() < 256 else "<u4").tobytes()


def _each_once(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The pairs a task finds, mostly once each: similar documents meet on many pages."""
    pairs, n = [np.zeros((0, 2), np.int64)], 0

    def distinct() -> pd.DataFrame:
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"]).drop_duplicates()

    for a, b in found:
        if len(a):
            pairs.append(np.column_stack([np.minimum(a, b), np.maximum(a, b)]))
            n += len(a)
        if n >= HELD_PAIRS:
            once = distinct()
            if 2 * len(once) > HELD_PAIRS:
                yield once
                once = once[:0]
            pairs, n = [once.to_numpy()], len(once)
    yield distinct()


def _led(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Each entry with a leader of its page. Leaders are the smallest entries of the page, or
    of one block if it has several, so that the pages of a group mostly agree on them."""
    columns = ["entry", "size", "point"]
    leaders = [F.slice(c, 1, LEADERS).alias(f"{c}_l") for c in columns]
    small = _blocks(members.where(F.col("n") <= BLOCK), points).select(*columns, *leaders)
    large = cut_lineage(_blocks(members.where(F.col("n") > BLOCK), points))
    first = large.groupBy("page").agg(F.min(F.struct("part", *leaders)).alias("l"))
    large = large.join(first, "page").select(*columns, *[f"l.{c}_l" for c in columns])

    def compare(frames):
        for f in frames:
            for e, s, p, le, ls, lp in zip(*(f[c] for c in f)):
                yield follow(e, _matrix(p), s, (le, _matrix(lp), ls), percent)

    return small.unionByName(large).mapInPandas(lambda frames: _each_once(compare(frames)), "a long, b long")


def _joined(blocks: DataFrame, percent: int) -> DataFrame:
    """Entries of one page and different components that are close by their points."""
    key = blocks.select("page", "own", "block")
    other = key.withColumnsRenamed({"own": "own_b", "block": "block_b"})
    # Blocks are paired by name first, so those of a large page meet in many tasks.
    met = key.join(other, "page").where("block <= block_b AND (own IS NULL OR NOT own <=> own_b)").select("block", "block_b")
    columns = ["entry", "component", "size", "point"]
    side_b = blocks.select(F.col("block").alias("block_b"), *[F.col(c).alias(f"{c}_b") for c in columns])
    both = met.join(blocks.select("block", *columns), "block").join(side_b, "block_b").select(*columns, *[f"{c}_b" for c in columns])

    def compare(frames):
        for f in frames:
            for e, c, s, p, e_b, c_b, s_b, p_b in zip(*(f[c] for c in f)):
                i, j = close_points(Tree(_matrix(p), s), Tree(_matrix(p_b), s_b), percent)
                apart = c[i] != c_b[j]
                yield e[i[apart]], e_b[j[apart]]

    return both.mapInPandas(lambda frames: _each_once(compare(frames)), "a long, b long")


def _verified(pairs: DataFrame, entries: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b), in either order, whose sets are at least ``percent`` alike."""
    pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("entry"))
    both = sides.join(entries.select("entry", "text"), "entry").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))

    def compare(frames):
        @lru_cache(256)  # a document mostly has several candidates
        def unpacked(t: bytes) -> np.ndarray:
            return shingles(pa.decompress(t[8:], int.from_bytes(t[:8], "little"), "zstd", asbytes=True), words)

        for f in frames:
            alike = []
            for texts in f["texts"]:
                x, y = (unpacked(bytes(t)) for t in texts)
                same = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * same >= percent * (len(x) + len(y) - same))
            yield f.loc[np.array(alike, bool), ["a", "b"]]

    return both.mapInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths, directly or through others.

    ``docs`` has doc_id and text; A-Z are lower-cased and words stand between ASCII white
    space. Returns one row per row: doc_id, n_shingles and component_id, the smallest
    doc_id of the group. A text without words is linked with nothing, and neither is a row
    without a doc_id.
    """
    return settled(docs.sparkSession, lambda: _grouped(docs.select("doc_id", "text"), words, percent))


def _grouped(d: DataFrame, words: int, percent: int) -> DataFrame:
    often = count_shingles(d, words)

    def index():
        def one(text, indexed):
            s = shingles(text, words)
            return len(s), _set_id(s), page_keys(s, percent, often).view(np.int64) if indexed else []

        return one

    def enter():
        def one(text):
            s = shingles(text, words)
            return len(s), packed_point(s), len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)

        return one

    asked = d.withColumn("indexed", F.col("doc_id").isNotNull())
    sets = cut_lineage(per_text(asked, index, "size long, entry long, pages array<long>", "indexed", keep=["doc_id"]).select("row.doc_id", "size", "entry", "pages"))
    holders = cut_lineage(sets.where("size > 0 AND doc_id IS NOT NULL").groupBy("entry").agg(F.min("doc_id").alias("doc_id")))

    on_page = sets.select("entry", F.explode("pages").alias("page"))
    shared = on_page.groupBy("page").agg(F.min("entry").alias("first"), F.max("entry").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last")
    members = _without_repeated_pages(cut_lineage(on_page.join(cut_lineage(shared.select("page", "n")), "page").distinct()))
    wanted = members.select("entry").distinct().join(holders, "entry")
    texts = d.join(cut_lineage(wanted), "doc_id").select("entry", "text")
    entries = cut_lineage(
        per_text(texts, enter, "size long, point binary, packed binary", keep=["entry"])
        .select("row.entry", "size", "point", F.col("packed").alias("text")).dropDuplicates(["entry"])
    )

    points = entries.select("entry", "size", "point")
    led = _led(members.withColumns({"component": F.col("entry"), "own": F.lit(None).cast("long")}), points, percent)
    links = cut_lineage(_verified(led, entries, words, percent))
    groups = cut_lineage(connected_components(links))
    placed = members.join(groups, members["entry"] == groups["node"], "left")
    placed = cut_lineage(placed.select("page", "n", "entry", F.coalesce("component", "entry").alias("component")))
    # A page of two has been settled by then.
    split = placed.groupBy("page").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("rows"))
    open_ = cut_lineage(placed.join(split.where("low < high AND rows > 2").select("page"), "page"))
    # A component that would fill a block has blocks of its own, which need no comparison with each other.
    large = open_.groupBy(F.col("page").alias("at"), F.col("component").alias("own")).agg(F.count(F.lit(1)).alias("many")).where(F.col("many") > BLOCK)
    dealt = open_.join(large, F.expr("page = at AND component = own"), "left").select("page", "own", F.coalesce("many", "n").alias("n"), "entry", "component")
    more = cut_lineage(_verified(_joined(cut_lineage(_blocks(dealt, points)), percent), entries, words, percent))
    if not more.isEmpty():
        groups = cut_lineage(connected_components(links.unionByName(more)))
    # The smallest doc_id of each component, by way of the smallest of each entry.
    of_entry = cut_lineage(holders.join(groups.withColumnRenamed("node", "entry"), "entry", "left").select(
        "entry", "doc_id", F.coalesce("component", "entry").alias("component")
    ))
    smallest = of_entry.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = cut_lineage(of_entry.join(smallest, "component").select(F.col("entry").alias("_entry"), "component_id"))
    linked = (sets["entry"] == named["_entry"]) & (sets["size"] > 0) & sets["doc_id"].isNotNull()
    return sets.join(named, linked, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return group_near_copies(read(spark, tables_dir, "documents"))
