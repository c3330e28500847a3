"""Repair the structure of conversations with the fewest changes.

A good conversation may begin with a system turn and then alternates between user and
assistant, the assistant last. Turns can be kept, given another role, deleted or inserted,
each at a cost; the cheapest list of such edits is a shortest path through four states: nothing
said yet, after the system turn, after a user turn, after an assistant turn.

What a turn costs depends on its role and fault only. Equal turns in a row are therefore
taken together: a table of costs between states describes one such turn, and tables of 2, 4,
8, ... of them are made once and kept. First the cost of all that follows is carried from the
end to the start, run by run; then the edits are read off from the start.

Two passes go over the turns, sorted by conversation. The first sees no text, only a byte for
each turn, and gives each conversation's edits. The second lets the texts stream by and
applies them. A conversation's edits and the digest of its text are single values made in
order, so one task makes them; it holds some 20 bytes for each run of equal turns.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright.session import cut_lineage

RENAME, DELETE, INSERT, FINISH = 3, 4, 3, 3
#: Roles by their initials, and a turn's faults; both are numbered.
ROLES = "sua?"
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State after a kept turn of each role, by the state before it.
KEEP = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}
#: State after a turn whose role is free to choose.
NEXT = (USER, USER, ASSISTANT, USER)
#: Cost to end the conversation properly: insert what is missing.
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
WHITE = " \t\n\x0b\x0c\r"
#: Rows handed back to Spark at once.
ROWS = 1000


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Ways to treat one turn: (edit, cost, state after it), in order of the edits' names."""
    role, fault = ROLES[symbol // 4], symbol % 4
    ways = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        finish = FINISH if fault else 0
        if state in KEEP[role]:
            ways.append(("K", finish, KEEP[role][state]))
        ways.append(("R", RENAME + finish, NEXT[state]))
    return ways


@lru_cache(None)
def _costs(symbol: int, power: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each state to each state over 2**power turns alike."""
    if power:
        half = _costs(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    table = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, inserted = start, 0
        for _ in range(3):  # two inserted turns lead round the circle
            for _, cost, to in _edits(symbol, state):
                table[start][to] = min(table[start][to], inserted + cost)
            state, inserted = NEXT[state], inserted + INSERT
    return tuple(map(tuple, table))


@lru_cache(1 << 16)
def _before(symbol: int, power: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Cost to the end from each state before 2**power turns, given that after them, as a
    common part and the rest."""
    costs = [min(c + a for c, a in zip(row, after)) for row in _costs(symbol, power)]
    low = min(costs)
    return low, tuple(c - low for c in costs)


@lru_cache(1 << 12)
def _chosen(symbol: int, power: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of 2**power turns, the first in the alphabet of equals, and the state after them."""
    if power:
        first, state = _chosen(symbol, power - 1, state, _before(symbol, power - 1, after)[1])
        second, state = _chosen(symbol, power - 1, state, after)
        return first + second, state
    edits = ""
    table = _costs(symbol, 0)
    while True:
        best = min(c + a for c, a in zip(table[state], after))
        ways = [*_edits(symbol, state), ("I", INSERT, None)]
        for edit, cost, to in sorted(ways):
            if edit == "I":
                if cost + min(c + a for c, a in zip(table[NEXT[state]], after)) == best:
                    edits, state = edits + edit, NEXT[state]
                    break
            elif cost + after[to] == best:
                return edits + edit, to


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and edits (K keep, R rename, D delete, I insert) that repair a conversation.

    ``symbols`` has a number for each turn: four times the place of its role in ``ROLES``
    and the number of its fault, 0 for none.
    """
    steps = array("H")  # symbol and power of each part of a run, in two bytes
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        steps.extend(symbol << 6 | k for k in reversed(range(length.bit_length())) if length >> k & 1)
    total, after, follows = 0, AT_END, []
    for step in reversed(steps):
        follows.append(after)
        low, after = _before(step >> 6, step & 63, after)
        total += low
    total += after[NOTHING]
    state, edits = NOTHING, []
    for step, after in zip(steps, reversed(follows)):
        chosen, state = _chosen(step >> 6, step & 63, state, after)
        edits.append(chosen)
    return total, "".join(edits) + "I" * (AT_END[state] // INSERT)


#: Turns of a conversation by number; turns with the same number by role and text.
ORDER = ["turn", "role", "code"]


def _numbered(turns: DataFrame) -> DataFrame:
    role = F.coalesce(turns["role"].cast("string"), F.lit(" "))
    text = F.coalesce(turns["text"].cast("string"), F.lit(""))
    number = turns["turn"].cast("long")
    return turns.select("conv_id", number.alias("turn"), role.alias("role"), F.sha2(text, 256).alias("code"), text.alias("text"))


def _symbol() -> Column:
    """A turn's role and fault as ``cheapest_edits`` takes them, but for duplicates."""
    initial, end = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    return (4 * role + fault).cast("int")


def _streamed(df: DataFrame, work, schema: StructType) -> DataFrame:
    """Run ``work``, from an iterator of rows (tuples) to one of rows, over each task's rows in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, made = to_arrow_schema(schema), []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

        for row in work(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            made.append(row)
            if len(made) == ROWS:
                yield batch()
                made = []
        if made:
            yield batch()

    return df.mapInArrow(run, schema)


def _schema(df: DataFrame, ddl: str) -> StructType:
    fields = df.sparkSession.createDataFrame([], ddl).schema
    return StructType([df.schema["conv_id"], *fields])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and the
    cheapest edits that repair it.

    Turns are taken by number, those without one first; turns with the same number by role,
    then by a digest of their text. A turn's first fault counts: ``blank``, ``duplicate``
    (role and text came earlier), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``).
    Blank and duplicate turns must go; truncated ones cost extra unless deleted.

    Returns conv_id, ``gaps`` (missing turn numbers), the number of turns with each fault,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``, one
    letter for each edit. A NULL conv_id is a conversation too; a NULL text is blank, a NULL
    role fits nowhere. Other columns don't matter; an empty table gives none.
    """
    alone = _numbered(turns).select("conv_id", "turn", "role", "code", _symbol().alias("symbol")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "code").orderBy("turn")) > 1
    fault = F.col("symbol") % 4
    symbol = F.when(seen & (fault != BLANK), F.col("symbol") - fault + DUPLICATE).otherwise(F.col("symbol"))
    marked = alone.withColumn("symbol", symbol).sortWithinPartitions("conv_id", *ORDER)

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            symbols, low, high, distinct = bytearray(), None, None, 0
            for _, turn, _, _, symbol in group:
                symbols.append(symbol)
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            roles = symbols.translate(bytes(i // 4 for i in range(256)))
            good = sum(roles.count(pair) for pair in (b"\0\1", b"\1\2", b"\2\1"))
            faults = [sum(symbols.count(4 * r + f) for r in range(4)) for f in (BLANK, DUPLICATE, TRUNCATED)]
            gaps = high - low + 1 - distinct if distinct else 0
            yield conv_id, gaps, *faults, len(symbols) - 1 - good, *cheapest_edits(bytes(symbols))

    schema = _schema(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return _streamed(marked, plan, schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, role, text) of every turn, turns of a conversation
    together and in order within a partition. ``plans`` comes from ``plan_repairs``."""
    rows = _numbered(turns).withColumn("edits", F.lit(None).cast("string"))
    audits = plans.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("code"),
        F.lit("").alias("text"), F.col("audit").alias("edits"),
    )
    both = rows.unionByName(audits).withColumn("is_turn", F.col("edits").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            edits, last = next(group)[5], ""
            for edit in edits:
                role, text = (None, "") if edit == "I" else next(group)[2:5:2]
                if edit in "IR":
                    role = "assistant" if last[:1] == "u" else "user"
                if edit != "D":
                    last = role
                    yield conv_id, role, text

    return _streamed(ordered, repair, _schema(turns, "role string, text string"))


def repair_summary(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with ``repaired_sha256``, the SHA-256 of its repaired
    turns as lines ``role:text`` (of an empty text where no turn is left)."""
    plans = cut_lineage(plan_repairs(turns))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            found, between = hashlib.sha256(), ""
            for _, role, text in group:
                found.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, found.hexdigest()

    # The turns stay in order from one step to the next, as both run in the same tasks.
    digests = _streamed(apply_repairs(turns, plans), digest, _schema(turns, "repaired_sha256 string"))
    digests = digests.withColumnRenamed("conv_id", "_id")
    joined = plans.join(digests, plans["conv_id"].eqNullSafe(digests["_id"]), "left").drop("_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
