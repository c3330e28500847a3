import random

import pytest

from syncwright.llm.conversations import apply_repairs, cheapest_edits, plan_repairs, repair_summary

NEXT = (2, 2, 3, 2)
KEEP = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}


def by_turn(symbols):
    """Least (cost, edits), comparing the edits themselves, one turn at a time from the end."""
    after = [(0, ""), (6, "II"), (3, "I"), (0, "")]
    for symbol in reversed(symbols):
        role, fault = divmod(symbol, 4)
        now = []
        for state in range(4):
            ways = [(4 + after[state][0], "D" + after[state][1])]
            if fault < 2:
                for edit, cost, to in (("K", 0, KEEP.get((role, state))), ("R", 3, NEXT[state])):
                    if to is not None:
                        ways.append((cost + 3 * fault + after[to][0], edit + after[to][1]))
            now.append(min(ways))
        for _ in range(3):
            now = [min(now[s], (3 + now[NEXT[s]][0], "I" + now[NEXT[s]][1])) for s in range(4)]
        after = now
    return after[0]


def test_edits_are_cheapest_and_first_in_the_alphabet():
    rng = random.Random(5)
    for _ in range(4000):
        kinds = rng.sample(range(16), rng.choice([2, 4, 16]))
        symbols = bytes(s for _ in range(rng.randrange(9)) for s in [rng.choice(kinds)] * rng.choice([1, 1, 2, 7]))
        assert cheapest_edits(symbols) == by_turn(symbols)


def test_very_long_runs():
    cost, edits = cheapest_edits(bytes([4]) * 300_000)
    assert cost == 3 * 150_000 and len(edits) == 300_000


# The turns are made up for these tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 3, "assistant", "Hi!"),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "assistant", "It broke and"),
    (3, None, None, "Lost."), (3, 4, "tool", None), (3, 4, "", " \n"),
    (None, 5, "assistant", "Nobody asked."),
]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, code int")


def test_plans(turns):
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert plans[1] == (1, 0, 0, 0, 0, 0, "KKK")
    assert plans[2] == (0, 0, 1, 1, 1, 7, "KDK")
    assert plans[3] == (0, 2, 0, 0, 2, 12, "DDD")
    assert plans[None] == (0, 0, 0, 0, 0, 3, "IK")


def test_repaired_turns(turns):
    repaired = apply_repairs(turns, plan_repairs(turns)).collect()
    by_id = lambda i: [(r.role, r.text) for r in repaired if r.conv_id == i]
    assert by_id(1) == [t[2:] for t in TURNS[:3]]
    assert by_id(2) == [("user", "Why?"), ("assistant", "It broke and")]
    assert by_id(3) == []
    assert by_id(None) == [("user", ""), ("assistant", "Nobody asked.")]


def test_empty_table(turns):
    assert repair_summary(turns.where("false")).count() == 0
