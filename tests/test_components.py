"""Components against a plain union-find, on chains, stars and random graphs."""

import random

from syncwright.operators.components import connected_components


def by_hand(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def run(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_shuffled_chain_of_a_thousand(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert run(spark, edges) == dict.fromkeys(range(1000), 0)


def test_stars_self_edges_and_random_graph(spark):
    rnd = random.Random(2)
    edges = [(500, i) for i in range(100)] + [(900, 900), (7, 7), (7, 901)]
    edges += [(rnd.randrange(1000, 1400), rnd.randrange(1000, 1400)) for _ in range(180)]
    assert run(spark, edges) == by_hand(edges)


def test_empty_and_null_edges(spark):
    assert run(spark, []) == {}
    assert run(spark, [(None, 1), (2, None)]) == {}
