"""Components of made-up graphs against a plain search."""

import random

from propflow.operators.components import connected_components


def plain_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_graphs(spark):
    pick = random.Random(4)
    chain = [(i + 1, i) for i in range(200, 500)]
    shuffled = list(range(1000, 1300))
    pick.shuffle(shuffled)
    edges = chain + list(zip(shuffled, shuffled[1:])) + [(2000, i) for i in range(2001, 2100)]
    edges += [(pick.randint(3000, 3200), pick.randint(3000, 3200)) for _ in range(120)] + [(5, 5)]
    rows = connected_components(spark.createDataFrame(edges + [(7, None)], "x long, y long")).collect()
    assert {r.node: r.component for r in rows} == plain_components(edges) and len(rows) == len({r.node for r in rows})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
