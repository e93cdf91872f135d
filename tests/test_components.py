"""Connected components against a sequential union-find."""

import random

from qpulse.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, 1000 + i) for i in range(1, 80)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges = chain + star + loose + chain[:5] + [(7, 7), (None, 3), (9000, None)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == _expected(edges)


def test_no_edges_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
