"""Connected components against a union-find on small graphs."""

from __future__ import annotations

import random

from cirrus.operators.components import connected_components


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(8)
    order = list(range(1000, 1200))
    rng.shuffle(order)
    links = list(zip(order, order[1:])) + [(2000, 2000 + i) for i in range(50)] + [(7, 7), (5, 6), (6, 5)]
    links += [(3000 + rng.randrange(200), 3000 + rng.randrange(200)) for _ in range(120)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in got} == expected(links) and len(got) == len(expected(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
