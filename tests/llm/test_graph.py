import random

import pytest

from actiontally.llm.graph import components, with_smallest


def plain_roots(edges):
    root = {}

    def top(n):
        while root.setdefault(n, n) != n:
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in root}


@pytest.mark.parametrize("hub_links", [0, 2, 100])
def test_smallest_neighbour_with_and_without_hubs(spark, hub_links):
    rng = random.Random(1)
    links = {(rng.randrange(9), rng.randrange(40)) for _ in range(90)}
    smallest = {u: min(v for w, v in links if w == u) for u, _ in links}
    found = with_smallest(spark.createDataFrame(sorted(links), "u long, v long"), hub_links).collect()
    assert sorted(map(tuple, found)) == sorted((u, v, smallest[u]) for u, v in links)


def test_groups_around_hubs_chains_and_loops(spark):
    rng = random.Random(2)
    edges = [(5000, i) for i in range(3000, 4500)] + [(i, i + 1) for i in range(-60, 0)]
    edges += [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(150)] + [(4400, -7), (4400, -7)]
    found = components(spark.createDataFrame([*edges, (1, 1), (None, 3)], "a long, b long")).collect()
    expected = plain_roots([(a, b) for a, b in edges if a != b])
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
