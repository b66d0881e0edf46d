"""Connected components against a plain union of sets, on made-up graphs."""

from __future__ import annotations

import random

import pytest

from ledgerstar.operators.graphs import connected_components

RNG = random.Random(11)
GRAPHS = {
    "no links": [],
    "loops only": [(1, 1), (2, 2)],
    "stars": [(0, i) for i in range(1, 30)] + [(i, 100) for i in range(101, 120)],
    "stars around their largest node": [(50, i) for i in range(50)],
    "a long chain": [(i, i + 1) for i in range(60)],
    "a shuffled chain": list(zip(*[(order := RNG.sample(range(80), 80))[:-1], order[1:]])),
    "random links, repeated and both ways": [(RNG.randrange(300), RNG.randrange(300)) for _ in range(170)] * 2,
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    links, least = GRAPHS[name], {}
    for a, b in links:
        if a != b:
            least.setdefault(a, a), least.setdefault(b, b)
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(rows) == len(least)
    assert {r["node"]: r["component"] for r in rows} == least
