"""Hard negatives against a brute-force version, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import negatives


@pytest.mark.parametrize("rows, inner, columns", [(1, 1, 1), (33, 70, 65), (64, 64, 64), (100, 37, 131), (5, 0, 3)])
def test_strassen_is_exact(rows, inner, columns):
    rng = np.random.default_rng(rows)
    for size in (300, 2 ** 28):  # the second needs more than the 53 bits of a double
        a, b = rng.integers(-size, size, (rows, inner)), rng.integers(-size, size, (inner, columns))
        assert (negatives.strassen(a, b) == a @ b).all()


def brute_force(vectors, is_anchor, positives=5, negatives=3):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in vectors
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (own, label) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(anchor, p, rank, i, -positive, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, tile", [(8192, 1024), (40, 16)])
def test_hard_negatives(spark, monkeypatch, block, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 9))
    made = [(i, (centres[rng.integers(6)] + rng.normal(size=9) * 0.8).tolist(), int(rng.integers(4))) for i in range(300)]
    made += [(300 + i, made[i][1], made[i][2]) for i in range(0, 60, 2)]  # equal vectors tie
    made += [(400, None, 1), (401, [], 1), (402, [float("nan")] * 9, 1), (403, [None] * 9, 2), (404, made[0][1], None),
             (405, [float("inf")] * 9, 1), (None, made[0][1], 1), (406, [1.0, 2.0], 1), (407, [0.0] * 9, 3)]
    table = spark.createDataFrame([*made, *made[:5]], "vec_id bigint, embedding array<double>, label int")
    got = negatives.hard_negatives(table.withColumn("deal", F.lit("clash")), F.col("vec_id") % 10 == 0, block=block)
    want = brute_force(made, lambda i: i % 10 == 0)
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    lone = spark.createDataFrame([(10, [1.0], 1), (20, [1.0], 2)], "vec_id bigint, embedding array<float>, label int")
    assert negatives.hard_negatives(lone, F.col("vec_id") % 10 == 0).count() == 0
