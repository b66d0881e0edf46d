"""Segments against plain k-means runs from random starts, on the stored fact and on small made-up
tables of few distinct rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerstar.operators.segments import segments
from ledgerstar.plans.segments import FIGURES, customer_profiles, customer_segments
from ledgerstar.sources.lake import VersionedTable


def unit_figures(rows: list[tuple]) -> np.ndarray:
    x = np.array(rows, float)
    x = np.sign(x) * np.log1p(np.abs(x))
    spread = x.std(axis=0)
    constant = np.ptp(x, axis=0) < 1e-9
    return np.where(constant, 0, (x - x.mean(axis=0)) / np.where(constant, 1, spread))


def lowest_cost(x: np.ndarray, k: int, starts: int = 10) -> float:
    rng, costs = np.random.default_rng(5), []
    for _ in range(starts):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(100):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                for i in range(k)])
        costs.append(((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_are_divided_as_well_as_by_plain_runs(spark, data_dir, workspace, folder):
    root = f"{data_dir}/{folder}"
    profiles = {r["customer_key"]: [r[f] for f in FIGURES] for r in customer_profiles(spark, root).collect()}
    found = {r["customer_key"]: r for r in customer_segments(spark, root, workspace).collect()}
    assert found.keys() == profiles.keys()
    keys = sorted(profiles)
    x = unit_figures([profiles[k] for k in keys])
    segment = np.array([found[k]["segment"] for k in keys])
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.array([x[segment == s].mean(axis=0) for s in range(1, 6)])
    distance = np.sqrt(((x - centres[segment - 1]) ** 2).sum(axis=1))
    assert np.allclose(distance, [found[k]["distance"] for k in keys], atol=1e-6)
    assert (distance ** 2).sum() <= 1.1 * lowest_cost(x, 5)

    legend = {r["segment"]: r for r in VersionedTable(spark, f"{workspace}/segment_profiles").read().collect()}
    for s in range(1, 6):
        members = [profiles[k] for k, own in zip(keys, segment) if own == s]
        assert legend[s]["customers"] == len(members)
        assert np.allclose([legend[s][f"mean_{f}"] for f in FIGURES], np.mean(members, axis=0))


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_few_distinct_rows(spark, distinct):
    rows = [(i, float(i % distinct) * 10, 7.0) for i in range(4 * distinct)]
    table = spark.createDataFrame(rows, "id int, a double, b double")
    found = segments(table, ["a", "b"], starts=4).collect()
    assert sorted(r["id"] for r in found) == [r[0] for r in rows]
    assert len({r["segment"] for r in found}) == min(distinct, 5)
    assert len({(r["a"], r["segment"]) for r in found}) == distinct
    if distinct <= 5:
        assert all(r["distance"] < 1e-6 for r in found)
