"""Shards are even, gapless and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerstar.llm import shards


def check(rows, got, count):
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "rows" and r["grown_shard"] is None
    sizes = [len(slots[s]) for s in range(count)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


@pytest.mark.parametrize("alone", [600, 0])
def test_equal_texts_stay_together(spark, alone):
    rows = [(i, f"text {i}") for i in range(alone)]
    rows += [(1000 + 10 * g + i, f"copy é {g}") for g in range(120) for i in range(2 + g % 5)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    check(rows, got, 8)
    places = defaultdict(set)
    for r in got:
        places[r["text_crc32"]].add(r["shard"])
    split = sum(len(p) > 1 for p in places.values())
    assert split <= (8 if alone else 20)  # without single documents, groups at the borders are cut


def test_large_group_and_odd_rows(spark):
    rows = [(i, "the same text") for i in range(700)] + [(i, f"text {i}") for i in range(700, 1400)]
    rows += [(2000, None), (2001, None), (2002, ""), (None, "x"), (None, None), (701, "text 701"), (2003, "long " * 100000)]
    table = spark.createDataFrame([(*r, "clash", 5) for r in rows], "doc_id bigint, text string, shard string, piece int")
    got = shards.shard_documents(table, 4).collect()
    check(rows, got, 4)
    held = sorted(Counter(r["shard"] for r in got if r["text_crc32"] == zlib.crc32(b"the same text")).values())
    assert held[-1] >= 300  # half of all rows: one shard is full of them


@pytest.mark.parametrize("size, count", [(0, 8), (3, 8), (9, 1)])
def test_few_documents(spark, size, count):
    rows = [(i, "equal") for i in range(size)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), count).collect()
    check(rows, got, count)


def test_moves_respect_the_room():
    demand = np.array([[0, 50, 0], [10, 0, 0], [0, 30, 0]])
    share = shards.allowed_moves(demand, np.array([0, 20, 5]))
    flow = demand * share
    assert flow[:, 1].sum() <= 20 + flow[1].sum() + 0.5 and flow[1, 0] > 0
