"""Ranked search against a version that scores every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerstar.llm import search


def fold(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(docs, queries, keep):
    counted = [(i, Counter(fold(text))) for i, text in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    documents, words = len(counted), sum(c.total() for _, c in counted)
    out = []
    for item, text in set(queries):
        scores = []
        for i, count in counted:
            m = 50 + 50 * count.total() * documents // words
            score = 0
            for term in set(fold(text)):
                holders = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
                score += weight * (1000000000 * count[term] // (1000 * count[term] + 20 * m))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:keep], 1) if s < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdEé日7", k=rng.randint(1, 4))) for _ in range(200)]
    prose = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, [1 / (i + 1) for i in range(200)], k=n))
    docs = [(i, prose(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(400 + i, docs[i][1]) for i in range(30)]  # copies tie
    docs += [(500, None), (501, ""), (502, "!?"), (503, "x" * 100000), (None, docs[0][1]), docs[3], docs[3]]
    queries = [(f"q{i}", prose(rng.choice([1, 4, 25]))) for i in range(12)]
    return docs, [*queries, queries[0], ("q0", "another text"), ("none", None), ("empty", ""), ("unknown", "zzzz"), (None, docs[1][1])]


@pytest.mark.parametrize("keep, batch, portion", [(7, 10000, 4_000_000), (50, 60, 300)])
def test_ranking(spark, texts, monkeypatch, keep, batch, portion):
    monkeypatch.setattr(search, "QUERY_BYTES", portion)
    docs, queries = texts
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = search.search_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                      spark.createDataFrame(queries, "item_id string, text string"), keep).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(((r["item_id"], r["doc_id"], r["score"]) for r in got), key=str) == sorted(
        ((i, d, s) for i, _, d, s in brute_force(docs, queries, keep)), key=str)
    assert {(r["item_id"], r["rank"]) for r in got} >= {("q1", 1), ("q1", 2)}


def test_reading_stops_early():
    """One entry beats all others by far, so most of the lists stay unread."""
    import numpy as np
    size, weight = np.full(5000, 10), np.array([1000, 1000])
    count = np.ones(10000, np.int64)
    count[:2] = 50
    lists = search.ImpactLists(size, np.full(5000, 2), np.tile(np.array([0, 1], np.int32), 5000), count, weight, 5000, 50000)
    reads = []
    ranges = search.ranges
    search.ranges = lambda starts, ends: reads.append(int((ends - starts).sum())) or ranges(starts, ends)
    try:
        none = np.zeros(0, np.int64)
        score, ids = lists.search(np.array([0, 1]), 1, (none, none), np.arange(5000))
    finally:
        search.ranges = ranges
    assert ids.tolist() == [0] and sum(reads) < 200


def test_nothing_to_search(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id bigint, text string")
    queries = spark.createDataFrame(texts[1], "item_id string, text string")
    assert search.search_documents(docs.limit(0), queries).count() == 0
    assert search.search_documents(docs, queries.limit(0)).count() == 0
