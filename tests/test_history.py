"""Sessions, versions and monthly balances against plain-Python versions, on small made-up rows
whose keys run over many slices."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators.history import monthly_closing, versions, with_first_use, with_past, with_session

START = dt.datetime(2024, 2, 28, 23, 30)


def test_sessions_run_over_slices(spark):
    rng = random.Random(3)
    rows, at = [], {k: START for k in "abc"}
    for _ in range(600):
        key = rng.choice("aaab")
        # Key "a" has one session of several days, with rows at most ten minutes apart.
        at[key] += dt.timedelta(minutes=rng.choice([0, 1, 9, 10] if key == "a" and len(rows) < 400 else [5, 10, 11, 700, 9000]))
        rows.append((key, at[key], len(rows)))
    rows += [("c", START, -1), (None, START, -2), ("c", None, -3)]
    want, last = {}, {}
    for key, time, item in sorted((r for r in rows if r[0] and r[1]), key=lambda r: (r[0], r[1])):
        begun, before = last.get(key, (time, time))
        begun = begun if time - before <= dt.timedelta(minutes=10) else time
        want[item], last[key] = begun, (begun, time)
    table = spark.createDataFrame(rows, "key string, at timestamp, item int").repartition(5)
    got = with_session(table, ["key"], "at", 600, "begun", slice_days=1)
    assert set(got.columns) == {"key", "at", "item", "begun"}
    found = {r["item"]: r["begun"] for r in got.collect()}
    assert found == want and len(set(want.values())) > 20


@pytest.mark.parametrize("slice_size", [1, 3, 1000])
def test_versions_compare_with_the_state_before(spark, slice_size):
    rng = random.Random(slice_size)
    states = [(key, order, rng.choice([1, 2]), rng.choice(["x", None])) for key in "abcd"
              for order in sorted(rng.sample(range(40), 15))]
    want = []
    for key in "abcd":
        own = [s for s in states if s[0] == key]
        begins = [s for before, s in zip([None, *own], own) if before is None or before[2:] != s[2:]]
        for i, (_, order, *pair) in enumerate(begins):
            following = begins[i + 1][1] if i + 1 < len(begins) else None
            want.append((key, *pair, order, following, following is None))
    table = spark.createDataFrame(states, "key string, n bigint, v int, w string")
    got = versions(table, ["key"], "n", ["v", "w"], slice_size).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_months_without_rows_carry_the_balance(spark):
    day = lambda year, month, hour=0: dt.datetime(year, month, 5, hour)
    rows = [("a", day(2023, 11), "t1", 5.0, 1), ("a", day(2023, 11, 9), "t2", 7.0, 1), ("a", day(2023, 11, 9), "t2", 6.0, 2),
            ("a", day(2024, 2), "t3", -1.0, 3), ("a", day(2024, 2), "t3", -1.0, 3), ("b", day(2018, 12), "t4", 0.0, 1)]
    table = spark.createDataFrame(rows, "acc string, at timestamp, txn string, bal double, batch int")
    got = monthly_closing(table, "acc", "at", "txn", "bal", ["batch", "txn"]).collect()
    assert sorted(map(tuple, got)) == [
        ("a", 202311, 2, 6.0, False), ("a", 202312, 0, 6.0, True), ("a", 202401, 0, 6.0, True),
        ("a", 202402, 1, -1.0, False), ("b", 201812, 1, 0.0, False)]


@pytest.mark.parametrize("slice_days", [1, 3, 30])
def test_past_looks_over_slices(spark, slice_days):
    rng = random.Random(slice_days)
    rows = [(rng.choice("aaab"), START + dt.timedelta(minutes=30 * rng.randrange(600)), float(rng.randrange(50)), i,
             rng.choice(["x", "y", None])) for i in range(300)]
    rows.append(("c", START, 1.0, -1, "x"))
    table = spark.createDataFrame(rows, "key string, at timestamp, amount double, item int, what string").repartition(5)
    found = with_past(table, "key", "at", "amount", slice_days=slice_days)
    got = {r["item"]: r for r in with_first_use(found, "key", "at", F.col("what"), "new").collect()}
    assert len(got) == len(rows)
    for key, at, _, item, what in rows:
        earlier = [r for r in rows if r[0] == key and r[1] < at]
        recent = [r for r in earlier if at - r[1] <= dt.timedelta(days=1)]
        row = got[item]
        assert row["_last"] == (min((at - r[1]).total_seconds() for r in earlier) if earlier else None)
        assert (row["_recent"], row["_recent_amount"]) == (len(recent), sum(r[2] for r in recent))
        assert (row["_earlier"], row["_earlier_amount"]) == (len(earlier), sum(r[2] for r in earlier))
        assert row["new"] == (None if what is None else all(r[4] != what for r in earlier))
