import os

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators.loads import (
    atomic_replace,
    insert_only,
    load_once,
    merge_latest,
    merge_upsert,
    staged_upsert,
)
from ledgerstar.schemas import DIM_CUSTOMER_SCHEMA, FACT_SCHEMA
from ledgerstar.sources.lake import AppendTable, EpochTable, VersionedTable

CUSTOMER = "customer_key string, AccountID string, CustomerAge int, CustomerOccupation string"


def members(spark, *rows):
    return spark.createDataFrame(list(rows), CUSTOMER)


def fact(spark, *rows):
    return spark.createDataFrame(list(rows), FACT_SCHEMA)


def fact_row(tid, amount, date_key=20240101):
    return (tid, "c", "t", date_key, "l", "j", amount, 1, 2.0, 1)


def test_insert_only(spark, workspace):
    table = AppendTable(spark, f"{workspace}/dim", DIM_CUSTOMER_SCHEMA)
    assert insert_only(members(spark, ("k1", "A1", 30, "Doctor"), (None, None, 0, "x")),
                       table, "customer_key")
    assert insert_only(members(spark, ("k1", "A1", 31, "Doctor"), ("k2", "A2", 40, "Student")),
                       table, "customer_key")
    assert not insert_only(members(spark, ("k2", "A2", 41, "Student")), table, "customer_key")
    got = sorted((r["customer_key"], r["CustomerAge"]) for r in table.read().collect())
    assert got == [("k1", 30), ("k2", 40)]


def test_insert_only_refuses_an_unreadable_table(spark, workspace):
    folder = f"{workspace}/dim"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # made-up corrupt file for the test
    table = AppendTable(spark, folder, DIM_CUSTOMER_SCHEMA)
    with pytest.raises(Exception):
        insert_only(members(spark, ("k1", "A1", 30, "Doctor")), table, "customer_key")
    assert os.listdir(folder) == ["part-0.parquet"]


def test_load_once_writes_when_missing_or_empty(spark, workspace):
    table = VersionedTable(spark, f"{workspace}/cal", None)
    empty = spark.range(0)
    assert load_once(empty, table)
    assert load_once(spark.range(3), table)
    assert not load_once(spark.range(5), table)
    assert table.read().count() == 3


def test_atomic_replace_keeps_old_version_on_failure(spark, workspace):
    table = VersionedTable(spark, f"{workspace}/dim_location", None)
    atomic_replace(spark.range(3), table)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        atomic_replace(failing, table)
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2]
    atomic_replace(spark.range(4), table)
    assert table.read().count() == 4


def test_merge_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target = fact(spark, fact_row("T1", 1.0), fact_row("T2", 2.0), fact_row(None, 9.0),
                  fact_row(None, 9.0))
    changes = fact(spark, fact_row("T2", None, None), fact_row("T3", 3.0))
    reordered = changes.select(*reversed(changes.columns))
    once = merge_upsert(target, reordered)
    twice = merge_upsert(once, reordered)
    for out in (once, twice):
        rows = sorted((r["TransactionID"] or "", r["TransactionAmount"], r["date_key"])
                      for r in out.collect())
        assert rows == [("", 9.0, 20240101), ("", 9.0, 20240101), ("T1", 1.0, 20240101),
                        ("T2", None, None), ("T3", 3.0, 20240101)]
    assert once.columns == FACT_SCHEMA.fieldNames()


def test_staged_upsert_creates_merges_and_drops_the_stage(spark, workspace):
    table = VersionedTable(spark, f"{workspace}/fact", FACT_SCHEMA)
    staged_upsert(fact(spark, fact_row("T1", 1.0)), table)
    staged_upsert(fact(spark, fact_row("T1", 5.0), fact_row("T2", 2.0)), table)
    assert sorted((r[0], r[6]) for r in table.read().collect()) == [("T1", 5.0), ("T2", 2.0)]
    failing = fact(spark, fact_row("T3", 3.0)).withColumn(
        "TransactionAmount", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(Exception):
        staged_upsert(failing, table)
    assert not [f for f in os.listdir(f"{workspace}/fact") if f.startswith("_stage")]
    assert table.read().count() == 2


def test_merge_latest_never_lets_an_older_batch_win(spark):
    schema = "id string, v int, batch_no long"
    current = spark.createDataFrame([("a", 1, 5), ("b", 1, 1)], schema)
    changes = spark.createDataFrame([("a", 2, 3), ("b", 2, 2), ("c", 2, 1)], schema)
    got = sorted(tuple(r) for r in merge_latest(current, changes, "id", "batch_no").collect())
    assert got == [("a", 1, 5), ("b", 2, 2), ("c", 2, 1)]


def test_epoch_table_applies_each_epoch_once(spark, workspace):
    table = EpochTable(spark, f"{workspace}/raw", spark.range(1).schema)
    assert table.append(spark.range(3), 0)
    assert not table.append(spark.range(3), 0)
    assert not table.append(spark.range(0), 1)
    assert table.append(spark.range(2), 2)
    assert table.read().count() == 5


def test_partitioned_upsert_rewrites_only_touched_months(spark, workspace):
    from ledgerstar.operators.loads import upsert_partitions
    from ledgerstar.plans.star import published_fact

    table = published_fact(spark, f"{workspace}/fact")
    upsert_partitions(fact(spark, fact_row("T1", 1.0, 20240105), fact_row("T2", 2.0, 20240210),
                           fact_row("T3", 3.0, 20240315), fact_row(None, 4.0, None)), table)
    _, before = table.current()
    # T2 is corrected and moves from February to March; January is not touched.
    upsert_partitions(fact(spark, fact_row("T2", 5.0, 20240301)), table)
    _, after = table.current()
    january = [p for p in before if p.endswith("month=202401")]
    assert january and january[0] in after
    assert not [p for p in after if p.endswith("month=202402")]
    rows = sorted((r["TransactionID"] or "", r["date_key"], r["TransactionAmount"])
                  for r in table.read().collect())
    assert rows == [("", None, 4.0), ("T1", 20240105, 1.0), ("T2", 20240301, 5.0),
                    ("T3", 20240315, 3.0)]
