"""Lost loads are found again, also after a stop half way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators import loads
from ledgerstar.plans import recovery
from ledgerstar.plans.star import DIMENSIONS
from ledgerstar.schemas import FACT_SCHEMA
from tests.rows import bronze, broken


@pytest.fixture()
def lake(spark, workspace):
    """A published star that holds TX1 only, while batches 1 to 3 count as consumed."""
    spark.createDataFrame([("TX1", "old", "t", 20230101, "l", "j", 1.0, 1, 1.0, 1), (None, "old", "t", None, "l", "j", 1.0, 1, 1.0, 1)],
                          FACT_SCHEMA).write.parquet(f"{workspace}/stored/wh_fact_transactions.parquet")
    for name, _, _, schema in DIMENSIONS:
        spark.createDataFrame([], schema).write.parquet(f"{workspace}/stored/wh_{name}.parquet")
    raw = bronze(spark, {"batch_no": 1}, {"TransactionID": "TX2", "batch_no": 1, "TransactionAmount": 5.0},
                 {"TransactionID": "TX2", "batch_no": 3, "TransactionAmount": 7.0}, {"TransactionID": "TX2", "batch_no": 4},
                 {"TransactionID": "TX3", "AccountID": None, "batch_no": 2}, {"TransactionID": "TX4", "batch_no": 9}, broken(2))
    ledger = spark.createDataFrame([(1,), (1,), (2,), (3,)], "batch_no bigint")
    return raw, ledger, recovery.InsertOnlyStar(spark, f"{workspace}/out", f"{workspace}/stored")


def check(star):
    fact = sorted(((r["TransactionID"], r["TransactionAmount"]) for r in star.fact().read().collect()), key=str)
    assert fact == [("TX1", 1.0), ("TX2", 7.0), ("TX3", 10.0), (None, 1.0)]
    assert {tuple(r) for r in recovery.recovered_per_batch(star).collect()} == {(3, 1), (2, 1)}
    for name, _, key, _ in DIMENSIONS:
        keys = [r[0] for r in star.dimension(name).read().select(key).collect()]
        assert len(keys) == len(set(keys)) == 1


def test_recovery_loads_once(lake):
    raw, ledger, star = lake
    assert recovery.recovered_per_batch(star).count() == 0
    assert recovery.recover(raw, ledger, star) == 2
    check(star)
    assert recovery.recover(raw, ledger, star) == 0
    check(star)


def test_recovery_converges_after_a_stop(lake, monkeypatch):
    raw, ledger, star = lake

    def stop_before_the_fact(rows, table, key):
        if "customer_key" in rows.columns and "TransactionID" in rows.columns:
            raise RuntimeError("stopped")
        return loads.insert_only(rows, table, key)
    monkeypatch.setattr(recovery, "insert_only", stop_before_the_fact)
    with pytest.raises(RuntimeError):
        recovery.recover(raw, ledger, star)
    assert star.fact().read().where(F.col("TransactionID") == "TX2").isEmpty()
    monkeypatch.undo()
    recovery.recover(raw, ledger, star)
    check(star)
