import pytest

from ledgerstar.plans import star
from ledgerstar.schemas import BRONZE_SCHEMA, FACT_SCHEMA, LEDGER_SCHEMA
from ledgerstar.sources.lake import AppendTable, EpochTable
from ledgerstar.sources.tables import read_table
from tests.rows import bronze, broken


def raw_batches(spark):
    return bronze(
        spark,
        {"TransactionID": "T1", "batch_no": 1, "TransactionAmount": 1.0},
        {"TransactionID": "T2", "batch_no": 1, "AccountID": None},
        {"TransactionID": "T1", "batch_no": 3, "TransactionAmount": 1.5},
        {"TransactionID": "T3", "batch_no": 2, "Location": "Île"},
        broken(2),
        {"TransactionID": "T4", "batch_no": 4, "TransactionDate": "n/a"},
    )


def tables(spark, ws):
    return (AppendTable(spark, f"{ws}/ledger", LEDGER_SCHEMA),
            star.Warehouse(spark, f"{ws}/warehouse"),
            EpochTable(spark, f"{ws}/quarantine", BRONZE_SCHEMA))


def fact_rows(warehouse):
    return sorted(tuple(r) for r in warehouse.fact().read().collect())


def test_two_runs_equal_one(spark, tmp_path):
    raw = raw_batches(spark)
    one = tables(spark, tmp_path / "one")
    assert star.apply_new_batches(raw, *one)
    two = tables(spark, tmp_path / "two")
    assert star.apply_new_batches(raw.where("batch_no <= 2"), *two)
    assert star.apply_new_batches(raw, *two)
    assert fact_rows(one[1]) == fact_rows(two[1])
    amounts = {r["TransactionID"]: r["TransactionAmount"] for r in one[1].fact().read().collect()}
    assert amounts == {"T1": 1.5, "T2": 10.0, "T3": 10.0, "T4": 10.0}
    assert one[2].read().count() == 1
    assert sorted(r["batch_no"] for r in one[0].read().collect()) == [1, 2, 3, 4]


def test_an_empty_run_writes_nothing(spark, tmp_path):
    raw = raw_batches(spark)
    ledger, warehouse, quarantine = tables(spark, tmp_path)
    star.apply_new_batches(raw, ledger, warehouse, quarantine)
    versions = warehouse.fact().tags().count()
    assert not star.apply_new_batches(raw, ledger, warehouse, quarantine)
    assert warehouse.fact().tags().count() == versions


def test_a_stop_before_the_ledger_converges(spark, tmp_path, monkeypatch):
    raw = raw_batches(spark)
    clean = tables(spark, tmp_path / "clean")
    star.apply_new_batches(raw, *clean)

    stopped = tables(spark, tmp_path / "stopped")
    real_append = AppendTable.append

    def stop(self, df, partition_by=None):
        if self.path.endswith("ledger"):
            raise RuntimeError("stopped before the ledger")
        return real_append(self, df, partition_by)

    monkeypatch.setattr(AppendTable, "append", stop)
    with pytest.raises(RuntimeError):
        star.apply_new_batches(raw, *stopped)
    monkeypatch.setattr(AppendTable, "append", real_append)
    assert stopped[0].read() is None
    assert star.apply_new_batches(raw, *stopped)
    assert fact_rows(stopped[1]) == fact_rows(clean[1])
    assert stopped[2].read().count() == 1
    for name, _, key, _ in star.DIMENSIONS:
        dim = stopped[1].dimension(name).read()
        assert dim.count() == dim.select(key).distinct().count()


def test_ordered_replay_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    raw = raw_batches(spark)
    stored = spark.createDataFrame([("T1", "c", "t", 1, "l", "j", 9.0, 1, 1.0, 1),
                                    ("T9", "c", "t", 1, "l", "j", 9.0, 1, 1.0, 1),
                                    (None, "c", "t", 1, "l", "j", 9.0, 1, 1.0, 1)], FACT_SCHEMA)
    clean = star.BatchReplay(spark, str(tmp_path / "clean"), stored)
    batches = raw.select("batch_no").distinct().count()
    assert clean.apply(raw) == batches
    assert clean.apply(raw) == 0

    resumed = star.BatchReplay(spark, str(tmp_path / "resumed"), stored)
    real_commit, done = star.BatchReplay.commit, []

    def stop_on_third(self, batch, run):
        if len(done) == 2:
            raise RuntimeError("stopped between batches")
        done.append(batch)
        real_commit(self, batch, run)

    monkeypatch.setattr(star.BatchReplay, "commit", stop_on_third)
    with pytest.raises(RuntimeError):
        resumed.apply(raw)
    monkeypatch.setattr(star.BatchReplay, "commit", real_commit)
    assert resumed.committed().count() == 2
    assert resumed.apply(raw) == batches - 2
    assert sorted(map(tuple, resumed.read().collect()), key=str) == sorted(
        map(tuple, clean.read().collect()), key=str)
    amounts = {r[0]: r[6] for r in clean.read().collect()}
    assert amounts["T1"] == 1.5 and amounts["T9"] == 9.0


def test_withdrawn_batches_leave_no_trace(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/odd"
    raw, stored = read_table(spark, root, "bronze_txn"), read_table(spark, root, "wh_fact_transactions")
    faulty = [r[0] for r in raw.select("batch_no").distinct().orderBy("batch_no").limit(3).collect()]
    rows = lambda replay: sorted(map(tuple, replay.read().collect()), key=str)

    without = star.BatchReplay(spark, str(tmp_path / "without"), stored)
    without.apply(raw.where(~raw.batch_no.isin(faulty)))
    for name, steps in {"at-once": [faulty], "one-by-one": [[b] for b in reversed(faulty)]}.items():
        replay = star.BatchReplay(spark, str(tmp_path / name), stored)
        replay.apply(raw)
        before = rows(replay)
        with monkeypatch.context() as stopped:  # the list is written, but nothing names it yet
            stopped.setattr(star, "create_empty", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                replay.withdraw(spark.createDataFrame([(b,) for b in faulty], "batch_no bigint"))
        assert rows(replay) == before
        for step in steps:
            assert replay.withdraw(spark.createDataFrame([(b,) for b in step], "batch_no bigint"))
        assert not replay.withdraw(spark.createDataFrame([(b,) for b in faulty], "batch_no bigint"))
        assert replay.apply(raw) == 0
        assert rows(replay) == rows(without) != before
