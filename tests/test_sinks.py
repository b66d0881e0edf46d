import os

from ledgerstar.operators.cleaning import silver_clean
from ledgerstar.plans.star import clean_to_silver, silver_table
from ledgerstar.schemas import BRONZE_SCHEMA
from ledgerstar.sources.lake import AppendTable
from ledgerstar.sources.layers import bronze_append, jsonl_batch_sink
from tests.rows import bronze


def test_batches_become_json_lines_folders(spark, tmp_path):
    rows = bronze(spark, {"batch_no": 1}, {"TransactionID": "TX2", "batch_no": 1, "Location": None},
                  {"TransactionID": "TX3", "batch_no": 2})
    jsonl_batch_sink(rows, str(tmp_path / "landing"))
    folders = sorted(os.listdir(tmp_path / "landing"))
    assert [f for f in folders if f.startswith("batch_no=")] == ["batch_no=1", "batch_no=2"]
    text = "".join(open(tmp_path / "landing" / "batch_no=1" / f).read()
                   for f in os.listdir(tmp_path / "landing" / "batch_no=1") if f.endswith(".json"))
    assert text.count("\n") == 2 and '"Location":null' in text


def test_empty_batch_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    assert not bronze_append(empty, str(tmp_path / "bronze"))
    assert not (tmp_path / "bronze").exists()
    assert bronze_append(bronze(spark, {}), str(tmp_path / "bronze"))


def test_small_batches_share_a_raw_folder(spark, tmp_path):
    raw = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    rows = bronze(spark, *({"TransactionID": f"TX{n}", "batch_no": n} for n in (1, 2, 1500)))
    assert bronze_append(rows, raw.path)
    assert sorted(f for f in os.listdir(raw.path) if "=" in f) == ["batch_range=0", "batch_range=1000"]
    assert raw.read().columns == BRONZE_SCHEMA.fieldNames()
    assert sorted(r["batch_no"] for r in raw.read().collect()) == [1, 2, 1500]


def test_silver_rerun_replaces_its_partitions(spark, tmp_path):
    raw = bronze(spark, {"batch_no": 1}, {"TransactionID": "TX2", "batch_no": 2})
    table = silver_table(spark, str(tmp_path / "silver"))
    first = clean_to_silver(raw, table)
    again = clean_to_silver(raw, table)
    assert first == again == {"rows_before": 2, "rows_after": 2}
    assert table.read().count() == 2
    assert sorted(p.rsplit("/", 1)[1] for p in table.current()[1]) == ["batch_range=0"]
    table.replace_partitions(silver_clean(bronze(spark, {"batch_no": 3, "TransactionID": "TX9"})))
    assert sorted(r["batch_no"] for r in table.read().collect()) == [1, 2, 3]
    assert table.read().columns == silver_clean(raw).columns


def test_silver_folders_follow_ranges_and_single_batches_are_replaced(spark, tmp_path):
    rows = [{"TransactionID": f"TX{n}", "batch_no": n} for n in (1, 2, 999, 1000, 2500)]
    table = silver_table(spark, str(tmp_path / "silver"))
    clean_to_silver(bronze(spark, *rows), table)
    assert [p.rsplit("/", 1)[1] for p in table.current()[1]] == ["batch_range=0", "batch_range=1000", "batch_range=2000"]
    clean_to_silver(bronze(spark, {"TransactionID": "TX-new", "batch_no": 2}), table)
    found = sorted((r["batch_no"], r["TransactionID"]) for r in table.read().collect())
    assert found == [(1, "TX1"), (2, "TX-new"), (999, "TX999"), (1000, "TX1000"), (2500, "TX2500")]
