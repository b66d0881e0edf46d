import pytest

from ledgerstar.schemas import BRONZE_SCHEMA
from ledgerstar.sources.lake import EpochTable
from ledgerstar.streaming.landing import (
    QUARANTINE_SCHEMA,
    DeliveredFact,
    StreamedStar,
    daily_totals_of,
    stream_daily_totals,
    stream_incremental_star,
    stream_to_bronze,
)


def record(tid, amount, date):
    """A landing record made up for the test."""
    return ('{"TransactionID": "%s", "AccountID": "AC1", "TransactionAmount": %s, '
            '"TransactionDate": "%s", "TransactionType": "Debit", "Channel": "ATM", '
            '"MerchantID": "M001", "Location": "X"}' % (tid, amount, date))


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()

    def arrive(batch_no, *lines):
        (folder / f"bank_batch_{batch_no:04d}.json").write_text("\n".join(lines) + "\n")

    return str(folder), arrive


def test_stream_reads_each_file_once_across_restarts(spark, tmp_path, landing):
    folder, arrive = landing
    bronze = EpochTable(spark, f"{tmp_path}/bronze", BRONZE_SCHEMA)
    quarantine = EpochTable(spark, f"{tmp_path}/quarantine", QUARANTINE_SCHEMA)
    checkpoint = f"{tmp_path}/checkpoint"
    arrive(1, record("T1", 1.0, "1/2/2024 10:00"), "", "{broken\r")
    arrive(2, record("T2", 2.0, "1/2/2024 11:00"))
    stream_to_bronze(spark, folder, bronze, checkpoint, quarantine, max_files_per_trigger=1)
    arrive(3, record("T3", 3.0, "1/3/2024 11:00"), '{"TransactionID": 5}')
    for _ in range(2):
        stream_to_bronze(spark, folder, bronze, checkpoint, quarantine, max_files_per_trigger=1)
    rows = bronze.read().collect()
    assert sorted(r["TransactionID"] or "" for r in rows) == ["", "", "T1", "T2", "T3"]
    bad = sorted((r["file_name"], r["line_no"], r["line"]) for r in quarantine.read().collect())
    assert bad == [("bank_batch_0001.json", 3, "{broken\r"),
                   ("bank_batch_0003.json", 2, '{"TransactionID": 5}')]


def test_resend_moves_amount_and_day(spark, tmp_path, landing):
    folder, arrive = landing
    latest = DeliveredFact(spark, f"{tmp_path}/latest")
    checkpoint = f"{tmp_path}/checkpoint"
    arrive(1, record("T1", 1.0, "1/2/2024 10:00"), record("T2", 2.0, "1/2/2024 10:00"))
    stream_daily_totals(spark, folder, latest, checkpoint)
    arrive(2, record("T1", 5.0, "1/3/2024 10:00"))
    stream_daily_totals(spark, folder, latest, checkpoint)
    stream_daily_totals(spark, folder, latest, checkpoint)
    totals = sorted(tuple(r) for r in daily_totals_of(latest.read()).collect())
    assert totals == [(20240102, 1, 2.0), (20240103, 1, 5.0)]


def test_highest_batch_wins_whatever_arrives_first(spark, tmp_path, landing):
    folder, arrive = landing
    star = StreamedStar(spark, f"{tmp_path}/warehouse")
    quarantine = EpochTable(spark, f"{tmp_path}/quarantine", BRONZE_SCHEMA)
    for batch in (2, 1, 3):
        arrive(batch, record("T1", float(min(batch, 2)), "1/2/2024 10:00"), record(f"N{batch}", 9.0, "1/2/2024 10:00"))
        stream_incremental_star(spark, folder, star, f"{tmp_path}/checkpoint", quarantine, max_files_per_trigger=1)
        rows = sorted((r["TransactionID"], r["TransactionAmount"]) for r in star.fact().read().collect())
        assert ("T1", 2.0) in rows
    assert rows == [("N1", 9.0), ("N2", 9.0), ("N3", 9.0), ("T1", 2.0)]
    assert star.dimension("dim_customer").read().count() == 1
    assert star.fact().deliveries.read().count() == 6  # each micro-batch wrote what it received


def test_stream_reads_batches_that_spark_wrote(spark, tmp_path, landing):
    folder, arrive = landing
    arrive(1, record("T1", 1.0, "1/2/2024 10:00"))
    rows = [(f"bank_batch_{i:04d}.json", line) for i in (2, 3) for line in (record(f"T{i}", 1.0, "1/2/2024 10:00"), "{broken")]
    lines = spark.createDataFrame(rows, "file_name string, line string").coalesce(1)
    lines.write.partitionBy("file_name").text(f"{folder}/outputs")
    lines.select("line").write.text(f"{folder}/other")  # no batch by its name
    bronze = EpochTable(spark, f"{tmp_path}/bronze", BRONZE_SCHEMA)
    quarantine = EpochTable(spark, f"{tmp_path}/quarantine", QUARANTINE_SCHEMA)
    for _ in range(2):
        stream_to_bronze(spark, folder, bronze, f"{tmp_path}/checkpoint", quarantine)
    assert sorted((r["batch_no"], r["TransactionID"] or "") for r in bronze.read().collect()) == [
        (1, "T1"), (2, ""), (2, "T2"), (3, ""), (3, "T3")]
    assert sorted((r["file_name"], r["line_no"]) for r in quarantine.read().collect()) == [
        ("bank_batch_0002.json", 2), ("bank_batch_0003.json", 2)]
