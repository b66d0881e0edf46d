"""Builders of small made-up raw rows for tests."""

from __future__ import annotations

from ledgerstar.schemas import BRONZE_SCHEMA, RAW_COLUMNS

BASE = {
    "TransactionID": "TX1", "AccountID": "AC1", "TransactionAmount": 10.0,
    "TransactionDate": "4/11/2023 16:29", "TransactionType": "Debit", "TransactionDuration": 60,
    "AccountBalance": 100.0, "Channel": "ATM", "Location": "Brackwater", "DeviceID": "D1",
    "IPAddress": "192.0.2.1", "MerchantID": "M015", "CustomerAge": 30,
    "CustomerOccupation": "Doctor", "LoginAttempts": 1, "source": "bank_transactions",
    "ingested_at": "2026-05-07 00:00:00", "batch_id": "BANK-BATCH-0001", "batch_no": 1,
}


def bronze(spark, *changes: dict):
    """Raw rows, each the base row with some fields changed (made up for the test)."""
    rows = []
    for change in changes:
        row = {**BASE, **change}
        rows.append(tuple(row[c] for c in RAW_COLUMNS + ["batch_no"]))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def broken(batch_no: int) -> dict:
    """A raw row whose line did not parse: every field NULL but the batch number."""
    return {**{c: None for c in RAW_COLUMNS}, "batch_no": batch_no}
