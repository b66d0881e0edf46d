"""Cutting source records into batches, stamping lineage, choosing a run's batch and skipping
batches already consumed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.dates import utc_date
from ledgerstar.functions.parsing import batch_file_name, batch_id
from ledgerstar.operators.ordering import global_ordinal
from ledgerstar.schemas import BATCH_COLUMN

BATCH_SIZE = 50
SOURCE_NAME = "bank_transactions"
PIPELINE_START = "2026-05-07"
INGESTED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def assign_batches(df: DataFrame, order_by: list[str], size: int = BATCH_SIZE,
                   out_col: str = BATCH_COLUMN) -> DataFrame:
    """Number ordered records into consecutive batches of ``size`` from 1: batch =
    floor(ordinal / size) + 1 for a zero-based ordinal, so ceil(n / size) batches, each full
    but the last."""
    numbered = global_ordinal(df, order_by, "_ordinal")
    return numbered.withColumn(
        out_col, (F.floor(F.col("_ordinal") / F.lit(size)) + 1).cast("bigint")
    ).drop("_ordinal")


def stamp_lineage(df: DataFrame, ingested_at: Column | str, source: str = SOURCE_NAME,
                  batch_col: str = BATCH_COLUMN) -> DataFrame:
    """Add source, ingested_at (text yyyy-MM-dd HH:mm:ss) and batch_id (BANK-BATCH-0007).

    ``ingested_at`` is the run time, given by the caller as text or a timestamp column; the
    clock is never read here.
    """
    at = F.lit(ingested_at) if isinstance(ingested_at, str) else ingested_at
    at = F.date_format(at.cast("timestamp"), INGESTED_AT_FORMAT)
    return df.withColumns({
        "source": F.lit(source),
        "ingested_at": at,
        "batch_id": batch_id(batch_col),
    })


def batch_for_date(run_date: Column, start: str = PIPELINE_START) -> Column:
    """The batch a run date owes: whole days since ``start`` plus 1."""
    return (F.datediff(run_date, F.lit(start).cast("date")) + 1).cast("bigint")


def select_batch_for_date(runs: DataFrame, total: Column | int, date_col: str = "logical_date",
                          start: str = PIPELINE_START, out_col: str = BATCH_COLUMN) -> DataFrame:
    """Give each run (a timestamp, taken as its UTC date) its batch number; runs whose batch
    lies outside 1..total give no row. ``total`` may be a scalar-subquery column."""
    total_col = F.lit(total) if isinstance(total, int) else total
    with_batch = runs.withColumn(out_col, batch_for_date(utc_date(date_col), start))
    return with_batch.filter(F.col(out_col).between(F.lit(1), total_col)).withColumn(
        "file_name", batch_file_name(out_col)
    )


def consume_once(bronze: DataFrame, ledger: DataFrame, batch_col: str = BATCH_COLUMN) -> DataFrame:
    """Raw rows of batches the ledger does not list, unchanged and with repeats kept. A
    left-anti join on the batch number; the ledger side is one row per batch."""
    consumed = ledger.select(batch_col).where(F.col(batch_col).isNotNull()).distinct()
    return bronze.join(consumed, batch_col, "left_anti").select(*bronze.columns)
