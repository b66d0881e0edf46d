"""Repair of loads that were lost: a batch was recorded as consumed, but its transactions never
reached the published fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.operators.cleaning import silver_clean
from ledgerstar.operators.dimensions import fact_transactions
from ledgerstar.operators.joins import new_keys
from ledgerstar.operators.loads import insert_only
from ledgerstar.plans.star import DIMENSIONS
from ledgerstar.schemas import BATCH_COLUMN, FACT_KEY, FACT_SCHEMA
from ledgerstar.session import cut_lineage, new_workspace
from ledgerstar.sources.lake import AppendTable
from ledgerstar.sources.tables import read_table, table_path

RECOVERED_SCHEMA = T.StructType([T.StructField(FACT_KEY, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())])


@dataclass
class InsertOnlyStar:
    """The published star as insert-only tables under ``root``, each on top of the stored table of
    the folder ``stored`` (if any), and the log of recovered transactions."""

    spark: SparkSession
    root: str
    stored: str | None = None

    def _table(self, name: str, schema: T.StructType) -> AppendTable:
        base = table_path(self.stored, f"wh_{name}") if self.stored else None
        return AppendTable(self.spark, f"{self.root}/{name}", schema, base=base)

    def fact(self) -> AppendTable:
        return self._table("fact_transactions", FACT_SCHEMA)

    def dimension(self, name: str) -> AppendTable:
        return self._table(name, next(s for n, _, _, s in DIMENSIONS if n == name))

    def recovered(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/recovered", RECOVERED_SCHEMA)


def lost_rows(bronze: DataFrame, ledger: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows of consumed batches whose TransactionID the fact does not hold. Repeated ledger
    entries and rows without TransactionID make no difference."""
    consumed = bronze.join(ledger.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_semi")
    return new_keys(consumed, fact, FACT_KEY).select(*bronze.columns)


def recover(bronze: DataFrame, ledger: DataFrame, star: InsertOnlyStar) -> int:
    """Load what consumed batches delivered but the fact lacks; returns the number of transactions.

    Each one comes from its highest consumed batch. What is stored never changes. Missing dimension
    members are written first, then the log of recovered transactions, the fact last: after a stop the
    next run finds the same transactions missing, and every step adds only what is not there yet.
    """
    lost = cut_lineage(silver_clean(lost_rows(bronze, ledger, star.fact().read())))
    for name, members, key, _ in DIMENSIONS:
        insert_only(members(lost), star.dimension(name), key)
    insert_only(lost.select(FACT_KEY, BATCH_COLUMN), star.recovered(), FACT_KEY)
    insert_only(fact_transactions(lost), star.fact(), FACT_KEY)
    return lost.count()


def recovered_per_batch(star: InsertOnlyStar) -> DataFrame:
    """How many transactions of each consumed batch had been lost: batch_no and transactions."""
    log = star.recovered().read()
    if log is None:
        log = star.spark.createDataFrame([], RECOVERED_SCHEMA)
    return log.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("transactions"))


def recover_lost_loads(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The published fact after every transaction of the consumed raw batches that it lacked has been
    loaded."""
    star = InsertOnlyStar(spark, workspace or new_workspace(spark, "recovery"), root)
    recover(read_table(spark, root, "bronze_txn"), read_table(spark, root, "consumed_batches"), star)
    return star.fact().read()
