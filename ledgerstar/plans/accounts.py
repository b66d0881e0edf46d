"""What the raw layer knows about accounts and the published star does not keep: the time of day,
devices, earlier attributes of a customer, and the balance at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.keys import surrogate_key
from ledgerstar.functions.parsing import is_blank, parse_txn_timestamp, trim_white_space
from ledgerstar.operators.graphs import groups_by_shared
from ledgerstar.operators.history import monthly_closing, versions, with_first_use, with_past, with_session
from ledgerstar.schemas import BATCH_COLUMN
from ledgerstar.session import cut_lineage
from ledgerstar.sources.tables import read_table

BURST_GAP = 600  # seconds


def _timed_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Raw rows of a known transaction and account with their parsed time as ``at``."""
    rows = read_table(spark, root, "bronze_txn", ["TransactionID", "AccountID", "TransactionDate", *columns])
    return (rows.withColumn("at", parse_txn_timestamp("TransactionDate")).drop("TransactionDate")
            .where("TransactionID is not null and AccountID is not null and at is not null"))


def _known(value: Column) -> Column:
    """The value, or NULL if it is blank."""
    return F.when(~is_blank(value), value)


def account_bursts(spark: SparkSession, root: str, gap_seconds: int = BURST_GAP) -> DataFrame:
    """Accounts used in at least two locations within one burst of activity, for fraud review.

    A burst goes on while an account's next transaction is at most ``gap_seconds`` later, over batch
    borders and midnight. One row per such burst: its first and last time and its distinct
    transactions, locations (without regard to case and outer white space) and devices.
    """
    place = F.nullif(F.lower(trim_white_space("Location")), F.lit(""))
    rows = (_timed_rows(spark, root, ["Location", "DeviceID"]).withColumn("Location", place)
            .distinct())  # re-sent and repeated rows change nothing
    return (with_session(cut_lineage(rows), ["AccountID"], "at", gap_seconds, "burst_start")
            .groupBy("AccountID", "burst_start")
            .agg(F.max("at").alias("burst_end"), F.count_distinct("TransactionID").alias("transactions"),
                 F.count_distinct("Location").alias("locations"), F.count_distinct("DeviceID").alias("devices"))
            .where("locations >= 2"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's age and occupation, with the batches in which it begins and
    ends.

    The insert-only dimension keeps a member as first seen; this history keeps the changes. Of several
    values in one batch the highest age counts, then the greatest occupation. A missing value is no
    change.
    """
    rows = (read_table(spark, root, "bronze_txn", ["AccountID", "CustomerAge", "CustomerOccupation", BATCH_COLUMN])
            .where("AccountID is not null and CustomerAge is not null and CustomerOccupation is not null"))
    states = (rows.groupBy("AccountID", BATCH_COLUMN)
              .agg(F.max(F.struct("CustomerAge", "CustomerOccupation")).alias("pair"))
              .select("AccountID", BATCH_COLUMN, "pair.*"))
    found = versions(cut_lineage(states), ["AccountID"], BATCH_COLUMN, ["CustomerAge", "CustomerOccupation"])
    return found.select(
        surrogate_key("AccountID").alias("customer_key"), "AccountID", "CustomerAge", "CustomerOccupation",
        F.col("from_batch_no").alias("from_batch"), F.col("to_batch_no").alias("to_batch"), "is_current")


def monthly_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each account's closing balance per calendar month, from its first month to its last.

    The balance is that of the month's latest transaction, the highest batch deciding between equal
    times. A month without transactions takes over the balance of the month before and is marked as
    carried.
    """
    rows = _timed_rows(spark, root, ["AccountBalance", BATCH_COLUMN]).where(
        F.col("AccountBalance").isNotNull() & ~F.isnan("AccountBalance"))
    months = monthly_closing(rows, "AccountID", "at", "TransactionID", "AccountBalance", [BATCH_COLUMN, "TransactionID"])
    return months.select("AccountID", "month", F.col("items").cast("bigint").alias("transactions"),
                         F.col("closing").alias("closing_balance"), "carried")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by the devices they share, directly or over other accounts, to find fraud
    rings. An account that shares no device is a group of its own.

    One row per account: its group's smallest account, number of accounts and number of devices.
    """
    uses = read_table(spark, root, "bronze_txn", ["AccountID", "DeviceID"])
    uses = uses.withColumn("DeviceID", _known(F.col("DeviceID"))).dropna()
    return (groups_by_shared(uses, "AccountID", "DeviceID")
            .withColumnsRenamed({"members": "accounts", "things": "devices"}))


def transaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction described by what its account did before it, as input of a fraud model.

    A transaction counts as last delivered. Only transactions with a strictly smaller time are looked
    at, so a later one never changes a row: minutes since the latest of them, number and amount of
    those at most 24 hours before, mean amount of all, and whether device and location are new.
    """
    order = ["at", "TransactionAmount", "AccountID", "DeviceID", "Location"]
    rows = _timed_rows(spark, root, ["TransactionAmount", "DeviceID", "Location", BATCH_COLUMN]).where(
        F.col("TransactionAmount").isNotNull() & ~F.isnan("TransactionAmount"))
    rows = cut_lineage(rows.groupBy("TransactionID").agg(F.max(F.struct(BATCH_COLUMN, *order)).alias("_r"))
                       .select("TransactionID", *[F.col("_r")[c].alias(c) for c in order]))
    found = with_past(rows, "AccountID", "at", "TransactionAmount")
    found = with_first_use(found, "AccountID", "at", _known(F.col("DeviceID")), "new_device")
    place = _known(F.lower(trim_white_space("Location")))
    found = with_first_use(found, "AccountID", "at", place, "new_location")
    return found.select(
        "TransactionID", "AccountID", F.col("at").alias("time"),
        F.floor(F.col("_last") / 60).alias("minutes_since_last"), F.col("_recent").alias("transactions_24h"),
        F.col("_recent_amount").alias("amount_24h"),
        F.when(F.col("_earlier") > 0, F.col("_earlier_amount") / F.col("_earlier")).alias("mean_amount_before"),
        "new_device", "new_location")
