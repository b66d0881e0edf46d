"""Customers of the published star divided into segments of similar behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.segments import segments
from ledgerstar.session import new_workspace, stored
from ledgerstar.sources.lake import VersionedTable
from ledgerstar.sources.tables import read_table

MEASURES = ["TransactionAmount", "AccountBalance", "LoginAttempts"]
FIGURES = ["transactions", *MEASURES]


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer of the fact: its number of transactions and the mean of each measure.
    Facts without a customer or with a missing or NaN measure do not count."""
    fact = read_table(spark, root, "wh_fact_transactions", ["customer_key", *MEASURES]).dropna()
    return fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transactions"), *[F.mean(m).alias(m) for m in MEASURES])


def customer_segments(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Every customer's segment, 1 (the largest) to 5, and its distance from the segment's centre.

    Customers are compared by how often they transact and by their usual amount, balance and login
    attempts. What each segment is like, its number of customers and the mean of those figures, is
    written to the versioned table ``segment_profiles`` in the workspace, for the dashboard's legend.
    """
    found = stored(segments(customer_profiles(spark, root), FIGURES), "customers")
    profiles = found.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.mean(f).alias(f"mean_{f}") for f in FIGURES])
    folder = workspace or new_workspace(spark, "customer-segments")
    VersionedTable(spark, f"{folder}/segment_profiles").replace(profiles)
    return found.select("customer_key", "segment", "distance")
