"""Counts and audits that the jobs report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (repeated and all-NULL rows included; 0
    for an empty table).
    Each count is a global aggregate; Parquet answers it from footers."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of one or several columns; NULL is a value."""
    return df.select(*cols).distinct()


def dedup_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows before and after deduplication on ``keys`` and the duplicates removed. NULL counts
    as one key value."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.struct(*keys)).alias("rows_after"),
    ).withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))
