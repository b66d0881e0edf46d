"""Key lookups and new-member detection. All are equi-joins; no physical strategy is forced.
Small stored dimensions are broadcast by the planner when their measured size is under
spark.sql.autoBroadcastJoinThreshold, and sort-merge joined (with AQE skew splitting) beyond."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apart(df: DataFrame) -> DataFrame:
    """Shuffle an aggregated table once more, evenly. A join on it then shuffles both of its
    sides itself, and only such joins let Spark split the tasks of a frequent key."""
    return df.hint("rebalance")


def lookup_key(df: DataFrame, dim: DataFrame, on: str, key_col: str) -> DataFrame:
    """Left join on one natural column to fetch a stored surrogate key; no match gives NULL."""
    return df.join(dim.select(on, key_col), on, "left")


def lookup_composite_key(df: DataFrame, dim: DataFrame, on: list[str], key_col: str) -> DataFrame:
    """Left join on several natural columns together; a NULL never matches."""
    return df.join(dim.select(*on, key_col), on, "left")


def new_keys(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose non-NULL key the existing table does not hold. NULL keys are never
    new members."""
    stored = existing.select(key).where(F.col(key).isNotNull())
    return incoming.where(F.col(key).isNotNull()).join(stored, key, "left_anti")


def lookup_values(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``df`` with the other columns of ``dim``, which holds each non-NULL ``key`` once: no row is lost
    or multiplied, and a NULL or unknown key gives NULLs.

    The dimension is shuffled evenly first. A sort-merge join then shuffles both sides itself, which
    lets adaptive execution split the rows of a frequent key.
    """
    return df.join(dim.hint("rebalance"), key, "left")
