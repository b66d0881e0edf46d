"""Dimensional modelling: the calendar, hash-keyed dimensions and the transaction fact.

Keys are hashes of natural values, so the fact computes its foreign keys in place from its own
columns: no join to the dimensions and no second deduplication is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.dates import CALENDAR_END, CALENDAR_START, date_key
from ledgerstar.functions.keys import composite_key, surrogate_key
from ledgerstar.schemas import BATCH_COLUMN, FACT_COLUMNS


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
               col: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (4,383 rows by default).
    Generated by a distributed range, so its size is known to the planner."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(col)
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START,
             end: str = CALENDAR_END) -> DataFrame:
    """The calendar: date_key, date, year, month, day, day_name ('Tuesday'), day_of_week
    (Sunday 1 to Saturday 7), ISO week_of_year, quarter and is_weekend. The year is the
    calendar year while the week is ISO, so 2019-12-30 is year 2019, week 1."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dimension(df: DataFrame, natural_key: list[str], key_col: str, key_expr: Column,
              attributes: list[str] | None = None, pick_by: list[str] | None = None) -> DataFrame:
    """A hash-keyed dimension: one member per distinct natural key (NULL keys excluded), keyed
    by ``key_expr``. With ``attributes``, each member takes them from one row, the smallest by
    ``pick_by`` then the attributes themselves, all from the same row. Members of a composite
    key whose hashes collide keep one row per key. Planned as aggregations with map-side
    partial steps."""
    attributes = attributes or []
    present = df
    for c in natural_key:
        present = present.where(F.col(c).isNotNull())
    if attributes:
        pick = F.min(F.struct(*[F.col(c) for c in (pick_by or []) + attributes])).alias("_pick")
        members = present.groupBy(*natural_key).agg(pick).select(
            *natural_key, *[F.col(f"_pick.{c}").alias(c) for c in attributes]
        )
    else:
        members = present.select(*natural_key).distinct()
    keyed = members.withColumn(key_col, key_expr)
    cols = natural_key + attributes
    if len(natural_key) == 1:
        # One member per value already gives one per hash key.
        return keyed.select(key_col, *cols)
    one_per_key = keyed.groupBy(key_col).agg(F.min(F.struct(*cols)).alias("_m"))
    return one_per_key.select(key_col, *[F.col(f"_m.{c}").alias(c) for c in cols])


def dim_customer(silver: DataFrame) -> DataFrame:
    """One member per non-NULL AccountID, keyed by its hash. Age and occupation come from one
    row of the account: its earliest batch, then its lowest TransactionID."""
    return dimension(
        silver, ["AccountID"], "customer_key", surrogate_key("AccountID"),
        attributes=["CustomerAge", "CustomerOccupation"],
        pick_by=[BATCH_COLUMN, "TransactionID"],
    )


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct cleaned locations ('Unknown' included), compared exactly."""
    return dimension(silver, ["Location"], "location_key", surrogate_key("Location"))


def dim_transaction_type(silver: DataFrame) -> DataFrame:
    """Distinct cleaned transaction types ('Unknown' included), compared exactly."""
    return dimension(silver, ["TransactionType"], "transaction_type_key",
                     surrogate_key("TransactionType"))


def dim_junk(silver: DataFrame) -> DataFrame:
    """Observed (Channel, MerchantID) pairs, not their cross product, under one composite key."""
    return dimension(silver, ["Channel", "MerchantID"], "junk_key",
                     composite_key("Channel", "MerchantID"))


def fact_transactions(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned transaction: its ID, five foreign keys and four measures (then any
    ``keep`` columns of Silver). The date key keeps the day, not the time, and is kept even
    outside the calendar."""
    return silver.select(
        "TransactionID",
        surrogate_key("AccountID").alias("customer_key"),
        surrogate_key("TransactionType").alias("transaction_type_key"),
        date_key("TransactionDate").alias("date_key"),
        surrogate_key("Location").alias("location_key"),
        composite_key("Channel", "MerchantID").alias("junk_key"),
        "TransactionAmount",
        "TransactionDuration",
        "AccountBalance",
        "LoginAttempts",
        *keep,
    ).select(*FACT_COLUMNS, *keep)


def one_member(dim: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key of a stored dimension that may repeat members: the row with the
    smallest values, NULL last, so that a join on the key never multiplies facts."""
    rest = [c for c in dim.columns if c != key]
    order = [v for c in rest for v in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    least = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*order)).alias("_m"))
    return least.select(*[F.col(c) if c == key else F.col(f"_m.{c}").alias(c) for c in dim.columns])
