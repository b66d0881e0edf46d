"""Projections and cleaning: Bronze rows to the 13 Silver columns plus batch number.

Order: drop, deduplicate, fill, parse, cast. Deduplication comes first so the batch number can
decide which delivery of a transaction survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.parsing import parse_txn_timestamp, text_to_double, text_to_int
from ledgerstar.schemas import (
    BATCH_COLUMN,
    CATEGORICAL_COLUMNS,
    DOUBLE_MEASURES,
    DROPPED_COLUMNS,
    FACT_KEY,
    INT_MEASURES,
    NUMERIC_DEFAULTS,
    SILVER_COLUMNS,
    UNKNOWN,
)


def drop_columns(df: DataFrame, cols: list[str] = DROPPED_COLUMNS) -> DataFrame:
    """Remove columns the cleaned layer does not keep; the others keep their order."""
    return df.drop(*cols)


def dedup_by_key(df: DataFrame, keys: list[str] | str = FACT_KEY,
                 order_col: str = BATCH_COLUMN) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the highest ``order_col``
    survives; ties go to the greatest remaining columns, so the result is deterministic.

    Planned as one hash-partitioned aggregation with a map-side partial step, so a hot key
    (or the NULL group) is reduced before the shuffle instead of landing whole in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]]
    ).select(*df.columns)


def fill_numeric(df: DataFrame, defaults: dict[str, object] = NUMERIC_DEFAULTS) -> DataFrame:
    """NULL to the default in each numeric column; NaN too in floating-point columns."""
    out = {}
    for col, value in defaults.items():
        c = F.col(col)
        if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
            out[col] = F.when(c.isNull() | F.isnan(c), F.lit(float(value))).otherwise(c)
        else:
            out[col] = F.coalesce(c, F.lit(value).cast(df.schema[col].dataType))
    return df.withColumns(out)


def fill_categorical(df: DataFrame, cols: list[str] = CATEGORICAL_COLUMNS,
                     value: str = UNKNOWN) -> DataFrame:
    """NULL to ``value``; empty strings, case and padding stay exactly as delivered."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def parse_timestamp(df: DataFrame, col: str = "TransactionDate", **kwargs) -> DataFrame:
    """Replace a raw date text column by its whole-text, month-first parse (NULL if unfit)."""
    return df.withColumn(col, parse_txn_timestamp(col, **kwargs))


def cast_measures(df: DataFrame, doubles: list[str] = DOUBLE_MEASURES,
                  ints: list[str] = INT_MEASURES) -> DataFrame:
    """Measures to double and int. Text is parsed strictly (NULL when it does not fit);
    typed columns are cast with try_cast, a no-op on typed raw rows."""
    out = {}
    for cols, target, from_text in ((doubles, T.DoubleType(), text_to_double),
                                    (ints, T.IntegerType(), text_to_int)):
        for c in cols:
            if c not in df.columns:
                continue
            dtype = df.schema[c].dataType
            if isinstance(dtype, T.StringType):
                out[c] = from_text(c)
            elif dtype != target:
                out[c] = F.col(c).try_cast(target)
    return df.withColumns(out) if out else df


def silver_clean(bronze: DataFrame, keys: list[str] | str = FACT_KEY) -> DataFrame:
    """Typed raw rows to the 13 cleaned Silver columns plus batch number, one row per
    TransactionID (or other ``keys``) from its highest batch. One shuffle, on the keys."""
    return (
        bronze.transform(drop_columns)
        .transform(dedup_by_key, keys)
        .transform(fill_numeric)
        .transform(fill_categorical)
        .transform(parse_timestamp)
        .transform(cast_measures)
        .select(*SILVER_COLUMNS)
    )
