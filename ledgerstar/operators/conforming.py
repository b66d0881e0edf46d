"""One member for each group of spelling variants of a dimension's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import trim_white_space
from ledgerstar.operators.joins import lookup_values


def representatives(dim: DataFrame, key: str, values: list[str], fact: DataFrame) -> DataFrame:
    """The members of ``dim`` that another one stands for: ``key`` and ``conformed``, the key to use
    instead.

    Members are variants when all their ``values`` agree without regard to case and outer white space.
    The one that most rows of ``fact`` hold represents them, the smallest key on a tie. Members with a
    NULL value have no variants.
    """
    plain = F.struct(*[F.lower(trim_white_space(v)).alias(v) for v in values])
    members = dim.where(" and ".join(f"{v} is not null" for v in values)).select(key, plain.alias("group")).distinct()
    used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    counted = members.join(used, key, "left")
    best = counted.groupBy("group").agg(
        F.min(F.struct((-F.coalesce("rows", F.lit(0))).alias("order"), F.col(key).alias("conformed"))).alias("best"))
    return (members.join(best, "group").select(key, F.col("best.conformed").alias("conformed"))
            .where(F.col(key) != F.col("conformed")))


def conform_keys(fact: DataFrame, dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``fact`` with ``key`` replaced by that of the member's representative; ``dim`` holds each key
    once. Every other column, the number of rows and keys without a member stay. Doing it again changes
    nothing."""
    found = lookup_values(fact, representatives(dim, key, values, fact), key)
    return found.withColumn(key, F.coalesce("conformed", key)).select(*fact.columns)
