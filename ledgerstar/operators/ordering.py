"""Order-dependent computations without a single-task global window.

Both helpers range-partition the rows on their ordering, work inside each partition, and carry
a per-partition summary (at most one row per partition, a bounded table that is safe to
broadcast) across partitions. A hot value of the ordering is split across tasks by the range
partitioner like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_ordinal(df: DataFrame, order_cols: list[str], out_col: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add a zero-based ordinal in ``order_cols`` order (which should be unique).

    Rows are range-partitioned and sorted within partitions; the position within a partition
    comes from monotonically_increasing_id (partition id in the upper bits, row index in the
    lower 33), and each partition's offset is the number of rows in the partitions before it.
    """
    n = _partitions(df, partitions)
    # Stored once: range bounds are sampled, so computing the partitions twice could differ.
    ranged = cut_lineage(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumns({
            "_pid": F.shiftright(F.col("_mid"), 33),
            "_local": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)),
        })
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add, for each row, the largest ``value_col`` over rows with a strictly smaller
    ``order_col`` (NULL when there is none). ``order_col`` should be unique."""
    n = _partitions(df, partitions)
    ranged = cut_lineage(
        df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        ranged.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
        .withColumn("_carry", F.max("_pmax").over(earlier))
        .select("_pid", "_carry")
    )
    return (
        ranged.withColumn("_local", F.max(value_col).over(local))
        .join(F.broadcast(carry), "_pid")
        .withColumn(out_col, F.greatest("_local", "_carry"))
        .drop("_pid", "_local", "_carry")
    )
