"""Parquet layers of the lake: scans and the append-only sinks. Replacing contents goes through
the versioned tables of ledgerstar.sources.lake, which never delete stored files.

Partitioned writes first rebalance on the partition column into the session's shuffle
partition count: each partition value's rows are gathered into one task (about one file per
batch), the writes stay parallel, and adaptive execution splits a hot value across several
tasks, rather than every task writing a small file into every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.schemas import BATCH_COLUMN

RANGE = 1000  # batch numbers that share a partition
# Tasks move their own outputs into place. Otherwise one process moves all of them at the end, which
# takes long for many small ones. For folders that nobody reads before the write has ended.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def batch_range(batch_col: str = BATCH_COLUMN) -> Column:
    """The storage partition of a batch: the first batch number of its range."""
    return (F.floor(F.col(batch_col) / RANGE) * RANGE).cast("bigint")


def rebalance_on(df: DataFrame, *cols: str) -> DataFrame:
    """Rows grouped by ``cols`` for a partitioned write; see the module notes."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", n, *cols)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType,
                 columns: list[str] | None = None) -> DataFrame:
    """Read a stored layer with its declared schema, or only some of its columns (the scan's
    ReadSchema then holds just those)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def jsonl_batch_sink(df: DataFrame, path: str, batch_col: str = BATCH_COLUMN) -> None:
    """Write each batch as its own JSON Lines output, one folder per batch, NULL fields kept
    as explicit nulls."""
    (
        rebalance_on(df, batch_col)
        .write.mode("append")
        .option("ignoreNullFields", False)
        .partitionBy(batch_col)
        .json(path)
    )


def write_batch_files(df: DataFrame, path: str, name_col: str, order_by: list[str]) -> None:
    """Write each batch as one JSON Lines output ``path/name_col=<name>`` whose lines follow
    ``order_by``, which is not written. NULL fields are kept as explicit nulls. Readers must not see
    ``path`` before the write has ended."""
    (
        df.repartition(name_col)
        .sortWithinPartitions(name_col, *order_by)
        .drop(*order_by)
        .write.mode("errorifexists")
        .options(**MOVED_BY_TASKS)
        .option("ignoreNullFields", False)
        .partitionBy(name_col)
        .json(path)
    )


def bronze_append(df: DataFrame, path: str, batch_col: str = BATCH_COLUMN) -> bool:
    """Append raw rows to the raw layer, partitioned by ranges of batches. Writes nothing, and
    returns False, when there are no rows. Stored batches are never rewritten."""
    if df.isEmpty():
        return False
    ranged = df.withColumn("batch_range", batch_range(batch_col))
    rebalance_on(ranged, "batch_range").write.mode("append").partitionBy("batch_range").parquet(path)
    return True
