"""Shared steps of the text operators: reading tables and mapping whole texts through Python in
Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DDL_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.float64(): "double",
             pa.bool_(): "boolean", pa.string(): "string", pa.binary(): "binary"}


ROWS = 500  # rows that a task returns at a time


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{field.name}` {DDL_TYPES[field.type]}" for field in schema)


def byte_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts, in order. Each has at most ``size`` bytes in a binary column, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def map_texts(docs: DataFrame, make: Callable[[], Callable[[bytes], tuple]],
              schema: pa.Schema) -> DataFrame:
    """Apply a function to every whole text as UTF-8 bytes; a null text counts as empty.

    ``make`` is called once per task and returns the function, so what it caches lives as long
    as the task. The result has ``doc_id`` and the columns of ``schema``; other columns of
    ``docs`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):  # results can be larger than texts
                part = batch.slice(start, ROWS)
                columns = zip(*[judge(text or b"") for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0),
                     *(pa.array(c, f.type) for c, f in zip(columns, schema, strict=True))],
                    names=["doc_id", *schema.names])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, f"doc_id bigint, {ddl(schema)}")


def text_column(make: Callable[[], Callable[[bytes], object]], returns: str) -> Column:
    """As ``map_texts``, but a new column of the same rows, which keep all their columns."""
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = make()
        for texts in parts:
            yield texts.map(lambda text: judge(text or b""))

    return F.pandas_udf(run, returns)(F.col("text").cast("binary"))
