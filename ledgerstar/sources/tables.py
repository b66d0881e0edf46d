"""Reading the pipeline's stored tables from a folder of Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerstar.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Where a table lives in a folder of tables: ``root/name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one stored table with its declared schema; optionally only some columns, so the
    scan reads nothing else."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def path_missing(error: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    condition = getattr(error, "getCondition", None)
    cond = condition() if callable(condition) else None
    return cond == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None when its path does not exist. Any other failure, such as
    an unreadable file, is raised: a table that cannot be read must never be taken for a
    missing one and overwritten."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is None:
            _ = df.schema
        return df
    except AnalysisException as error:
        if path_missing(error):
            return None
        raise
