"""Lake tables with replay-safe writes on plain Parquet.

AppendTable   an insert-only table: new rows are added as new files, stored files never change.
PartitionedTable a versioned table kept as partitions listed in a manifest per commit, so a
               change rewrites only some partitions (see below).
VersionedTable a table that readers always see whole: every replace writes a new, immutable
               version folder and then appends one row to the table's commit log; readers take
               the newest committed version. A failed write leaves no commit, so readers keep
               the previous version, and a retry simply writes another version.

Both may adopt an existing Parquet table as their starting contents (``base``). The base is
only ever read, never written, so a published table can be taken over without copying it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.sources.layers import rebalance_on
from ledgerstar.sources.tables import read_if_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("tag", T.StringType()),
])


def _one_row(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    """A one-row DataFrame of literals, built in the JVM (no Python rows to ship)."""
    cols = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging table); never call it on a path
    that came from elsewhere."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


class AppendTable:
    """An insert-only Parquet table at ``path``, optionally on top of a read-only ``base``.
    Stored files are never rewritten or removed."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 base: str | None = None):
        self.spark, self.path, self.schema, self.base = spark, path.rstrip("/"), schema, base

    def read(self) -> DataFrame | None:
        """The table's rows, or None when neither the table nor its base exists."""
        parts = [df for df in (read_if_exists(self.spark, p, self.schema)
                               for p in (self.base, self.path) if p) if df is not None]
        if not parts:
            return None
        if self.schema is not None:  # without the columns that only name folders
            parts = [df.select(*self.schema.fieldNames()) for df in parts]
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def append(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if partition_by:
            rebalance_on(df, *partition_by).write.mode("append").partitionBy(
                *partition_by).parquet(self.path)
        else:
            df.write.mode("append").parquet(self.path)


class VersionedTable:
    """A Parquet table replaced atomically by writing versions; see the module notes."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 base: str | None = None):
        self.spark, self.path, self.schema, self.base = spark, path.rstrip("/"), schema, base

    @property
    def commit_log(self) -> str:
        return f"{self.path}/_commits"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.commit_log, COMMIT_SCHEMA)

    def current(self) -> tuple[int, str] | None:
        """(version, folder) of the newest committed version, or None before the first."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "folder").first()
        return (int(row["version"]), row["folder"]) if row else None

    def tags(self) -> DataFrame | None:
        """The commit log: one row per committed version with its folder and tag."""
        return self._log()

    def has_tag(self, tag: str) -> bool:
        """Whether a committed version carries ``tag`` (for example a stream's epoch), so a
        replayed step can tell that it was already applied."""
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).isEmpty()

    def read(self) -> DataFrame | None:
        """The newest committed version, else the base, else None (the table is missing)."""
        cur = self.current()
        if cur is not None:
            reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
            return reader.parquet(f"{self.path}/{cur[1]}")
        if self.base:
            return read_if_exists(self.spark, self.base, self.schema)
        return None

    def exists(self) -> bool:
        return self.read() is not None

    def replace(self, df: DataFrame, tag: str | None = None,
                save: Callable[[DataFrame, str], None] | None = None) -> int:
        """Write ``df`` as the next version and commit it (with an optional ``tag``); returns
        the version number. ``df`` may read the current version: it is never the folder being
        written. ``save`` writes the version's folder in another form than plain Parquet."""
        cur = self.current()
        version = (cur[0] if cur else 0) + 1
        folder = f"v{version:010d}-{uuid.uuid4().hex}"
        out = df.select(*self.schema.fieldNames()) if self.schema is not None else df
        if save:
            save(out, f"{self.path}/{folder}")
        else:
            out.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        (_one_row(self.spark, {"version": version, "folder": folder, "tag": tag}, COMMIT_SCHEMA)
         .write.mode("append").parquet(self.commit_log))
        return version


EPOCH_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("folder", T.StringType()),
])


class EpochTable:
    """An append-only table whose appends are numbered (a stream's micro-batch ids).

    Each append writes a new folder and then records (epoch, folder) in the table's commit
    log. Appending an epoch that is already recorded does nothing, so a micro-batch replayed
    after a restart is applied exactly once. Readers see only recorded folders; a folder left
    by an attempt that stopped before recording is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    @property
    def commit_log(self) -> str:
        return f"{self.path}/_epochs"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.commit_log, EPOCH_SCHEMA)

    def has_epoch(self, epoch: int) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("epoch") == epoch).isEmpty()

    def next_epoch(self) -> int:
        """A number above all recorded ones, for appends that no stream numbers."""
        log = self._log()
        last = None if log is None else log.agg(F.max("epoch")).first()[0]
        return 0 if last is None else last + 1

    def append(self, df: DataFrame, epoch: int, partition_by: dict[str, Column] | None = None) -> bool:
        """Append ``df`` as ``epoch`` unless that epoch is recorded; returns whether it wrote.
        An empty ``df`` records the epoch without writing a folder. ``partition_by`` names the
        folders' columns, which readers do not get, and what they hold."""
        if self.has_epoch(epoch):
            return False
        folder = None
        if not df.isEmpty():
            folder = f"epoch={epoch:012d}-{uuid.uuid4().hex}"
            out = df.select(*self.schema.fieldNames())
            if partition_by:
                out = rebalance_on(out.withColumns(partition_by), *partition_by)
            writer = out.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{self.path}/{folder}")
        (_one_row(self.spark, {"epoch": epoch, "folder": folder}, EPOCH_SCHEMA)
         .write.mode("append").parquet(self.commit_log))
        return folder is not None

    def read(self) -> DataFrame:
        """All recorded appends (the first recorded folder of each epoch)."""
        log = self._log()
        empty = self.spark.createDataFrame([], self.schema)
        if log is None:
            return empty
        firsts = log.where(F.col("folder").isNotNull()).groupBy("epoch").agg(
            F.min("folder").alias("folder"))
        folders = [r["folder"] for r in firsts.orderBy("epoch").collect()]
        if not folders:
            return empty
        return (self.spark.read.schema(self.schema).option("basePath", self.path)
                .parquet(*[f"{self.path}/{f}" for f in folders])
                .select(*self.schema.fieldNames()))


# A commit's manifest is one text value: its partition folders, one per line.
PARTITION_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("manifest", T.StringType()),
])


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; it is an error when it exists."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, False).close()


class Progress:
    """How far a run has come, told by the name ``<run>@<step>`` of one empty file in ``folder``. A step
    forward renames the file, which is atomic and leaves one file however many steps there are."""

    def __init__(self, spark: SparkSession, folder: str, run: str):
        self.fs, self.folder = _file_system(spark, folder)
        self.new_path, self.run, self.at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, run, None

    def move(self, step: int) -> None:
        path = self.new_path(self.folder, f"{self.run}@{step}")
        if self.at is None:
            self.fs.create(path, False).close()
        elif not self.fs.rename(self.at, path):
            raise OSError(f"cannot record step {step} in {self.folder}")
        self.at = path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, none when it is missing."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isFile())


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


class PartitionedTable:
    """A versioned table laid out in partitions, where an upsert rewrites only the partitions it
    touches (copy-on-write per partition).

    Each commit records a manifest: the folder holding each partition's current files. An upsert
    reads only the key and partition columns to find the partitions that hold a changed key,
    rewrites those partitions into a new version folder, and reuses every other partition's
    folder as it is. A change that moves a row to another partition (a corrected date) is
    found through its key, so the old copy is removed too. Like VersionedTable, a failed write
    leaves no commit and readers keep the previous manifest; a stored ``base`` table is adopted
    as the starting contents and rewritten into partitions on the first upsert. The upsert
    itself is ledgerstar.operators.loads.upsert_partitions.

    ``unit`` names the column whose values ``replace_partitions`` replaces one by one. It is the
    partition column unless a partition holds a range of such values.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                 partition_expr, base: str | None = None,
                 partition_type: T.DataType = T.IntegerType(), unit: str | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.unit = unit or partition_col
        self.partition_col, self.partition_expr, self.base = partition_col, partition_expr, base
        self.partition_type = partition_type

    @property
    def commit_log(self) -> str:
        return f"{self.path}/_commits"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.commit_log, PARTITION_COMMIT_SCHEMA)

    def tags(self) -> DataFrame | None:
        return self._log()

    def has_tag(self, tag: str) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).isEmpty()

    def current(self) -> tuple[int, list[str]] | None:
        """(version, manifest of partition folders) of the newest commit, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).first()
        if not row:
            return None
        manifest = row["manifest"] or ""
        return int(row["version"]), [p for p in manifest.split("\n") if p]

    @property
    def _stored_columns(self) -> list[str]:
        names = self.schema.fieldNames()
        return names if self.partition_col in names else names + [self.partition_col]

    def read_parts(self, parts: list[str]) -> DataFrame:
        """Rows of the given partition folders, with the partition column. All version folders are
        read in one scan, pruned to the listed partitions, so a table of many runs needs no larger
        plan than one of a single run."""
        extra = [] if self.partition_col in self.schema.fieldNames() else [
            T.StructField(self.partition_col, self.partition_type)]
        schema = T.StructType(self.schema.fields + extra + [
            T.StructField("version", T.StringType())])
        if not parts:
            return self.spark.createDataFrame([], schema).drop("version")
        folders = sorted({p.split("/", 1)[0] for p in parts})
        listed = [f"{p.split('/', 1)[0].split('=', 1)[1]}/{'' if self.value_of(p) is None else self.value_of(p)}"
                  for p in parts]
        part = F.concat("version", F.lit("/"), F.coalesce(F.col(self.partition_col).cast("string"), F.lit("")))
        return (self.spark.read.schema(schema).option("basePath", self.path)
                .parquet(*[f"{self.path}/{folder}" for folder in folders])
                .where(part.isin(listed)).drop("version"))

    def read(self) -> DataFrame | None:
        """The current contents, else the base, else None (the table is missing)."""
        cur = self.current()
        if cur is not None:
            return self.read_parts(cur[1]).select(*self.schema.fieldNames())
        if self.base:
            return read_if_exists(self.spark, self.base, self.schema)
        return None

    def exists(self) -> bool:
        return self.read() is not None

    def commit(self, version: int, parts: list[str], tag: str | None) -> None:
        """Record a manifest as the newest version."""
        values = {"version": version, "tag": tag, "manifest": "\n".join(parts)}
        (_one_row(self.spark, values, PARTITION_COMMIT_SCHEMA)
         .write.mode("append").parquet(self.commit_log))

    def write_version(self, df: DataFrame, version: int) -> list[str]:
        """Write ``df`` partitioned into a new version folder; returns its partition folders."""
        folder = f"version={version:010d}-{uuid.uuid4().hex}"
        out = df.withColumn(self.partition_col, self.partition_expr)
        (rebalance_on(out, self.partition_col).select(*self._stored_columns)
         .write.mode("errorifexists").partitionBy(self.partition_col)
         .parquet(f"{self.path}/{folder}"))
        return [f"{folder}/{d}" for d in _list_dirs(self.spark, f"{self.path}/{folder}")]

    def replace(self, df: DataFrame, tag: str | None = None) -> int:
        """Replace the whole contents with ``df`` as one new version."""
        cur = self.current()
        version = (cur[0] if cur else 0) + 1
        parts = self.write_version(df, version)
        self.commit(version, parts, tag)
        return version

    def replace_partitions(self, df: DataFrame, tag: str | None = None,
                           covers: DataFrame | None = None) -> int:
        """Replace the rows of each ``unit`` present in ``df`` and keep all others: a rerun of the
        same input commits the same contents again instead of adding a second copy. Nothing is
        deleted; the replaced folders simply leave the manifest. ``covers`` lists units that ``df``
        stands for although it may hold no row of them: they are replaced too."""
        cur = self.current()
        version, parts = (cur[0], cur[1]) if cur else (0, [])
        if cur is None and self.base:
            stored = self.read()
            if stored is not None:
                parts = self.write_version(stored, version + 1)
                version += 1
        written = self.write_version(df, version + 1)
        if parts:
            fresh = self.read_parts(written).select(self.unit)
            if covers is not None:
                fresh = fresh.union(covers.select(self.unit))
            fresh = fresh.distinct()
            value = F.col(self.unit) if self.unit == self.partition_col else self.partition_expr
            touched = {r[0] for r in fresh.select(value).distinct().collect()}
            old = self.read_parts([p for p in parts if self.value_of(p) in touched])
            rest = old.join(fresh.withColumnRenamed(self.unit, "_unit"), F.col(self.unit).eqNullSafe(F.col("_unit")), "left_anti")
            parts = [p for p in parts if self.value_of(p) not in touched] + self.write_version(rest, version + 1)
        self.commit(version + 1, sorted(parts + written), tag)
        return version + 1

    def value_of(self, part: str) -> int | None:
        """The partition value a manifest entry holds."""
        raw = part.rsplit("=", 1)[1]
        if raw == "__HIVE_DEFAULT_PARTITION__":
            return None
        return int(raw) if isinstance(self.partition_type, (T.IntegerType, T.LongType)) else raw
