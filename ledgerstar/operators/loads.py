"""Load strategies that keep published tables current and are safe to replay.

insert_only     SCD type 0: append members whose key is not stored yet, never update.
load_once       write when the target is missing or empty, else skip.
atomic_replace  full refresh that readers see whole or not at all.
merge_upsert    on a key: matches overwritten in every other column (even with NULL), new keys
                inserted, nothing deleted.
upsert_partitions  merge_upsert into a partitioned table, rewriting only touched partitions.
staged_upsert   stage the change set, create the target from it when missing or merge it,
                commit atomically, and drop the stage, also after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.joins import new_keys
from ledgerstar.schemas import FACT_KEY
from ledgerstar.session import cut_lineage
from ledgerstar.sources.lake import AppendTable, PartitionedTable, VersionedTable, remove_own_path


def insert_only(incoming: DataFrame, table: AppendTable, key: str) -> bool:
    """Append the incoming members (one per key, NULL keys dropped) whose key the table does not
    hold. A missing table is created from them; nothing is written when nothing is new.
    A table that exists but cannot be read raises, and is never overwritten. Returns whether
    anything was appended."""
    stored = table.read()
    members = incoming.where(F.col(key).isNotNull())
    fresh = members if stored is None else new_keys(members, stored, key)
    # Stored first: the test below and the append would each compute the members anew.
    fresh = cut_lineage(fresh.select(*(table.schema.fieldNames() if table.schema else incoming.columns)))
    if fresh.isEmpty():
        return False
    table.append(fresh)
    return True


def load_once(df: DataFrame, table: VersionedTable | AppendTable) -> bool:
    """Write ``df`` only when the table is missing or empty; returns whether it wrote.
    (Spark's 'ignore' save mode would skip an existing but empty table.)"""
    stored = table.read()
    if stored is not None and not stored.isEmpty():
        return False
    if isinstance(table, VersionedTable):
        table.replace(df)
    else:
        table.append(df)
    return True


def atomic_replace(df: DataFrame, table: VersionedTable) -> int:
    """Replace the table's whole contents; created on first use. Returns the new version."""
    return table.replace(df)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: list[str] | str = FACT_KEY) -> DataFrame:
    """Target rows whose key is NULL or absent from the change set, unchanged, plus every
    change-set row. Change-set columns are matched to the target's by name. The change set
    must hold each key at most once; rows with a NULL key are not applied."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    changes = changes.select(*target.columns)
    for k in keys:
        changes = changes.where(F.col(k).isNotNull())
    untouched = target.join(changes.select(*keys), keys, "left_anti")
    return untouched.unionByName(changes)


def upsert_partitions(changes: DataFrame, table: PartitionedTable,
                      keys: list[str] | str = FACT_KEY, tag: str | None = None,
                      merge=None) -> int:
    """Merge a change set into a partitioned table, rewriting only the partitions that hold a
    changed key or receive a change row; every other partition's files are kept as they are.
    Finding the touched partitions reads only the key and partition columns. ``merge`` is
    ``merge(current, changes, keys)`` (merge_upsert by default). Returns the version."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    merge = merge or merge_upsert
    cur = table.current()
    if cur is None:
        stored = table.read()
        merged = changes.select(*table.schema.fieldNames()) if stored is None else merge(
            stored, changes, keys)
        return table.replace(merged, tag)
    version, parts = cur
    part = table.partition_col
    changed = changes.select(*keys)
    for k in keys:
        changed = changed.where(F.col(k).isNotNull())
    holders = table.read_parts(parts).select(*keys, part).join(
        changed.distinct(), keys, "left_semi").select(part)
    arriving = changes.select(table.partition_expr.alias(part))
    touched = {r[0] for r in holders.union(arriving).distinct().collect()}
    keep = [p for p in parts if table.value_of(p) not in touched]
    rewrite = [p for p in parts if table.value_of(p) in touched]
    current = table.read_parts(rewrite).select(*table.schema.fieldNames())
    written = table.write_version(merge(current, changes, keys), version + 1)
    table.commit(version + 1, sorted(keep + written), tag)
    return version + 1


def staged_upsert(changes: DataFrame, table: VersionedTable | PartitionedTable,
                  keys: list[str] | str = FACT_KEY, tag: str | None = None, merge=None) -> int:
    """Upsert through a staging table: write the change set to a new staging folder inside the
    table's folder, merge the stage into the current version (or take the stage as the table
    when it is missing), commit the result as a new version and remove the stage, also when
    a step fails. ``merge`` is as in upsert_partitions. Returns the committed version."""
    spark = changes.sparkSession
    stage_path = f"{table.path}/_stage-{uuid.uuid4().hex}"
    try:
        changes.write.mode("errorifexists").parquet(stage_path)
        stage = spark.read.schema(changes.schema).parquet(stage_path)
        if isinstance(table, PartitionedTable):
            return upsert_partitions(stage, table, keys, tag, merge)
        current = table.read()
        if current is None:
            order = table.schema.fieldNames() if table.schema else stage.columns
            result = stage.select(*order)
        else:
            result = (merge or merge_upsert)(current, stage, keys)
        return table.replace(result, tag=tag)
    finally:
        remove_own_path(spark, stage_path)


def merge_latest(current: DataFrame, changes: DataFrame, keys: list[str] | str,
                 order_col: str) -> DataFrame:
    """Upsert that lets the newest delivery win: a change replaces the current row of its key
    unless the current row comes from a later ``order_col`` (an older batch arriving late never
    undoes a newer one). A current row without ``order_col`` counts as older. ``changes`` must hold
    each key at most once; ``current`` may repeat keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    changes = changes.select(*current.columns)
    newer = changes.select(*keys, F.col(order_col).alias("_new"))
    kept = current.join(newer, keys, "left").where(
        F.col("_new").isNull() | (F.col(order_col) > F.col("_new"))).drop("_new")
    older = current.groupBy(*keys).agg(F.max(order_col).alias("_old"))
    applied = changes.join(older, keys, "left").where(
        F.col("_old").isNull() | (F.col(order_col) >= F.col("_old"))).drop("_old")
    return kept.unionByName(applied)
