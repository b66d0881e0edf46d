"""Stateful jobs: landing intake to Bronze, Silver history, the Gold star in the lake, and the
published star kept current by insert-only, atomic-replace and upsert loads.

Every job is replay-safe: rerunning it, or rerunning it after a stop at any point, converges to
the same tables. Nothing is ever deleted except the staging folders a job creates itself.
Each public ``(spark, root, workspace=None)`` function reads the pipeline's tables from
``root`` and writes its own tables under ``workspace`` (by default a new folder under the
session's checkpoint root). Stored tables in ``root`` are adopted as starting contents and are
only read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.dates import CALENDAR_END, CALENDAR_START
from ledgerstar.functions.parsing import batch_id
from ledgerstar.operators import dimensions
from ledgerstar.operators.batching import consume_once
from ledgerstar.operators.cleaning import silver_clean
from ledgerstar.operators.joins import new_keys
from ledgerstar.operators.loads import (
    atomic_replace,
    insert_only,
    load_once,
    merge_upsert,
    staged_upsert,
    upsert_partitions,
)
from ledgerstar.schemas import (
    FACT_COLUMNS,
    BATCH_COLUMN,
    BRONZE_SCHEMA,
    DIM_CUSTOMER_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_JUNK_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_TRANSACTION_TYPE_SCHEMA,
    FACT_KEY,
    FACT_SCHEMA,
    LEDGER_SCHEMA,
    SILVER_SCHEMA,
)
from ledgerstar.session import cut_lineage, new_workspace
from ledgerstar.sources.json_lines import parse_landing_lines
from ledgerstar.sources.lake import (
    AppendTable,
    EpochTable,
    PartitionedTable,
    Progress,
    VersionedTable,
    create_empty,
    list_names,
)
from ledgerstar.sources.layers import batch_range
from ledgerstar.sources.layers import bronze_append as append_raw
from ledgerstar.sources.tables import read_if_exists, read_table, table_path

# The four hash-keyed dimensions: name, builder over Silver, key column, stored schema.
DIMENSIONS = [
    ("dim_customer", dimensions.dim_customer, "customer_key", DIM_CUSTOMER_SCHEMA),
    ("dim_location", dimensions.dim_location, "location_key", DIM_LOCATION_SCHEMA),
    ("dim_transaction_type", dimensions.dim_transaction_type, "transaction_type_key",
     DIM_TRANSACTION_TYPE_SCHEMA),
    ("dim_junk", dimensions.dim_junk, "junk_key", DIM_JUNK_SCHEMA),
]


def _workspace(spark: SparkSession, workspace: str | None, label: str) -> str:
    return (workspace or new_workspace(spark, label)).rstrip("/")


# ---------------------------------------------------------------- Bronze and Silver


def ingest_landing(lines: DataFrame, raw: AppendTable) -> bool:
    """Parse landing lines against the 18-field schema and append them to the raw layer,
    partitioned by ranges of batches. A batch without rows adds nothing; returns whether anything was
    written."""
    return append_raw(parse_landing_lines(lines), raw.path)


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The Silver history, partitioned by ranges of batch_no: batches are small, and a folder for
    each would cost more than its rows. Single batches can still be replaced."""
    return PartitionedTable(spark, path, SILVER_SCHEMA, "batch_range", batch_range(),
                            partition_type=SILVER_SCHEMA[BATCH_COLUMN].dataType, unit=BATCH_COLUMN)


def clean_to_silver(bronze: DataFrame, silver: PartitionedTable) -> dict[str, int]:
    """Clean raw rows into the Silver history, partitioned by ranges of batches; a rerun replaces the
    batches it wrote (in the manifest; no file is deleted). Returns the rows before and after
    deduplication, observed during the write itself rather than by extra counting jobs."""
    before, after = Observation("raw_rows"), Observation("silver_rows")
    counted = bronze.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = silver_clean(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    silver.replace_partitions(cleaned, covers=bronze.select(BATCH_COLUMN))
    return {"rows_before": before.get["rows"], "rows_after": after.get["rows"]}


def landing_to_bronze(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Landing lines parsed and appended to a raw layer; returns the raw layer."""
    ws = _workspace(spark, workspace, "landing-to-bronze")
    raw = AppendTable(spark, f"{ws}/bronze", BRONZE_SCHEMA)
    ingest_landing(read_table(spark, root, "landing_lines"), raw)
    stored = raw.read()
    return stored if stored is not None else spark.createDataFrame([], BRONZE_SCHEMA)


def bronze_append(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Append the landing batches to a raw layer that starts as the stored bronze_txn, and
    summarise the resulting layer by batch (rows per batch_no)."""
    ws = _workspace(spark, workspace, "bronze-append")
    raw = AppendTable(spark, f"{ws}/bronze", BRONZE_SCHEMA, base=table_path(root, "bronze_txn"))
    ingest_landing(read_table(spark, root, "landing_lines"), raw)
    return raw.read().groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def bronze_to_silver(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Clean every raw row into the Silver history (partitioned by ranges of batches) and return it."""
    ws = _workspace(spark, workspace, "bronze-to-silver")
    silver = silver_table(spark, f"{ws}/silver")
    clean_to_silver(read_table(spark, root, "bronze_txn"), silver)
    return silver.read()


# ---------------------------------------------------------------- Gold in the lake


@dataclass
class Lake:
    """The Gold tables of the lake under one folder."""

    spark: SparkSession
    root: str

    def calendar(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/dim_date", DIM_DATE_SCHEMA)

    def dimension(self, name: str) -> AppendTable:
        schema = next(s for n, _, _, s in DIMENSIONS if n == name)
        return AppendTable(self.spark, f"{self.root}/{name}", schema)

    def fact(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/fact_transactions", FACT_SCHEMA)


def build_gold(silver: DataFrame, lake: Lake, start: str = CALENDAR_START,
               end: str = CALENDAR_END) -> DataFrame:
    """From cleaned rows: write the calendar if missing or empty, append unseen members to the
    four dimensions (never a NULL key), and write the run's fact as a new version. Returns the
    fact. ``silver`` should be stored or checkpointed: it is read five times."""
    spark = silver.sparkSession
    load_once(dimensions.dim_date(spark, start, end), lake.calendar())
    for name, builder, key, _ in DIMENSIONS:
        insert_only(builder(silver), lake.dimension(name), key)
    fact = dimensions.fact_transactions(silver)
    atomic_replace(fact, lake.fact())
    return lake.fact().read()


def gold_star_build(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Raw rows -> Silver (written once) -> calendar, four dimensions and the fact in the lake.
    Returns the fact."""
    ws = _workspace(spark, workspace, "gold-star")
    silver = silver_table(spark, f"{ws}/silver")
    clean_to_silver(read_table(spark, root, "bronze_txn"), silver)
    return build_gold(silver.read(), Lake(spark, f"{ws}/gold"))


# ---------------------------------------------------------------- the published star


def fact_month() -> Column:
    """The fact's storage partition: the month of its date key (yyyyMM), NULL for no date."""
    return F.floor(F.col("date_key") / 100).cast("int")


def published_fact(spark: SparkSession, path: str, base: str | None = None) -> PartitionedTable:
    """The published fact, stored by month of date key so an upsert rewrites only the months
    that hold or receive changed transactions."""
    return PartitionedTable(spark, path, FACT_SCHEMA, "month", fact_month(), base=base)


@dataclass
class Warehouse:
    """The published star: versioned tables that may start from stored tables."""

    spark: SparkSession
    root: str
    stored: str | None = None
    prefix: str = "wh_"

    def _table(self, name: str, schema) -> VersionedTable:
        base = table_path(self.stored, self.prefix + name) if self.stored else None
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, base=base)

    def calendar(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/dim_date", DIM_DATE_SCHEMA)

    def dimension(self, name: str) -> VersionedTable:
        return self._table(name, next(s for n, _, _, s in DIMENSIONS if n == name))

    def fact(self) -> PartitionedTable:
        return published_fact(self.spark, f"{self.root}/fact_transactions",
                              table_path(self.stored, self.prefix + "fact_transactions")
                              if self.stored else None)


def publish_dimension(members: DataFrame, table: VersionedTable, key: str) -> bool:
    """Insert-only publish of one dimension: stored rows plus members whose key is not stored,
    committed as one atomic replace. Stored attributes never change; no write when nothing is
    new. Returns whether it wrote."""
    stored = table.read()
    members = members.where(F.col(key).isNotNull()).select(*table.schema.fieldNames())
    if stored is None:
        if members.isEmpty():
            return False
        atomic_replace(members, table)
        return True
    fresh = new_keys(members, stored, key)
    if fresh.isEmpty():
        return False
    atomic_replace(stored.unionByName(fresh), table)
    return True


def publish(calendar: DataFrame, dims: dict[str, DataFrame], fact: DataFrame,
            warehouse: Warehouse) -> None:
    """Publish a star: the calendar loaded once, each dimension replaced atomically with its new
    members, then the fact staged and merged on TransactionID (NULL IDs are not applied).
    Atomic per table, dimensions before the fact."""
    load_once(calendar, warehouse.calendar())
    for name, _, key, _ in DIMENSIONS:
        publish_dimension(dims[name], warehouse.dimension(name), key)
    staged_upsert(fact.where(F.col(FACT_KEY).isNotNull()), warehouse.fact())


def publish_star(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Build the star from the raw rows in the lake, publish it to a warehouse that starts as
    the stored wh_ tables, and return the published fact."""
    ws = _workspace(spark, workspace, "publish-star")
    silver_t = silver_table(spark, f"{ws}/silver")
    clean_to_silver(read_table(spark, root, "bronze_txn"), silver_t)
    lake = Lake(spark, f"{ws}/gold")
    fact = build_gold(silver_t.read(), lake)
    dims = {name: lake.dimension(name).read() for name, _, _, _ in DIMENSIONS}
    warehouse = Warehouse(spark, f"{ws}/warehouse", stored=root)
    publish(lake.calendar().read(), dims, fact, warehouse)
    return warehouse.fact().read()


# ---------------------------------------------------------------- incremental runs


def apply_new_batches(bronze: DataFrame, ledger: AppendTable, warehouse: Warehouse,
                      quarantine: EpochTable, start: str = CALENDAR_START,
                      end: str = CALENDAR_END) -> bool:
    """One incremental run: raw rows of batches the ledger does not list are cleaned, modelled
    and published, then their batches are recorded as consumed. Returns whether anything was
    new.

    Order: rows without TransactionID go to quarantine; dimensions gain new keys; the fact is
    merged; the ledger is written last. A stop at any point leaves the ledger without these
    batches, so a rerun applies them again, and every step is idempotent.
    """
    spark = bronze.sparkSession
    stored_ledger = ledger.read()
    new = bronze if stored_ledger is None else consume_once(bronze, stored_ledger)
    new = cut_lineage(new)
    if new.isEmpty():
        return False

    rejects = new.where(F.col(FACT_KEY).isNull())
    recorded = quarantine.read().select(BATCH_COLUMN).distinct()
    rejects = rejects.join(recorded, BATCH_COLUMN, "left_anti")
    quarantine.append(rejects, quarantine.next_epoch())

    silver = cut_lineage(silver_clean(new.where(F.col(FACT_KEY).isNotNull())))
    dims = {name: builder(silver) for name, builder, _, _ in DIMENSIONS}
    publish(dimensions.dim_date(spark, start, end), dims,
            dimensions.fact_transactions(silver), warehouse)

    consumed = new.select(BATCH_COLUMN).distinct().select(
        BATCH_COLUMN, batch_id(BATCH_COLUMN).alias("batch_id"),
        F.current_timestamp().alias("consumed_at"))
    ledger.append(consumed.coalesce(1))
    return True


def incremental_star(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Take the raw batches the stored ledger has not consumed into the cumulative star that
    starts as the stored wh_ tables; returns the cumulative fact."""
    ws = _workspace(spark, workspace, "incremental-star")
    ledger = AppendTable(spark, f"{ws}/ledger", LEDGER_SCHEMA,
                         base=table_path(root, "consumed_batches"))
    warehouse = Warehouse(spark, f"{ws}/warehouse", stored=root)
    quarantine = EpochTable(spark, f"{ws}/quarantine", BRONZE_SCHEMA)
    apply_new_batches(read_table(spark, root, "bronze_txn"), ledger, warehouse, quarantine)
    return warehouse.fact().read()


class BatchReplay:
    """A fact that raw batches are applied to one at a time.

    A backlog is cleaned in one pass and stored with a list of its batches. Applying a batch is then
    one rename of the run's progress file, which names the last batch applied, so a backlog may have
    very many batches. Readers take each transaction from its highest committed batch, and from the
    base where no batch has it. As the rows of every batch are kept, faulty batches can be withdrawn
    again.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame):
        self.spark, self.path, self.base = spark, path.rstrip("/"), base
        self.progress: dict[str, Progress] = {}

    def committed(self) -> DataFrame:
        """The applied batches: batch_no and the run that stored its rows."""
        runs = [n.split("@") for n in list_names(self.spark, f"{self.path}/progress")]
        schema = "batch_no bigint, run string"
        if not runs:
            return self.spark.createDataFrame([], schema)
        last = self.spark.createDataFrame([(run, int(batch)) for run, batch in runs], "run string, last bigint")
        listed = self.spark.read.schema(schema).parquet(f"{self.path}/batches")
        return listed.join(F.broadcast(last), "run").where(F.col(BATCH_COLUMN) <= F.col("last")).select(BATCH_COLUMN, "run")

    def commit(self, batch: int, run: str) -> None:
        """Apply the next batch of a run; batches come in ascending order."""
        if run not in self.progress:
            self.progress[run] = Progress(self.spark, f"{self.path}/progress", run)
        self.progress[run].move(batch)

    def withdrawn(self) -> DataFrame:
        """The batches that were withdrawn: batch_no."""
        runs = [f"{self.path}/withdrawn/run={run}" for run in list_names(self.spark, f"{self.path}/withdrawals")]
        if not runs:
            return self.spark.createDataFrame([], "batch_no bigint")
        return self.spark.read.schema("batch_no bigint").parquet(*runs).distinct()

    def withdraw(self, batches: DataFrame) -> bool:
        """Take faulty batches (``batch_no``) out of the fact, and never apply them again. Each of their
        transactions returns to its highest remaining batch, or to its base rows. Returns whether any
        batch was not withdrawn before.

        The list is written first and counts from the moment an empty file names it: readers see all
        batches withdrawn or none, and a run that stopped before that can be repeated.
        """
        fresh = batches.select(F.col(BATCH_COLUMN).cast("bigint")).distinct().join(self.withdrawn(), BATCH_COLUMN, "left_anti")
        fresh = cut_lineage(fresh)
        if fresh.isEmpty():
            return False
        run = uuid.uuid4().hex
        fresh.coalesce(1).write.parquet(f"{self.path}/withdrawn/run={run}")
        create_empty(self.spark, f"{self.path}/withdrawals/{run}")
        return True

    def apply(self, bronze: DataFrame) -> int:
        """Apply the batches not committed yet in ascending order; returns how many. After a stop,
        the next call goes on with the first uncommitted one. A late lower batch is applied too,
        without undoing newer rows; a withdrawn one is not."""
        done = self.committed().select(BATCH_COLUMN).union(self.withdrawn())
        pending = bronze.join(done, BATCH_COLUMN, "left_anti")
        batches = cut_lineage(pending.select(BATCH_COLUMN).distinct())
        if batches.isEmpty():
            return 0
        run = uuid.uuid4().hex
        batches.write.parquet(f"{self.path}/batches/run={run}")
        rows = pending.where(F.col(FACT_KEY).isNotNull()).withColumn("_batch", F.col(BATCH_COLUMN))
        changes = dimensions.fact_transactions(silver_clean(rows, [FACT_KEY, "_batch"]), (BATCH_COLUMN,))
        changes.write.parquet(f"{self.path}/changes/run={run}")
        applied = 0
        for row in batches.orderBy(BATCH_COLUMN).toLocalIterator():
            self.commit(row[0], run)
            applied += 1
        return applied

    def read(self) -> DataFrame:
        """The fact with all committed batches applied that were not withdrawn."""
        changes = read_if_exists(self.spark, f"{self.path}/changes")
        if changes is None:
            return self.base
        rest = [c for c in FACT_COLUMNS if c != FACT_KEY]
        valid = self.committed().join(self.withdrawn(), BATCH_COLUMN, "left_anti")
        latest = (changes.join(valid, [BATCH_COLUMN, "run"], "left_semi").groupBy(FACT_KEY)
                  .agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("_r")).select(FACT_KEY, "_r.*"))
        return merge_upsert(self.base, latest)


def ordered_batch_replay(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Catch up the stored fact with every raw batch in ascending order; returns the fact."""
    ws = _workspace(spark, workspace, "ordered-replay")
    replay = BatchReplay(spark, f"{ws}/fact_transactions", read_table(spark, root, "wh_fact_transactions"))
    replay.apply(read_table(spark, root, "bronze_txn"))
    return replay.read()


def insert_only_customers(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The customer dimension kept insert-only: starts as the stored wh_dim_customer, gains the
    unseen accounts of the cleaned raw rows; returns the dimension."""
    ws = _workspace(spark, workspace, "insert-only")
    dim = AppendTable(spark, f"{ws}/dim_customer", DIM_CUSTOMER_SCHEMA,
                      base=table_path(root, "wh_dim_customer"))
    silver = silver_clean(read_table(spark, root, "bronze_txn"))
    insert_only(dimensions.dim_customer(silver), dim, "customer_key")
    return dim.read()


def replace_locations(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The published location dimension replaced atomically by its cumulative contents (stored
    members plus new ones); returns the published table read back."""
    ws = _workspace(spark, workspace, "atomic-replace")
    table = VersionedTable(spark, f"{ws}/dim_location", DIM_LOCATION_SCHEMA,
                           base=table_path(root, "wh_dim_location"))
    members = dimensions.dim_location(silver_clean(read_table(spark, root, "bronze_txn")))
    stored = table.read()
    atomic_replace(stored.unionByName(new_keys(members, stored, "location_key")), table)
    return table.read()


def merge_fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact merged with the fact of the raw rows on TransactionID (NULL-ID change
    rows are not applied)."""
    target = read_table(spark, root, "wh_fact_transactions")
    changes = dimensions.fact_transactions(silver_clean(read_table(spark, root, "bronze_txn")))
    return merge_upsert(target, changes.where(F.col(FACT_KEY).isNotNull()))
