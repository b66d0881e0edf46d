"""Landing files read as a stream.

Each landing file (``bank_batch_NNNN.json``) is read whole, then split into its lines, so every
line keeps its 1-based line number and is delivered verbatim (a trailing carriage return
included). Landing files are batch-sized, so reading one file per row is bounded. A batch that Spark
wrote is a folder of that name, or ``column=name``, with one part file; it is read like a file.

Progress lives in the query's checkpoint: a restart reads no file twice and skips none. The
foreachBatch sinks below are idempotent per micro-batch id, so a micro-batch replayed after a
stop is applied once. Every query runs with ``trigger(availableNow=True)``: it processes the
files that are there, in one or more micro-batches, and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.operators import dimensions
from ledgerstar.operators.cleaning import silver_clean
from ledgerstar.operators.loads import insert_only, merge_upsert
from ledgerstar.plans.recovery import InsertOnlyStar
from ledgerstar.plans.star import DIMENSIONS
from ledgerstar.schemas import BATCH_COLUMN, FACT_KEY, FACT_SCHEMA
from ledgerstar.sources.json_lines import analyse_lines, parse_landing_lines, split_by_quality
from ledgerstar.sources.lake import EpochTable
from ledgerstar.sources.layers import batch_range
from ledgerstar.sources.tables import read_if_exists, table_path

LANDING_GLOB = "{bank_batch_*.json,part-*}"
LANDING_NAME = r"[/=](bank_batch_[^/]*\.json)(/part-[^/]*)?$"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# One delivery of a transaction: its fact row, the batch it came in and the micro-batch that read it.
DELIVERY_SCHEMA = T.StructType(FACT_SCHEMA.fields + [
    T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("epoch_no", T.LongType())])


class DeliveredFact:
    """A fact kept as the deliveries of its transactions, on top of an optional read-only ``base``.

    A micro-batch appends the rows it received and rewrites nothing. Readers take each transaction from
    its highest batch (of a batch that was read twice, the later reading), and from the base where it
    was never delivered, so neither a restart nor the order in which files arrive changes the result.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark, self.base = spark, base
        self.deliveries = EpochTable(spark, path, DELIVERY_SCHEMA)

    def append(self, changes: DataFrame, epoch: int) -> bool:
        """Add the fact rows of a micro-batch, once however often it is replayed."""
        return self.deliveries.append(changes.withColumn("epoch_no", F.lit(epoch).cast("bigint")), epoch)

    def read(self) -> DataFrame:
        rest = [c for c in FACT_SCHEMA.fieldNames() if c != FACT_KEY]
        newest = F.max_by(F.struct(*rest), F.struct(BATCH_COLUMN, "epoch_no"))
        latest = self.deliveries.read().groupBy(FACT_KEY).agg(newest.alias("_r")).select(FACT_KEY, "_r.*")
        stored = read_if_exists(self.spark, self.base, FACT_SCHEMA) if self.base else None
        return latest if stored is None else merge_upsert(stored, latest)


@dataclass
class StreamedStar(InsertOnlyStar):
    """The published star as a stream keeps it: dimensions gain rows, the fact gains deliveries."""

    def fact(self) -> DeliveredFact:
        return DeliveredFact(self.spark, f"{self.root}/fact_transactions",
                             table_path(self.stored, "wh_fact_transactions") if self.stored else None)


def landing_lines_stream(spark: SparkSession, landing_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_name, line_no, line) over the landing files under ``landing_dir``
    (subfolders included, so a file delivered again into a subfolder is read again)."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("pathGlobFilter", LANDING_GLOB).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select(
        F.regexp_extract(F.col("_metadata.file_path"), LANDING_NAME, 1).alias("file_name"),
        F.col("value"),
    ).where(F.col("file_name") != "")
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(
        parts)
    return files.select("file_name", F.posexplode(lines).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _run(spark: SparkSession, landing_dir: str, max_files: int | None, handler, checkpoint: str) -> None:
    before = spark.conf.get(LISTING_TASKS)
    # Spark would list the many small files with a task for each.
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        query = (landing_lines_stream(spark, landing_dir, max_files).writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    if query.exception() is not None:
        raise query.exception()


def stream_to_bronze(spark: SparkSession, landing_dir: str, bronze: EpochTable, checkpoint: str,
                     quarantine: EpochTable | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Ingest the landing files into the raw layer (partitioned by ranges of batches); with ``quarantine``,
    bad lines also go there verbatim, both outputs written from the same read of each
    micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        analysed = analyse_lines(batch).persist()
        raw, bad = split_by_quality(batch, analysed=analysed)
        bronze.append(raw, epoch, partition_by={"batch_range": batch_range()})
        if quarantine is not None:
            quarantine.append(bad, epoch)
        analysed.unpersist()

    _run(spark, landing_dir, max_files_per_trigger, handle, checkpoint)


def _latest_changes(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(parsed rows, rows rejected for a missing ID, cleaned Silver rows, their fact rows with
    batch); the caller unpersists the parsed rows and Silver when done.
    The parsed rows and Silver are persisted for the micro-batch, which reads them several
    times; a lost executor recomputes them from the micro-batch's own files."""
    raw = parse_landing_lines(batch).persist()
    rejects = raw.where(F.col(FACT_KEY).isNull())
    silver = silver_clean(raw.where(F.col(FACT_KEY).isNotNull())).persist()
    fact = dimensions.fact_transactions(silver, keep=(BATCH_COLUMN,))
    return raw, rejects, silver, fact


def stream_daily_totals(spark: SparkSession, landing_dir: str, latest: DeliveredFact,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep ``latest``, one row per TransactionID from its highest batch, current from the
    landing stream. A corrected re-send replaces the earlier delivery, moving its amount and
    its day; an older batch arriving late never undoes a newer one."""

    def handle(batch: DataFrame, epoch: int) -> None:
        raw, _, silver, changes = _latest_changes(batch)
        latest.append(changes, epoch)
        silver.unpersist()
        raw.unpersist()

    _run(spark, landing_dir, max_files_per_trigger, handle, checkpoint)


def daily_totals_of(latest: DataFrame) -> DataFrame:
    """Per non-NULL date key: counted transactions and the sum of their amounts."""
    return latest.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("TransactionAmount").alias("amount"))


def stream_incremental_star(spark: SparkSession, landing_dir: str, star: StreamedStar,
                            checkpoint: str,
                            quarantine: EpochTable,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the published star current from the landing stream: per micro-batch, rows without
    TransactionID go to quarantine, the dimensions gain new keys, then the fact gains the delivered
    rows. The fact comes last, and every step adds only what is not there yet, so a micro-batch can be
    replayed after a stop at any point."""

    def handle(batch: DataFrame, epoch: int) -> None:
        raw, rejects, silver, changes = _latest_changes(batch)
        quarantine.append(rejects, epoch)
        for name, members, key, _ in DIMENSIONS:
            insert_only(members(silver), star.dimension(name), key)
        star.fact().append(changes, epoch)
        silver.unpersist()
        raw.unpersist()

    _run(spark, landing_dir, max_files_per_trigger, handle, checkpoint)
