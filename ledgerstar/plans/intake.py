"""Intake: landing JSON Lines, CSV source extracts, the scheduler's runs and table counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.dates import utc_date
from ledgerstar.functions.parsing import batch_file_name, batch_no_from_path
from ledgerstar.operators.aggregates import row_counts as row_counts_of
from ledgerstar.operators.batching import (
    PIPELINE_START,
    assign_batches as assign_batches_of,
    batch_for_date,
    select_batch_for_date,
    stamp_lineage as stamp_lineage_of,
)
from ledgerstar.operators.cleaning import cast_measures as cast_measures_of
from ledgerstar.schemas import (
    BATCH_COLUMN,
    DOUBLE_MEASURES,
    INT_MEASURES,
    LANDING_FIELDS,
    LANDING_JSON_SCHEMA,
    TABLE_SCHEMAS,
)
from ledgerstar.session import new_workspace, stored
from ledgerstar.sources.csv_extract import extract_text_fields, header_fields
from ledgerstar.sources.json_lines import line_errors, parse_landing_lines, rejected_lines
from ledgerstar.sources.lake import VersionedTable
from ledgerstar.sources.layers import write_batch_files
from ledgerstar.sources.tables import read_table

RUN_INGESTED_AT = "2026-05-07 00:00:00"


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def landing_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw rows of every non-blank landing line, batch number from the file name."""
    return parse_landing_lines(_lines(spark, root, "landing_lines"))


def landing_line_errors(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Blank, unparsable and off-schema landing lines with their reasons. The lines themselves are
    kept verbatim in the table ``quarantine`` of the workspace, for follow-up."""
    quarantine = VersionedTable(spark, f"{workspace or new_workspace(spark, 'line-errors')}/quarantine")
    quarantine.replace(rejected_lines(_lines(spark, root, "landing_lines")))
    return line_errors(quarantine.read())


def trim_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each extract header name as delivered and with outer white space removed."""
    lines = _lines(spark, root, "extract_lines")
    return header_fields(lines.where(F.col("line_no") == 1))


def cast_measures(spark: SparkSession, root: str) -> DataFrame:
    """Extract measures delivered as text, cast strictly to double and int."""
    fields = extract_text_fields(_lines(spark, root, "extract_lines"),
                                 DOUBLE_MEASURES + INT_MEASURES)
    return cast_measures_of(fields).select(
        "file_name", "line_no", "TransactionAmount", "TransactionDuration", "AccountBalance",
        "CustomerAge", "LoginAttempts")


def _extract_records(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "extract_lines").where(F.col("line_no") != 1).select(
        "file_name", "line_no")


def assign_batches(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Extract data lines, in file and line order, numbered into batches of ``size``."""
    return assign_batches_of(_extract_records(spark, root), ["file_name", "line_no"], size)


def stamp_lineage(spark: SparkSession, root: str, ingested_at: str = RUN_INGESTED_AT) -> DataFrame:
    """Batched extract records stamped with source, ingestion time and batch identifier."""
    batched = assign_batches_of(_extract_records(spark, root), ["file_name", "line_no"])
    return stamp_lineage_of(batched, ingested_at).select(
        "file_name", "line_no", "source", "ingested_at", "batch_id")


def land_extract(lines: DataFrame, landing: VersionedTable, ingested_at: str = RUN_INGESTED_AT) -> None:
    """Cut the records of CSV extracts into typed JSON Lines batches stamped with their lineage, one
    output named ``bank_batch_NNNN.json`` per batch, records in the extract's order. A rerun replaces
    all outputs at once; readers see the old ones or the new ones."""
    records = cast_measures_of(extract_text_fields(lines)).replace(float("nan"), None, DOUBLE_MEASURES)
    records = records.withColumnRenamed("file_name", "_file").withColumnRenamed("line_no", "_line")
    # Stored first: numbering samples the records, then sorts them, and would parse every line twice.
    records = stored(records, "extract-records")
    batched = stamp_lineage_of(assign_batches_of(records, ["_file", "_line"]), ingested_at)
    named = batched.select(batch_file_name(BATCH_COLUMN).alias("file_name"), "_file", "_line",
                           *[F.col(column).alias(key) for key, column, _ in LANDING_FIELDS])
    landing.replace(named, save=lambda df, path: write_batch_files(df, path, "file_name", ["_file", "_line"]))


def landed_records(landing: VersionedTable) -> DataFrame:
    """The records of the current landing outputs, with the name of theirs as ``file_name``."""
    schema = T.StructType([*LANDING_JSON_SCHEMA.fields, T.StructField("file_name", T.StringType())])
    _, folder = landing.current()
    rows = landing.spark.read.schema(schema).json(f"{landing.path}/{folder}")
    return rows.select("file_name", *[F.col(f"`{key}`").alias(column) for key, column, _ in LANDING_FIELDS])


def extract_to_landing(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The source extract as landing batches of 50 records, read back from their files."""
    landing = VersionedTable(spark, f"{workspace or new_workspace(spark, 'landing')}/landing")
    land_extract(_lines(spark, root, "extract_lines"), landing)
    return landed_records(landing)


def _total_batches(spark: SparkSession, root: str):
    """Scalar subquery: the highest batch number among landing file names."""
    files = _lines(spark, root, "landing_lines").select("file_name")
    return files.agg(F.max(batch_no_from_path("file_name"))).scalar()


def _landing_files(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "landing_lines").select("file_name").distinct().withColumn(
        "file_exists", F.lit(True))


def scheduled_batch_resolution(spark: SparkSession, root: str,
                               start: str = PIPELINE_START) -> DataFrame:
    """Each scheduler run with the batch it must process (whole UTC days since ``start``,
    plus 1, within 1 and the highest landing batch) and whether that file has landed."""
    runs = read_table(spark, root, "scheduled_runs", ["run_id", "logical_date"])
    resolved = select_batch_for_date(runs, _total_batches(spark, root), "logical_date", start)
    return resolved.join(_landing_files(spark, root), "file_name", "left").select(
        "run_id", "logical_date", BATCH_COLUMN, "file_name",
        F.coalesce("file_exists", F.lit(False)).alias("file_exists"))


def scheduled_batch_lines(spark: SparkSession, root: str, start: str = PIPELINE_START) -> DataFrame:
    """Each scheduler run with the raw lines of its batch file, so one join serves a day's
    run or a whole backfill."""
    runs = read_table(spark, root, "scheduled_runs", ["run_id", "logical_date"])
    resolved = select_batch_for_date(runs, _total_batches(spark, root), "logical_date", start)
    lines = _lines(spark, root, "landing_lines")
    return resolved.join(lines, "file_name").select(
        "run_id", BATCH_COLUMN, "file_name", "line_no", "line")


def _day_range(spark: SparkSession, first, last) -> DataFrame:
    """One row per day from ``first`` to ``last`` (dates), as a distributed range."""
    if first is None or last is None or last < first:
        return spark.range(0).select(F.lit(None).cast("date").alias("run_date"))
    days = (last - first).days + 1
    return spark.range(0, days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))


def backfill_missed_days(spark: SparkSession, root: str, start: str = PIPELINE_START) -> DataFrame:
    """Days from ``start`` to the latest scheduled day, within the landed batch range, that
    no run completed successfully, with the batch each still owes and whether its file exists."""
    runs = read_table(spark, root, "scheduled_runs", ["logical_date", "state"]).withColumn(
        "run_date", utc_date("logical_date"))
    bounds = runs.agg(F.max("run_date").alias("last")).first()
    days = _day_range(spark, dt.date.fromisoformat(start), bounds["last"])
    days = days.withColumn(BATCH_COLUMN, batch_for_date(F.col("run_date"), start)).where(
        F.col(BATCH_COLUMN) <= _total_batches(spark, root))
    done = runs.where(F.col("state") == "success").select("run_date").distinct()
    missed = days.join(done, "run_date", "left_anti").withColumn(
        "file_name", batch_file_name(BATCH_COLUMN))
    return missed.join(_landing_files(spark, root), "file_name", "left").select(
        "run_date", BATCH_COLUMN, F.coalesce("file_exists", F.lit(False)).alias("file_exists"))


def scheduler_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day from the first to the last run: runs, successful runs, the highest try, and
    a status of missing, failed, retried or ok."""
    runs = read_table(spark, root, "scheduled_runs", ["logical_date", "state", "try_number"])
    per_day = runs.groupBy(utc_date("logical_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "success").alias("successful_runs"),
        F.max("try_number").alias("max_try"),
    )
    bounds = per_day.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    days = _day_range(spark, bounds["lo"], bounds["hi"])
    audit = days.join(per_day, "run_date", "left")
    runs_n = F.coalesce("runs", F.lit(0)).cast("bigint")
    ok_n = F.coalesce("successful_runs", F.lit(0)).cast("bigint")
    status = (F.when(runs_n == 0, "missing").when(ok_n == 0, "failed")
              .when(F.col("max_try") > 1, "retried").otherwise("ok"))
    return audit.select("run_date", runs_n.alias("runs"), ok_n.alias("successful_runs"),
                        "max_try", status.alias("status"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows of each of the pipeline's tables."""
    return row_counts_of({name: read_table(spark, root, name) for name in TABLE_SCHEMAS})
