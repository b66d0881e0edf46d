"""Jobs and checks over the typed raw layer (bronze_txn) and the batch ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.dates import date_key as date_key_of
from ledgerstar.functions.dates import in_calendar
from ledgerstar.functions.keys import composite_key as composite_key_of
from ledgerstar.functions.keys import surrogate_key as surrogate_key_of
from ledgerstar.functions.parsing import parse_txn_timestamp, trim_white_space
from ledgerstar.operators import cleaning, dimensions, joins
from ledgerstar.operators.aggregates import dedup_audit as dedup_audit_of
from ledgerstar.operators.aggregates import distinct_rows as distinct_rows_of
from ledgerstar.operators.batching import consume_once as consume_once_of
from ledgerstar.operators.ordering import max_before
from ledgerstar.operators.dimensions import one_member
from ledgerstar.schemas import (
    BATCH_COLUMN,
    CATEGORICAL_COLUMNS,
    NUMERIC_DEFAULTS,
    RAW_COLUMNS,
    UNKNOWN,
)
from ledgerstar.sources.tables import read_table


def _bronze(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "bronze_txn", columns)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_clean(_bronze(spark, root))


def silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """All raw rows cleaned into the 13 Silver columns plus batch number."""
    return _silver(spark, root)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without the device, network and lineage columns."""
    return cleaning.drop_columns(_bronze(spark, root))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per TransactionID, from its latest batch, values unchanged."""
    return cleaning.dedup_by_key(_bronze(spark, root))


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Raw measures with NULL (and NaN) replaced by zero."""
    cols = ["TransactionID", BATCH_COLUMN, *NUMERIC_DEFAULTS]
    return cleaning.fill_numeric(_bronze(spark, root, cols))


def fill_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Raw categories with NULL replaced by 'Unknown', present values untouched."""
    cols = ["TransactionID", BATCH_COLUMN, *CATEGORICAL_COLUMNS]
    return cleaning.fill_categorical(_bronze(spark, root, cols))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw date text with its strict month-first parse."""
    texts = _bronze(spark, root, ["TransactionDate"]).distinct()
    return texts.select("TransactionDate", parse_txn_timestamp("TransactionDate").alias("parsed"))


def date_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw date text with its calendar key and whether the calendar holds it."""
    texts = _bronze(spark, root, ["TransactionDate"]).distinct()
    key = date_key_of(parse_txn_timestamp("TransactionDate"))
    return texts.select("TransactionDate", key.alias("date_key")).withColumn(
        "in_calendar", in_calendar("date_key"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw AccountID with its hash key."""
    ids = _bronze(spark, root, ["AccountID"]).distinct()
    return ids.select("AccountID", surrogate_key_of("AccountID").alias("customer_key"))


def composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw (Channel, MerchantID) pair with its bar-joined hash key."""
    pairs = _bronze(spark, root, ["Channel", "MerchantID"]).distinct()
    return pairs.withColumn("junk_key", composite_key_of("Channel", "MerchantID"))


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows before and after deduplication on TransactionID."""
    return dedup_audit_of(_bronze(spark, root, ["TransactionID"]), ["TransactionID"])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw (Channel, MerchantID) combinations."""
    return distinct_rows_of(_bronze(spark, root), ["Channel", "MerchantID"])


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer's key column only, read with the declared schema."""
    return _bronze(spark, root, ["TransactionID"])


def consume_once(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of batches the ledger has not consumed."""
    return consume_once_of(_bronze(spark, root), read_table(spark, root, "consumed_batches"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_customer(_silver(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_location(_silver(spark, root))


def dim_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_transaction_type(_silver(spark, root))


def dim_junk(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_junk(_silver(spark, root))


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.fact_transactions(_silver(spark, root))


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned transaction with the stored location key of its exact Location."""
    silver = _silver(spark, root).select("TransactionID", "Location")
    dim = read_table(spark, root, "wh_dim_location")
    return joins.lookup_key(silver, dim, "Location", "location_key").select(
        "TransactionID", "Location", "location_key")


def lookup_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned transaction with the stored junk key of its (Channel, MerchantID)."""
    silver = _silver(spark, root).select("TransactionID", "Channel", "MerchantID")
    dim = read_table(spark, root, "wh_dim_junk")
    return joins.lookup_composite_key(silver, dim, ["Channel", "MerchantID"], "junk_key").select(
        "TransactionID", "Channel", "MerchantID", "junk_key")


def new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Incoming customer members whose key the stored dimension lacks."""
    incoming = (
        _silver(spark, root).select("AccountID").where(F.col("AccountID").isNotNull()).distinct()
        .withColumn("customer_key", surrogate_key_of("AccountID"))
    )
    stored = read_table(spark, root, "wh_dim_customer", ["customer_key"])
    return joins.new_keys(incoming, stored, "customer_key").select("customer_key", "AccountID")


def batch_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw batch: rows, broken rows, missing IDs, accounts and amounts, unparsable dates
    and repeated rows. Identical rows are grouped first (NULLs equal), so every metric is a sum
    over distinct rows weighted by their count."""
    bronze = _bronze(spark, root)
    grouped = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    fields = [c for c in RAW_COLUMNS]
    broken = F.lit(True)
    for c in fields:
        broken = broken & F.col(c).isNull()
    amount = F.col("TransactionAmount")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("bigint")

    return grouped.groupBy(BATCH_COLUMN).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        weighted(broken).alias("broken_rows"),
        weighted(F.col("TransactionID").isNull()).alias("null_ids"),
        weighted(F.col("AccountID").isNull()).alias("null_accounts"),
        weighted(amount.isNull() | F.isnan(amount)).alias("null_amounts"),
        weighted(parse_txn_timestamp("TransactionDate").isNull()).alias("bad_dates"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per raw batch: rows received, rows rejected for a missing ID, distinct IDs, and how
    often the ledger lists the batch."""
    bronze = _bronze(spark, root, [BATCH_COLUMN, "TransactionID"])
    per_batch = bronze.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("TransactionID").isNull()).alias("rejected_rows"),
        F.count_distinct("TransactionID").alias("distinct_ids"),
    )
    ledger = read_table(spark, root, "consumed_batches", [BATCH_COLUMN]).groupBy(
        BATCH_COLUMN).agg(F.count(F.lit(1)).alias("times_consumed"))
    return per_batch.join(ledger, BATCH_COLUMN, "left").select(
        BATCH_COLUMN, "raw_rows", "rejected_rows", "distinct_ids",
        F.coalesce("times_consumed", F.lit(0)).cast("bigint").alias("times_consumed"),
    )


def ledger_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw batches against the ledger: pending, consumed but not archived, archived, and how
    often each was recorded."""
    raw = _bronze(spark, root, [BATCH_COLUMN]).distinct().withColumn("in_raw", F.lit(True))
    ledger = read_table(spark, root, "consumed_batches").groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("times_consumed"),
        F.max("consumed_at").alias("last_consumed_at"),
    )
    both = raw.join(ledger, BATCH_COLUMN, "full_outer")
    in_raw = F.coalesce("in_raw", F.lit(False))
    times = F.coalesce("times_consumed", F.lit(0)).cast("bigint")
    status = (F.when(in_raw & (times == 0), "pending")
              .when(in_raw, "consumed_not_archived")
              .otherwise("archived"))
    return both.select(BATCH_COLUMN, in_raw.alias("in_raw"), times.alias("times_consumed"),
                       status.alias("status"), "last_consumed_at")


def late_arrival_report(spark: SparkSession, root: str, late_after_days: int = 7) -> DataFrame:
    """Per raw batch: rows, rows with a parsable date, and rows more than ``late_after_days``
    behind the latest time any earlier batch delivered, with the largest lateness in days."""
    rows = _bronze(spark, root, [BATCH_COLUMN, "TransactionDate"]).select(
        BATCH_COLUMN, parse_txn_timestamp("TransactionDate").alias("_t"))
    per_batch = rows.groupBy(BATCH_COLUMN).agg(F.max("_t").alias("_tmax"))
    high = max_before(per_batch, BATCH_COLUMN, "_tmax", "_high").select(BATCH_COLUMN, "_high")
    lateness = (F.unix_seconds("_high") - F.unix_seconds("_t")).cast("double")
    late = lateness > F.lit(late_after_days * 86400.0)
    return rows.join(high, BATCH_COLUMN).groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_t").alias("dated_rows"),
        F.count_if(late).alias("late_rows"),
        (F.max(F.when(late, lateness)) / 86400.0).alias("max_lateness_days"),
    )


def resend_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Transactions delivered in more than one batch, and whether their amount changed (NULL
    and NaN each count as one amount value)."""
    rows = _bronze(spark, root, ["TransactionID", BATCH_COLUMN, "TransactionAmount"]).where(
        F.col("TransactionID").isNotNull())
    amount = F.col("TransactionAmount")
    per_id = rows.groupBy("TransactionID").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(BATCH_COLUMN).alias("batches"),
        F.min(BATCH_COLUMN).alias("first_batch"),
        F.max(BATCH_COLUMN).alias("last_batch"),
        F.min(amount).alias("_lo"),
        F.max(amount).alias("_hi"),
        F.count(amount).alias("_present"),
    )
    changed = ((F.col("_present") > 0) & (F.col("_present") < F.col("deliveries"))) | (
        F.col("_present") > 0) & ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return per_id.where(F.col("batches") >= 2).select(
        "TransactionID", "deliveries", "batches", "first_batch", "last_batch",
        changed.alias("amount_changed"))


def raw_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Categorical raw values that differ from another value of the same column only in case
    or outer white space, with how many rows hold each."""
    long = _bronze(spark, root, CATEGORICAL_COLUMNS).unpivot(
        [], CATEGORICAL_COLUMNS, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    canonical = F.lower(trim_white_space("value"))
    variants = Window.partitionBy("column_name", "canonical")
    return (
        counts.withColumn("canonical", canonical)
        .withColumn("_values", F.count(F.lit(1)).over(variants))
        .where(F.col("_values") >= 2)
        .select("column_name", "value", "canonical", "rows")
    )


def customer_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored insert-only customer members whose raw rows now carry another age or occupation,
    with the number of raw rows per differing (age, occupation)."""
    seen = (
        _bronze(spark, root, ["AccountID", "CustomerAge", "CustomerOccupation"])
        .where(F.col("AccountID").isNotNull())
        .select(
            "AccountID",
            F.coalesce("CustomerAge", F.lit(0)).alias("seen_age"),
            F.coalesce("CustomerOccupation", F.lit(UNKNOWN)).alias("seen_occupation"),
        )
        .groupBy("AccountID", "seen_age", "seen_occupation")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    stored = one_member(read_table(spark, root, "wh_dim_customer"), "AccountID").select(
        "AccountID",
        F.col("CustomerAge").alias("stored_age"),
        F.col("CustomerOccupation").alias("stored_occupation"),
    )
    differs = ~F.col("seen_age").eqNullSafe(F.col("stored_age")) | ~F.col(
        "seen_occupation").eqNullSafe(F.col("stored_occupation"))
    return stored.join(seen, "AccountID").where(differs).select(
        "AccountID", "stored_age", "stored_occupation", "seen_age", "seen_occupation", "rows")


def composite_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Junk keys shared by different (Channel, MerchantID) pairs after NULL becomes 'Unknown'."""
    pairs = _bronze(spark, root, ["Channel", "MerchantID"]).select(
        F.coalesce("Channel", F.lit(UNKNOWN)).alias("Channel"),
        F.coalesce("MerchantID", F.lit(UNKNOWN)).alias("MerchantID"),
    ).distinct()
    return pairs.withColumn("junk_key", composite_key_of("Channel", "MerchantID")).groupBy(
        "junk_key").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= 2)
