"""Reports over the published star (wh_fact_transactions and its dimensions).

Facts are aggregated by their keys before any join to a dimension wherever the report allows
it, so a join sees one row per key rather than every fact row, and a hot account is reduced by
the map-side partial aggregation instead of skewing a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.dates import CALENDAR_END, CALENDAR_START, in_calendar, key_of
from ledgerstar.operators.conforming import conform_keys
from ledgerstar.operators.dimensions import dim_date
from ledgerstar.operators.dimensions import one_member
from ledgerstar.operators.joins import lookup_values
from ledgerstar.sources.tables import read_table

QUANTILE_ACCURACY = 10000


def _fact(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "wh_fact_transactions", columns)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL date key: transactions, money and distinct active accounts."""
    fact = _fact(spark, root, ["date_key", "customer_key", "TransactionAmount"])
    return fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("TransactionAmount").alias("amount"),
        F.count_distinct("customer_key").alias("accounts"),
    )


def calendar_activity(spark: SparkSession, root: str, start: str = CALENDAR_START,
                      end: str = CALENDAR_END) -> DataFrame:
    """The calendar with the number of published transactions on each day, 0 on silent days."""
    per_day = _fact(spark, root, ["date_key"]).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("transactions"))
    return dim_date(spark, start, end).join(per_day, "date_key", "left").fillna(0, ["transactions"])


def approx_distinct_accounts_per_day(spark: SparkSession, root: str,
                                     lg_config_k: int = 14) -> DataFrame:
    """Per non-NULL date key, an HLL sketch estimate of distinct accounts (relative standard
    error about 1.04 / sqrt(2 ** lg_config_k), 0.8% by default). The sketch keeps small sets
    as exact lists and is at most a few kilobytes, so the map-side partial sketches make one
    small shuffle however many rows a day has."""
    fact = _fact(spark, root, ["date_key", "customer_key"])
    sketch = F.hll_sketch_agg("customer_key", lg_config_k)
    return fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("accounts_estimate"))


def approx_amount_quantiles_by_channel(spark: SparkSession, root: str,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stored channel: rows and the 0.5, 0.9 and 0.99 quantiles of the amount, each an
    observed amount within rank error n / ``accuracy`` (exact for small channels)."""
    fact = _fact(spark, root, ["junk_key", "TransactionAmount"])
    junk = read_table(spark, root, "wh_dim_junk", ["junk_key", "Channel"])
    q = F.percentile_approx("TransactionAmount", [0.5, 0.9, 0.99], accuracy)
    return fact.join(junk, "junk_key").groupBy("Channel").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select("Channel", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def frequent_accounts(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Accounts that make more than ``threshold`` of all published transactions, with their
    share. Counted exactly with a partially aggregated group-by; the total is a scalar
    subquery over the same table."""
    fact = _fact(spark, root, ["customer_key"])
    total = fact.agg(F.count(F.lit(1)).alias("n"))
    counts = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_rows"))
    n = total.scalar()
    return counts.where(F.col("_rows") > F.lit(threshold) * n).select(
        "customer_key", (F.col("_rows") / n).alias("share"))


def weekday_channel_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and money by weekday, channel and transaction type over the star: facts
    matched to the calendar, the junk and the type dimensions (inner joins)."""
    fact = _fact(spark, root, ["date_key", "junk_key", "transaction_type_key",
                               "TransactionAmount"])
    calendar = dim_date(spark).select("date_key", "day_name")
    junk = read_table(spark, root, "wh_dim_junk", ["junk_key", "Channel"])
    types = read_table(spark, root, "wh_dim_transaction_type",
                       ["transaction_type_key", "TransactionType"])
    per_key = fact.groupBy("date_key", "junk_key", "transaction_type_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TransactionAmount").alias("_amount"))
    return (
        per_key.join(F.broadcast(calendar), "date_key")
        .join(junk, "junk_key")
        .join(types, "transaction_type_key")
        .groupBy("day_name", "Channel", "TransactionType")
        .agg(F.sum("_n").cast("bigint").alias("transactions"), F.sum("_amount").alias("amount"))
    )


def monthly_location_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per month (yyyyMM) and stored Location (NULL when the key has no member): transactions,
    total and average amount."""
    fact = _fact(spark, root, ["date_key", "location_key", "TransactionAmount"])
    per_key = fact.where(F.col("date_key").isNotNull()).groupBy(
        F.floor(F.col("date_key") / 100).cast("int").alias("month"), "location_key"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("TransactionAmount").alias("_amount"))
    locations = read_table(spark, root, "wh_dim_location", ["location_key", "Location"])
    return per_key.join(locations, "location_key", "left").groupBy("month", "Location").agg(
        F.sum("_n").cast("bigint").alias("transactions"), F.sum("_amount").alias("amount")
    ).withColumn("avg_amount", F.col("amount") / F.col("transactions"))


def top_merchants_by_amount(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` merchants by total amount over all channels, ranked (ties by MerchantID)."""
    fact = _fact(spark, root, ["junk_key", "TransactionAmount"])
    per_key = fact.groupBy("junk_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TransactionAmount").alias("_amount"))
    junk = read_table(spark, root, "wh_dim_junk", ["junk_key", "MerchantID"])
    merchants = per_key.join(junk, "junk_key").groupBy("MerchantID").agg(
        F.sum("_amount").alias("amount"), F.sum("_n").cast("bigint").alias("transactions"))
    order = [F.col("amount").desc(), F.col("MerchantID").asc()]
    best = merchants.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "MerchantID", "amount", "transactions")


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL customer key: its AccountID, transaction count, total amount, first and
    last date key, and average duration."""
    fact = _fact(spark, root, ["customer_key", "TransactionAmount", "date_key",
                               "TransactionDuration"])
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("TransactionAmount").alias("amount"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        F.avg("TransactionDuration").alias("avg_duration"),
    )
    customers = one_member(read_table(spark, root, "wh_dim_customer"), "customer_key")
    return per_key.join(customers, "customer_key", "left").select(
        "customer_key", "AccountID", "transactions", "amount", "first_date_key",
        "last_date_key", "avg_duration")


def top_accounts_share(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest accounts with their share of all fact rows (NULL keys included in
    the total)."""
    fact = _fact(spark, root, ["customer_key"])
    n = fact.agg(F.count(F.lit(1))).scalar()
    counts = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transactions"))
    order = [F.col("transactions").desc(), F.col("customer_key").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_key", "transactions", (F.col("transactions") / n).alias("share"))


def occupation_age_band_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and money by stored occupation and ten-year age band (age 0, unknown, is
    band 0); facts without a stored member are left out."""
    fact = _fact(spark, root, ["customer_key", "TransactionAmount"])
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TransactionAmount").alias("_amount"))
    customers = one_member(read_table(spark, root, "wh_dim_customer"), "customer_key")
    band = (F.floor(F.col("CustomerAge") / 10) * 10).cast("int")
    return per_key.join(customers, "customer_key").groupBy(
        "CustomerOccupation", band.alias("age_band")
    ).agg(F.sum("_n").cast("bigint").alias("transactions"), F.sum("_amount").alias("amount")
          ).withColumn("avg_amount", F.col("amount") / F.col("transactions"))


def login_attempt_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stored channel and login-attempt count: transactions, their share of the channel,
    and the average amount."""
    fact = _fact(spark, root, ["junk_key", "LoginAttempts", "TransactionAmount"])
    per_key = fact.groupBy("junk_key", "LoginAttempts").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TransactionAmount").alias("_amount"))
    junk = read_table(spark, root, "wh_dim_junk", ["junk_key", "Channel"])
    levels = per_key.join(junk, "junk_key").groupBy("Channel", "LoginAttempts").agg(
        F.sum("_n").cast("bigint").alias("transactions"), F.sum("_amount").alias("_amount"))
    channel = Window.partitionBy("Channel")
    return levels.select(
        "Channel", "LoginAttempts", "transactions",
        (F.col("transactions") / F.sum("transactions").over(channel)).alias("share"),
        (F.col("_amount") / F.col("transactions")).alias("avg_amount"),
    )


def high_value_transactions(spark: SparkSession, root: str, min_rows: int = 10,
                            sigmas: float = 3.0, salts: int = 16) -> DataFrame:
    """Transactions above their account's mean plus ``sigmas`` population standard deviations,
    for accounts with at least ``min_rows`` identified transactions."""
    fact = _fact(spark, root, ["TransactionID", "customer_key", "TransactionAmount"]).where(
        F.col("TransactionID").isNotNull() & F.col("customer_key").isNotNull())
    stats = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("TransactionAmount").alias("account_mean"),
        F.stddev_pop("TransactionAmount").alias("account_std"),
    ).where(F.col("_n") >= min_rows).drop("_n")
    limit = F.col("account_mean") + F.lit(sigmas) * F.col("account_std")
    # A busy account's rows are spread over ``salts`` tasks, and its one statistics row is repeated.
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64("TransactionID"), F.lit(salts)).cast("int"))
    stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(stats, ["customer_key", "_salt"]).where(F.col("TransactionAmount") > limit).select(
        "TransactionID", "customer_key", "TransactionAmount", "account_mean", "account_std")


def fact_orphan_keys(spark: SparkSession, root: str, start: str = CALENDAR_START,
                     end: str = CALENDAR_END) -> DataFrame:
    """Referential integrity of the fact, per key column: rows with a NULL key, rows whose key
    has no dimension row, and the distinct such keys. One pass over the fact: the five key
    columns are unpivoted and counted per distinct value before the dimension lookup."""
    dims = {
        "customer_key": ("wh_dim_customer", "customer_key"),
        "transaction_type_key": ("wh_dim_transaction_type", "transaction_type_key"),
        "location_key": ("wh_dim_location", "location_key"),
        "junk_key": ("wh_dim_junk", "junk_key"),
    }
    fact = _fact(spark, root, [*dims, "date_key"])
    long = fact.select(
        *dims, F.col("date_key").cast("string").alias("date_key")
    ).unpivot([], [*dims, "date_key"], "key_column", "key")
    per_value = long.groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("_n"))
    known = None
    for column, (table, key) in dims.items():
        keys = read_table(spark, root, table, [key]).where(F.col(key).isNotNull()).select(
            F.lit(column).alias("key_column"), F.col(key).alias("key"))
        known = keys if known is None else known.unionByName(keys)
    calendar = dim_date(spark, start, end).select(
        F.lit("date_key").alias("key_column"), F.col("date_key").cast("string").alias("key"))
    known = known.unionByName(calendar).distinct().withColumn("_known", F.lit(True))
    checked = per_value.join(known, ["key_column", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("_known").isNull()
    result = checked.groupBy("key_column").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("_n")).otherwise(0)).cast("bigint")
        .alias("null_rows"),
        F.sum(F.when(orphan, F.col("_n")).otherwise(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    columns = spark.createDataFrame([(c,) for c in [*dims, "date_key"]], "key_column string")
    return columns.join(result, "key_column", "left").fillna(0)


def out_of_calendar_dates(spark: SparkSession, root: str, start: str = CALENDAR_START,
                          end: str = CALENDAR_END) -> DataFrame:
    """Fact rows by date-key category: null, before, after and inside the calendar, with the
    extremes of each. One global aggregate, unpivoted so that all four categories appear."""
    k = F.col("date_key")
    lo, hi = key_of(start), key_of(end)
    cats = {"null": k.isNull(), "before": k < lo, "after": k > hi, "inside": k.between(lo, hi)}
    fact = _fact(spark, root, ["date_key"])
    aggs = []
    for name, cond in cats.items():
        aggs += [F.count_if(cond).alias(f"{name}_rows"),
                 F.min(F.when(cond, k)).alias(f"{name}_min"),
                 F.max(F.when(cond, k)).alias(f"{name}_max")]
    one = fact.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("category"), F.col(f"{name}_rows").alias("rows"),
                     F.col(f"{name}_min").alias("min_date_key"),
                     F.col(f"{name}_max").alias("max_date_key")) for name in cats]
    return one.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Every published fact row with the values behind its keys, flat for a dashboard.

    No row is lost or multiplied: a NULL or unknown key, or a day outside the calendar, gives NULL
    values. The day's attributes follow from its key, so the calendar needs no join.
    """
    flat = _fact(spark, root)
    for name, key in (("customer", "customer_key"), ("location", "location_key"),
                      ("transaction_type", "transaction_type_key"), ("junk", "junk_key")):
        flat = lookup_values(flat, one_member(read_table(spark, root, f"wh_dim_{name}"), key), key)
    day = F.when(in_calendar("date_key"), F.try_to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    return flat.withColumn("date", day).select(
        "TransactionID", "date", F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"), "AccountID", "CustomerAge", "CustomerOccupation",
        "Location", "TransactionType", "Channel", "MerchantID", "TransactionAmount", "TransactionDuration",
        "AccountBalance", "LoginAttempts")


def conform_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """The published fact with one key for all spellings of a location, type, or channel and merchant,
    so that every report counts them as one member."""
    fact = _fact(spark, root)
    for name, key, values in (("location", "location_key", ["Location"]),
                              ("transaction_type", "transaction_type_key", ["TransactionType"]),
                              ("junk", "junk_key", ["Channel", "MerchantID"])):
        fact = conform_keys(fact, read_table(spark, root, f"wh_dim_{name}"), key, values)
    return fact
