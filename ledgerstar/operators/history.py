"""Per-key histories: sessions by time gap, versions of changing attributes, and monthly balances.

A key may own a large share of all rows, so no step orders a key's rows in one task. Rows are cut into
slices of their order as well; a slice works on its own, and a small table with one row per key and
slice carries what it needs to know of its neighbours across the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.operators.joins import apart

DAY = 86_400


def with_neighbour(rows: DataFrame, keys: list[str], order: str, value: Column, out: str,
                   slice_size: int, later: bool = False) -> DataFrame:
    """Add ``out``: the ``value`` (never NULL) of the row before each row of the same ``keys`` by
    ``order``, or of the row after it when ``later``; NULL where there is none. ``order`` is a whole
    number, unique within non-NULL ``keys``, and is cut into slices of ``slice_size``."""
    place = -F.col(order) if later else F.col(order)
    rows = rows.withColumn("_slice", F.floor(place / slice_size))
    own = Window.partitionBy(*keys, "_slice").orderBy(place)
    slices = Window.partitionBy(*keys).orderBy("_slice")
    borders = (rows.groupBy(*keys, "_slice").agg(F.max_by(value, place).alias("_last"))
               .withColumn("_carried", F.lag("_last").over(slices)).drop("_last"))
    return (rows.withColumn(out, F.lag(value).over(own)).join(borders, [*keys, "_slice"])
            .withColumn(out, F.coalesce(out, "_carried")).drop("_slice", "_carried"))


def with_session(rows: DataFrame, keys: list[str], time: str, gap_seconds: int, out: str,
                 slice_days: int = 7) -> DataFrame:
    """Add ``out``: when the session of each row began. A session of a key goes on while the next row
    is at most ``gap_seconds`` later. Rows with a NULL key or time are dropped.

    Sessions may run on over any number of slices of ``slice_days``.
    """
    for column in (*keys, time):
        rows = rows.where(F.col(column).isNotNull())
    rows = rows.withColumns({"_at": F.unix_seconds(time)}).withColumn("_slice", F.floor(F.col("_at") / (slice_days * DAY)))
    own = Window.partitionBy(*keys, "_slice").orderBy("_at")
    opens = F.when(F.col("_at") - F.lag("_at").over(own) > gap_seconds, F.col(time))
    rows = rows.withColumn("_opens", opens)

    slices = Window.partitionBy(*keys).orderBy("_slice")
    edges = rows.groupBy(*keys, "_slice").agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                                              F.max("_opens").alias("_latest"))
    goes_on = F.unix_seconds("_first") - F.unix_seconds(F.lag("_last").over(slices)) <= gap_seconds
    # The session running at a slice's end began at its latest gap, else at its start, unless that
    # goes on from an earlier slice: then where the latest known one began.
    edges = (edges.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False)))
             .withColumn("_known", F.coalesce("_latest", F.when(~F.col("_goes_on"), F.col("_first"))))
             .withColumn("_running", F.last("_known", ignorenulls=True).over(
                 slices.rowsBetween(Window.unboundedPreceding, -1)))
             .select(*keys, "_slice", F.when(F.col("_goes_on"), F.col("_running")).otherwise(F.col("_first")).alias("_begun")))
    so_far = own.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(out, F.max("_opens").over(so_far)).join(edges, [*keys, "_slice"])
            .withColumn(out, F.coalesce(out, "_begun")).drop("_at", "_slice", "_opens", "_begun"))


def versions(states: DataFrame, keys: list[str], order: str, attributes: list[str],
             slice_size: int = 100_000) -> DataFrame:
    """The versions of changing attributes: ``keys``, ``attributes``, from_``order`` where a version
    begins, to_``order`` where the next one does (NULL for the latest) and is_current.

    ``states`` holds the attributes known at each ``order``, one row per key and order. A version
    begins at a key's first row and wherever the attributes differ from the row before, so values
    that come back are a version of their own.
    """
    state = F.struct(*attributes)
    changed = with_neighbour(states, keys, order, state, "_before", slice_size).where(
        ~state.eqNullSafe(F.col("_before")))
    dated = with_neighbour(changed.drop("_before"), keys, order, F.col(order), "_next", slice_size, later=True)
    return dated.select(*keys, *attributes, F.col(order).alias("from_" + order), F.col("_next").alias("to_" + order),
                        F.col("_next").isNull().alias("is_current"))


def month_of(index: Column) -> Column:
    """Months counted from year 0 as yyyyMM."""
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def monthly_closing(rows: DataFrame, key: str, time: str, item: str, value: str, ties: list[str]) -> DataFrame:
    """A row for every calendar month of each ``key``, from its first to its last with rows: month
    (yyyyMM), the number of distinct ``item`` values, the closing ``value`` and whether it was carried
    over from an earlier month because this one has no rows.

    The closing value is that of the latest row, ties going to the greatest ``ties``, then the greatest
    value. ``rows`` are reduced to months before anything is ordered, so a busy key costs no more than
    its months.
    """
    index = F.year(time) * 12 + F.month(time) - 1
    last = F.max(F.struct(time, *ties, value))[value]
    months = rows.groupBy(key, index.alias("_month")).agg(F.count_distinct(item).alias("_items"), last.alias("_closing"))
    following = F.lead("_month").over(Window.partitionBy(key).orderBy("_month"))
    until = F.coalesce(following - 1, F.col("_month"))
    own = F.col("_month") == F.col("_at")
    return (months.withColumn("_until", until).withColumn("_at", F.explode(F.sequence("_month", "_until")))
            .select(key, month_of(F.col("_at")).alias("month"), F.when(own, F.col("_items")).otherwise(0).alias("items"),
                    F.col("_closing").alias("closing"), (~own).alias("carried")))


def with_past(rows: DataFrame, key: str, time: str, amount: str, recent_seconds: int = DAY,
              slice_days: int = 30) -> DataFrame:
    """Add what each row's ``key`` did before: _last (seconds since the latest earlier row), _recent
    and _recent_amount (number and sum of ``amount`` of the earlier rows at most ``recent_seconds``
    before), _earlier and _earlier_amount (of all earlier rows).

    Earlier means a strictly smaller ``time``; rows of the same second do not see each other. A slice
    also gets a copy of the rows just before it, so ``recent_seconds`` must not exceed a slice.
    """
    size = slice_days * DAY
    if recent_seconds > size:
        raise ValueError("a slice must be at least as long as the recent past")
    own = F.floor(F.col("_at") / size)
    reaches_next = F.col("_at") >= (own + 1) * size - recent_seconds
    copies = F.when(reaches_next, F.array(own, own + 1)).otherwise(F.array(own))
    rows = (rows.withColumn("_at", F.unix_seconds(time)).withColumn("_own", own)
            .withColumn("_slice", F.explode(copies)))
    is_own = F.col("_own") == F.col("_slice")

    in_slice = Window.partitionBy(key, "_slice").orderBy("_at")
    before = in_slice.rangeBetween(Window.unboundedPreceding, -1)
    recent = in_slice.rangeBetween(-recent_seconds, -1)
    slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.where(is_own).groupBy(key, "_slice")
              .agg(F.max("_at").alias("_end"), F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
              .select(key, "_slice", F.max("_end").over(slices).alias("_end"),
                      F.coalesce(F.sum("_n").over(slices), F.lit(0)).alias("_n"),
                      F.coalesce(F.sum("_sum").over(slices), F.lit(0.0)).alias("_sum")))
    seen = rows.withColumns({
        "_before": F.max("_at").over(before),
        "_recent": F.count(F.lit(1)).over(recent),
        "_recent_amount": F.coalesce(F.sum(amount).over(recent), F.lit(0.0)),
        "_own_n": F.count(F.when(is_own, 1)).over(before),
        "_own_sum": F.coalesce(F.sum(F.when(is_own, F.col(amount))).over(before), F.lit(0.0)),
    }).where(is_own)
    return (seen.join(apart(totals), [key, "_slice"])
            .withColumns({"_last": F.col("_at") - F.coalesce("_before", "_end"),
                          "_earlier": F.col("_own_n") + F.col("_n"),
                          "_earlier_amount": F.col("_own_sum") + F.col("_sum")})
            .drop("_own", "_slice", "_before", "_own_n", "_own_sum", "_end", "_n", "_sum"))


def with_first_use(rows: DataFrame, key: str, time: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: whether no earlier row of the same ``key`` has this ``value``; NULL where the value
    is NULL."""
    rows = rows.withColumn("_value", value)
    firsts = rows.where("_value is not null").groupBy(key, "_value").agg(F.min(time).alias("_first"))
    return (rows.join(apart(firsts), [key, "_value"], "left")
            .withColumn(out, F.col(time) == F.col("_first")).drop("_value", "_first"))
