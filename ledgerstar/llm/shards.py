"""Dealing documents out to shards of equal size that keep linked documents together.

Balanced label propagation: documents start anywhere and move, round by round, to the shard that holds
most of their neighbours. How many may move between two shards follows from quotas, so that no shard
overfills by much. At the end, what a shard holds above its quota moves on, documents without
neighbours first and then whole groups, so that all shards are even.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.operators.joins import apart
from ledgerstar.operators.ordering import global_ordinal
from ledgerstar.session import stored

PIECES = 64  # large groups move in pieces of at most this part of a shard
SLACK = 1.25  # times its quota that a shard may hold while documents move


def spread(*columns) -> Column:
    """A hash of some columns as a number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def allowed_moves(demand: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of each wanted move (from, to) that can be made at once, so that no shard takes
    more than its room and what leaves it."""
    flow = demand.astype(float)
    while True:
        space, arriving = room + flow.sum(axis=1), flow.sum(axis=0)
        over = arriving > np.maximum(space, 0) + 0.5
        if not over.any():
            return np.divide(flow, demand, out=np.zeros_like(flow), where=demand > 0)
        flow[:, over] *= np.maximum(space[over], 0) / arriving[over]
        flow[flow < 0.5] = 0


def propagate(linked: DataFrame, quota: np.ndarray, rounds: int) -> DataFrame:
    """Let linked documents (link, piece, pieces, shard, ...) move until nothing improves."""
    shards = len(quota)
    for number in range(rounds):
        held = linked.groupBy("link", "pieces", "shard").agg(F.count(F.lit(1)).alias("held"))
        held = stored(held, "held")
        filled = np.zeros(shards)
        for shard, count in held.groupBy("shard").agg(F.sum("held")).collect():
            filled[shard] = count
        room = quota - filled
        # Neighbours by shard; a full shard attracts nobody new, unless others leave it.
        full = F.array(*[F.lit(bool(r <= 0)) for r in room])
        by_link = Window.partitionBy("link")
        first = by_link.orderBy(F.desc("held"), F.xxhash64("link", "shard"))
        open_first = by_link.orderBy("full", F.desc("held"), F.xxhash64("link", "shard"))
        votes = held.withColumn("full", F.element_at(full, F.col("shard") + 1) & (F.col("pieces") > 1))
        target = F.struct("shard", "held")
        wishes = (votes.withColumns({"place": F.row_number().over(first), "target": F.first(target).over(open_first)})
                  .where((F.col("place") > 1) & (F.col("target.shard") != F.col("shard"))
                         & (F.col("target.held") >= F.col("held")))
                  .select("link", "pieces", "shard", "held", F.col("target.shard").alias("to")))
        demand = np.zeros((shards, shards), np.int64)
        for shard, to, count in wishes.groupBy("shard", "to").agg(F.sum("held")).collect():
            demand[shard, to] = count
        share = allowed_moves(demand, room)
        if not (demand * share).sum() >= 1:
            break
        shares = F.array(*[F.lit(float(x)) for x in share.flatten()])
        moves = (wishes.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
                 .where(spread("link", "piece", F.lit(number)) < F.element_at(shares, F.col("shard") * shards + F.col("to") + 1))
                 .select("link", "piece", "shard", "to"))
        linked = stored(linked.join(apart(moves), ["link", "piece", "shard"], "left")
                        .withColumn("shard", F.coalesce("to", "shard")).drop("to").select(*linked.columns), "moved")
    return linked


def shard_rows(rows: DataFrame, shards: int = 8, rounds: int = 12) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows`` (doc_id,
    link, ...), whose neighbours are the rows with the same ``link``.

    Shards differ by one row at most. Neighbours share a shard unless a group is larger than a shard or
    does not fit beside others. Rows with a null link have no neighbours. Repeated rows are dealt out
    one by one.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    start = F.floor(spread("doc_id", F.lit("start")) * shards).cast("int")
    rows = stored(rows.withColumn("shard", start), "rows")
    total = rows.count()
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)])
    # Only groups above this size move in pieces: there are at most PIECES * shards of them.
    piece = 1 + total // (PIECES * shards)
    sizes = stored(rows.where("link is not null").groupBy("link").count().where("count > 1")
                   .select("link", F.ceil(F.col("count") / piece).cast("int").alias("pieces")), "groups")
    large = sizes.where("pieces > 1").withColumnRenamed("pieces", "many")
    rows = (rows.join(F.broadcast(large), "link", "left")
            .withColumn("piece", F.floor(spread("doc_id", F.lit("piece")) * F.coalesce("many", F.lit(1))).cast("int")).drop("many"))
    dealt = sizes.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    rows = stored(rows.join(apart(dealt), ["link", "piece"], "left"), "linked")
    linked = propagate(rows.where("pieces is not null"), np.ceil(SLACK * quota), rounds)
    placed = linked.union(rows.where("pieces is null").select(*linked.columns))

    # Each shard keeps its first rows up to its quota, groups first; the rest fills the open slots.
    placed = placed.withColumn("alone", F.col("pieces").isNull())
    placed = global_ordinal(placed, ["shard", "alone", "link", "piece", "doc_id"])
    counts = np.zeros(shards, np.int64)
    for shard, count in placed.groupBy("shard").count().collect():
        counts[shard] = count
    surplus, gaps = np.maximum(counts - quota, 0), np.maximum(quota - counts, 0)
    before = lambda sums: F.array(*[F.lit(int(x)).cast("bigint") for x in np.cumsum(sums) - sums])
    at = lambda array, index: F.element_at(array, index + 1)
    limits = F.array(*[F.lit(int(x)).cast("bigint") for x in quota])
    slot = F.col("ordinal") - at(before(counts), F.col("shard"))
    extra = slot - at(limits, F.col("shard"))
    waiting = at(before(surplus), F.col("shard")) + extra
    ends = F.array(*[F.lit(int(x)).cast("bigint") for x in np.cumsum(gaps)])
    to = F.size(F.filter(ends, lambda end: end <= F.col("waiting")))
    first_open = F.array(*[F.lit(int(x)).cast("bigint") for x in np.minimum(counts, quota)])
    return (placed.withColumn("slot", slot).withColumn("waiting", F.when(extra >= 0, waiting))
            .withColumn("to", F.when(F.col("waiting").isNotNull(), to))
            .withColumn("slot", F.when(F.col("to").isNull(), F.col("slot"))
                        .otherwise(at(first_open, F.col("to")) + F.col("waiting") - at(before(gaps), F.col("to"))))
            .withColumn("shard", F.coalesce("to", "shard"))
            .drop("ordinal", "waiting", "to", "alone", "piece", "pieces"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out to shards that hold equally many documents, give or take one,
    with documents of equal text together.

    One row per input row: doc_id, size (the text's UTF-8 bytes plus 1), text_crc32, the law that the
    shards obey, shard, slot and grown_shard, which is null: with one more shard all are dealt anew.
    Null texts count as empty, and empty ones as equal. Other columns of ``docs`` are not read.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("bigint").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("link"))
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents dealt out to eight shards."""
    return shard_documents(read(spark, folder, "documents"))
