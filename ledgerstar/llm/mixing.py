"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, as often as its target needs. A document's
virtual finish time is the number of its source's words up to and including it, divided by the
source's target. Serving all queues in the order of that time interleaves the sources in
proportion to their targets at every point of the mix, which ends when its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.session import stored

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, keys: list[str], place: str, ties: list[str], value: str,
                  name: str, slots: int) -> DataFrame:
    """Add the running sum of ``value`` within ``keys`` in the order of ``place``, then ``ties``.

    ``place`` lies in [0, 1) and is cut into ``slots`` equal ranges. Each range is summed on its
    own, and starts from the total of the ranges before it, so no task holds a whole key.
    """
    df = df.withColumn("slot", F.floor(F.col(place) * slots).cast("int"))
    before = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*keys, "slot").agg(F.sum(value).alias("sum"))
              .withColumn("start", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum"))
    inside = Window.partitionBy(*keys, "slot").orderBy(place, *ties).rowsBetween(
        Window.unboundedPreceding, 0)
    return (df.withColumn("inside", F.sum(value).over(inside))
            .join(starts, [*keys, "slot"])
            .withColumn(name, F.col("start") + F.col("inside")).drop("slot", "inside", "start"))


def targets(sizes: dict[str, int], weights: dict[str, float], budget: float,
            repeats: float) -> dict[str, float]:
    """Share ``budget`` by weight; a source stops at ``repeats`` times its size, and what it
    leaves is shared anew among the others until none is above."""
    left, full = budget, {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        unit = left / sum(open_.values()) if open_ else 0.0
        over = {s: repeats * sizes[s] for s, w in open_.items() if w * unit > repeats * sizes[s]}
        if not over:
            return {**full, **{s: w * unit for s, w in open_.items()}}
        full |= over
        left -= sum(over.values())


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                repeats: int = 2, seed: int = 17) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, source, text) the mix takes.

    Sources in code-point order, null last, take the weights in turn and share ``budget`` times
    all words; none gives more than ``repeats`` times its size. One row per input row: doc_id,
    source, size and source_size in words, the source's target, and the words taken, repeats
    counted. Only the document at which a source reaches its target is taken in part. Null and
    empty texts have size 0 and give nothing. The order within a source is a hash of doc_id, size
    and ``seed``, so reruns agree; equal rows are interchangeable.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    # One row per source: the list of sources is configuration-sized, not document-sized.
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    size_of = {r["source"]: r["size"] for r in per_source}
    # UTF-8 bytes sort as code points do.
    ordered = sorted(size_of, key=lambda s: (s is None, (s or "").encode()))
    share = {s: float(weights[i % len(weights)]) for i, s in enumerate(ordered)}
    target = targets(size_of, share, budget * sum(size_of.values()), repeats)
    table = spark.createDataFrame(
        [(i, s, size_of[s], float(target[s])) for i, s in enumerate(ordered)],
        "queue int, source string, source_size bigint, target double")

    place = F.xxhash64("doc_id", "size", F.lit(seed)) / F.lit(2.0 ** 64) + 0.5
    queued = (sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"]))
              .drop(table["source"])
              .withColumn("place", F.least(place, F.lit(1 - 2.0 ** -40))))
    slots = 1 + sum(r["docs"] for r in per_source) // 1000
    queued = running_total(queued, ["queue"], "place", ["doc_id"], "size", "finish", slots)
    # The k-th passage through a queue begins where the one before it ended. All sources reach
    # their targets at virtual time 1, and the targets add up to the budget: that is where the
    # mix is cut.
    begin = lambda k: F.col("finish") - F.col("size") + k * F.col("source_size")
    served = [F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target") - begin(k)).cast("bigint")))
              for k in range(repeats)]
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         sum(served[1:], served[0]).alias("taken"),
                         F.try_divide("finish", "target").alias("virtual_finish"), "text_hash")


def mixed_documents(docs: DataFrame, ranges: int | None = None, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs`` it takes, as often as it takes them, with the columns
    of ``docs``. A document taken in part is there when at least half of it is taken. Rows with the
    same doc_id, source and text are taken equally often, on average as often as the mix takes them;
    a null doc_id is a value like others. Null and empty texts are not part of the mix.

    Rows are sorted by virtual finish time across all partitions, so that the files are in the
    order of the mix and each has the target proportions.
    """
    mix = mix_sources(docs, **settings)
    taken = (mix.groupBy("doc_id", "source", "text_hash")
             .agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times"),
                  F.min("virtual_finish").alias("finish"), F.max(F.try_divide("source_size", "target")).alias("whole"))
             .where("times > 0"))
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
            & (F.col("hash") == F.col("text_hash")))
    return (rows.join(taken, same).withColumn("again", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .withColumn("finish", F.col("finish") + F.col("again") * F.col("whole"))
            .repartitionByRange(ranges, "finish", "doc_id").sortWithinPartitions("finish", "doc_id").select("row.*"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mix_sources(read(spark, folder, "documents"))
