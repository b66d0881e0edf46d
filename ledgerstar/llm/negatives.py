"""Hard negatives for contrastive training: rows of another label that score almost as high as an
anchor's own positives.

Scores are integer inner products. Anchors and candidates are dealt out into blocks, and every pair
of blocks is multiplied on its own, tile by tile, with Strassen's recursion. Each pair keeps only the
best entries of its anchors; such lists merge, so the best of all blocks are the best overall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.session import stored

BLOCK = 8192  # anchors or candidates in a block, about
TILE = 1024  # rows multiplied at a time
LEAF = 32  # the recursion ends at sides of this length
LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, as long as its entries fit 64 bits. Odd sides are
    padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        largest = inner * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
        # Doubles hold every integer below 2^53, so their faster product is exact there.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if largest < 2 ** 53 else a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Best:
    """The ``keep`` highest scores of each slot, ties by smaller id. Entries can be added in any
    order and portions."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, LOWEST)  # a slot takes nothing below this

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = place < self.keep
        self.slot, self.score, self.id = slot[top], score[order][top], ids[order][top]
        last = place == self.keep - 1
        self.least[slot[last]] = score[order][last]


def whole_numbers(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of floor(scale * x), padded with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    filled = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    out = np.zeros(filled.shape, np.int64)
    out[filled] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out


def tiles(anchors: pa.Table, candidates: pa.Table, scale: float):
    """Every tile of a pair of blocks: its anchors' row numbers, labels and ids, its candidates'
    labels and ids, and their scores."""
    width = max(int(np.max(t["embedding"].combine_chunks().value_lengths().to_numpy(), initial=0))
                for t in (anchors, candidates))
    a, b = (whole_numbers(t["embedding"], width, scale) for t in (anchors, candidates))
    (a_label, a_id), (b_label, b_id) = ([t[c].to_numpy() for c in ("label", "vec_id")] for t in (anchors, candidates))
    for i in range(0, len(a), TILE):
        rows = np.arange(i, min(i + TILE, len(a)))
        for j in range(0, len(b), TILE):
            part = slice(j, j + TILE)
            yield rows, a_label[rows, None], a_id[rows, None], b_label[part], b_id[part], strassen(a[rows], b[part].T)


def find_positives(keep: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        best = Best(len(anchors), keep)
        for rows, label, own, labels, ids, score in tiles(anchors, candidates, scale):
            row, column = np.nonzero((label == labels) & (own != ids) & (score >= best.least[rows, None]))
            best.add(rows[row], score[row, column], ids[column])
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[best.slot], "positive_id": best.id,
                         "positive_score": best.score})
    return run


def find_negatives(keep: int, low: int, high: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        positives = anchors["positives"].combine_chunks()
        counts, flat = positives.value_lengths().to_numpy(), positives.flatten()
        first = np.cumsum(counts) - counts  # a slot is one positive of one anchor
        ids_of, scores_of = (flat.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        floor, ceiling = -(-low * scores_of // 100), high * scores_of // 100
        best = Best(len(flat), keep)
        for rows, label, _, labels, ids, score in tiles(anchors, candidates, scale):
            other = label != labels
            for k in range(int(counts[rows].max())):
                has = np.flatnonzero(counts[rows] > k)
                slot = first[rows[has]] + k
                inside = score[has]
                row, column = np.nonzero(other[has] & (inside <= ceiling[slot, None])
                                         & (inside >= np.maximum(floor, best.least)[slot, None]))
                best.add(slot[row], inside[row, column], ids[column])
        anchor = np.repeat(anchors["vec_id"].to_numpy(), counts)
        return pa.table({"anchor_id": anchor[best.slot], "positive_id": ids_of[best.slot],
                         "positive_score": scores_of[best.slot], "negative_id": best.id, "negative_score": best.score})
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for the rows that ``is_anchor``,
    a condition on vec_id and label, selects.

    A component x counts as floor(scale * x), and a row's score is its inner product with the
    anchor; higher scores come first, ties by smaller vec_id. For each of an anchor's best
    ``positives`` rows of its own label, the result holds the best ``negatives`` rows of other
    labels whose score lies between ``low`` and ``high`` percent of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. Where there are fewer, all
    are returned.

    Rows with a null vec_id, label or vector and those with a null or non-finite component take no
    part. A repeated vec_id counts once, with its smallest label and vector. The shorter of two
    vectors is padded with zeros.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
                  .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
                  .select("vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("deal")), "vectors")
    anchors = rows.where(is_anchor)
    blocks = {side: 1 + table.count() // block for side, table in (("i", anchors), ("j", rows))}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def grid(table: DataFrame, own: str, other: str):
        """Every row goes to its own block's pairs with all blocks of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other)
        return (table.select("*", F.pmod("deal", F.lit(blocks[own])).cast("int").alias(own), every).drop("deal")
                .repartition(parts, "i", "j").groupBy("i", "j"))

    def best(found: DataFrame, keys: list[str], score: str, item: str, keep: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    pairs = (grid(anchors, "i", "j").cogroup(grid(rows, "j", "i"))
             .applyInArrow(find_positives(positives, scale), "anchor_id bigint, positive_id bigint, positive_score bigint"))
    own = (best(pairs, ["anchor_id"], "positive_score", "positive_id", positives)
           .groupBy(F.col("anchor_id").alias("vec_id"))
           .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    ready = stored(anchors.join(own, "vec_id"), "anchors")
    found = (grid(ready, "i", "j").cogroup(grid(rows, "j", "i"))
             .applyInArrow(find_negatives(negatives, low, high, scale),
                           "anchor_id bigint, positive_id bigint, positive_score bigint, "
                           "negative_id bigint, negative_score bigint"))
    return (best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth stored embedding. The label of every seventh one is moved
    on by one first, as a share of wrong labels that the training has to bear."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
