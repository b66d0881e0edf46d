"""Exact near-duplicate search among embeddings by a metric range join.

Angles between vectors are a metric. Every vector belongs to the cell of its nearest pivot, and a
cell is cut into rings by the angle to it. By the triangle inequality, two rings can hold a linked
pair only if their angles and the angle between their pivots allow it; a ring meets each such
partner, and the pairs of rings are joined independently of one another.

Any two rings may be partners, so their number grows with the square of the vectors. The rings are
therefore stored once and each task reads its partners from there: none is copied through a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.operators.graphs import connected_components
from ledgerstar.operators.joins import apart
from ledgerstar.session import stored

PIVOTS = 16
RING = 4096  # vectors in a ring at most


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1 without overflow or underflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def assign(pivots: dict[int, tuple[int, np.ndarray]]):
    """Vectors -> their cells and the angles to the cells' pivots. ``pivots`` has, by the number
    of dimensions, the first cell's number and the pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, vectors = batch.columns
            sizes = vectors.value_lengths().to_numpy()
            cell, angle = np.zeros(len(ids), np.int32), np.zeros(len(ids))
            packed = [b""] * len(ids)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                plain = np.array(vectors.take(pa.array(rows)).flatten()).reshape(-1, size)
                first, own = pivots[int(size)]
                far = angles(unit(plain), own)
                cell[rows], angle[rows] = first + far.argmin(axis=1), far.min(axis=1)
                for row, vector in zip(rows, plain):
                    packed[row] = vector.tobytes()
            yield pa.RecordBatch.from_arrays(
                [ids, copies, pa.array(cell), pa.array(angle), pa.array(packed, pa.binary())],
                names=["id", "copies", "cell", "angle", "vector"])
    return run


def rings(size: int):
    """The vectors of a cell -> rings of at most ``size`` vectors, by the angle to the pivot."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("angle", "ascending"), ("id", "ascending")])
        rows = []
        for start in range(0, len(table), size):
            part = table.slice(start, size)
            angle = part.column("angle").to_numpy()
            ids = part.column("id").to_numpy()
            rows.append((int(ids[0]), part.column("cell")[0].as_py(), angle[0], angle[-1], ids.tobytes(),
                         part.column("copies").to_numpy().tobytes(), b"".join(part.column("vector").to_pylist())))
        types = (pa.int64(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["ring", "cell", "low", "high", "ids", "copies", "vectors"])
    return run


def join_rings(cosine: float, dtype: str):
    """Pairs of rings -> for each vector with links in a pair: their number, and the smallest
    vector that they connect it with inside the pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in (tuple(c[row].as_py() for c in batch.columns) for row in range(batch.num_rows)):
                same = right is None
                a, b = left, left if same else right
                ids = [np.frombuffer(x["ids"], np.int64) for x in (a, b)]
                copies = [np.frombuffer(x["copies"], np.int64) for x in (a, b)]
                x, y = (unit(np.frombuffer(r["vectors"], dtype).reshape(len(i), -1)) for r, i in zip((a, b), ids))
                nodes = ids[0] if same else np.concatenate(ids)
                shift = 0 if same else len(ids[0])
                links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
                for start in range(0, len(x), 512):
                    near = x[start:start + 512] @ y.T >= cosine
                    if same:
                        near[np.arange(len(near)), start + np.arange(len(near))] = False
                    else:
                        links[shift:] += copies[0][start:start + 512] @ near
                    links[start:start + len(near)] += near @ copies[1]
                    for row in np.flatnonzero(near.any(axis=1)):
                        roots = np.unique(np.append(root[shift + np.flatnonzero(near[row])], root[start + row]))
                        if len(roots) > 1:
                            root[np.isin(root, roots)] = roots[0]
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[root[found]])],
                    names=["id", "links", "to"])
    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.95, pivots: int = PIVOTS,
                 ring: int = RING) -> DataFrame:
    """Near duplicates among ``vectors`` (vec_id, embedding): pairs with a cosine of at least
    ``cosine`` in double precision link.

    One row per input row: vec_id, n_links (other vec_ids linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (it is its own component_id).
    Null, empty and zero vectors and those with null or non-finite components link with nothing,
    as do vectors of different length with one another. Equal vectors are compared once. Pivots
    are a bounded sample: ``pivots`` vectors, and one for each further number of dimensions.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must lie between 0 and 1")
    spark, item = vectors.sparkSession, F.col("embedding")
    double = vectors.schema["embedding"].dataType.elementType.typeName() == "double"
    finite = F.forall(item, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(item, lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    distinct = stored(rows.where(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vectors")

    sample = [r[0] for r in distinct.orderBy(F.xxhash64("id")).limit(pivots).select("embedding").collect()]
    sample += [r["one"] for r in distinct.groupBy(F.size(item)).agg(F.min(item).alias("one")).collect()]
    by_size: dict[int, tuple[int, np.ndarray]] = {}
    gaps, cells = [], 0
    for size in sorted({len(v) for v in sample}):
        own = unit(np.array([v for v in sample if len(v) == size]))
        by_size[size] = cells, own
        between = angles(own, own)
        gaps += [(cells + i, [None] * cells + row) for i, row in enumerate(between.tolist())]
        cells += len(own)

    count = distinct.count()
    parts = 1 + count // (max(cells, 1) * ring // 2)  # splits a cell that holds a large share
    dealt = (distinct.select("id", "copies", "embedding")
             .mapInArrow(assign(by_size), "id bigint, copies bigint, cell int, angle double, vector binary"))
    ringed = stored(dealt.groupBy("cell", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
                    .applyInArrow(rings(ring), "ring bigint, cell int, low double, high double, "
                                               "ids binary, copies binary, vectors binary"), "rings")

    # Which rings can hold linked pairs: each ring knows the angles from its pivot to all others.
    reach = math.acos(cosine) + 1e-6
    gap = F.broadcast(spark.createDataFrame(gaps, "cell int, gaps array<double>"))
    packed = lambda rows, end: rows.select(*(F.col(c).alias(f"{c}_{end}") for c in ("ring", "cell", "low", "high")),
                                           F.struct("ids", "copies", "vectors").alias(end))
    between = F.get("gaps", F.col("cell_b"))
    near = ((F.col("ring_a") <= F.col("ring_b"))
            & (between - F.col("high_a") - F.col("high_b") <= reach)
            & (F.col("low_a") - F.col("high_b") - between <= reach)
            & (F.col("low_b") - F.col("high_a") - between <= reach))
    left = packed(ringed, "a").join(gap, F.col("cell_a") == F.col("cell"))
    joined = (left.join(packed(ringed, "b").hint("shuffle_replicate_nl"), near)
              .select("a", F.when(F.col("ring_a") != F.col("ring_b"), F.col("b")).alias("b")))
    found = stored(joined.mapInArrow(join_rings(cosine, "f8" if double else "f4"), "id bigint, links bigint, to bigint"),
                   "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = apart(distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                   .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.withColumn("key", F.when(usable, item)).join(result, F.col("key") == F.col("same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the stored embeddings."""
    return link_vectors(read(spark, folder, "embeddings"))
