"""Exact Jaccard similarity join of documents by their word shingles.

Jaccard distance is a metric, but unrelated documents all lie at distance 1 from any pivot, so
pivots only tell documents apart that have something in common. The join therefore has two levels:

1. Regions. The space of shingles is cut into more parts than two linked sets can differ in, so
   linked sets agree on a whole part. Sets that share a part, directly or through others, form a
   region; no link leaves its region.
   A passage that many documents share can chain unrelated ones into one region. So a large region
   is cut up again: its own frequent shingles are looked up, and parts that hold nothing else no
   longer connect its sets. This recurs as long as large regions shrink.
2. Inside a region, pivots create Voronoi cells. By the triangle inequality only documents in a
   window around a cell can link with its members; they are joined with the cell, recursively.

Equal sets are joined once. In a large region all sets are first compared with a few pivots. Those
that links to pivots connect need no comparison with one another any more; only the others are
compared with all, dealt out in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.frames import byte_slices, map_texts, read
from ledgerstar.operators.graphs import connected_components
from ledgerstar.operators.joins import apart
from ledgerstar.session import stored

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK = 250_000  # shingles of a region that one task compares with as many others
PIVOTS = 16      # sets of a large region that all others are compared with first
SAMPLE = 10      # common shingles are looked for in one of so many documents
COMMON = 300_000  # common shingles that are told apart at most
BUCKETS = 128    # groups of signatures at least; each holds those of 8 MB of text at most
PART = 4 << 20   # bytes of texts or of sets that a task works on at a time
SIGNED = 8       # blocks of a region that are signed together, with one copy of its common shingles
SEEDS = 2  # ways to cut up the space of shingles
ODD = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Word -> 64-bit hash; a task keeps those it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def shingler(width: int) -> Callable[[bytes], np.ndarray]:
    """Text -> sorted hashes of its distinct shingles of ``width`` words; a shorter text is one
    shingle, a text without words has none."""
    hashes = WordHashes()

    def shingles(text: bytes) -> np.ndarray:
        words = text.translate(LOWER).split()
        of = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(width, len(words))
        total = np.full(max(len(words) - size + 1, 0) if size else 0, size, np.uint64)
        for i in range(size):
            total = mixed(total + of[i:i + len(total)])
        return np.unique(total)
    return shingles


def set_id(shingles: np.ndarray) -> int:
    return int(xxhash.xxh3_64_intdigest(shingles.tobytes())) - (1 << 63)


def size_classes(n: int, least: float) -> list[tuple[int, int]]:
    """The size classes in which a set of ``n`` shingles meets all it can link with, as (class,
    number of parts). A class holds its own sizes and those of the class below that reach it."""
    growth = max(1.26, 1.01 / least)
    bound = lambda i: math.ceil(growth ** i)

    def parts(i: int) -> int:
        # Linked sets differ in at most (1 - least) of their union, which is at most the smaller
        # one's size / least.
        union = math.floor((bound(i + 1) - 1) / least + 1e-9)
        return math.floor((1 - least) * union + 1e-9) + 1

    own = int(math.log(n, growth))
    while bound(own + 1) <= n:
        own += 1
    while bound(own) > n:
        own -= 1
    reach = math.floor(n / least + 1e-9)
    return [(i, parts(i)) for i in range(own, own + 3) if i == own or bound(i) <= reach]


class Common:
    """Shingles known to be frequent, with their counts; all others count as rare."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles = np.append(shingles[order], np.uint64(2 ** 64 - 1))
        self.counts = np.append(counts[order], 0)

    def count(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.shingles, shingles)
        return np.where(self.shingles[at] == shingles, self.counts[at], 0)


def signatures(shingles: np.ndarray, least: float, common: Common) -> np.ndarray:
    """Hashes of which linked sets share at least one.

    The space of shingles is cut into parts, and a hash stands for the set's content in one of them.
    Sets that link agree on one part more than there are spare ones. They may agree on a part by
    having nothing in it but ``common`` shingles, which says little, so such weak parts are left
    out. A set with more weak parts than spare ones is cut up anew with another seed as well. If
    that fails too, it adds its rarest shingles, as many as two linked sets cannot both lack. So
    nothing is lost, whatever is common.
    """
    found = []
    counts = common.count(shingles)
    rare = counts == 0
    for size_class, parts in size_classes(len(shingles), least):
        spare = 1 + parts // 8
        total = parts + spare
        for seed in range(SEEDS):
            salt = np.full(1, (size_class + 1 << 40) + (seed + 1 << 32), np.uint64)
            part = ((mixed(shingles + salt * ODD) >> np.uint64(33)) % np.uint64(total)).astype(np.int64)
            sums = np.bincount(part, minlength=total)
            filled = sums > 0
            strong = np.bincount(part, weights=rare, minlength=total) > 0
            order = np.argsort(part, kind="stable")
            content = np.zeros(total, np.uint64)
            starts = np.cumsum(sums) - sums
            content[filled] = np.add.reduceat(mixed(shingles * ODD)[order], starts[filled])
            hashes = mixed(content + mixed((np.arange(total, dtype=np.uint64) + salt) * ODD))
            found.append(hashes[strong])
            if total - np.count_nonzero(strong) <= spare:
                break
        else:
            rarest = np.lexsort((shingles, counts))[:len(shingles) - math.ceil(least * len(shingles) - 1e-9) + 1]
            found.append(mixed(shingles[rarest] + np.full(1, size_class + 1, np.uint64) * ODD))
    return np.concatenate(found)


def frequent(counts: DataFrame) -> DataFrame:
    """The most frequent shingles of each region in ``counts`` (region, shingle, n), at most
    ``COMMON``; equally frequent ones are in together or not at all."""
    by_count = Window.partitionBy("region").orderBy(F.desc("n"))
    limits = (counts.groupBy("region", "n").agg(F.count(F.lit(1)).alias("shingles"))
              .withColumn("so_far", F.sum("shingles").over(by_count)).where(F.col("so_far") <= COMMON)
              .groupBy("region").agg(F.min("n").alias("limit")))
    return counts.join(limits, "region").where("n >= limit").drop("limit")


def common_shingles(docs: DataFrame, width: int) -> Common:
    """Shingles that several documents of a sample have, the ``COMMON`` most frequent at most. The
    sample is a fixed share of all documents, so what counts as common does not depend on how many
    there are. What it misses is found where it makes a region large."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingler(width)
        for batch in (part for whole in batches for part in byte_slices(whole, 0, PART)):
            found = [shingles(text or b"") for text in batch.column(0).to_pylist()]
            if found:
                hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)],
                                                 names=["shingle", "n"])

    rows = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select(F.col("text").cast("binary"))
            .mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where("n >= 2").orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow())
    return Common(rows.column("shingle").to_numpy().view(np.uint64), rows.column("n").to_numpy())


def sign_sets(width: int, least: float, buckets: int, common: Common):
    """Documents -> signatures of their sets, dealt out to buckets; equal sets once a part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingler(width)
        for batch in (part for whole in batches for part in byte_slices(whole, 0, PART)):
            sets = {}
            for text in batch.column(0).to_pylist():
                found = shingles(text or b"")
                if len(found):
                    sets.setdefault(set_id(found), found)
            if sets:
                signs = [signatures(found, least, common) for found in sets.values()]
                yield dealt_signs(np.fromiter(sets, np.int64, len(sets)), signs, buckets)
    return run


def dealt_signs(ids: np.ndarray, signs: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Signatures of sets, packed into a row for each bucket."""
    ids, sign = np.repeat(ids, [len(s) for s in signs]), np.concatenate(signs)
    to = (sign % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    ends = np.searchsorted(to[order], np.arange(buckets + 1))
    short = (sign >> np.uint64(32)).astype(np.uint32)
    rows = [(int(b), short[part].tobytes(), ids[part].tobytes()) for b in np.flatnonzero(np.diff(ends))
            for part in [order[ends[b]:ends[b + 1]]]]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, (pa.int32(), pa.binary(), pa.binary()))],
        names=["bucket", "sign", "ids"])


def shared_signs(table: pa.Table) -> pa.Table:
    """A bucket's signatures -> pairs (a, b): each set with the smallest one that shares a part."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    sign, ids = join("sign", np.uint32), join("ids", np.int64)
    order = np.lexsort((ids, sign))
    sign, ids = sign[order], ids[order]
    new = np.diff(sign, prepend=~sign[:1]) != 0
    first = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([ids, first])[:, ids != first], axis=1)
    return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of regions (region, shingles) -> how many of a part's sets hold each shingle."""
    for batch in (part for whole in batches for part in byte_slices(whole, 1, PART)):
        region = batch.column(0).to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
        for own in np.unique(region):
            shingles, n = np.unique(np.concatenate([sets[i] for i in np.flatnonzero(region == own)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), own)), pa.array(shingles), pa.array(n)],
                                             names=["region", "shingle", "n"])


def sign_region(least: float, buckets: int):
    """A part of a region and the region's common shingles -> the sets' signatures without them."""
    def run(sets: pa.Table, common: pa.Table) -> pa.Table:
        listed = common["common"].combine_chunks().flatten()
        known = Common(listed.field("shingle").to_numpy().view(np.uint64), listed.field("n").to_numpy())
        # Regions differ in what they leave out, so each has signatures of its own.
        salt = mixed(sets["region"].to_numpy()[:1].view(np.uint64))
        signs = [mixed(signatures(np.frombuffer(s, np.uint64), least, known) + salt) for s in sets["shingles"].to_pylist()]
        return pa.Table.from_batches([dealt_signs(sets["set_id"].to_numpy(), signs, buckets)] if signs else [], SIGNS)
    return run


def split_regions(wording: DataFrame, percent: int, block: int, buckets: int) -> DataFrame:
    """Cut regions of more than ``block`` shingles up by signatures that leave out the region's own
    common shingles, until that no longer makes them much smaller. Sets left without company go."""
    parts, before = [], math.inf
    while True:
        large = stored(wording.groupBy("region").agg(F.sum("size").alias("total")).where(F.col("total") > block), "large-regions")
        amount = large.agg(F.sum("total")).first()[0] or 0
        if amount == 0 or amount > 0.9 * before:
            return reduce(DataFrame.union, [*parts, wording])
        before = amount
        parts.append(wording.join(large, "region", "left_anti").select(*wording.columns))
        rows = stored(apart(wording.join(apart(large), "region")), "large-sets")
        counts = stored(rows.select("region", "shingles").mapInArrow(count_shingles, "region bigint, shingle bigint, n bigint")
                        .groupBy("region", "shingle").agg(F.sum("n").alias("n")).where("n >= 3"), "shingle-counts")
        common = frequent(counts).groupBy("region").agg(F.collect_list(F.struct("shingle", "n")).alias("common"))
        pieces = F.ceil(F.col("total") / (SIGNED * block)).cast("int")
        left = rows.select("region", F.pmod(F.xxhash64("set_id"), pieces).cast("int").alias("piece"), "set_id", "shingles")
        right = common.join(large, "region").select("region", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), "common")
        tasks = int(wording.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = lambda table: table.repartition(tasks, "region", "piece").groupBy("region", "piece")
        shared = (spread(left).cogroup(spread(right))
                  .applyInArrow(sign_region(percent / 100, buckets), "bucket int, sign binary, ids binary")
                  .groupBy("bucket").applyInArrow(shared_signs, "a bigint, b bigint"))
        found = connected_components(shared)
        wording = stored(rows.join(apart(found), F.col("set_id") == F.col("node"))
                         .select(F.col("component").alias("region"), *wording.columns[1:]), "regions")


class Sets:
    """Shingle sets laid out one after the other, for distances from one of them to many."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        _, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(self.items.max() + 1, np.int32)

    def common(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.items[self.start[one]:self.start[one] + self.size[one]]
        self.mark[own] = 1
        if len(others) == len(self.size):
            hits = np.add.reduceat(self.mark[self.items], self.start)
        else:
            sizes = self.size[others]
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.start[others] - starts, sizes)
            hits = np.add.reduceat(self.mark[self.items[at]], starts)
        self.mark[own] = 0
        return hits

    def distances(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        common = self.common(one, others)
        union = self.size[one] + self.size[others] - common
        return 1 - common / union, np.stack([common, union])


def linked(sets: Sets, home: np.ndarray, near: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For members of ``home``, those of ``near`` that they link with.

    Up to 8 pivots cut ``home`` into Voronoi cells. With e the largest distance of a link, a set
    can link with a member of a cell only if it lies within the cell's radius + e of its pivot,
    and no further from it than from any other pivot by more than 2 e.
    """
    pivots = home[::max(1, len(home) // 8)][:8]
    if len(home) > 24:
        reach = 1 - percent / 100 + 1e-9
        to_home = np.stack([sets.distances(p, home)[0] for p in pivots])
        to_near = np.stack([sets.distances(p, near)[0] for p in pivots])
        cell = to_home.argmin(axis=0)
        closest = to_near.min(axis=0)
        cells = []
        for i in np.unique(cell):
            inside = cell == i
            window = (to_near[i] <= to_home[i][inside].max() + reach) & (to_near[i] <= closest + 2 * reach)
            cells.append((home[inside], near[window]))
        if max(len(h) * len(n) for h, n in cells) < 0.7 * len(home) * len(near):
            for inside, window in cells:
                if len(window):
                    yield from linked(sets, inside, window, percent)
            return
    for one in home:
        common, union = sets.distances(one, near)[1]
        yield one, near[100 * common >= percent * union]


def join_region(percent: int):
    """The sets of a region, or of two blocks of it -> links that connect what is linked."""
    def run(table: pa.Table) -> pa.Table:
        ids, first = table.column("set_id").to_numpy(), table.column("home").to_numpy(zero_copy_only=False)
        sets = Sets([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
        root = np.arange(len(ids))
        near = root.copy() if first.all() else np.flatnonzero(~first)
        for one, others in linked(sets, np.flatnonzero(first), near, percent):
            roots = np.unique(root[np.append(others, one)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        joined = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[joined], pa.int64()), "b": pa.array(ids[root[joined]], pa.int64())})
    return run


def link_pivots(percent: int):
    """A block of a region and the region's pivots -> links between the two."""
    def run(table: pa.Table) -> pa.Table:
        ids, pivot = table.column("set_id").to_numpy(), table.column("pivot").to_numpy(zero_copy_only=False)
        others, found = np.flatnonzero(~pivot), [np.zeros((2, 0), np.int64)]
        if len(others):
            sets = Sets([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
            for one in np.flatnonzero(pivot):
                common, union = sets.distances(one, others)[1]
                near = ids[others[100 * common >= percent * union]]
                found.append(np.stack([near, np.full(len(near), ids[one])]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def joined_by_pivots(wording: DataFrame, percent: int, block: int) -> DataFrame:
    """Sets of regions of more than ``block`` shingles that links to pivots connect: (node, component)."""
    blocks = (wording.groupBy("region").agg(F.ceil(F.sum("size") / block).cast("int").alias("blocks"))
              .where("blocks > 1"))
    # Dealt out evenly, or the groups below would stay where the join put them: a region in one task.
    large = apart(wording.join(apart(blocks), "region"))
    pivots = (large.groupBy("region", "blocks", F.pmod(F.xxhash64("set_id"), F.lit(PIVOTS)).alias("nth"))
              .agg(F.min("set_id").alias("set_id"), F.min_by("shingles", "set_id").alias("shingles")))
    met = (large.select("region", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block"),
                        "set_id", "shingles", F.lit(False).alias("pivot"))
           .union(pivots.select("region", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                                "set_id", "shingles", F.lit(True))))
    return connected_components(met.groupBy("region", "block").applyInArrow(link_pivots(percent), "a bigint, b bigint"))


def deal_out(wording: DataFrame, joined: DataFrame, block: int) -> DataFrame:
    """Rows of ``wording`` for each pair of blocks (i, j) of their region that they belong to. The
    largest group that is ``joined`` already has the last blocks, which are not paired up."""
    sets = (wording.select("region", "set_id", "size").distinct()
            .join(joined, F.col("set_id") == F.col("node"), "left").select("region", "set_id", "size", "component"))
    group = F.when(F.col("component").isNotNull(), F.struct("n", "component"))
    regions = (sets.groupBy("region", "component").agg(F.sum("size").alias("n"))
               .groupBy("region").agg(F.sum("n").alias("total"), F.max(group).alias("main"))
               .withColumn("done", F.coalesce("main.n", F.lit(0)))
               .select("region", F.col("main.component").alias("main"),
                       F.ceil((F.col("total") - F.col("done")) / block).cast("int").alias("open"),
                       F.ceil(F.col("done") / block).cast("int").alias("closed")))
    nth = lambda blocks: F.pmod(F.xxhash64("set_id"), F.greatest(F.col(blocks), F.lit(1))).cast("int")
    inside = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    partners = F.col("open") + F.when(inside, 0).otherwise(F.col("closed"))
    places = (sets.join(apart(regions), "region").where(partners > 0)
              .select("region", "set_id", partners.alias("partners"),
                      F.when(inside, F.col("open") + nth("closed")).otherwise(nth("open")).alias("own")))
    return (wording.join(apart(places), ["region", "set_id"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
            .select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    (F.col("own") <= F.col("other")).alias("home"), "set_id", "shingles"))


SIGNS = pa.schema([("bucket", pa.int32()), ("sign", pa.binary()), ("ids", pa.binary())])
SIZES = pa.schema([("n_shingles", pa.int64()), ("set_id", pa.int64())])
WORDING = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary())])


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Groups of documents of ``docs`` (doc_id, text) that links connect: two documents link when
    100 * common shingles >= ``percent`` * all shingles of both, shingles being ``width``
    successive words of the whole text, A-Z in lower case.

    One row per input row: doc_id, n_shingles (distinct ones) and component_id, the smallest
    doc_id that can be reached. A text with fewer words than ``width`` is one shingle; a null text
    or one without words has none, links with nothing and is its own component. Repeated rows
    fall into one component. A null doc_id is never a component_id unless nothing else is there.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")

    def measure():
        shingles = shingler(width)
        return lambda text: (lambda s: (len(s), set_id(s) if len(s) else None))(shingles(text))

    sets = stored(map_texts(docs, measure, SIZES), "shingle-sets")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, total >> 23)
    common = common_shingles(docs, width)
    shared = (docs.select(F.col("text").cast("binary"))
              .mapInArrow(sign_sets(width, percent / 100, buckets, common), "bucket int, sign binary, ids binary")
              .groupBy("bucket").applyInArrow(shared_signs, "a bigint, b bigint"))
    regions = connected_components(shared)

    # One document of each set that has company, with its shingles.
    named = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    members = regions.join(apart(named), F.col("node") == F.col("set_id")).select("id", "component")

    def load():
        shingles = shingler(width)
        return lambda text: (lambda s: (set_id(s) if len(s) else None, len(s), s.tobytes()))(shingles(text))

    found = docs.join(members, F.col("doc_id") == F.col("id")).select(F.col("component").alias("doc_id"), "text")
    wording = stored(map_texts(found, load, WORDING).withColumnRenamed("doc_id", "region"), "regions")
    wording = split_regions(wording, percent, block, buckets)
    joined = joined_by_pivots(wording, percent, block)
    links = (deal_out(wording, joined, block).groupBy("region", "i", "j")
             .applyInArrow(join_region(percent), "a bigint, b bigint").union(joined))
    groups = connected_components(links)

    group = stored(sets.where("set_id is not null").join(groups, F.col("set_id") == F.col("node"), "left")
                   .select("doc_id", F.coalesce("component", "set_id").alias("grp")), "set-groups")
    least = apart(group.groupBy("grp").agg(F.min("doc_id").alias("component_id")))
    return (sets.join(groups, F.col("set_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("grp"))
            .join(least, "grp", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that ``jaccard_components`` finds, the one with the smallest
    doc_id, with all its columns. Repeated rows stay once; texts without words all stay."""
    groups = jaccard_components(docs, width, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("same"))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
            .dropDuplicates(["doc_id", "same"]).select("row.*"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles agree to nine tenths, directly or through others."""
    return jaccard_components(read(spark, folder, "documents"), width=3, percent=90)
