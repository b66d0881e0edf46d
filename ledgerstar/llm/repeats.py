"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

A string of ``depth`` bytes repeats exactly when two suffixes agree in their first ``depth``
bytes, so suffixes need to be ordered that far only, most significant digit first:

1. The first digit is a short gram. Of each string's grams only the one with the smallest hash is
   taken (the same one wherever the string stands), which leaves one suffix in about eighteen.
   Suffixes that share their gram with no other document drop out here.
2. The next digit is the whole stretch of strings that chose the gram. Where a smaller document
   has the same stretch, all its strings are repeats.
3. Only at the edges of a match do stretches differ. There the last digit, the full string, is
   compared one start after the other.

A gram that very many documents share, such as one in a common notice, never has its suffixes
gathered in one task: its strings are counted by a plain aggregation instead.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.operators.joins import apart
from ledgerstar.session import stored

DEPTH = 50
GRAM = 20
HOT = 500  # stretches of one gram that are compared in one task
SETTLE_BYTES = 8 << 20  # texts whose stretches a task holds at a time
PLACE = (1 << 31) - 1

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any substring in constant time, from running sums of byte values times powers."""

    VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        size = 1 << (n + 1).bit_length()
        self.powers, self.inverse = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def sums(self, text: bytes) -> np.ndarray:
        if len(text) >= len(self.powers):
            self._grow(len(text))
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.VALUES[np.frombuffer(text, np.uint8)] * self.powers[:len(text)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.inverse[:len(sums)][starts]


def stretches(hasher: Hasher, text: bytes, depth: int, gram: int):
    """Cut the starts of all ``depth``-byte strings into stretches that choose the same gram.

    Returns the gram's hash, the stretch's own hash, its first start and its number of starts.
    """
    n = len(text) - gram + 1
    sums = hasher.sums(text)
    grams = mixed(hasher.hashes(sums, slice(0, n), slice(gram, gram + n)))
    # The smallest gram of each string; of equal ones the last. The low bits hold its place.
    least = (grams & np.uint64(~PLACE & (1 << 64) - 1)) | (PLACE - np.arange(n)).astype(np.uint64)
    width, done = depth - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    chosen = PLACE - (least & np.uint64(PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(first, append=len(chosen))
    at = chosen[first]
    whole = mixed(hasher.hashes(sums, first, first + count + depth - 1)
                  + (at - first).astype(np.uint64) * np.uint64(BASE) + count.astype(np.uint64))
    return grams[at], whole, first, at - first, count


# A stretch in one number: first start, place of the gram in it, number of starts, a checksum of
# the text (rows that share a doc_id are told apart by it) and what is known about the stretch.
REPEATED, OPEN, COMMON = 0, 1, 2


def pack(first, offset, count, check, kind=REPEATED):
    return ((((first << 6 | offset) << 6 | count) << 16 | check) << 2) | kind


def unpack(code):
    return code >> 30, code >> 24 & 63, code >> 18 & 63, code >> 2 & 0xFFFF, code & 3


def checksum(text: bytes) -> int:
    return zlib.crc32(text) & 0xFFFF


def settle(gram: np.ndarray, whole: np.ndarray, doc: np.ndarray, code: np.ndarray):
    """Sort stretches by gram, whole stretch and document. Returns the sorted arrays, a mark on
    those that a smaller document has too, and for each the number of its gram's group."""
    order = np.lexsort((doc, whole, gram))
    gram, whole, doc, code = gram[order], whole[order], doc[order], code[order]
    new_gram = np.diff(gram, prepend=~gram[:1]) != 0
    new_whole = new_gram | (np.diff(whole, prepend=~whole[:1]) != 0)
    first = doc[np.flatnonzero(new_whole)][np.cumsum(new_whole) - 1]
    return gram, whole, doc, code, doc > first, np.cumsum(new_gram) - 1


def first_digit(depth: int, gram: int, buckets: int, hot: int):
    """Documents -> their stretches, dealt out to buckets by gram. Within a batch, repeats are
    settled at once, and of a common gram only a notice goes to its bucket; what is settled goes
    to buckets of its own, from ``buckets`` on, to be passed through."""
    def settled(parts: list[tuple]) -> pa.RecordBatch:
        grams, whole, doc, code, repeated, group = settle(*map(np.concatenate, zip(*parts)))
        common = (np.bincount(group[~repeated], minlength=group[-1] + 1) > hot)[group] & ~repeated
        code = code - OPEN + np.where(repeated, REPEATED, np.where(common, COMMON, OPEN))
        notice = common & (np.diff(group, prepend=-1) != 0)
        to = (grams % np.uint64(buckets)).astype(np.int64)
        done = repeated | common
        rows = [(buckets + int(doc[0]) % buckets, b"", b"", doc[done].tobytes(), code[done].tobytes())]
        order = np.flatnonzero(~done | notice)
        order = order[np.lexsort((code[order], doc[order], to[order]))]
        ends = np.searchsorted(to[order], np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(ends)):
            part = order[ends[bucket]:ends[bucket + 1]]
            rows.append((int(bucket), (grams[part] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         whole[part].tobytes(), np.diff(doc[part], prepend=0).tobytes(),
                         code[part].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
            names=["bucket", "gram", "whole", "doc", "code"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, size = Hasher(), [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                doc, text = doc.as_py(), text.as_py()
                if doc is None or text is None or len(text) < depth:
                    continue
                grams, whole, first, offset, count = stretches(hasher, text, depth, gram)
                parts.append((grams, whole, np.full(len(first), doc),
                              pack(first, offset, count, checksum(text), OPEN)))
                size += len(text)
                if size > SETTLE_BYTES:
                    yield settled(parts)
                    parts, size = [], 0
        if parts:
            yield settled(parts)
    return run


def second_digit(buckets: int, hot: int):
    """A bucket's stretches -> those that are repeats, and those still open."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        blobs = {c: table.column(c).to_pylist() for c in ("gram", "whole", "doc", "code")}
        join = lambda name, kind: np.frombuffer(b"".join(blobs[name]), kind)
        code = join("code", np.int64)
        if key[0].as_py() >= buckets:
            doc = join("doc", np.int64)
        else:
            doc = np.concatenate([np.cumsum(np.frombuffer(b, np.int64)) for b in blobs["doc"]])
            _, _, doc, code, repeated, group = settle(join("gram", np.uint32), join("whole", np.uint64), doc, code)
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            shared = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
            left = np.add.reduceat((~repeated).astype(np.int64), starts)
            common = (np.maximum.reduceat(code & 3, starts) == COMMON) | (left > hot)
            notice = code & 3 == COMMON  # its stretch has been passed on already
            open_ = ~repeated & (shared | common)[group]
            # Open stretches that all equal one another have nothing left to compare.
            open_ &= ((left > 1) | common)[group]
            kind = np.where(repeated, REPEATED, np.where(common[group], COMMON, OPEN))
            keep = (repeated | open_) & ~notice
            doc, code = doc[keep], ((code & ~3) | kind)[keep]
        return pa.table({"doc_id": pa.array(doc, pa.int64()), "code": pa.array(code, pa.int64())})
    return run


def matching(codes: list[int] | None, text: bytes) -> np.ndarray:
    codes = np.array(codes or [], np.int64)
    return codes[(codes >> 2 & 0xFFFF) == checksum(text)] if len(codes) else codes


def open_strings(kind: int, depth: int, gram: int, buckets: int):
    """The wording of stretches that are still open: one row for each stretch, with its gram's
    bucket, or for a common gram one row for each string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, codes in zip(*(c.to_pylist() for c in batch.columns)):
                for code in (c for c in matching(codes, text).tolist() if c & 3 == kind):
                    first, offset, count, check, _ = unpack(code)
                    if kind == OPEN:
                        key = zlib.crc32(text[first + offset:first + offset + gram])
                        rows.append((key % buckets, doc, code, text[first:first + count + depth - 1]))
                    else:
                        rows += [(0, doc, pack(at, 0, 1, check), hashlib.blake2b(text[at:at + depth], digest_size=12).digest())
                                 for at in range(first, first + count)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4,
                                                (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["bucket", "doc_id", "code", "wording"])
    return run


def last_digit(depth: int):
    """Open stretches of a bucket -> runs of their strings that a smaller document has too."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("doc_id", "code", "wording"))))
        smallest: dict[bytes, int] = {}
        found = []
        for doc, code, wording in rows:
            first, _, count, check, _ = unpack(code)
            for at in range(count):
                if smallest.setdefault(wording[at:at + depth], doc) < doc:
                    found.append((doc, pack(first + at, 0, 1, check)))
        docs, codes = zip(*found) if found else ((), ())
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "code": pa.array(codes, pa.int64())})
    return run


def cut_out(depth: int):
    """Texts and their repeated strings -> the bytes that are left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, codes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or b""
                codes = matching(codes, text)
                if not len(codes):
                    rows.append((0, 0, text))
                    continue
                edges = np.zeros(len(text) + 1, np.int64)
                first, _, count, _, _ = unpack(codes)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + count + depth - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [()] * 3, (pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, depth: int = DEPTH, gram: int = GRAM,
                   hot: int = HOT) -> DataFrame:
    """Every whole text of ``docs`` (doc_id, text) in UTF-8 without the bytes covered by a
    ``depth``-byte string that also starts in a document with a smaller doc_id.

    One row per input row: doc_id, n_removed, n_spans (maximal removed runs) and the ``kept``
    bytes. Strings are judged on the input, overlaps count, and matches never cross documents. A
    null or short text is returned as it is, a null one as empty. Rows with equal doc_id do not
    remove one another, and a null doc_id neither removes nor is removed from. ``hot`` sets from how
    many stretches on a gram counts as common; it does not change the result.
    """
    if not gram <= depth <= gram + 62:
        raise ValueError("a string must hold its gram and at most 62 bytes more")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About two million stretches for a bucket, and enough buckets for all tasks.
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size >> 25)

    result = "doc_id bigint, code bigint"
    found = stored(texts.mapInArrow(first_digit(depth, gram, buckets, hot),
                                    "bucket int, gram binary, whole binary, doc binary, code binary")
                   .groupBy("bucket").applyInArrow(second_digit(buckets, hot), result), "stretches")

    def with_texts(codes: DataFrame, how: str) -> DataFrame:
        lists = codes.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("code").alias("codes"))
        return texts.join(lists, F.col("doc_id") == F.col("id"), how).select("doc_id", "text", "codes")

    wording = "bucket int, doc_id bigint, code bigint, wording binary"
    kind = F.col("code").bitwiseAND(F.lit(3))
    edges = (with_texts(found.where(kind == OPEN), "inner")
             .mapInArrow(open_strings(OPEN, depth, gram, buckets), wording)
             .groupBy("bucket").applyInArrow(last_digit(depth), result))
    common = (with_texts(found.where(kind == COMMON), "inner")
              .mapInArrow(open_strings(COMMON, depth, gram, buckets), wording))
    smallest = apart(common.groupBy("wording").agg(F.min("doc_id").alias("smallest")))
    common = common.join(smallest, "wording").where("doc_id > smallest").select("doc_id", "code")
    # Stored, so that the texts shuffled for the comparison are gone before they are shuffled again.
    repeated = found.where(kind == REPEATED).union(stored(edges.union(common), "repeats"))
    return with_texts(repeated, "left").mapInArrow(
        cut_out(depth), "doc_id bigint, n_removed bigint, n_spans bigint, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat an earlier one, and a digest of what is left."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
