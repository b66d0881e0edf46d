"""Ranked lexical search: the documents that share the most telling terms with each query.

Documents are reduced to their counts of the queries' terms. A block of documents has one impact list
per term, highest contribution first, and is searched with the best position algorithm: lists are read
downwards in turn, each document found is looked up in all lists at once, and every list remembers how
far its entries are known without a gap. A document not found yet can score no more than the first
unknown entries together; reading stops when that lies strictly below the last place of the ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.frames import ROWS, read
from ledgerstar.session import stored

QUERY_BYTES = 4_000_000  # of query text searched for at a time
# Digits, letters and all bytes above 127 belong to terms; other bytes separate them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
             for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def count_terms(vocabulary: dict[bytes, int]):
    """Texts -> their number of terms, and how often they hold each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part, sizes, held = batch.slice(start, ROWS), [], []
                for text in part.column(1).to_pylist():
                    words = terms(text)
                    sizes.append(len(words))
                    held.append(Counter(vocabulary[w] for w in words if w in vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array([list(h) for h in held], pa.list_(pa.int32())),
                     pa.array([list(h.values()) for h in held], pa.list_(pa.int32()))],
                    names=["doc_id", "size", "terms", "counts"])
    return run


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, end), one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class ImpactLists:
    """The impact lists of a block of documents, and each document's entries in them."""

    def __init__(self, size: np.ndarray, counts_of: np.ndarray, term: np.ndarray, count: np.ndarray,
                 weight: np.ndarray, documents: int, words: int):
        self.end = np.cumsum(counts_of)
        self.start = self.end - counts_of
        doc = np.repeat(np.arange(len(size)), counts_of)
        length = 50 + 50 * size * documents // words
        self.term = term
        self.impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
        order = np.lexsort((doc, -self.impact, term))
        self.place = np.empty(len(order), np.int64)  # of a document's entry in the lists
        self.place[order] = np.arange(len(order))
        self.list_term, self.list_doc, self.list_impact = term[order], doc[order], self.impact[order]

    def search(self, query: np.ndarray, keep: int, best: tuple[np.ndarray, np.ndarray],
               ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the block's documents into ``best``, the scores and ids of a ranking by score and
        smaller id."""
        top, ends = (np.searchsorted(self.list_term, query, side) for side in ("left", "right"))
        unknown = top.copy()  # first entry of each list whose document has not been found
        wanted = np.zeros(self.list_term.max(initial=0) + 1, bool)
        wanted[query[top < ends]] = True
        seen, found = np.zeros(len(self.place), bool), np.zeros(len(self.start), bool)
        read, step = top, 16
        while True:
            open_ = unknown < ends
            limit = self.list_impact[unknown[open_]].sum()
            if limit <= 0 or len(best[0]) == keep and limit < best[0][-1]:
                return best
            until = np.minimum(read + step, ends)
            docs = np.unique(self.list_doc[ranges(read, until)])
            read, step = until, 2 * step
            docs = docs[~found[docs]]
            if len(docs):
                found[docs] = True
                entries = ranges(self.start[docs], self.end[docs])
                seen[self.place[entries]] = True
                bounds = np.cumsum(self.end[docs] - self.start[docs])
                parts = np.where(wanted[self.term[entries]], self.impact[entries], 0)
                score = np.add.reduceat(parts, np.concatenate([[0], bounds[:-1]]))
                good = score >= max(best[0][-1] if len(best[0]) == keep else 1, 1)
                score, names = np.concatenate([best[0], score[good]]), np.concatenate([best[1], ids[docs[good]]])
                order = np.lexsort((names, -score))[:keep]
                best = score[order], names[order]
            for i in np.flatnonzero(open_):
                gap = seen[unknown[i]:ends[i]]
                step_to = int(gap.argmin())
                unknown[i] = ends[i] if gap[step_to] else unknown[i] + step_to


def rank_documents(queries: list[np.ndarray], keep: int, weight: np.ndarray, documents: int, words: int):
    """Counted documents -> the ranking of each query within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            ids, size, held, counts = batch.columns
            block = ImpactLists(size.to_numpy(), held.value_lengths().to_numpy().astype(np.int64),
                                held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64),
                                weight, documents, words)
            ids = ids.to_numpy()
            best = [block.search(query, keep, own, ids) for query, own in zip(queries, best)]
        for number, (score, doc) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), number)), pa.array(doc), pa.array(score)],
                                             names=["query", "doc_id", "score"])
    return run


def search_part(docs: DataFrame, items: list[tuple], keep: int) -> DataFrame:
    """The ranking for a bounded list of queries (item_id, text)."""
    spark = docs.sparkSession
    words_of = [set(terms(text)) for _, text in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*words_of)))}
    counted = stored(docs.mapInArrow(count_terms(vocabulary), "doc_id bigint, size bigint, terms array<int>, counts array<int>")
                     .where("size > 0"), "terms")
    documents, words = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    queries = [np.array(sorted(vocabulary[w] for w in found), np.int64) for found in words_of]
    found = (counted.where(F.size("terms") > 0)
             .mapInArrow(rank_documents(queries, keep, weight, documents, words or 1), "query bigint, doc_id bigint, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "query bigint, item_id string")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, queries: DataFrame, keep: int = 50) -> DataFrame:
    """The ``keep`` documents of ``docs`` (doc_id, text) that fit each of ``queries`` (item_id, text)
    best: item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    document scores the sum, over the query's distinct terms, of the term's weight (the rarer, the
    higher) times its count, damped by repetition and by the document's length; all in integers. Equal
    scores rank by smaller doc_id. Only documents with a score above 0 are returned.

    Documents without terms and queries without terms, null texts included, find nothing. Documents
    with a null doc_id take no part. A repeated document is ranked each time, a repeated query once.
    Queries are taken ``QUERY_BYTES`` of text at a time, each portion against all documents.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    kind = queries.schema["item_id"].dataType
    items = queries.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + total // QUERY_BYTES
    result = None
    for portion in range(portions):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).collect()
        part = search_part(docs, [(r[0], r[1]) for r in own], keep)
        result = part if result is None else result.union(part)
    return result.withColumn("item_id", F.col("item_id").cast(kind))


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents closest to each benchmark item, as candidates for contamination."""
    return search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
