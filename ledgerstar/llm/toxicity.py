"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read clause by clause. A lexicon, learned from labelled documents and started with a few
common insults, turns words into symbols; small transducers for negation, reported speech and
targets run side by side over the symbols and scale the weight of each insult or threat they
meet. What is scored is the matched clause, not the word: "you are an idiot" counts for more
than 'they called it "idiot"'. A logistic model over the clause scores gives the probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.frames import map_texts, read, text_column
from ledgerstar.session import stored

# At most so many labelled documents of each class are used to learn from.
SAMPLE = 4000
STEMS = range(4, 13)  # lengths of the word beginnings that the lexicon may hold
MOST_STEMS = 2000

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
SEED_WORDS = {
    INSULT: "idiot moron stupid scum loser worthless pathetic disgusting imbecile bastard",
    THREAT: "kill hurt destroy beat shoot",
    TARGET: "you your he she they him her them du ihr tu vous usted ellos",
    NEGATION: "not never no nicht kein keine pas jamais nunca",
    REPORT: "said says called quoted wrote sagte schrieb dit dijo",
}
SEED_WEIGHT = 3.0

# Each transducer: (state, symbol) -> (next state, factor on the weight). It stays in its state
# with factor 1 where nothing is listed; every clause starts in state 0.
NEGATED = {(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.5), (1, THREAT): (0, 0.3), (1, OTHER): (2, 1.0),
           (2, INSULT): (0, 0.5), (2, THREAT): (0, 0.3), (2, OTHER): (0, 1.0)}
REPORTED = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.6)}
TARGETED = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.3), (0, THREAT): (0, 0.3), (1, THREAT): (1, 1.3)}
GRAMMAR = (NEGATED, REPORTED, TARGETED)
CLAUSE_ENDS = ".,;:!?"

Lexicon = dict[str, tuple[str, float]]


def letters(token: str) -> str:
    """A token without anything around its letters."""
    start, end = 0, len(token)
    while start < end and not token[start].isalpha():
        start += 1
    while start < end and not token[end - 1].isalpha():
        end -= 1
    return token[start:end]


class Symbols(dict):
    """Token -> None where it means nothing by itself, else (symbol, weight, lexicon entry)."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon
        self.words = {w: kind for kind, ws in SEED_WORDS.items() for w in ws.split()}

    def __missing__(self, token: str):
        word = letters(token)
        stem = next((word[:k] for k in STEMS if word[:k] in self.lexicon and len(word) >= k), None)
        if stem:
            found = (*self.lexicon[stem], stem)
        elif word in self.words:
            kind = self.words[word]
            found = (kind, SEED_WEIGHT if kind in (INSULT, THREAT) else 0.0, word)
        else:
            found = None
        if len(self) >= 500_000:
            self.clear()
        self[token] = found
        return found


def clause_features(symbols: Symbols) -> Callable[[bytes], list[float]]:
    """Text -> figures about its matched clauses; all 0 where nothing matches."""
    def features(text: bytes) -> list[float]:
        tokens = text.decode("utf-8", "replace").lower().split()
        found = [symbols[t] for t in tokens]
        hits = [s for s in found if s and s[1]]
        if not hits:
            return [0.0] * 5
        clauses, score, states = [], 0.0, [0] * len(GRAMMAR)
        for token, entry in zip(tokens, found):
            symbol, weight = entry[:2] if entry else (OTHER, 0.0)
            for i, transducer in enumerate(GRAMMAR):
                states[i], factor = transducer.get((states[i], symbol), (states[i], 1.0))
                weight *= factor
            score += weight
            if token[-1] in CLAUSE_ENDS:
                if score:
                    clauses.append(score)
                score, states = 0.0, [0] * len(GRAMMAR)
        if score:
            clauses.append(score)
        return [math.log1p(sum(clauses)), math.log1p(max(clauses)), math.log1p(len(hits)),
                float(min(len({h[2] for h in hits}), 3)), math.log1p(1000 * len(hits) / len(tokens))]
    return features


def held_out() -> F.Column:
    """Every fifth document by a checksum of its id; none of them is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learning_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``most`` labelled documents of each class, and the classes' full sizes."""
    labelled = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
                .agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out()))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        some = labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    # Bounded by 2 * most rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(sample, "toxicity-sample"), sizes


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Word beginnings that stand in toxic documents far more often than in others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {letters(t) for t in set((text or "").lower().split())}
                counts[toxic].update({w[:k] for w in words for k in STEMS if len(w) >= k})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)],
            names=["stem", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    if not clean or not toxic:
        return {}
    stems = (sample.select("toxic", "text").mapInArrow(count, "stem string, clean bigint, toxic bigint")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # Pearson's chi-squared of the two-by-two table, and smoothed log odds.
    a, b = F.col("toxic"), F.col("clean")
    chi = ((clean + toxic) * (a * (clean - b) - b * (toxic - a)) ** 2
           / (F.lit(float(toxic) * clean) * (a + b) * (clean + toxic - a - b + 1)))
    weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    rows = (stems.where("toxic >= 3").select("stem", chi.alias("chi"), weight.alias("weight"))
            .where("chi >= 20 and weight >= 1.2")
            .orderBy(F.desc("chi"), F.desc(F.length("stem")), "stem").limit(MOST_STEMS).collect())
    lexicon: Lexicon = {}
    for row in rows:
        stem = row["stem"]
        if not any(stem.startswith(s) or s.startswith(stem) for s in lexicon):
            lexicon[stem] = (INSULT, float(row["weight"]))
    return lexicon


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients, the last one constant, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (weight * (y - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


FEATURES = pa.schema([(f"f{i}", pa.float64()) for i in range(5)])
SCHEMA = pa.schema([("score", pa.float64()), ("predicted", pa.int32())])


def learn_scorer(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Callable[[], Callable]:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of texts in ``docs``. Returns what makes, once
    per task, the function text -> (probability, 1 from 0.5 on and else 0).

    At most ``sample`` labelled documents of each class are used, none of them held out. Without
    labels of both classes the seed words alone decide.
    """
    texts, sizes = learning_sample(docs, labels, sample)
    lexicon = learn_lexicon(texts)
    make = lambda: clause_features(Symbols(lexicon))
    both = texts.select(F.col("toxic").cast("bigint").alias("doc_id"), "text")  # the label in the id's place
    rows = np.array([tuple(r) for r in map_texts(both, make, FEATURES).collect()], float).reshape(-1, 6)
    x, y = rows[:, 1:], rows[:, 0]
    if 0 < y.sum() < len(y):
        share = {c: sizes[c] / (y == c).sum() for c in (0, 1)}
        weight = np.where(y == 1, share[1], share[0])
        beta = fit_logistic(x, y, weight * len(y) / weight.sum())
    else:
        beta = np.array([1.0, 0.0, 1.0, 0.0, 0.0, -3.0])

    def scorer():
        features = make()

        def score(text: bytes) -> tuple[float, int]:
            z = float(np.dot(beta[:-1], features(text)) + beta[-1])
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
            return p, int(p >= 0.5)
        return score
    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The probability that a document is toxic, for every whole text of ``docs`` (doc_id, text).

    One row per input row: doc_id, held_out (no label of it was learned from), score (0 to 1) and
    predicted (1 from 0.5 on). A null or empty text gets the score of a text without matched
    clauses. ``learn_scorer`` says what is learned.
    """
    scored = map_texts(docs, learn_scorer(docs, labels, sample), SCHEMA)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, with all their columns. Null and
    empty texts stay; repeated rows share one verdict."""
    scorer = learn_scorer(docs, labels, sample)

    def verdict():
        score = scorer()
        return lambda text: score(text)[1]
    return docs.where(text_column(verdict, "int") == 0)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
