"""Toxic documents by a factorization machine over hashed terms.

A term is a word or one of its character 4- and 5-grams (with word boundaries), hashed to a fixed
number of buckets. The machine adds a weight per term and, for every pair of terms that occur
together, the product of their factors: an insult beside the mention of a group can weigh more than
both alone, which additive weights can't express.

The model is fitted on a bounded sample of labelled documents; every document is scored on its
whole text.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, read_table, stored

#: Labelled documents the model is fitted on at most (those with the lowest hashes of their id).
TRAINING_DOCUMENTS = 10_000
#: Hashed terms kept for the model: those that tell the two labels apart best.
KEPT_TERMS = 1_000
BUCKETS = 1 << 20
THRESHOLD = 0.7
_WORDS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 250_000


class Terms(dict):
    """The term buckets of each word, worked out when a word is first seen; ``kept`` maps the buckets
    to keep to their numbers in the model (None keeps all as they are)."""

    def __init__(self, kept: dict[int, int] | None = None) -> None:
        super().__init__()
        self.kept = kept

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        marked = f"<{word}>"
        grams = {marked, *(marked[i : i + n] for n in (4, 5) for i in range(len(marked) - n + 1))}
        buckets = {zlib.crc32(g.encode()) % BUCKETS for g in grams}
        self[word] = found = tuple(buckets if self.kept is None else (self.kept[b] for b in buckets if b in self.kept))
        return found

    def of(self, text: str) -> set[int]:
        """Buckets of all terms of a text."""
        return set().union(*map(self.__getitem__, set(_WORDS.findall(text))))


def _lowered(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in pc.utf8_lower(batch.column("text")).to_pylist()]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for testing: a third of all ids; never a null id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


class FactorizationMachine:
    """Weights of a fitted machine; ``score`` gives the probability of label 1 for a set of terms."""

    def __init__(self, kept: dict[int, int], intercept: float, linear: np.ndarray, factors: np.ndarray) -> None:
        self.kept, self.intercept, self.linear, self.factors = kept, intercept, linear, factors

    def score(self, terms: set[int]) -> float:
        at = np.fromiter(sorted(terms), np.int64, len(terms))
        factors = self.factors[at]
        pairs = (factors.sum(0) ** 2 - (factors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.linear[at].sum() + pairs, -500, 500))))


def fit(labelled: DataFrame, kept_terms: int = KEPT_TERMS) -> FactorizationMachine:
    """Fit the machine on ``labelled(text, label)``, label 0 or 1: a sample of bounded size.

    Without documents of both labels nothing can be learned: every text then scores 0.
    """
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms()
        return pa.record_batch([batch.column("label"), pa.array([sorted(terms.of(t)) for t in _lowered(batch)], pa.list_(pa.int32()))], ["label", "terms"])

    rows = stored(map_batches(labelled.select(F.col("label").cast("double"), "text"), scan, "label double, terms array<int>"), "toxicity-terms")
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < n:
        return FactorizationMachine({}, -500.0, np.zeros(0), np.zeros((0, 1)))
    with_term, toxic_with = F.count(F.lit(1)), F.sum("label")
    share = (toxic_with + toxic / n) / (with_term + 1)
    gain = with_term * (share * F.log(share / (toxic / n)) + (1 - share) * F.log((1 - share) / (1 - toxic / n)))
    best = (rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(gain.alias("gain"))
            .orderBy(F.desc("gain"), "term").limit(kept_terms).collect())
    kept = {r.term: i for i, r in enumerate(best)}
    vectors = CountVectorizerModel.from_vocabulary([str(t) for t in kept], "terms", "features", binary=True).transform(
        rows.select("label", F.col("terms").cast("array<string>").alias("terms"))).select("label", "features").persist()
    model = FMClassifier(factorSize=4, stepSize=0.1, maxIter=60, regParam=1e-4, initStd=0.01, tol=1e-5, seed=42).fit(vectors)
    vectors.unpersist()
    return FactorizationMachine(kept, model.intercept, model.linear.toArray(), model.factors.toArray())


def score(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs(doc_id, text)``;
    an empty or null text gets the score of a text without terms."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [terms.of(t) for t in _lowered(batch)]
        return pa.record_batch([batch.column("doc_id"), pa.array([model.score(x) for x in found], pa.float64())], ["doc_id", "score"])

    terms = Terms(model.kept)
    scored = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns unchanged, in one pass."""
    terms = Terms(model.kept)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([model.score(terms.of(t)) < threshold for t in _lowered(batch)], pa.bool_()))

    return map_batches(docs, scan, docs.schema)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit on labelled documents that aren't held out: at most ``max_documents``, by the hash of their id.

    Rows with a null id or label are passed over; a repeated id counts once, as toxic if any row says so.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    sample = (usable.groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
