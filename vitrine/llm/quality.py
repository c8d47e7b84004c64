"""Quality rules: plain counts per document, then a log-likelihood ratio of hashed word n-grams.

Words and word pairs are hashed to a fixed number of buckets. One multinomial over the buckets comes
from documents labelled good, another from the whole corpus; a document's verdict is the mean log
ratio of the two over its n-grams. The mean makes long and short documents comparable, and every
document meets the same threshold, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, portions, read_table, texts, word_codes
from vitrine.session import ship_package

BUCKETS = 1 << 16
#: Trusted documents that the target distribution is estimated from at most (lowest hashes of their id).
TRUSTED_DOCUMENTS = 20_000
#: Weight of the corpus distribution in the trusted one, in n-grams.
PRIOR_NGRAMS = 10_000
#: Lowest mean log ratio of a document worth keeping.
MIN_RATIO = -0.1
_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\v\f\r"


def _hashed_ngrams(words: np.ndarray, distinct: list[bytes], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and every pair of neighbouring words, with the documents they stand in."""
    value = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[words]
    together = doc[1:] == doc[:-1]
    pairs = (value[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ value[1:] >> np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
    buckets = np.concatenate([value, pairs[together]]) >> np.uint64(48)
    return buckets.astype(np.int64), np.concatenate([doc, doc[1:][together]])


def _batch_words(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, list[bytes], np.ndarray]:
    """Texts, word codes, distinct words, and each word's row."""
    whole = texts(batch)
    split = [t.split() for t in whole]
    words, distinct = word_codes([w for row in split for w in row])
    return whole, words, distinct, np.repeat(np.arange(len(split)), [len(row) for row in split])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per bucket, the log ratio of its share in trusted documents to its share in all ``docs(text, trusted)``.

    The trusted shares are smoothed by ``PRIOR_NGRAMS`` n-grams spread like the corpus, so a bucket without
    evidence has a ratio near 0, as have all buckets without trusted documents.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in portions(batches):
            _, words, distinct, doc = _batch_words(batch)
            if len(words):
                buckets, doc = _hashed_ngrams(words, distinct, doc)
                trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                corpus += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[trusted[doc]], minlength=BUCKETS)
        seen = np.flatnonzero(corpus)
        yield pa.record_batch([pa.array(seen), pa.array(corpus[seen]), pa.array(target[seen])], ["bucket", "corpus", "target"])

    rows = docs.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, target long")
    counts = rows.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[counts.bucket], target[counts.bucket] = counts.corpus, counts.target
    share = (corpus + 1) / (corpus + 1).sum()
    return np.log((target + PRIOR_NGRAMS * share) / (target.sum() + PRIOR_NGRAMS)) - np.log(share)


def repeated_words(words: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Per document, the words inside three-word windows that occur in it more than once."""
    inside = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.empty(0, np.int64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    parts = [doc[inside], words[inside], words[inside + 1], words[inside + 2]]
    key = np.zeros(len(inside), np.uint64)
    for part in parts:
        key = (key ^ part.astype(np.uint64) + np.uint64(1)) * mix
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    alike = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    first, second = order[alike], order[alike + 1]
    same = np.logical_and.reduce([part[first] == part[second] for part in parts])  # equal keys are checked word by word
    windows = inside[np.concatenate([first[same], second[same]])]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[windows + i] = True
    return np.bincount(doc[covered], minlength=n_docs)


def judge(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows. Such
    documents are not kept; the others are if their mean log ratio reaches ``min_ratio``. A null text
    has no words. Rows with a null or repeated id are judged like any other.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole, words, distinct, doc = _batch_words(batch)
        n = len(whole)
        lines = [[line for line in t.split(b"\n") if line.strip()] for t in whole]
        buckets, of = _hashed_ngrams(words, distinct, doc) if len(words) else (words, doc)
        ratio = np.bincount(of, ratios[buckets], n) / np.maximum(np.bincount(of, minlength=n), 1)
        return pa.record_batch([
            batch.column("doc_id"), pa.array(np.bincount(doc, minlength=n)), pa.array([len(t.translate(None, _NOT_COUNTED)) for t in whole], pa.int64()),
            pa.array([len(t) - len(t.translate(None, _SYMBOLS)) for t in whole], pa.int64()), pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
            pa.array(repeated_words(words, doc, n)), pa.array(ratio)], names)

    judged = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, ", ".join(f"{n} long" for n in names[:-1]) + ", ratio double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(*names[:-1], failed.alias("base_failed"), (~failed & (F.col("ratio") >= min_ratio)).alias("kept"), "ratio")


def trusted_sample(labels: DataFrame, max_documents: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``max_documents`` documents labelled good, by the hash of their id; distinct, never null."""
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against documents labelled good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = trusted_sample(read_table(spark, folder, "labels")).withColumn("trusted", F.lit(True))
    marked = docs.join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    return judge(docs, log_ratios(marked))
