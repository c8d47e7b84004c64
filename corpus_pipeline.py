"""A training corpus from raw documents: drop toxic texts, near copies and benchmark passages, mix the
sources to their target weights, and deal the mix to shards.

``STAGES`` lists the steps. Each takes ``(spark, docs, folder)``, works on all documents that the step before
kept, and returns them with the same columns; the last adds ``slot`` and ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import contamination, mixture, sharding, simhash, toxicity
from vitrine.llm.text import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's labelled documents finds toxic."""
    model = toxicity.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints (three-word shingles) are within three bits."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return contamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    return mixture.mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name every document's shard."""
    return sharding.place(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark", drop_benchmark),
    ("mix_sources", mix_sources),
    ("deal_to_shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each on the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
