"""Placing documents in shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards take
turns claiming their best free slot until the table is full, so all hold equally many slots (give or
take one), and adding or removing a shard moves few documents between the others. A document's
slot follows from its id; the table is small and of fixed size, so placing is one broadcast lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import read_table

#: Slots of the lookup table: a prime, about a thousand for each shard.
SLOTS = 65_537
SHARDS = tuple(f"shard-{n:05d}" for n in range(64))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that holds each slot. ``slots`` must be a prime of at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards must be distinct, at least one and at most the slots, whose number must be prime")
    at = [xxhash.xxh64_intdigest(s, 0) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 1) % (slots - 1) + 1 for s in shards]
    table, free = np.full(slots, -1, np.int32), slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of every row (columns of these names are replaced).

    Rows with the same ``doc_id`` share a shard; a row without an id is placed by its text, so such rows
    don't pile up. An empty table gives no rows.
    """
    owners = pd.DataFrame({"slot": np.arange(slots), "shard": np.array(shards, dtype=object)[lookup_table(shards, slots)]})
    table = docs.sparkSession.createDataFrame(owners, "slot long, shard string")
    by_text = F.xxhash64("text") if "text" in docs.columns else F.lit(0)
    key = F.when(F.col("doc_id").isNull(), by_text).otherwise(F.xxhash64("doc_id"))
    return docs.drop("shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("long")).join(F.broadcast(table), "slot").select(
        *(c for c in docs.columns if c not in ("slot", "shard")), "slot", "shard")


def run_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return place(read_table(spark, folder, "documents")).select("doc_id", "slot", "shard")
