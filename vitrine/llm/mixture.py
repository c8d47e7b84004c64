"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source gets a target of words from its weight. The targets are turned into whole blocks of equal
size: block after block goes to the source with the highest quotient ``target / (2 * blocks + 1)``,
and a source's blocks are dealt to its shards in the same way. In each shard the documents lie in
a seeded order, one after another; its quota is taken from the front of that line, and from the front
again once the line is used up. So a document is taken whole, twice or not at all, except for the one
in each shard where the quota ends. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text import WORD, keeps_columns, keyed, read_table, stored
from vitrine.session import bounded_broadcast

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a source may be used.
BUDGET, MAX_REPEATS = 1.5, 2
BLOCK_WORDS = 128
SHARD_DOCUMENTS = 5_000
SEED = 42


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``: words the mix takes from each source.

    Sources by name, null last, get ``weights`` in turn and share ``budget`` times all words. A target
    stops at ``repeats`` times its source's size; the excess is shared again by weight until all fit.
    That end is found directly: in the order of size per weight, full sources come first, and the
    first one that isn't full fixes the words per weight of all that follow.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    every = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, whole = every.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = budget * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    per_weight = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = ranked.withColumn("level", per_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))
    shared = F.min(fits).over(whole)["level"]
    return level.withColumn("target", F.least("most", F.coalesce(shared * F.col("weight"), F.col("most")))).drop("weight", "most", "level")


def apportion(parts: DataFrame, group: Sequence[str], key: str, votes: str, seats: str, name: str) -> DataFrame:
    """Deal each group's ``seats`` to its ``parts`` by highest quotients ``votes / (2 * dealt + 1)``.

    The seats a part is sure to get are given at once and only the quotients around its fair share are
    ranked, a few for each part however many seats there are. Ties go to the smaller ``key``.
    """
    whole = Window.partitionBy(*group)
    fair = F.coalesce(F.col(seats) * F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0)), F.lit(0.0))
    slack = F.coalesce(F.col("_fair") * F.count(F.lit(1)).over(whole) / (2 * F.nullif(F.col(seats), F.lit(0))), F.lit(0.0)) + 1
    sure = parts.withColumn("_fair", fair).withColumn("_slack", slack).withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_fair") - F.col("_slack"))).cast("long"))
    open_seats = sure.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    tries = open_seats.withColumn("_dealt", F.explode(F.sequence("_sure", F.ceil(F.col("_fair") + F.col("_slack")).cast("long"))))
    order = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("_dealt") + 1)), F.col(key))
    won = ((F.row_number().over(order) <= F.col("_open")) & (F.col(votes) > 0)).cast("long")
    columns = [c for c in parts.columns if c != key]
    return tries.withColumn("_won", won).groupBy(key, *group).agg(
        *(F.first(c).alias(c) for c in columns if c not in group), (F.first("_sure") + F.sum("_won")).alias(name))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source)``: ``doc_id, size, source_size, target, taken`` and ``text_key``.

    ``taken`` counts the words the mix takes of the document, repeats included; it depends only on the
    rows and ``seed``. A null or empty text has size 0 and gives nothing. Rows with a null or repeated
    id are rows like any other; a null source is a source of its own, the last.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "source", size.alias("size")), "sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), weights, budget, repeats)
    sources = sources.withColumns({
        "number": F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))), "all": F.lit(0),
        "blocks": F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")})
    quotas = stored(apportion(sources, ["all"], "number", "target", "blocks", "source_blocks"), "source-quotas")
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    parts = F.ceil(F.col("documents") / SHARD_DOCUMENTS)
    dealt = sizes.join(bounded_broadcast(quotas), sizes.source.eqNullSafe(quotas.source)).drop("source").withColumn("shard", F.pmod(F.xxhash64(order), parts))
    shards = dealt.groupBy("number", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    shards = apportion(shards, ["number"], "shard", "shard_size", "source_blocks", "shard_blocks").select("number", "shard", "shard_size", "shard_blocks")
    line = Window.partitionBy("number", "shard").orderBy(order, "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    start = dealt.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0))).join(shards, ["number", "shard"])

    def lap(n: int) -> Column:
        return F.greatest(F.lit(0), F.least("size", F.col("shard_blocks") * BLOCK_WORDS - n * F.col("shard_size") - F.col("start")))

    return start.select("doc_id", "size", "source_size", "target", sum((lap(n) for n in range(1, repeats)), lap(0)).alias("taken"), "text_key")


@keeps_columns
def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as it is taken, the last one of a quota cut
    after the words that are. Columns are unchanged; ``n_chars``, if there, follows the text."""
    plan = mix(docs, weights, budget, repeats, seed).groupBy(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_text")).agg(F.first("size").alias("_size"), F.sum("taken").alias("_taken"))
    rows = keyed(docs).join(plan.filter("_taken > 0"), ["_id", "_text"]).dropDuplicates(["_id", "_text"])
    whole, rest = F.floor(F.col("_taken") / F.col("_size")), F.col("_taken") % F.col("_size")
    copies = rows.withColumn("_rest", rest).withColumn("_whole", whole).withColumn("_copy", F.explode(F.sequence(F.lit(1), (whole + (rest > 0).cast("int")).cast("int"))))
    words_with_gaps = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("_copy") <= F.col("_whole"), F.col("text")).otherwise(F.array_join(F.slice(words_with_gaps, F.lit(1), F.col("_rest").cast("int")), ""))
    mixed = copies.withColumn("text", text).select(*docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def run_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_table(spark, folder, "documents")).drop("text_key")
