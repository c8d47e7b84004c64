"""Answers about single products, and names that make stores comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.catalog import DEFAULT_SLUGS
from vitrine.operators.market import cheapest_prices, compare_stores, current_market
from vitrine.sources.tables import read_table

LOOKUP_SLUGS = (*DEFAULT_SLUGS, "sem-produto")
_STORE = "struct<store_name:string,price:decimal(12,2),diff_pct:double,collected_at:timestamp_ntz>"
_OFFER = "struct<id:bigint,store_name:string,price:decimal(12,2),collected_at:timestamp_ntz>"


def lookup_products(products: DataFrame, history: DataFrame, slugs: Sequence[str] = LOOKUP_SLUGS, k: int = 50) -> DataFrame:
    """One row per requested slug: catalogue entry, current market, stores' latest and ``k`` cheapest offers.

    The slugs are resolved first, so the history scan is filtered to their product ids. ``status`` is
    ``unknown`` without such a product, ``no_offers`` without history, else ``found``.
    """
    asked = list(dict.fromkeys(slugs))
    known = products.filter(F.col("slug").isin(asked)).groupBy("slug").agg(F.min_by(F.struct("id", "title", "category"), "id").alias("p"))
    chosen = known.select("slug", F.col("p.id").alias("product_id"), F.col("p.title").alias("title"), F.col("p.category").alias("category"))
    ids = [r["product_id"] for r in chosen.collect()]  # at most one per requested slug
    mine, rows = products.filter(F.col("id").isin(ids)), history.filter(F.col("product_id").isin(ids))
    stores = compare_stores(rows, mine).groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("store_name").isNull().alias("last"), F.col("store_name").alias("name"), F.struct("store_name", "price", "diff_pct", "collected_at").alias("o")))).alias("stores"))
    cheapest = cheapest_prices(rows, mine, k).groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.struct("id", "store_name", "price", "collected_at").alias("o")))).alias("cheapest"))
    market = current_market(rows, mine).drop("title", "collected_at")
    requests = history.sparkSession.createDataFrame([(s,) for s in asked], "slug string")
    joined = requests.join(chosen, "slug", "left").join(market, "product_id", "left").join(stores, "product_id", "left").join(cheapest, "product_id", "left")
    status = F.when(F.col("product_id").isNull(), "unknown").when(F.col("stores").isNull(), "no_offers").otherwise("found")
    return joined.select(
        "slug", status.alias("status"), "product_id", "title", "category", "avg_price", "min_price", "max_price", "num_stores",
        F.coalesce(F.transform("stores", lambda x: x["o"]), F.array().cast(f"array<{_STORE}>")).alias("stores"),
        F.coalesce(F.transform("cheapest", lambda x: x["o"]), F.array().cast(f"array<{_OFFER}>")).alias("cheapest"))


def unify_store_names(history: DataFrame) -> DataFrame:
    """Every spelling of a store with one name for all that differ in case or outer white space only.

    The name is the spelling without padding that has the most offers, ties by binary order.
    """
    spellings = history.filter(F.col("store_name").isNotNull()).groupBy("store_name").agg(F.countDistinct("id").alias("offers"))
    bare = spellings.withColumn("bare", F.regexp_replace("store_name", r"(?U)^\s+|\s+$", "")).withColumn("store", F.lower("bare"))
    best = bare.groupBy("store", "bare").agg(F.sum("offers").alias("n")).groupBy("store").agg(F.min(F.struct(-F.col("n"), "bare")).alias("best"))
    return bare.join(best, "store").select("store_name", F.col("best.bare").alias("unified_name"), "offers")


def run_lookup_products(spark: SparkSession, root: str, slugs: Sequence[str] = LOOKUP_SLUGS, k: int = 50) -> DataFrame:
    """Look up products by slug in the tables of ``root``."""
    return lookup_products(read_table(spark, root, "products"), read_table(spark, root, "price_history"), slugs, k)


def run_unify_store_names(spark: SparkSession, root: str) -> DataFrame:
    """One name per store for the history in ``root``."""
    return unify_store_names(read_table(spark, root, "price_history"))


UNIFY_STORE_NAMES_SQL = r"""
WITH s AS (SELECT store_name, count(DISTINCT id) AS offers, regexp_replace(store_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS bare
           FROM price_history WHERE store_name IS NOT NULL GROUP BY store_name),
b AS (SELECT lower(bare) AS store, bare, sum(offers) AS n FROM s GROUP BY 1, 2),
r AS (SELECT store, bare, row_number() OVER (PARTITION BY store ORDER BY n DESC, bare) AS rank FROM b)
SELECT s.store_name, r.bare AS unified_name, s.offers FROM s JOIN r ON r.store = lower(s.bare) AND r.rank = 1"""
