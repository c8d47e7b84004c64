"""How stores and products stand against their market.

All lookups of "the latest" or "the cheapest" row are top-1 per key, planned with a partial
``WindowGroupLimit`` so a product with a third of all rows still ships one row per map task.
Aggregation happens before the join to the catalogue wherever the join only filters and labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.money import gap_pct
from vitrine.functions.ranking import top_1, top_k
from vitrine.functions.sqltext import gap_pct_sql
from vitrine.operators.history import enriched_history, snapshot_changes
from vitrine.sources.tables import read_table

HISTORY_STATS = ["price", "avg_price", "min_price", "max_price", "num_stores", "collected_at"]


def best_first() -> list[Column]:
    """Order that puts a product's best current offer first: newest snapshot, then lowest price, store name
    (NULL last) and id."""
    return [F.col("collected_at").desc(), F.col("price").asc(), F.col("store_name").asc_nulls_last(), F.col("id").asc()]


def _titles(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "title")


def compare_stores(history: DataFrame, products: DataFrame) -> DataFrame:
    """Each store's most recent offer per product, however old, with its gap to that snapshot's mean.

    Stores are names exactly as stored, NULL being one store; ties on time go to the highest id.
    ``diff_pct`` is exact and rounded to 1 decimal, halves away from zero; NULL on a NULL or zero mean.
    """
    latest = top_1(history, ["product_id", "store_name"], [F.col("collected_at").desc(), F.col("id").desc()])
    return latest.join(_titles(products), "product_id").select(
        "product_id", "title", "store_name", *HISTORY_STATS[:-1], "collected_at",
        gap_pct(F.col("price"), F.col("avg_price")).alias("diff_pct"),
    )


def compare_summary(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: store count, market figures of the first store in binary order (NULL last), and
    the stores' latest offers as a list in that order."""
    rows = compare_stores(history, products)
    offer = F.struct(
        F.col("store_name").isNull().alias("k0"), F.col("store_name").alias("k1"),
        F.struct("store_name", "price", "diff_pct", "collected_at").alias("o"),
        F.struct("avg_price", "min_price", "max_price").alias("h"),
    )
    grouped = rows.groupBy("product_id", "title").agg(
        F.count(F.lit(1)).cast("int").alias("stores"),
        F.sort_array(F.collect_list(offer)).alias("_offers"),
    )
    head = F.col("_offers")[0]["h"]
    return grouped.select(
        "product_id", "title", "stores",
        head["avg_price"].alias("avg_price"), head["min_price"].alias("min_price"), head["max_price"].alias("max_price"),
        F.transform("_offers", lambda x: x["o"]).alias("offers"),
    )


def current_market(history: DataFrame, products: DataFrame) -> DataFrame:
    """Market figures of each product's latest snapshot with a positive mean (ties: highest id)."""
    latest = top_1(history.filter(F.col("avg_price") > 0), ["product_id"], [F.col("collected_at").desc(), F.col("id").desc()])
    return latest.join(_titles(products), "product_id").select(
        "product_id", "title", "avg_price", "min_price", "max_price", "num_stores", "collected_at"
    )


def best_offers(history: DataFrame, products: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Cheapest offer of each product's latest snapshot, for products of ``categories`` (default all).

    Order within a product: newest ``collected_at``, then lowest price, store name (NULL last), id.
    """
    dims = products.select(
        F.col("id").alias("product_id"), "title", "slug", "permalink", "thumbnail", "category"
    )
    if categories is not None:
        dims = dims.filter(F.col("category").isin(list(categories)))
    # The top row is taken before the join: each task sends one row per product, not its history.
    best = top_1(history, ["product_id"], best_first())
    return best.join(dims, "product_id").select(
        "product_id", "title", "slug", "permalink", "thumbnail", "category", "store_name",
        F.col("price").alias("min_price"), "avg_price", "num_stores",
    )


def qualifying_offers(history: DataFrame, products: DataFrame, ratio: str = "0.97") -> DataFrame:
    """Best offers at least 3% below their market mean (compared exactly in decimal), with the gap."""
    best = best_offers(history, products)
    keep = (F.col("avg_price") > 0) & (F.col("min_price") < F.col("avg_price") * F.lit(ratio).cast("decimal(4,2)"))
    return best.filter(keep).select(
        "product_id", "category", "min_price", "avg_price", "num_stores",
        gap_pct(F.col("min_price"), F.col("avg_price")).alias("gap_pct"),
    )


def cheapest_prices(history: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """Every product's ``k`` cheapest offers over the whole history (1 ≤ k ≤ 500).

    Order: price, then newest ``collected_at``, then id; rows sharing an id count once.
    """
    if not 1 <= k <= 500:
        raise ValueError("k must be between 1 and 500")
    # Copies of a row share every sort key, so dense_rank gives them one rank: the top-k is cut
    # before the shuffle (partial WindowGroupLimit) and copies are dropped from the k kept rows
    # only, instead of de-duplicating the whole history first.
    order = Window.partitionBy("product_id").orderBy(F.col("price").asc(), F.col("collected_at").desc(), F.col("id").asc())
    ranked = (
        history.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k)
        .dropDuplicates(["product_id", "rank"])
    )
    slugs = products.select(F.col("id").alias("product_id"), "slug")
    return ranked.join(slugs, "product_id").select(
        "product_id", "slug", F.col("rank").cast("int").alias("rank"), "id", "store_name", "price",
        "avg_price", "min_price", "max_price", "num_stores", "collected_at",
    )


def price_lows(history: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's lowest price ever seen, with its store and time, and its offer count."""
    # Copies of a row are identical, so the top-1 needs no de-duplication and the offer count is a
    # distinct count of ids (combined map-side) rather than a pass that removes copies first.
    low = top_1(history, ["product_id"], [F.col("price").asc(), F.col("collected_at").desc(), F.col("id").asc()])
    counts = history.groupBy("product_id").agg(F.count_distinct("id").alias("offers"))
    slugs = products.select(F.col("id").alias("product_id"), "slug")
    return low.join(counts, "product_id").join(slugs, "product_id").select(
        "product_id", "slug", F.col("price").alias("low_price"), "store_name", "collected_at", "avg_price",
        F.col("offers").cast("long"),
    )


def store_vs_market(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per store: offers, products, mean gap to the snapshot mean, and share of cheapest offers."""
    rows = enriched_history(history, products, ["product_id", "store_name", "price", "avg_price", "min_price"]).filter((F.col("avg_price") > 0) & F.col("store_name").isNotNull())
    p, a = F.col("price").cast("double"), F.col("avg_price").cast("double")
    return rows.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("product_id").alias("products"),
        F.avg((p - a) / a * 100).alias("mean_discount"),
        F.avg(F.coalesce(F.col("price") == F.col("min_price"), F.lit(False)).cast("double")).alias("cheapest_share"),
    )


def price_drops(history: DataFrame, products: DataFrame, min_drop_pct: float = 5.0) -> DataFrame:
    """Products whose latest market mean fell more than ``min_drop_pct`` percent from the snapshot
    before it: the movement a price-watcher wants to hear about even without a single cheap offer."""
    changes = snapshot_changes(history)
    latest = top_1(changes, ["product_id"], [F.col("collected_at").desc()])
    return latest.filter(F.col("change_pct") < -min_drop_pct).join(_titles(products), "product_id").select(
        "product_id", "title", "collected_at", "avg_price", "prev_avg_price", "change_pct"
    )


#: Gaps (percent) beyond which an offer is implausible: an instalment amount or an overpriced seller.
IMPLAUSIBLY_LOW_PCT = -50.0
IMPLAUSIBLY_HIGH_PCT = 30.0


def store_reliability(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per store, how often its offers are implausible against their snapshot mean.

    An offer more than 50% below its mean is most likely an instalment amount read as a price; one
    more than 30% above is an overpriced seller. Stores with a high share distort means and deals.
    """
    rows = enriched_history(history, products, ["store_name", "price", "avg_price"]).filter((F.col("avg_price") > 0) & F.col("store_name").isNotNull())
    p, a = F.col("price").cast("double"), F.col("avg_price").cast("double")
    gap = (p - a) / a * 100
    out = rows.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(gap < IMPLAUSIBLY_LOW_PCT).alias("far_below"),
        F.count_if(gap > IMPLAUSIBLY_HIGH_PCT).alias("far_above"),
    )
    return out.withColumn("implausible_share", (F.col("far_below") + F.col("far_above")) / F.col("offers"))


def store_price_leaders(history: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """Per category and week (Monday start), the ``top`` stores that most often held the cheapest
    offer of a snapshot (ties for cheapest all count; rank ties go to the store name).

    The cheapest price is taken from the snapshot's own rows, not from the stored minimum. A
    snapshot is one page, so the window that finds it is bounded; the per-week ranking keeps
    ``top`` rows per group with a partial limit before the shuffle.
    """
    rows = enriched_history(history, products, ["product_id", "store_name", "price", "collected_at"]).filter(F.col("store_name").isNotNull())
    snap = Window.partitionBy("product_id", "collected_at")
    cheapest = rows.withColumn("_low", F.min("price").over(snap)).filter(F.col("price") == F.col("_low"))
    week = F.to_date(F.date_trunc("week", F.col("collected_at").cast("timestamp")))
    wins = cheapest.withColumn("week", week).groupBy("category", "week", "store_name").agg(
        F.count_distinct("product_id", "collected_at").alias("wins")
    )
    ranked = top_k(wins, ["category", "week"], [F.col("wins").desc(), F.col("store_name").asc()], top, rank_col="rank")
    return ranked.select("category", "week", F.col("rank").cast("int").alias("rank"), "store_name", "wins")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _hp(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "price_history"), read_table(spark, root, "products")


def run_compare_stores(spark: SparkSession, root: str) -> DataFrame:
    """Latest offer per store and product, from the tables in ``root``."""
    return compare_stores(*_hp(spark, root))


def run_compare_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store comparison per product, from the tables in ``root``."""
    return compare_summary(*_hp(spark, root))


def run_current_market(spark: SparkSession, root: str) -> DataFrame:
    """Current market figures per product, from the tables in ``root``."""
    return current_market(*_hp(spark, root))


def run_best_offers(spark: SparkSession, root: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Best current offer per product, from the tables in ``root``."""
    return best_offers(*_hp(spark, root), categories=categories)


def run_qualifying_offers(spark: SparkSession, root: str) -> DataFrame:
    """Best offers clearly below their market, from the tables in ``root``."""
    return qualifying_offers(*_hp(spark, root))


def run_cheapest_prices(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """k cheapest offers per product, from the tables in ``root``."""
    return cheapest_prices(*_hp(spark, root), k=k)


def run_price_lows(spark: SparkSession, root: str) -> DataFrame:
    """Lowest price ever per product, from the tables in ``root``."""
    return price_lows(*_hp(spark, root))


def run_price_drops(spark: SparkSession, root: str, min_drop_pct: float = 5.0) -> DataFrame:
    """Products whose latest mean dropped clearly, from the tables in ``root``."""
    return price_drops(*_hp(spark, root), min_drop_pct=min_drop_pct)


def run_store_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Implausible-offer shares per store, from the tables in ``root``."""
    return store_reliability(*_hp(spark, root))


def run_store_price_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cheapest-store leaders per category, from the tables in ``root``."""
    return store_price_leaders(*_hp(spark, root))


def run_store_vs_market(spark: SparkSession, root: str) -> DataFrame:
    """Store pricing against the market, from the tables in ``root``."""
    return store_vs_market(*_hp(spark, root))


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

_COMPARE_STORES_BODY = f"""
  SELECT h.product_id, p.title, h.store_name, h.price, h.avg_price, h.min_price, h.max_price,
         h.num_stores, h.collected_at, {gap_pct_sql('h.price', 'h.avg_price')} AS diff_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, store_name
                                     ORDER BY collected_at DESC, id DESC) AS rn
        FROM price_history) h
  JOIN products p ON p.id = h.product_id
  WHERE h.rn = 1"""

COMPARE_STORES_SQL = _COMPARE_STORES_BODY

COMPARE_SUMMARY_SQL = f"""
WITH cs AS ({_COMPARE_STORES_BODY})
SELECT product_id, title, CAST(count(*) AS INT) AS stores,
       first(avg_price ORDER BY store_name ASC NULLS LAST) AS avg_price,
       first(min_price ORDER BY store_name ASC NULLS LAST) AS min_price,
       first(max_price ORDER BY store_name ASC NULLS LAST) AS max_price,
       list({{'store_name': store_name, 'price': price, 'diff_pct': diff_pct, 'collected_at': collected_at}}
            ORDER BY store_name ASC NULLS LAST) AS offers
FROM cs GROUP BY product_id, title"""

CURRENT_MARKET_SQL = """
SELECT h.product_id, p.title, h.avg_price, h.min_price, h.max_price, h.num_stores, h.collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC, id DESC) AS rn
      FROM price_history WHERE avg_price > 0) h
JOIN products p ON p.id = h.product_id
WHERE h.rn = 1"""

_BEST_OFFERS_BODY = """
  SELECT h.product_id, p.title, p.slug, p.permalink, p.thumbnail, p.category, h.store_name,
         h.price AS min_price, h.avg_price, h.num_stores
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
               ORDER BY collected_at DESC, price ASC, store_name ASC NULLS LAST, id ASC) AS rn
        FROM price_history) h
  JOIN products p ON p.id = h.product_id
  WHERE h.rn = 1"""

BEST_OFFERS_SQL = _BEST_OFFERS_BODY

QUALIFYING_OFFERS_SQL = f"""
SELECT product_id, category, min_price, avg_price, num_stores,
       {gap_pct_sql('min_price', 'avg_price')} AS gap_pct
FROM ({_BEST_OFFERS_BODY}) b
WHERE avg_price > 0 AND min_price < avg_price * 0.97"""

CHEAPEST_PRICES_SQL = """
SELECT h.product_id, p.slug, CAST(h.rn AS INT) AS rank, h.id, h.store_name, h.price, h.avg_price,
       h.min_price, h.max_price, h.num_stores, h.collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price ASC, collected_at DESC, id ASC) AS rn
      FROM (SELECT DISTINCT * FROM price_history)) h
JOIN products p ON p.id = h.product_id
WHERE h.rn <= 50"""

PRICE_LOWS_SQL = """
SELECT h.product_id, p.slug, h.price AS low_price, h.store_name, h.collected_at, h.avg_price, h.offers
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price ASC, collected_at DESC, id ASC) AS rn,
             count(*) OVER (PARTITION BY product_id) AS offers
      FROM (SELECT DISTINCT * FROM price_history)) h
JOIN products p ON p.id = h.product_id
WHERE h.rn = 1"""

STORE_VS_MARKET_SQL = """
SELECT h.store_name, count(*) AS offers, count(DISTINCT h.product_id) AS products,
       avg((h.price::DOUBLE - h.avg_price::DOUBLE) / h.avg_price::DOUBLE * 100) AS mean_discount,
       avg(CASE WHEN h.price = h.min_price THEN 1.0 ELSE 0.0 END) AS cheapest_share
FROM (SELECT DISTINCT * FROM price_history) h JOIN products p ON p.id = h.product_id
WHERE h.avg_price > 0 AND h.store_name IS NOT NULL
GROUP BY h.store_name"""

PRICE_DROPS_SQL = """
WITH s AS (
  SELECT product_id, collected_at, avg_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, collected_at ORDER BY id DESC) AS rn
        FROM price_history WHERE avg_price > 0)
  WHERE rn = 1),
c AS (
  SELECT product_id, collected_at, avg_price, lag(avg_price) OVER w AS prev_avg_price,
         CAST((avg_price - lag(avg_price) OVER w) * 100 / lag(avg_price) OVER w AS DOUBLE) AS change_pct,
         row_number() OVER (PARTITION BY product_id ORDER BY collected_at DESC) AS latest
  FROM s WINDOW w AS (PARTITION BY product_id ORDER BY collected_at))
SELECT c.product_id, p.title, c.collected_at, c.avg_price, c.prev_avg_price, c.change_pct
FROM c JOIN products p ON p.id = c.product_id
WHERE c.latest = 1 AND c.change_pct < -5.0"""

STORE_RELIABILITY_SQL = """
WITH e AS (SELECT DISTINCT h.* FROM price_history h JOIN products p ON p.id = h.product_id
           WHERE h.avg_price > 0 AND h.store_name IS NOT NULL),
g AS (SELECT store_name, (price::DOUBLE - avg_price::DOUBLE) / avg_price::DOUBLE * 100 AS gap FROM e)
SELECT store_name, count(*) AS offers, count(*) FILTER (WHERE gap < -50.0) AS far_below,
       count(*) FILTER (WHERE gap > 30.0) AS far_above,
       (count(*) FILTER (WHERE gap < -50.0) + count(*) FILTER (WHERE gap > 30.0))::DOUBLE / count(*) AS implausible_share
FROM g GROUP BY store_name"""

STORE_PRICE_LEADERS_SQL = """
WITH e AS (SELECT DISTINCT h.*, p.category FROM price_history h JOIN products p ON p.id = h.product_id
           WHERE h.store_name IS NOT NULL),
c AS (SELECT *, min(price) OVER (PARTITION BY product_id, collected_at) AS low FROM e),
w AS (SELECT category, CAST(date_trunc('week', collected_at) AS DATE) AS week, store_name,
             count(DISTINCT (product_id, collected_at)) AS wins
      FROM c WHERE price = low GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category, week ORDER BY wins DESC, store_name ASC) AS rank FROM w)
SELECT category, week, CAST(rank AS INT) AS rank, store_name, wins FROM r WHERE rank <= 3"""
