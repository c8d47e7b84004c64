"""From fetched pages to catalogue rows and snapshot offers.

Search result pages give product links; product pages give a title, an image and offer cards.
A snapshot is ``(slug, collected_at)``: when several page rows carry one, the earliest fetched
(ties: smallest html) decides it. Within a snapshot one offer per distinct (store, price) stays,
the first card first, and the market statistics are computed over those offers in integer cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import cents, mean_half_up
from vitrine.functions.ranking import positions, top_1
from vitrine.functions.text import (
    DEFAULT_BASE_URL, DEFAULT_HOST, MAX_KEY_CHARS, UNKNOWN_STORE, absolute_link, parse_price, slug_from_url,
    strip_space,
)
from vitrine.session import bounded_broadcast, ship_package
from vitrine.sources.html import listing_cards, product_fields
from vitrine.sources.tables import read_table

SEARCH_PATH = "/search?q="
PAGE_KEY = ["url", "collected_at", "fetched_at"]
PAGE_COLUMNS = ["url", "category", "html", "collected_at", "fetched_at"]
#: Category searched by default although it has no search phrase (it is skipped).
EXTRA_DEFAULT_CATEGORY = "consoles"


# ---------------------------------------------------------------------------------------------
# Search and listing pages


def _requested(spark: SparkSession, requested: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in requested], "requested STRING").select(
        strip_space(F.col("requested")).alias("category")
    ).distinct()


def search_frontier(category_map: DataFrame, requested: Sequence[str] | None = None, max_pages: int = 2,
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Search URLs for pages 1..``max_pages`` of each requested category that has a search phrase.

    Requested names are trimmed; unmapped ones are skipped. Spaces in the phrase become ``+``.
    """
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    if requested is None:
        wanted = category_map.select("category").unionByName(
            category_map.sparkSession.createDataFrame([(EXTRA_DEFAULT_CATEGORY,)], "category STRING")
        ).distinct()
    else:
        wanted = _requested(category_map.sparkSession, requested)
    kept = category_map.join(wanted, "category")
    pages = kept.select("category", "query", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"))
    url = F.concat(F.lit(base_url + SEARCH_PATH), F.replace(F.col("query"), F.lit(" "), F.lit("+")),
                   F.lit("&page="), F.col("page").cast("string"))
    return pages.select("category", F.col("page").cast("int").alias("page"), url.alias("url"))


def extract_listing_links(listing_pages: DataFrame) -> DataFrame:
    """Raw href of the first link of every product card, cards numbered from 1 per page."""
    ship_package(listing_pages.sparkSession)
    cards = listing_pages.select("category", "page", "collected_at", F.explode(listing_cards(F.col("html"))).alias("c"))
    return cards.select("category", "page", "collected_at", F.col("c.pos").alias("pos"), F.col("c.href").alias("href")).filter(
        F.col("href").isNotNull()
    )


def normalize_links(links: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Absolute product URLs per category, advert links dropped, in first-seen order.

    First seen is by (collected_at, page, pos); ``rank`` numbers a category's URLs from 1.
    """
    kept = links.filter(~F.col("href").contains("/lead")).withColumn("url", absolute_link(F.col("href"), base_url))
    first = kept.groupBy("category", "url").agg(F.min(F.struct("collected_at", "page", "pos")).alias("seen"))
    flat = first.select("category", "url", "seen.collected_at", "seen.page", "seen.pos")
    return positions(flat, ["category"], ["collected_at", "page", "pos", "url"], "rank").select("category", "rank", "url")


def discover_product_links(listing_pages: DataFrame, category_map: DataFrame, requested: Sequence[str] | None = None,
                           max_pages: int = 2, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Product page URLs to fetch for the requested mapped categories, in discovery order."""
    cats = category_map.select("category") if requested is None else category_map.select("category").join(
        _requested(category_map.sparkSession, requested), "category"
    )
    pages = listing_pages.filter((F.col("page") >= 1) & (F.col("page") <= max_pages)).join(cats, "category", "left_semi")
    return normalize_links(extract_listing_links(pages), base_url)


# ---------------------------------------------------------------------------------------------
# Product pages


def _store_name(alt) -> F.Column:
    return F.when(alt.isNotNull() & (alt != ""), F.substring(alt, 1, MAX_KEY_CHARS)).otherwise(F.lit(UNKNOWN_STORE))


def _valid_cards(cards) -> F.Column:
    priced = F.transform(cards, lambda c: F.struct(
        c["pos"].alias("pos"), _store_name(c["alt"]).alias("store_name"), parse_price(c["text"]).alias("price")
    ))
    return F.filter(priced, lambda c: c["price"] > 0)


def page_rows(product_pages: DataFrame, host: str = DEFAULT_HOST, cards_of_all: bool = False) -> DataFrame:
    """Every page row with its slug, parsed fields, number of cards, valid offers and the reason it is unusable.

    Only the html of pages with a slug is sent to the parser, unless ``cards_of_all`` asks for every page's. ``reason`` is ``no_slug``, ``no_title`` or
    ``no_offer``, or NULL for a usable page. Already parsed rows are returned as they are, so a job
    can parse once, persist, and derive everything else from the result.
    """
    if "offers" in product_pages.columns:
        return product_pages
    ship_package(product_pages.sparkSession)
    pages = product_pages.select(*PAGE_COLUMNS).withColumn("slug", slug_from_url(F.col("url"), host))
    parsed = pages.withColumn("p", product_fields(F.col("html") if cards_of_all else F.when(F.col("slug").isNotNull(), F.col("html")))).select(
        *PAGE_COLUMNS, "slug", F.col("p.has_h1").alias("has_h1"), F.col("p.title").alias("title"),
        F.col("p.thumbnail").alias("thumbnail"), F.size("p.cards").alias("n_cards"), _valid_cards(F.col("p.cards")).alias("offers"),
    )
    reason = (
        F.when(F.col("slug").isNull(), "no_slug")
        .when(~F.col("has_h1"), "no_title")
        .when(F.size("offers") == 0, "no_offer")
    )
    return parsed.withColumn("reason", reason)


def drop_reason(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Every page row with the reason it cannot be ingested (NULL when it can)."""
    return page_rows(product_pages, host).select("url", "category", "collected_at", "fetched_at", "reason")


def usable_pages(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Page rows with a slug, an ``h1`` and at least one valid offer."""
    return page_rows(product_pages, host).filter(F.col("reason").isNull())


def extract_products(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Product identity of each usable page: slug, an ``h1`` and at least one valid offer."""
    return usable_pages(product_pages, host).select(
        "url", "collected_at", "fetched_at", "category", "slug", "title", F.col("url").alias("permalink"), "thumbnail"
    )


def extract_offers(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Every valid offer card (price > 0) of each page with a slug, with its card position."""
    rows = page_rows(product_pages, host).filter(F.col("slug").isNotNull()).select(
        "url", "collected_at", "fetched_at", "slug", F.explode("offers").alias("o"))
    return rows.select("url", "collected_at", "fetched_at", "slug", F.col("o.pos").alias("pos"),
                       F.col("o.store_name").alias("store_name"), F.col("o.price").alias("price"))


def parse_prices(product_pages: DataFrame) -> DataFrame:
    """The amount read from every offer card of every page (NULL when none; zero kept)."""
    ship_package(product_pages.sparkSession)
    pages = product_pages.select("url", "collected_at", product_fields(F.col("html")).alias("p"))
    cards = pages.select("url", "collected_at", F.explode("p.cards").alias("c"))
    return cards.select("url", "collected_at", F.col("c.pos").alias("pos"), parse_price(F.col("c.text")).alias("price"))


def product_slugs(product_pages: DataFrame, products: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Slug of every page URL and catalogue permalink, one row per distinct (source, url)."""
    pages = product_pages.select(F.lit("page").alias("source"), "url")
    links = products.select(F.lit("catalogue").alias("source"), F.col("permalink").alias("url"))
    both = pages.unionByName(links).distinct()
    return both.select("source", "url", slug_from_url(F.col("url"), host).alias("slug"))


def _dedupe_cards(offers) -> F.Column:
    """Keep the first card of each (store, price) pair, in card order."""
    ordered = F.array_sort(offers, lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))
    return F.aggregate(
        ordered,
        F.array().cast("array<struct<pos:int,store_name:string,price:decimal(12,2)>>"),
        lambda acc, c: F.when(
            F.exists(acc, lambda x: (x["store_name"] == c["store_name"]) & (x["price"] == c["price"])), acc
        ).otherwise(F.concat(acc, F.array(c))),
    )


def dedupe_offers(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Per page row, the first offer of each distinct (store, price); repeated rows fall together in the grouping."""
    rows = page_rows(product_pages, host).filter(F.col("slug").isNotNull())
    one = rows.select(*PAGE_KEY, F.explode("offers").alias("o")).select(
        *PAGE_KEY, F.col("o.pos").alias("pos"), F.col("o.store_name").alias("store_name"), F.col("o.price").alias("price")
    )
    return one.groupBy(*PAGE_KEY, "store_name", "price").agg(F.min("pos").alias("pos")).select(
        *PAGE_KEY, "pos", "store_name", "price"
    )


def _html_of_ties(pages: DataFrame, product_pages: DataFrame, host: str) -> DataFrame:
    """``pages`` with their html only where different pages of a snapshot were fetched at the same time.

    Nothing else needs the html once a page is parsed, so the shuffle that picks a snapshot's page goes without
    it. Ties are found from hashes of the unparsed pages.
    """
    key = ["slug", "collected_at", "fetched_at"]
    hashed = product_pages.select(slug_from_url(F.col("url"), host).alias("slug"), *key[1:], F.xxhash64("html").alias("page"))
    ties = hashed.filter(F.col("slug").isNotNull()).groupBy(*key).agg(F.min("page").alias("low"), F.max("page").alias("high")).filter("low <> high")
    tied = bounded_broadcast(ties.select(*(F.col(c).alias(f"tied_{c}") for c in key)))
    same = [F.col(c).eqNullSafe(F.col(f"tied_{c}")) for c in key]
    html = F.when(F.col("tied_slug").isNotNull(), F.col("html"))
    return pages.join(tied, same, "left").withColumn("html", html).drop(*(f"tied_{c}" for c in key))


def snapshot_pages(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """The deciding page of every snapshot (slug, collected_at): earliest fetched, then smallest html.

    Only usable pages (slug, ``h1``, a valid offer) count. The offers are de-duplicated per
    (store, price) and carry the snapshot statistics.
    """
    usable = _html_of_ties(usable_pages(product_pages, host), product_pages, host)
    winner = top_1(usable, ["slug", "collected_at"], [F.col("fetched_at").asc(), F.col("html").asc()])
    offers = _dedupe_cards(F.col("offers"))
    with_offers = winner.drop("html").withColumn("offers", offers)
    total = F.aggregate("offers", F.lit(0).cast("long"), lambda a, o: a + cents(o["price"]))
    n = F.size("offers")
    return with_offers.select(
        "slug", "collected_at", "fetched_at", "url", "category", "title", "thumbnail", "offers",
        mean_half_up(total, n.cast("long")).alias("avg_price"),
        F.array_min(F.transform("offers", lambda o: o["price"])).alias("min_price"),
        F.array_max(F.transform("offers", lambda o: o["price"])).alias("max_price"),
        n.cast("int").alias("num_stores"),
    )


def market_stats(product_pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Market statistics of every fetched snapshot: half-up mean to the cent, min, max, offer count."""
    return snapshot_pages(product_pages, host).select(
        "slug", "collected_at", "avg_price", "min_price", "max_price", "num_stores"
    )


def snapshot_offers(snapshots: DataFrame) -> DataFrame:
    """One row per kept offer of each snapshot, with the snapshot statistics."""
    return snapshots.select(
        "slug", "collected_at", "fetched_at", F.explode("offers").alias("o"), "avg_price", "min_price", "max_price", "num_stores"
    ).select("slug", "collected_at", "fetched_at", F.col("o.pos").alias("pos"), F.col("o.store_name").alias("store_name"),
             F.col("o.price").alias("price"), "avg_price", "min_price", "max_price", "num_stores")


def product_category_conflicts(product_pages: DataFrame, products: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Catalogue products whose pages were found under another category than their own."""
    hashed = page_rows(product_pages, host).withColumn("html", F.sha2("html", 256))  # repeated rows are told by it
    pages = extract_products(hashed.dropDuplicates(PAGE_COLUMNS), host)
    cat = products.select("slug", F.col("category").alias("catalogue_category"))
    return (
        pages.join(cat, "slug")
        .filter(F.col("category") != F.col("catalogue_category"))
        .groupBy("slug", "catalogue_category", F.col("category").alias("page_category"))
        .agg(F.count(F.lit(1)).alias("pages"), F.min("collected_at").alias("first_seen"))
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_search_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Search URLs for every mapped category of ``root`` (two pages each)."""
    return search_frontier(read_table(spark, root, "category_map"))


def run_extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Raw product links of the result pages in ``root``."""
    return extract_listing_links(read_table(spark, root, "listing_pages"))


def run_normalize_links(spark: SparkSession, root: str) -> DataFrame:
    """Clean product URLs per category from the result pages in ``root``."""
    return normalize_links(extract_listing_links(read_table(spark, root, "listing_pages")))


def run_discover_product_links(spark: SparkSession, root: str) -> DataFrame:
    """Product URLs to fetch for the mapped categories of ``root``."""
    return discover_product_links(read_table(spark, root, "listing_pages"), read_table(spark, root, "category_map"))


def run_extract_products(spark: SparkSession, root: str) -> DataFrame:
    """Product identity of the usable pages in ``root``."""
    return extract_products(read_table(spark, root, "product_pages"))


def run_extract_offers(spark: SparkSession, root: str) -> DataFrame:
    """Valid offers of the pages in ``root``."""
    return extract_offers(read_table(spark, root, "product_pages"))


def run_parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Card amounts of the pages in ``root``."""
    return parse_prices(read_table(spark, root, "product_pages"))


def run_product_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slugs of page URLs and catalogue links in ``root``."""
    return product_slugs(read_table(spark, root, "product_pages"), read_table(spark, root, "products"))


def run_dedupe_offers(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated offers per page of ``root``."""
    return dedupe_offers(read_table(spark, root, "product_pages"))


def run_market_stats(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot statistics of the pages in ``root``."""
    return market_stats(read_table(spark, root, "product_pages"))


def run_product_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Category conflicts between the pages and the catalogue in ``root``."""
    return product_category_conflicts(read_table(spark, root, "product_pages"), read_table(spark, root, "products"))


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

SEARCH_FRONTIER_SQL = f"""
SELECT c.category, CAST(g.page AS INT) AS page,
       '{DEFAULT_BASE_URL}{SEARCH_PATH}' || replace(c.query, ' ', '+') || '&page=' || CAST(g.page AS VARCHAR) AS url
FROM category_map c, range(1, 3) g(page)
WHERE c.category IN (SELECT category FROM category_map UNION SELECT '{EXTRA_DEFAULT_CATEGORY}')"""

PRODUCT_SLUGS_SQL = r"""
SELECT source, url, left(nullif(regexp_extract(url, 'comparador\.example/[^/?]+/([^?]+)', 1), ''), 200) AS slug
FROM (SELECT DISTINCT 'page' AS source, url FROM product_pages
      UNION SELECT DISTINCT 'catalogue', permalink FROM products)"""
