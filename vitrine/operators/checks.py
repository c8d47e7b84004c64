"""Checks and repairs that keep stored figures and announced deals true."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import cents, mean_half_up
from vitrine.functions.sqltext import cents_sql, mean_half_up_sql
from vitrine.functions.text import strip_space
from vitrine.functions.time import run_start
from vitrine.operators.ingest import PAGE_COLUMNS, page_rows
from vitrine.sources.tables import HISTORY_COLUMNS, read_table
from vitrine.sources.versions import publish_version

SNAPSHOT = ["product_id", "collected_at"]
STATS = ["avg_price", "min_price", "max_price", "num_stores"]


def verify_deals(anomalies: DataFrame, history: DataFrame) -> DataFrame:
    """Each un-notified deal against its product's latest snapshot: is the offer still there, at what price?

    'unseen' products have no history, 'gone' stores no offer in the latest snapshot; other deals are 'live',
    or 'dearer' if the store now asks more. Store names match without regard to case and outer white space.
    Each store's newest lowest price is found before anything is joined, so a product's long history stays
    where it lies.
    """
    pending = anomalies.filter(F.col("notified") == F.lit(False))
    name = F.lower(strip_space(F.col("store_name"))).alias("store")
    # the greatest (time, -price) is the newest snapshot's lowest price
    newest = history.join(pending.select("product_id").distinct(), "product_id", "left_semi").groupBy("product_id", name).agg(
        F.max(F.struct("collected_at", (-F.col("price")).alias("less"))).alias("newest"))
    seen = newest.groupBy("product_id").agg(F.max("newest.collected_at").alias("last_seen"))
    now = newest.select("product_id", "store", F.col("newest.collected_at").alias("last_seen"), (-F.col("newest.less")).cast("decimal(12,2)").alias("now_price"))
    deals = pending.select(F.col("id").alias("anomaly_id"), "product_id", "store_name", "price", name).join(seen, "product_id", "left").alias("d")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("product_id", "store", "last_seen")]
    status = (F.when(F.col("d.last_seen").isNull(), "unseen").when(F.col("now_price").isNull(), "gone")
              .when(F.col("now_price") <= F.col("price"), "live").otherwise("dearer"))
    return deals.join(now.alias("n"), same[0] & same[1] & same[2], "left").select(
        "anomaly_id", "d.product_id", "store_name", "price", "d.last_seen", "now_price", status.alias("status"))


def missing_stats(rows: DataFrame) -> DataFrame:
    """What to fill in for each snapshot of ``rows``: a stored figure on which its rows agree, or else the figure
    computed from its distinct pairs of store and price."""
    pairs = rows.groupBy(*SNAPSHOT, "store_name", "price").agg(*[f(c).alias(f"{n}_{c}") for c in STATS for n, f in (("lo", F.min), ("hi", F.max))])
    snapshots = pairs.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("price"))).alias("cents"), F.min("price").alias("lowest"), F.max("price").alias("highest"),
        *[F.min(f"lo_{c}").alias(f"lo_{c}") for c in STATS], *[F.max(f"hi_{c}").alias(f"hi_{c}") for c in STATS])
    computed = {"avg_price": mean_half_up(F.col("cents"), F.col("n")), "min_price": F.col("lowest"), "max_price": F.col("highest"), "num_stores": F.col("n").cast("int")}
    return snapshots.select(*SNAPSHOT, *[F.when(F.col(f"lo_{c}") == F.col(f"hi_{c}"), F.col(f"lo_{c}")).otherwise(value).alias(f"new_{c}") for c, value in computed.items()])


def restore_snapshot_stats(history: DataFrame) -> DataFrame:
    """The history, one row per id, with missing snapshot statistics filled in and ``restored`` where one was.

    Stored figures never change, so repairing a repaired history changes nothing. Only snapshots with a gap are
    grouped; the other rows are read, compared with these few, and written. Rows are dealt out by snapshot once,
    which serves to drop copies as well as to join.
    """
    rows = history.select(*HISTORY_COLUMNS).repartition(*SNAPSHOT).distinct()
    gap: Column = F.greatest(*[F.col(c).isNull() for c in STATS])
    fills = missing_stats(rows.join(rows.filter(gap).select(*SNAPSHOT).distinct(), SNAPSHOT, "left_semi"))
    filled = [F.coalesce(c, f"new_{c}").alias(c) if c in STATS else F.col(c) for c in HISTORY_COLUMNS]
    return rows.join(fills, SNAPSHOT, "left").select(*filled, gap.alias("restored"))


def page_health(product_pages: DataFrame) -> DataFrame:
    """Per 6-hour fetch run and category: pages, why some can't be used, and how many offer cards had a price.

    Exact repeats of a page row count once. A run with many unusable pages or cards without a price is how a
    change of the site's markup shows.
    """
    pages = page_rows(product_pages.select(*PAGE_COLUMNS).distinct(), cards_of_all=True)
    return pages.groupBy(run_start(F.col("fetched_at")).alias("run_start"), "category").agg(
        F.count(F.lit(1)).alias("pages"), *[F.count_if(F.col("reason") == r).alias(r) for r in ("no_slug", "no_title", "no_offer")],
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.sum("n_cards").cast("long").alias("cards"), F.sum(F.size("offers")).cast("long").alias("priced_cards"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_verify_deals(spark: SparkSession, root: str) -> DataFrame:
    """Check the un-notified deals of ``root`` against its history."""
    return verify_deals(read_table(spark, root, "anomalies"), read_table(spark, root, "price_history"))


def run_restore_snapshot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Publish the history of ``root`` without gaps in its statistics as a new version."""
    return publish_version(spark, restore_snapshot_stats(read_table(spark, root, "price_history")), "price_history")


def run_page_health(spark: SparkSession, root: str) -> DataFrame:
    """How well the fetched pages of ``root`` could be read, per run and category."""
    return page_health(read_table(spark, root, "product_pages"))


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

_STORE = r"lower(regexp_replace(store_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"

VERIFY_DEALS_SQL = f"""
WITH seen AS (SELECT product_id, max(collected_at) AS last_seen FROM price_history GROUP BY 1),
now AS (SELECT h.product_id, {_STORE} AS store, min(price) AS now_price
        FROM price_history h JOIN seen s ON s.product_id = h.product_id AND s.last_seen = h.collected_at GROUP BY 1, 2)
SELECT a.id AS anomaly_id, a.product_id, a.store_name, a.price, s.last_seen, n.now_price,
       CASE WHEN s.last_seen IS NULL THEN 'unseen' WHEN n.now_price IS NULL THEN 'gone' WHEN n.now_price <= a.price THEN 'live' ELSE 'dearer' END AS status
FROM (SELECT *, {_STORE} AS store FROM anomalies WHERE notified = false) a LEFT JOIN seen s USING (product_id)
LEFT JOIN now n ON n.product_id = a.product_id AND n.store IS NOT DISTINCT FROM a.store"""

RESTORE_SNAPSHOT_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM price_history),
c AS (SELECT product_id, collected_at, {mean_half_up_sql(f"sum({cents_sql('price')})", 'count(*)')} AS mean, min(price) AS low, max(price) AS high, count(*) AS n
      FROM (SELECT DISTINCT product_id, collected_at, store_name, price FROM r) GROUP BY 1, 2),
s AS (SELECT product_id, collected_at, {', '.join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS one_{c}" for c in STATS)} FROM r GROUP BY 1, 2)
SELECT id, product_id, store_name, price, coalesce(avg_price, one_avg_price, mean) AS avg_price, coalesce(min_price, one_min_price, low) AS min_price,
       coalesce(max_price, one_max_price, high) AS max_price, CAST(coalesce(num_stores, one_num_stores, n) AS INT) AS num_stores, collected_at,
       avg_price IS NULL OR min_price IS NULL OR max_price IS NULL OR num_stores IS NULL AS restored
FROM r JOIN c USING (product_id, collected_at) JOIN s USING (product_id, collected_at)"""
