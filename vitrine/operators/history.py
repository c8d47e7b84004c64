"""Price history hygiene and whole-history summaries.

The history is append-only, one row per store offer per collection. Exported copies of a row share
its id, so every count here treats rows sharing an id as one row; replays under new ids are
separate offers unless a job removes them on purpose (``dedupe_history``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.money import cents, mean_half_up
from vitrine.functions.ranking import top_1
from vitrine.functions.sqltext import cents_sql, mean_half_up_sql
from vitrine.functions.time import hours_between, ntz_literal, run_start
from vitrine.session import bounded_broadcast, shared_dir, work_partitions
from vitrine.sources.tables import HISTORY_COLUMNS, read_table
from vitrine.sources.versions import publish_version

#: Default "now" of the reporting jobs.
DEFAULT_AS_OF = "2026-11-28 00:00:00"

SNAPSHOT = ["product_id", "collected_at"]

#: History rows that one task compares with each other at most, on average.
ROWS_PER_TASK = 1_000_000
#: Products up to which the catalogue is broadcast, so that the history is not sorted by product to be joined.
CATALOGUE_ROWS = 500_000


def enriched_history(history: DataFrame, products: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS, parts: int | None = None) -> DataFrame:
    """History rows (one per id) with their product's title, slug and category; orphans dropped.

    Exported copies of a row are identical, so comparing the ``columns`` asked for, the id among them, drops
    them by hashing; no sort is needed and no other column is read. Rows are dealt out by id first (into ``parts``, if
    given): hardly any are copies, so hashing them where they are read would only hold a whole file in memory. A long
    history is dealt into more parts, so that a task's memory does not grow with it.
    """
    dims = products.select(F.col("id").alias("product_id"), "title", "slug", "category")
    rows = history.select(*dict.fromkeys(["id", "product_id", *columns]))
    needed = -(-history.count() // ROWS_PER_TASK)
    if parts is not None or needed > int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(max(parts or 1, needed), "id").distinct()
    else:
        rows = rows.repartition("id").distinct()
    return rows.join(bounded_broadcast(dims, CATALOGUE_ROWS), "product_id").select(*columns, "title", "slug", "category")


def dedupe_history(history: DataFrame) -> DataFrame:
    """Remove id copies, then keep the lowest id among rows equal in product, time, store and price.

    NULL store names compare equal to each other; case and space variants stay apart.
    """
    keys = ["product_id", "collected_at", "store_name", "price"]
    return top_1(history, keys, [F.col("id").asc()]).select(*HISTORY_COLUMNS)


def system_stats(products: DataFrame, history: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row: distinct slugs, distinct history ids, anomaly rows and the latest collection time."""
    p = products.agg(F.count_distinct("slug").alias("total_products"))
    h = history.agg(F.count_distinct("id").alias("total_offers"), F.max("collected_at").alias("last_collection"))
    a = anomalies.agg(F.count(F.lit(1)).alias("total_anomalies"))
    return p.crossJoin(h).crossJoin(a).select("total_products", "total_offers", "total_anomalies", "last_collection")


def digest_counts(products: DataFrame, history: DataFrame, anomalies: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily digest figures: catalogue size, offers of the last 24 hours, anomalies on record.

    An offer exactly 24 hours old is not counted; offers later than ``as_of`` are.
    """
    since = ntz_literal(as_of) - F.expr("INTERVAL 24 HOURS")
    p = products.agg(F.count_distinct("slug").alias("products"))
    h = history.filter(F.col("collected_at") > since).agg(F.count_distinct("id").alias("offers_24h"))
    a = anomalies.agg(F.count(F.lit(1)).alias("active_anomalies"))
    return p.crossJoin(h).crossJoin(a)


def collection_summary(history: DataFrame) -> DataFrame:
    """Per 6-hour collection run: snapshots, offers (distinct ids) and distinct stores taken in."""
    return (
        history.withColumn("run_start", run_start(F.col("collected_at")))
        .groupBy("run_start")
        .agg(
            F.count_distinct("product_id", "collected_at").alias("snapshots"),
            F.count_distinct("id").alias("offers"),
            F.count_distinct("store_name").alias("stores"),
        )
    )


def snapshot_changes(history: DataFrame) -> DataFrame:
    """How each product's market mean moved from one snapshot to the next.

    A snapshot's mean is that of its highest-id row among rows with a positive mean.
    """
    snaps = top_1(history.filter(F.col("avg_price") > 0), SNAPSHOT, [F.col("id").desc()]).select(*SNAPSHOT, "avg_price")
    w = Window.partitionBy("product_id").orderBy("collected_at")
    prev = F.lag("avg_price").over(w)
    return snaps.select(
        "product_id",
        "collected_at",
        F.row_number().over(w).cast("int").alias("seq"),
        "avg_price",
        prev.alias("prev_avg_price"),
        ((F.col("avg_price") - prev) * 100 / prev).cast("double").alias("change_pct"),
    )


def snapshot_stats_check(history: DataFrame) -> DataFrame:
    """Snapshots whose stored statistics fail against their own rows, with the first reason.

    Reasons in order: ``null_stats`` (a stored figure is NULL), ``mixed_stats`` (rows disagree),
    ``replayed`` (more rows than distinct store and price pairs), ``mismatch`` (stored figures differ
    from the recomputed mean, min, max and pair count).
    """
    stats = ["avg_price", "min_price", "max_price", "num_stores"]
    # Three aggregations, each combined map-side before its shuffle: id copies, then store and
    # price pairs, then snapshots. A snapshot replayed many times never reaches one task whole.
    rows = history.groupBy(*SNAPSHOT, "store_name", "price", "id").agg(
        F.max(F.greatest(*[F.col(c).isNull() for c in stats])).alias("has_null"),
        *[F.min(c).alias(f"lo_{c}") for c in stats],
        *[F.max(c).alias(f"hi_{c}") for c in stats],
    )
    pairs = rows.groupBy(*SNAPSHOT, "store_name", "price").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("has_null").alias("has_null"),
        *[F.min(f"lo_{c}").alias(f"lo_{c}") for c in stats],
        *[F.max(f"hi_{c}").alias(f"hi_{c}") for c in stats],
    )
    snaps = pairs.groupBy(*SNAPSHOT).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("offers"),
        F.max("has_null").alias("has_null"),
        *[F.min(f"lo_{c}").alias(f"lo_{c}") for c in stats],
        *[F.max(f"hi_{c}").alias(f"hi_{c}") for c in stats],
        F.sum(cents(F.col("price"))).alias("sum_cents"),
        F.min("price").alias("calc_min"),
        F.max("price").alias("calc_max"),
    )
    mixed = F.greatest(*[F.col(f"lo_{c}") != F.col(f"hi_{c}") for c in stats])
    mismatch = (
        (F.col("lo_avg_price") != mean_half_up(F.col("sum_cents"), F.col("offers")))
        | (F.col("lo_min_price") != F.col("calc_min"))
        | (F.col("lo_max_price") != F.col("calc_max"))
        | (F.col("lo_num_stores") != F.col("offers"))
    )
    reason = (
        F.when(F.col("has_null"), "null_stats")
        .when(mixed, "mixed_stats")
        .when(F.col("rows") > F.col("offers"), "replayed")
        .when(mismatch, "mismatch")
    )
    return (
        snaps.select(*SNAPSHOT, F.col("rows").cast("long").alias("rows"), F.col("offers").cast("long"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def late_snapshots(history: DataFrame, min_lag_hours: float = 24.0) -> DataFrame:
    """Snapshots stored long after later collections, with how many hours late they arrived.

    ``lag`` is the latest ``collected_at`` among rows with a smaller id than the snapshot's first
    id, minus the snapshot's own time. The running maximum over ids is computed in blocks of about
    equally many rows, whatever gaps the ids have: a window inside each block plus a running maximum
    over the (small) table of blocks, so no task ever holds the whole history. The blocks are frozen with
    a checkpoint, because a repeated range split may cut elsewhere.
    """
    spark = history.sparkSession
    shared_dir(spark)
    rows = history.select("id", "collected_at").distinct().repartitionByRange(work_partitions(spark), "id")
    blocked = rows.withColumn("block", F.spark_partition_id()).checkpoint()
    in_block = blocked.withColumn(
        "before_in_block",
        F.max("collected_at").over(Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)),
    )
    block_max = blocked.groupBy("block").agg(F.max("collected_at").alias("bmax"))
    block_prefix = block_max.withColumn(
        "before_block", F.max("bmax").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    ).select("block", "before_block")
    # One row per partition: bounded by construction, so it may be broadcast.
    prior = in_block.join(F.broadcast(block_prefix), "block").select(
        F.col("id").alias("first_id"), F.greatest("before_in_block", "before_block").alias("prior_max")
    )
    firsts = history.groupBy(*SNAPSHOT).agg(F.min("id").alias("first_id"))
    lag = hours_between(F.col("prior_max"), F.col("collected_at"))
    return (
        firsts.join(prior, "first_id")
        .select(*SNAPSHOT, "first_id", lag.alias("lag_hours"))
        .filter(F.col("lag_hours") > min_lag_hours)
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_enriched_history(spark: SparkSession, root: str) -> DataFrame:
    """History with product title, slug and category, from the tables in ``root``."""
    return enriched_history(read_table(spark, root, "price_history"), read_table(spark, root, "products"))


def run_dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean the history in ``root`` and publish it as a new version; returns the written rows."""
    cleaned = dedupe_history(read_table(spark, root, "price_history"))
    return publish_version(spark, cleaned, "price_history_clean", partition_by=None)


def run_system_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row system summary of the tables in ``root``."""
    return system_stats(*[read_table(spark, root, n) for n in ("products", "price_history", "anomalies")])


def run_digest_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily digest figures of the tables in ``root``."""
    return digest_counts(*[read_table(spark, root, n) for n in ("products", "price_history", "anomalies")], as_of=as_of)


def run_collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run intake of the history in ``root``."""
    return collection_summary(read_table(spark, root, "price_history"))


def run_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-to-snapshot mean changes of the history in ``root``."""
    return snapshot_changes(read_table(spark, root, "price_history"))


def run_snapshot_stats_check(spark: SparkSession, root: str) -> DataFrame:
    """Failing snapshots of the history in ``root``."""
    return snapshot_stats_check(read_table(spark, root, "price_history"))


def run_late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving snapshots of the history in ``root``."""
    return late_snapshots(read_table(spark, root, "price_history"))


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

ENRICHED_HISTORY_SQL = """
SELECT DISTINCT h.*, p.title, p.slug, p.category
FROM price_history h JOIN products p ON p.id = h.product_id"""

DEDUPE_HISTORY_SQL = """
SELECT id, product_id, store_name, price, avg_price, min_price, max_price, num_stores, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, collected_at, store_name, price ORDER BY id) AS rn
      FROM (SELECT DISTINCT * FROM price_history))
WHERE rn = 1"""

SYSTEM_STATS_SQL = """
SELECT (SELECT count(DISTINCT slug) FROM products) AS total_products,
       (SELECT count(DISTINCT id) FROM price_history) AS total_offers,
       (SELECT count(*) FROM anomalies) AS total_anomalies,
       (SELECT max(collected_at) FROM price_history) AS last_collection"""

DIGEST_COUNTS_SQL = f"""
SELECT (SELECT count(DISTINCT slug) FROM products) AS products,
       (SELECT count(DISTINCT id) FROM price_history
         WHERE collected_at > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 24 HOUR) AS offers_24h,
       (SELECT count(*) FROM anomalies) AS active_anomalies"""

COLLECTION_SUMMARY_SQL = """
SELECT date_trunc('day', collected_at) + to_hours(CAST(hour(collected_at) - hour(collected_at) % 6 AS BIGINT)) AS run_start,
       count(DISTINCT (product_id, collected_at)) AS snapshots,
       count(DISTINCT id) AS offers,
       count(DISTINCT store_name) AS stores
FROM price_history GROUP BY 1"""

SNAPSHOT_CHANGES_SQL = """
WITH s AS (
  SELECT product_id, collected_at, avg_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, collected_at ORDER BY id DESC) AS rn
        FROM price_history WHERE avg_price > 0)
  WHERE rn = 1)
SELECT product_id, collected_at, CAST(row_number() OVER w AS INT) AS seq, avg_price,
       lag(avg_price) OVER w AS prev_avg_price,
       CAST((avg_price - lag(avg_price) OVER w) * 100 / lag(avg_price) OVER w AS DOUBLE) AS change_pct
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY collected_at)"""

SNAPSHOT_STATS_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM price_history),
rs AS (
  SELECT product_id, collected_at, count(*) AS rows_n,
         bool_or(avg_price IS NULL OR min_price IS NULL OR max_price IS NULL OR num_stores IS NULL) AS has_null,
         min(avg_price) <> max(avg_price) OR min(min_price) <> max(min_price)
           OR min(max_price) <> max(max_price) OR min(num_stores) <> max(num_stores) AS mixed,
         min(avg_price) AS s_avg, min(min_price) AS s_min, min(max_price) AS s_max, min(num_stores) AS s_n
  FROM d GROUP BY product_id, collected_at),
pairs AS (SELECT DISTINCT product_id, collected_at, store_name, price FROM d),
pc AS (
  SELECT product_id, collected_at, count(*) AS offers, sum({cents_sql('price')}) AS sc,
         min(price) AS c_min, max(price) AS c_max
  FROM pairs GROUP BY product_id, collected_at),
j AS (
  SELECT rs.*, pc.offers, pc.sc, pc.c_min, pc.c_max,
         CASE WHEN has_null THEN 'null_stats'
              WHEN mixed THEN 'mixed_stats'
              WHEN rows_n > offers THEN 'replayed'
              WHEN s_avg <> {mean_half_up_sql('sc', 'offers')} OR s_min <> c_min OR s_max <> c_max
                   OR s_n <> offers THEN 'mismatch' END AS reason
  FROM rs JOIN pc USING (product_id, collected_at))
SELECT product_id, collected_at, rows_n AS rows, offers, reason FROM j WHERE reason IS NOT NULL"""

LATE_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT id, collected_at FROM price_history),
pm AS (SELECT id, max(collected_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM d),
f AS (SELECT product_id, collected_at, min(id) AS first_id FROM price_history GROUP BY product_id, collected_at)
SELECT f.product_id, f.collected_at, f.first_id,
       date_diff('microsecond', f.collected_at, pm.prior) / 3600000000.0 AS lag_hours
FROM f JOIN pm ON pm.id = f.first_id
WHERE date_diff('microsecond', f.collected_at, pm.prior) / 3600000000.0 > 24"""

STREAM_OFFER_COUNTS_SQL = """
SELECT date_trunc('day', collected_at) + to_hours(CAST(hour(collected_at) - hour(collected_at) % 6 AS BIGINT)) AS run_start,
       count(DISTINCT (product_id, collected_at)) AS snapshots,
       count(DISTINCT id) AS offers
FROM price_history GROUP BY 1"""
