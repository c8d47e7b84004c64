"""Model features of every stored offer and the category-level figures built on them.

Features are computed per history row (one per id) joined to its product's category. Whole-table
and per-category constants (largest store count, means, deviations, row counts) are small
aggregates joined back by broadcast; no window ever spans a whole category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.history import DEFAULT_AS_OF, enriched_history
from vitrine.session import BROADCAST_ROW_LIMIT, bounded_broadcast, run_dir
from vitrine.sources.tables import ANOMALY_COLUMNS, read_table
from vitrine.sources.versions import VersionedTable

FEATURES = ["z_price", "z_discount", "z_spread", "z_coverage"]
RAW_FEATURES = {"z_price": "price_d", "z_discount": "discount_pct", "z_spread": "price_spread", "z_coverage": "num_stores_norm"}

#: Offers more than this many percent below their mean can be deals.
DEAL_THRESHOLD_PCT = -10.0
#: Smallest table and category the detector scores.
MIN_TABLE_ROWS = 10
MIN_CATEGORY_ROWS = 5
#: Stand-in detector: an offer is an outlier when its gap to the mean exceeds this many percent.
STAND_IN_GAP_PCT = 15.0


def discount_pct(price: Column, mean: Column) -> Column:
    """``(price − mean) / mean × 100`` in double; 0 when the mean is NULL or not positive."""
    p, a = price.cast("double"), mean.cast("double")
    return F.coalesce(F.when(a > 0, (p - a) / a * 100), F.lit(0.0))


def price_spread(lo: Column, hi: Column, mean: Column) -> Column:
    """``(max − min) / mean × 100`` in double; 0 when the mean is NULL or not positive."""
    a = mean.cast("double")
    return F.coalesce(F.when(a > 0, (hi.cast("double") - lo.cast("double")) / a * 100), F.lit(0.0))


def with_offer_features(rows: DataFrame) -> DataFrame:
    """Add ``discount_pct`` and ``price_spread`` to history rows."""
    return rows.withColumn("discount_pct", discount_pct(F.col("price"), F.col("avg_price"))).withColumn(
        "price_spread", price_spread(F.col("min_price"), F.col("max_price"), F.col("avg_price"))
    )


def coverage_divisor(rows: DataFrame) -> DataFrame:
    """One row: the largest store count of the table (``_m``), the divisor of the coverage feature."""
    return rows.agg(F.max("num_stores").alias("_m"))


def with_store_coverage(rows: DataFrame, divisor: DataFrame | None = None) -> DataFrame:
    """Add ``num_stores_norm``: the snapshot's store count over the largest in the whole table.

    ``divisor`` (one row, column ``_m``) fixes the largest count, e.g. to score new rows with the
    value a model was trained with.
    """
    top = coverage_divisor(rows) if divisor is None else divisor.select("_m")
    divisor = F.when(F.col("_m") > 0, F.col("_m")).otherwise(F.lit(1)).cast("double")
    return rows.crossJoin(F.broadcast(top)).withColumn(
        "num_stores_norm", F.coalesce(F.col("num_stores"), F.lit(1)).cast("double") / divisor
    ).drop("_m")


def feature_rows(history: DataFrame, products: DataFrame, divisor: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Enriched history, in ``parts`` if given, with all four raw model features."""
    rows = with_offer_features(enriched_history(history, products, parts=parts))
    return with_store_coverage(rows, divisor).withColumn("price_d", F.col("price").cast("double"))


def offer_features(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per offer its percent gap to the snapshot mean and the snapshot's price spread."""
    rows = enriched_history(history, products, ["id", "price", "avg_price", "min_price", "max_price"])
    return with_offer_features(rows).select("id", "category", "discount_pct", "price_spread")


def store_coverage(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per offer its snapshot's store count relative to the largest in the whole history."""
    return with_store_coverage(enriched_history(history, products, ["id", "num_stores"])).select("id", "num_stores_norm")


def fit_scaler(features: DataFrame) -> DataFrame:
    """Per category the mean and population deviation of each raw feature (the scaler table)."""
    aggs = []
    for z, raw in RAW_FEATURES.items():
        # Merging partial sums can leave a constant column a tiny deviation; equal extremes prove it is 0.
        spread = F.when(F.min(raw) == F.max(raw), F.lit(0.0)).otherwise(F.stddev_pop(raw))
        aggs += [F.avg(raw).alias(f"mean_{z}"), spread.alias(f"sd_{z}")]
    return features.groupBy("category").agg(*aggs, F.count(F.lit(1)).alias("rows"))


def apply_scaler(features: DataFrame, scaler: DataFrame) -> DataFrame:
    """Z-scores of the raw features with the scaler of each row's category; 0 on zero deviation."""
    joined = features.join(bounded_broadcast(scaler.drop("rows")), "category")
    cols = [
        F.when(F.col(f"sd_{z}") > 0, (F.col(raw) - F.col(f"mean_{z}")) / F.col(f"sd_{z}")).otherwise(F.lit(0.0)).alias(z)
        for z, raw in RAW_FEATURES.items()
    ]
    keep = [c for c in features.columns if c not in FEATURES]
    return joined.select(*keep, *cols)


def standardize_features(history: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-category z-scores of price, discount, spread and coverage, and the scaler table used."""
    features = feature_rows(history, products)
    scaler = fit_scaler(features)
    return apply_scaler(features, scaler), scaler


def category_deal_rate(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: offers, offers more than 10% and more than 30% below their mean, and the share."""
    rows = offer_features(history, products)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("discount_pct") < -10).alias("below_10"),
        F.count_if(F.col("discount_pct") < -30).alias("below_30"),
    ).withColumn("share_10", F.col("below_10") / F.col("offers"))


def approx_category_quantiles(history: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the discount to market per category.

    ``percentile_approx`` keeps a mergeable sketch per category, so the rank error stays within
    ``1 / accuracy`` of the category size however large it is.
    """
    rows = offer_features(history, products)
    q = F.percentile_approx("discount_pct", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category", "rows", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def approx_store_reach(history: DataFrame, exact_below: int = 200, rsd: float = 0.02) -> DataFrame:
    """Per store: exact offer count and an approximate count of distinct products.

    The product count comes from a HyperLogLog sketch; stores whose estimate is under
    ``exact_below`` are counted exactly instead, from their (few) distinct product pairs.
    """
    stores = history.filter(F.col("store_name").isNotNull())
    # Copies of a row share its store, so counting rows after removing id copies counts distinct
    # ids, and the sketch stays one per store (a distinct count beside it would make one per id).
    approx = stores.dropDuplicates(["id"]).groupBy("store_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )
    small = approx.filter(F.col("approx_products") < exact_below).select("store_name")
    exact = (
        stores.join(small, "store_name", "left_semi")
        .groupBy("store_name").agg(F.count_distinct("product_id").alias("exact_products"))
    )
    return approx.join(exact, "store_name", "left").select(
        "store_name", "offers", F.coalesce("exact_products", "approx_products").cast("long").alias("products")
    )


def scoring_gate(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``scorable``: the table has at least 10 rows and the row's category at least 5.

    One pass counts the rows of every category, and their sum is the table's. The counts are broadcast if the
    catalogue, from which the categories come, has few enough of them; the rows needn't be read for that.
    """
    per_cat = rows.groupBy("category").agg(F.count(F.lit(1)).alias("_cat_rows"))
    counts = per_cat.withColumn("_total", F.sum("_cat_rows").over(Window.partitionBy()))
    few = products.select("category").distinct().limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    gated = rows.join(F.broadcast(counts) if few else counts, "category")
    ok = (F.col("_total") >= MIN_TABLE_ROWS) & (F.col("_cat_rows") >= MIN_CATEGORY_ROWS)
    return gated.withColumn("scorable", ok).drop("_total", "_cat_rows")


def stand_in_labels(history: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched rows labelled by a fixed rule instead of a model: −1 when the gap to the mean
    exceeds 15% either way, else 1; 0 where the detector would not score."""
    columns = ["id", "product_id", "store_name", "price", "avg_price", "min_price", "max_price"]
    rows = scoring_gate(with_offer_features(enriched_history(history, products, columns)), products)
    label = F.when(~F.col("scorable"), 0).when(F.abs(F.col("discount_pct")) > STAND_IN_GAP_PCT, -1).otherwise(1)
    return rows.withColumn("anomaly", label.cast("int"))


def filter_deals(scored: DataFrame, threshold: float = DEAL_THRESHOLD_PCT) -> DataFrame:
    """Outliers more than ``threshold`` percent below their snapshot mean (strict)."""
    return scored.filter((F.col("anomaly") == -1) & (F.col("discount_pct") < threshold)).select(
        "id", "product_id", "category", "store_name", "price", "avg_price", "discount_pct"
    )


def anomaly_counts(scored: DataFrame) -> DataFrame:
    """Rows, outliers and unscored rows per category."""
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("anomaly") == -1).alias("outliers"),
        F.count_if(F.col("anomaly") == 0).alias("unscored"),
    )


def deal_table(deals: DataFrame, products: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New deal-table rows from filtered deals: current product title, not yet notified."""
    titles = products.select(F.col("id").alias("product_id"), "title")
    return deals.join(titles, "product_id").select(
        "id", "product_id", "title", "store_name", "price", "avg_price", "discount_pct",
        F.lit(False).alias("notified"), F.lit(str(as_of)).cast("timestamp_ntz").alias("detected_at"),
    )


def replace_anomalies(spark: SparkSession, old: DataFrame, new_rows: DataFrame, table: VersionedTable | None = None) -> DataFrame:
    """Publish ``new_rows`` as the new deal table, unless it is empty: then the old table stays.

    The emptiness check reads at most one row. Publishing writes a new version; the version being
    read is never overwritten.
    """
    if new_rows.isEmpty():
        return old.select(*ANOMALY_COLUMNS)
    target = table or VersionedTable(spark, f"{run_dir(spark, 'anomalies')}/anomalies")
    return target.publish(new_rows.select(*ANOMALY_COLUMNS))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _hp(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "price_history"), read_table(spark, root, "products")


def run_offer_features(spark: SparkSession, root: str) -> DataFrame:
    """Offer gap and spread features of the tables in ``root``."""
    return offer_features(*_hp(spark, root))


def run_store_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Store-coverage feature of the tables in ``root``."""
    return store_coverage(*_hp(spark, root))


def run_standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored features of the tables in ``root``; the scaler table is written as a new version."""
    features = feature_rows(*_hp(spark, root))
    saved = VersionedTable(spark, f"{run_dir(spark, 'scaler')}/scaler").publish(fit_scaler(features))
    return apply_scaler(features, saved).select("id", "category", *FEATURES)


def run_category_deal_rate(spark: SparkSession, root: str) -> DataFrame:
    """Deal rates per category of the tables in ``root``."""
    return category_deal_rate(*_hp(spark, root))


def run_approx_category_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate discount quantiles per category of the tables in ``root``."""
    return approx_category_quantiles(*_hp(spark, root))


def run_approx_store_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate product reach per store of the history in ``root``."""
    return approx_store_reach(read_table(spark, root, "price_history"))


def run_filter_deals(spark: SparkSession, root: str) -> DataFrame:
    """Cheap outliers of the tables in ``root`` under the fixed-rule labels."""
    return filter_deals(stand_in_labels(*_hp(spark, root)))


def run_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts per category of the tables in ``root`` under the fixed-rule labels."""
    return anomaly_counts(stand_in_labels(*_hp(spark, root)))


def run_replace_anomalies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish a new deal table from the fixed-rule deals of the tables in ``root``."""
    history, products = _hp(spark, root)
    new_rows = deal_table(filter_deals(stand_in_labels(history, products)), products, as_of)
    return replace_anomalies(spark, read_table(spark, root, "anomalies"), new_rows)


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

_ENRICHED = """
  e AS (SELECT DISTINCT h.*, p.title, p.slug, p.category FROM price_history h JOIN products p ON p.id = h.product_id),
  f AS (SELECT *,
          coalesce(CASE WHEN avg_price > 0 THEN (price::DOUBLE - avg_price::DOUBLE) / avg_price::DOUBLE * 100 END, 0.0) AS discount_pct,
          coalesce(CASE WHEN avg_price > 0 THEN (max_price::DOUBLE - min_price::DOUBLE) / avg_price::DOUBLE * 100 END, 0.0) AS price_spread
        FROM e)"""

_LABELS = f"""
  g AS (SELECT f.*, count(*) OVER () AS total, count(*) OVER (PARTITION BY category) AS cat_rows FROM f),
  l AS (SELECT g.*, CASE WHEN total < {MIN_TABLE_ROWS} OR cat_rows < {MIN_CATEGORY_ROWS} THEN 0
                         WHEN abs(discount_pct) > {STAND_IN_GAP_PCT} THEN -1 ELSE 1 END AS anomaly FROM g)"""

OFFER_FEATURES_SQL = f"WITH {_ENRICHED} SELECT id, category, discount_pct, price_spread FROM f"

STORE_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT h.* FROM price_history h JOIN products p ON p.id = h.product_id),
m AS (SELECT max(num_stores) AS m FROM e)
SELECT id, coalesce(num_stores, 1)::DOUBLE / (CASE WHEN m > 0 THEN m ELSE 1 END)::DOUBLE AS num_stores_norm
FROM e, m"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_ENRICHED},
c AS (SELECT f.*, coalesce(num_stores, 1)::DOUBLE / (SELECT CASE WHEN max(num_stores) > 0 THEN max(num_stores) ELSE 1 END FROM f)::DOUBLE AS cov,
             price::DOUBLE AS pd FROM f),
s AS (SELECT category, avg(pd) AS mp, stddev_pop(pd) AS sp, avg(discount_pct) AS md, stddev_pop(discount_pct) AS sd,
             avg(price_spread) AS ms, stddev_pop(price_spread) AS ss, avg(cov) AS mc, stddev_pop(cov) AS sc
      FROM c GROUP BY category)
SELECT id, category,
       CASE WHEN sp > 0 THEN (pd - mp) / sp ELSE 0.0 END AS z_price,
       CASE WHEN sd > 0 THEN (discount_pct - md) / sd ELSE 0.0 END AS z_discount,
       CASE WHEN ss > 0 THEN (price_spread - ms) / ss ELSE 0.0 END AS z_spread,
       CASE WHEN sc > 0 THEN (cov - mc) / sc ELSE 0.0 END AS z_coverage
FROM c JOIN s USING (category)"""

CATEGORY_DEAL_RATE_SQL = f"""
WITH {_ENRICHED}
SELECT category, count(*) AS offers, count(*) FILTER (WHERE discount_pct < -10) AS below_10,
       count(*) FILTER (WHERE discount_pct < -30) AS below_30,
       (count(*) FILTER (WHERE discount_pct < -10))::DOUBLE / count(*) AS share_10
FROM f GROUP BY category"""

FILTER_DEALS_SQL = f"""
WITH {_ENRICHED}, {_LABELS}
SELECT id, product_id, category, store_name, price, avg_price, discount_pct FROM l
WHERE anomaly = -1 AND discount_pct < {DEAL_THRESHOLD_PCT}"""

ANOMALY_COUNTS_SQL = f"""
WITH {_ENRICHED}, {_LABELS}
SELECT category, count(*) AS rows, count(*) FILTER (WHERE anomaly = -1) AS outliers,
       count(*) FILTER (WHERE anomaly = 0) AS unscored
FROM l GROUP BY category"""

REPLACE_ANOMALIES_SQL = f"""
WITH {_ENRICHED}, {_LABELS},
d AS (SELECT l.id, l.product_id, p.title, l.store_name, l.price, l.avg_price, l.discount_pct,
             false AS notified, TIMESTAMP '{DEFAULT_AS_OF}' AS detected_at
      FROM l JOIN products p ON p.id = l.product_id
      WHERE anomaly = -1 AND discount_pct < {DEAL_THRESHOLD_PCT})
SELECT * FROM d
UNION ALL
SELECT * FROM anomalies WHERE NOT EXISTS (SELECT 1 FROM d)"""
