"""Typed scans that set aside rows breaking the stored schema's rules.

The stored tables come from a database whose keys and constraints are gone once exported. Each
table is read with its fixed schema; every row gets the first rule it breaks, in this order:
``null_key`` (id NULL), ``null_required`` (required columns NULL), ``bad_price`` (price ≤ 0),
``unknown_product`` (product id not in the catalogue), ``duplicate_slug`` (a slug held by a lower
id), ``duplicate_id`` (an id repeated with different values). Exact copies of a row are one row.
Rejected rows are written to a quarantine table; accepted rows pass on unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_dir
from vitrine.sources.tables import read_table

REQUIRED = {
    "products": ["slug", "title", "category"],
    "price_history": ["product_id", "price"],
    "anomalies": [],
}


def with_reasons(table: str, df: DataFrame, product_ids: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, all columns, with the first rule each breaks as ``reason`` (else NULL)."""
    rows = df.distinct()
    versions = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    out = rows.join(versions, "id", "left")
    checks = [(F.col("id").isNull(), "null_key")]
    required = REQUIRED[table]
    if required:
        checks.append((F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1 else F.col(required[0]).isNull(),
                       "null_required"))
    if "price" in df.columns:
        checks.append((F.col("price") <= 0, "bad_price"))
    if "product_id" in df.columns:
        known = product_ids.select(F.col("id").alias("product_id"), F.lit(True).alias("_known")).distinct()
        out = out.join(known, "product_id", "left")
        checks.append((F.col("product_id").isNotNull() & F.col("_known").isNull(), "unknown_product"))
    if table == "products":
        firsts = rows.filter(F.col("id").isNotNull()).groupBy("slug").agg(F.min("id").alias("_first"))
        out = out.join(firsts, "slug", "left")
        checks.append((F.col("_first").isNotNull() & (F.col("id") > F.col("_first")), "duplicate_slug"))
    checks.append((F.col("_versions") > 1, "duplicate_id"))
    reason = None
    for cond, name in checks:
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
    return out.select(*df.columns, reason.alias("reason"))


def scan_tables(products: DataFrame, history: DataFrame, anomalies: DataFrame) -> dict[str, DataFrame]:
    """Every row of the three stored tables with its ``reason``, by table name."""
    tables = {"products": products, "price_history": history, "anomalies": anomalies}
    return {name: with_reasons(name, df, products) for name, df in tables.items()}


def split_tables(scanned: dict[str, DataFrame], folder: str) -> None:
    """Write accepted rows unchanged to ``folder/accepted/<table>.parquet`` and rejected ones, whole and with
    their reason, to ``folder/quarantine/<table>.parquet``. Each table is scanned once: its rows are
    written with their reason first and split from there."""
    for name, rows in scanned.items():
        path = f"{folder}/scanned/{name}.parquet"
        rows.write.parquet(path)
        written = rows.sparkSession.read.schema(rows.schema).parquet(path)
        written.filter("reason is null").drop("reason").write.parquet(f"{folder}/accepted/{name}.parquet")
        written.filter("reason is not null").write.parquet(f"{folder}/quarantine/{name}.parquet")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table_name, id, reason) in the quarantine tables that ``split_tables`` wrote."""
    parts = [spark.read.schema("id BIGINT, reason STRING").parquet(f"{folder}/quarantine/{name}.parquet").select(
        F.lit(name).alias("table_name"), "id", "reason") for name in REQUIRED]
    return reduce(DataFrame.union, parts).distinct()


def run_scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Split the tables of ``root`` into accepted and quarantined ones; returns what was rejected and why."""
    folder = run_dir(spark, "scan")
    split_tables(scan_tables(*[read_table(spark, root, n) for n in ("products", "price_history", "anomalies")]), folder)
    return rejected_rows(spark, folder)


def _sql_reasons(table: str) -> str:
    required = REQUIRED[table]
    cols = {
        "products": "id, slug, title, category, permalink, thumbnail, created_at, updated_at",
        "price_history": "id, product_id, store_name, price, avg_price, min_price, max_price, num_stores, collected_at",
        "anomalies": "id, product_id, title, store_name, price, avg_price, discount_pct, notified, detected_at",
    }[table]
    cases = ["WHEN r.id IS NULL THEN 'null_key'"]
    if required:
        cases.append("WHEN " + " OR ".join(f"r.{c} IS NULL" for c in required) + " THEN 'null_required'")
    if table != "products":
        cases.append("WHEN r.price <= 0 THEN 'bad_price'")
        cases.append("WHEN r.product_id IS NOT NULL AND r.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) "
                     "THEN 'unknown_product'")
    else:
        cases.append("WHEN r.id > (SELECT min(p2.id) FROM products p2 WHERE p2.slug = r.slug) THEN 'duplicate_slug'")
    cases.append(f"WHEN (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table}) d WHERE d.id = r.id) > 1 "
                 "THEN 'duplicate_id'")
    return (f"SELECT DISTINCT '{table}' AS table_name, r.id, CASE {' '.join(cases)} END AS reason "
            f"FROM (SELECT DISTINCT {cols} FROM {table}) r")


SCAN_TABLES_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_sql_reasons(t) for t in ("products", "price_history", "anomalies"))
    + ") WHERE reason IS NOT NULL"
)
