"""Typed scans of the stored tables.

Every table is read with a fixed schema, so a file with a drifted type fails at the scan instead of
deep inside a job, and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Fixed column types of the stored tables. Money is DECIMAL(12,2); times carry no zone.
SCHEMAS: dict[str, str] = {
    "products": (
        "id BIGINT, slug STRING, title STRING, category STRING, permalink STRING, thumbnail STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "price_history": (
        "id BIGINT, product_id BIGINT, store_name STRING, price DECIMAL(12,2), "
        "avg_price DECIMAL(12,2), min_price DECIMAL(12,2), max_price DECIMAL(12,2), "
        "num_stores INT, collected_at TIMESTAMP_NTZ"
    ),
    "anomalies": (
        "id BIGINT, product_id BIGINT, title STRING, store_name STRING, price DECIMAL(12,2), "
        "avg_price DECIMAL(12,2), discount_pct DOUBLE, notified BOOLEAN, detected_at TIMESTAMP_NTZ"
    ),
    "product_pages": (
        "url STRING, category STRING, html STRING, collected_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ"
    ),
    "listing_pages": "category STRING, page INT, html STRING, collected_at TIMESTAMP_NTZ",
    "category_map": "category STRING, query STRING",
    "channels": "channel STRING, priority INT, role_id STRING, categories ARRAY<STRING>",
}

HISTORY_COLUMNS = [
    "id", "product_id", "store_name", "price", "avg_price", "min_price", "max_price",
    "num_stores", "collected_at",
]
PRODUCT_COLUMNS = [
    "id", "slug", "title", "category", "permalink", "thumbnail", "created_at", "updated_at",
]
ANOMALY_COLUMNS = [
    "id", "product_id", "title", "store_name", "price", "avg_price", "discount_pct", "notified",
    "detected_at",
]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``root``, in the order given."""
    return [read_table(spark, root, n) for n in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
