"""Catalogue lookups: paging and lookup by slug."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import page_of
from vitrine.sources.tables import PRODUCT_COLUMNS, read_table

DEFAULT_SLUGS = ("tablet-orbita-tab-x11-128gb-wi-fi-grafite-1",)


def list_products(products: DataFrame, category: str = "", limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of the catalogue, most recently updated first (NULL last, ties by id).

    ``category`` '' means all, otherwise an exact match; ``limit`` is 1..200 and ``offset`` ≥ 0.
    Out-of-range values raise instead of being clamped.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must not be negative")
    rows = products if category == "" else products.filter(F.col("category") == category)
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").asc()]
    return page_of(rows, order, offset, limit).select("position", *PRODUCT_COLUMNS)


def product_detail(products: DataFrame, slugs: Sequence[str] | DataFrame = DEFAULT_SLUGS) -> DataFrame:
    """Catalogue rows whose slug is requested, matched exactly; misses give no row.

    ``slugs`` is a list or a DataFrame with a ``slug`` column; a slug requested twice gives one row.
    """
    if isinstance(slugs, DataFrame):
        return products.join(slugs.select("slug").distinct(), "slug", "left_semi").select(*PRODUCT_COLUMNS)
    return products.filter(F.col("slug").isin(list(dict.fromkeys(slugs)))).select(*PRODUCT_COLUMNS)


def run_list_products(spark: SparkSession, root: str, category: str = "", limit: int = 50, offset: int = 0) -> DataFrame:
    """A catalogue page of the products table in ``root``."""
    return list_products(read_table(spark, root, "products"), category, limit, offset)


def run_product_detail(spark: SparkSession, root: str, slugs: Sequence[str] = DEFAULT_SLUGS) -> DataFrame:
    """Catalogue rows of the requested slugs, from the products table in ``root``."""
    return product_detail(read_table(spark, root, "products"), slugs)


LIST_PRODUCTS_SQL = """
SELECT CAST(position AS INT) AS position, id, slug, title, category, permalink, thumbnail, created_at, updated_at
FROM (SELECT *, row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id ASC) AS position FROM products)
WHERE position <= 50"""

PRODUCT_DETAIL_SQL = f"""
SELECT id, slug, title, category, permalink, thumbnail, created_at, updated_at
FROM products WHERE slug IN ('{DEFAULT_SLUGS[0]}')"""
