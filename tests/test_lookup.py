"""Product lookups, unified store names and price volatility."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from vitrine.operators import forecast, lookup, market
from vitrine.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(lookup.run_unify_store_names, lookup.UNIFY_STORE_NAMES_SQL), (forecast.run_price_volatility, forecast.PRICE_VOLATILITY_SQL)])
def test_matches_reference_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, root), sql, root) > 0


def test_padded_and_cased_names_are_one_store(spark):
    names = ["Loja A"] * 2 + ["LOJA A"] * 3 + [" loja a\t"] * 2 + ["loja a"] * 1 + ["Lojá A", "", "  ", None]
    history = spark.createDataFrame([(i, 1, n, None, None, None, None, None, None) for i, n in enumerate(names)], SCHEMAS["price_history"])
    found = {r["store_name"]: r["unified_name"] for r in lookup.unify_store_names(history.union(history)).collect()}
    assert found == {"Loja A": "LOJA A", "LOJA A": "LOJA A", " loja a\t": "LOJA A", "loja a": "LOJA A", "Lojá A": "Lojá A", "": "", "  ": ""}


def test_lookup_equals_the_queries_over_all_products(spark, sf001):
    products, history = read_table(spark, sf001, "products"), read_table(spark, sf001, "price_history")
    some = products.orderBy("id").limit(3).collect()
    idle = spark.createDataFrame([(-1, "idle", "Idle", "c", None, None, None, None)], SCHEMAS["products"])
    rows = {r["slug"]: r for r in lookup.lookup_products(products.union(idle), history, [*(p["slug"] for p in some), "idle", "none", "none"], 5).collect()}
    assert len(rows) == 5 and rows["none"]["status"] == "unknown" and rows["idle"]["status"] == "no_offers" and rows["idle"]["stores"] == []
    for p in some:
        stores = market.compare_stores(history, products).filter(F.col("product_id") == p["id"]).collect()
        cheapest = market.cheapest_prices(history, products, 5).filter(F.col("product_id") == p["id"]).orderBy("rank").collect()
        row = rows[p["slug"]]
        assert row["status"] == "found" and row["product_id"] == p["id"]
        assert [s["store_name"] for s in row["stores"]] == sorted((s["store_name"] for s in stores), key=lambda n: (n is None, (n or "").encode()))
        assert [o["id"] for o in row["cheapest"]] == [o["id"] for o in cheapest]
