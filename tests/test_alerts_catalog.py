"""Alert and catalogue queries against their reference SQL, on regular and on messy tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from vitrine.operators import catalog as C


@pytest.mark.parametrize("offset", [0, 3, 20])
def test_pages_are_cut_from_the_sorted_catalogue(spark, odd, offset):
    from vitrine.sources.tables import read_table

    products = read_table(spark, odd, "products")
    page = C.list_products(products, limit=5, offset=offset).orderBy("position").collect()
    whole = products.orderBy(F.col("updated_at").desc_nulls_last(), "id").collect()
    assert [(r["position"], r["id"]) for r in page] == [(i + 1, r["id"]) for i, r in enumerate(whole)][offset : offset + 5]


def test_spread_numbering_without_group_keys(spark, odd):
    from vitrine.functions.ranking import number_rows, positions
    from vitrine.sources.tables import read_table

    products = read_table(spark, odd, "products").select("id")
    window = number_rows(products, [], [F.col("id")], "n").collect()
    spread = positions(products, [], ["id"], "n").collect()
    assert sorted(tuple(r) for r in window) == sorted(tuple(r) for r in spread)
    assert sorted(r["n"] for r in spread) == list(range(1, len(spread) + 1))
