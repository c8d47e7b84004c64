"""Feature and fixed-rule labelling queries against their reference SQL, plus sketch accuracy."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck_rows
from vitrine.operators import features as X
from vitrine.operators import history as H

CASES = [
    ("offer_features", X.run_offer_features, X.OFFER_FEATURES_SQL),
    ("store_coverage", X.run_store_coverage, X.STORE_COVERAGE_SQL),
    ("standardize_features", X.run_standardize_features, X.STANDARDIZE_FEATURES_SQL),
    ("category_deal_rate", X.run_category_deal_rate, X.CATEGORY_DEAL_RATE_SQL),
    ("filter_deals", X.run_filter_deals, X.FILTER_DEALS_SQL),
    ("anomaly_counts", X.run_anomaly_counts, X.ANOMALY_COUNTS_SQL),
    ("replace_anomalies", X.run_replace_anomalies, X.REPLACE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    n = assert_matches_sql(run(spark, root), sql, root)
    assert n > 0


def test_category_quantiles_within_rank_error(spark, sf001):
    import math

    got = {r["category"]: r for r in X.run_approx_category_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(
        "WITH e AS (SELECT DISTINCT h.*, p.category FROM price_history h JOIN products p ON p.id = h.product_id) "
        "SELECT category, list(coalesce(CASE WHEN avg_price > 0 THEN (price::DOUBLE - avg_price::DOUBLE) "
        "/ avg_price::DOUBLE * 100 END, 0.0) ORDER BY 1) FROM e GROUP BY category", sf001)
    for category, values in rows:
        values = sorted(values)
        n = len(values)
        assert got[category]["rows"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[category][col] <= values[hi - 1]


def test_store_reach_close_and_exact_for_small_stores(spark, sf001):
    got = {r["store_name"]: r for r in X.run_approx_store_reach(spark, sf001).collect()}
    _, rows = duck_rows(
        "SELECT store_name, count(DISTINCT id), count(DISTINCT product_id) FROM price_history "
        "WHERE store_name IS NOT NULL GROUP BY store_name", sf001)
    assert len(rows) == len(got)
    close = 0
    for store, offers, products in rows:
        assert got[store]["offers"] == offers
        if products < 100:
            assert got[store]["products"] == products
        close += abs(got[store]["products"] - products) <= 0.05 * products
    assert close >= 0.95 * len(rows)


def test_constant_feature_is_exactly_zero(spark):
    from vitrine.operators.features import RAW_FEATURES, apply_scaler, fit_scaler

    rows = spark.range(0, 1000, 1, 7).select(F.lit("c").alias("category"), "id", *[F.lit(7 / 23).alias(raw) for raw in RAW_FEATURES.values()])
    scaled = apply_scaler(rows, fit_scaler(rows))
    assert {tuple(r) for r in scaled.select(*RAW_FEATURES).distinct().collect()} == {(0.0,) * len(RAW_FEATURES)}


def test_copies_are_looked_for_after_dealing_rows_out_by_id(spark, sf001):
    plan = X.run_offer_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+L?, \d+\)", plan)


def test_a_long_history_is_dealt_into_more_parts(spark, monkeypatch):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    history = spark.range(100 * parts).selectExpr("id", "id % 7 AS product_id", "id * 0.5 AS price")
    products = spark.range(7).selectExpr("id", "'a title' AS title", "'a-slug' AS slug", "'tools' AS category")
    monkeypatch.setattr(H, "ROWS_PER_TASK", 100)
    for asked in (None, 2):
        rows = H.enriched_history(history.union(history), products, ["id", "price"], asked)
        assert rows.count() == 100 * parts
        assert rows.select(F.spark_partition_id()).distinct().count() > parts


def test_the_history_is_not_sorted_to_join_a_large_catalogue(spark):
    history = spark.range(100).selectExpr("id", "id % 7 AS product_id", "id * 0.5 AS price")
    products = spark.range(7).selectExpr("id", "'a title' AS title", "'a-slug' AS slug", "'tools' AS category")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the catalogue were too large for it
    try:
        rows = H.enriched_history(history, products, ["id", "price"])
        assert rows.count() == 100
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
