"""Reports, card insights and backtests from stored trend models."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.operators import forecast as FC
from vitrine.operators.market import current_market
from vitrine.plans.alerting import AlertStore, alert_cycle
from vitrine.sources.tables import SCHEMAS, read_table

AS_OF = dt.date(2026, 11, 28)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ("products", "price_history", "anomalies", "channels")}


@pytest.fixture(scope="module")
def models(spark, sf001):
    return FC.run_fit_forecasts(spark, sf001)


def _future(models, days):
    found = defaultdict(list)
    for r in FC.predict_prices(models, days).orderBy("ds").collect():
        if r["ds"] > AS_OF:
            found[r["product_id"]].append(r)
    return found


def _trend(change):
    return "falling" if change < -5 else "rising" if change > 5 else "stable"


@pytest.mark.parametrize("days", [5, 30, 90])
def test_report_follows_the_stored_models(spark, tables, models, days):
    report = {r["product_id"]: r for r in FC.model_forecast_report(tables["products"], tables["price_history"], models, days=days).collect()}
    trained = {r["product_id"] for r in models.filter("status = 'trained'").collect()}
    current = {r["product_id"]: r["avg_price"] for r in current_market(tables["price_history"], tables["products"]).collect()}
    future = _future(models, days)
    assert set(report) == {r["id"] for r in tables["products"].collect()}
    for product, r in report.items():
        if product not in trained:
            assert r["status"] == "untrained" and all(r[c] is None for c in ("current_price", "final_price", "change_pct", "trend", "milestones"))
            continue
        assert r["status"] == "trained" and r["current_price"] == current[product]
        rows, now = future[product], float(current[product])
        marks = [m for m in (7, 14, 30, 60, 90) if m <= min(days, len(rows))]
        assert [(m["day"], m["ds"]) for m in r["milestones"]] == [(m, rows[m - 1]["ds"]) for m in marks]
        for m in r["milestones"]:
            assert m["yhat"] == pytest.approx(rows[m["day"] - 1]["yhat"], abs=0.0051) and m["yhat_lower"] <= m["yhat"] <= m["yhat_upper"]
            assert m["change_pct"] == pytest.approx((m["yhat"] - now) / now * 100, abs=0.0051)
        end = rows[days - 1]["yhat"] if len(rows) >= days else rows[marks[-1] - 1]["yhat"] if marks else now
        assert r["final_price"] == pytest.approx(end, abs=0.0051)
        assert r["change_pct"] == pytest.approx((end - now) / now * 100, abs=0.02) and r["trend"] == _trend(r["change_pct"])


def test_a_product_alone_gets_the_same_row(tables, models):
    whole = {r["slug"]: r for r in FC.model_forecast_report(tables["products"], tables["price_history"], models).collect()}
    slugs = sorted(whole)[:2]
    some = FC.model_forecast_report(tables["products"], tables["price_history"], models, [*slugs, "no such product"])
    assert {r["slug"]: r for r in some.collect()} == {s: whole[s] for s in slugs}


def test_backtest_of_known_series(spark):
    cut = dt.date(2026, 10, 29)
    day = lambda n: cut + dt.timedelta(days=n)
    rows = [(1, day(n), 500.0 + 3 * n) for n in range(-60, 31)]  # a line; its last day lies after the 30 days
    rows += [(2, day(-9), 100.0), (2, day(-5), 100.0), (2, day(6), 110.0), (2, day(7), 80.0), (2, day(29), 100.0)]
    rows += [(3, day(-1), 9.0), (3, day(3), 9.0), (4, day(1), 9.0)]  # too few days before the cutoff
    products = spark.createDataFrame([(i, f"p{i}", "t", "a" if i == 1 else "b", None, None, None, None) for i in range(1, 5)], SCHEMAS["products"])
    series = spark.createDataFrame(rows, "product_id BIGINT, ds DATE, y DOUBLE")
    found = {(r["category"], r["band"]): r for r in FC.backtest_forecasts(series, products).collect()}
    assert {k: (r["points"], r["products"]) for k, r in found.items()} == {
        ("a", 7): (7, 1), ("a", 14): (7, 1), ("a", 30): (16, 1), ("b", 7): (1, 1), ("b", 14): (1, 1), ("b", 30): (1, 1)}
    assert all(found["a", band]["model_error"] < 1 for band in (7, 14, 30))
    last = 500.0 - 3
    assert found["a", 7]["naive_error"] == pytest.approx(sum((500 + 3 * n - last) / (500 + 3 * n) * 100 for n in range(7)) / 7)
    assert (found["b", 7]["naive_error"], found["b", 14]["naive_error"]) == (pytest.approx(100 / 11), pytest.approx(25.0))
    assert found["b", 30]["inside_share"] == 1.0 and found["b", 14]["inside_share"] == 0.0
    changed = series.withColumn("y", F.when(F.col("ds") >= F.lit(cut), F.col("y") * 2).otherwise(F.col("y")))
    again = {(r["category"], r["band"]): r for r in FC.backtest_forecasts(changed, products).collect()}
    assert again["b", 30]["model_error"] == pytest.approx(50.0)  # later prices change the error, not the forecast


def test_slug_needs_a_path_segment(spark):
    from vitrine.functions.text import slug_from_url

    urls = spark.createDataFrame([("https://www.comparador.example/tablet?next=/a/b",), ("https://www.comparador.example/tablet/a/b?x=1",)], "u STRING")
    assert [r[0] for r in urls.select(slug_from_url(F.col("u"))).collect()] == [None, "a/b"]
