"""Hand-written edge cases: every threshold and the easily-missed semantics, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from vitrine.operators import features as X
from vitrine.operators import forecast as FC
from vitrine.operators import history as H
from vitrine.operators import market as M
from vitrine.sources.tables import SCHEMAS

T = dt.datetime(2026, 11, 27, 12)


def _products(spark, n=1, category="tablets"):
    return spark.createDataFrame(
        [(i, f"slug-{i}", f"Produto {i}", category, f"https://x/{i}", "", T, T) for i in range(1, n + 1)],
        SCHEMAS["products"])


def _history(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_history"])


def test_compare_keeps_each_stores_latest_row_and_header_from_first_store(spark):
    yesterday, today = T - dt.timedelta(days=1), T
    h = _history(spark, [
        (1, 1, "A", D("90.00"), D("100.00"), D("90.00"), D("110.00"), 2, yesterday),
        (2, 1, "B", D("110.00"), D("100.00"), D("90.00"), D("110.00"), 2, yesterday),
        (3, 1, "B", D("120.00"), D("120.00"), D("120.00"), D("120.00"), 1, today),
    ])
    rows = {r["store_name"]: r for r in M.compare_stores(h, _products(spark)).collect()}
    assert rows["A"]["collected_at"] == yesterday and rows["B"]["collected_at"] == today
    assert rows["A"]["diff_pct"] == -10.0 and rows["B"]["diff_pct"] == 0.0
    summary = M.compare_summary(h, _products(spark)).first()
    assert summary["stores"] == 2 and summary["avg_price"] == D("100.00")
    assert [o["store_name"] for o in summary["offers"]] == ["A", "B"]


def test_gap_rounds_half_away_from_zero_and_is_null_on_zero_mean(spark):
    h = _history(spark, [
        (1, 1, "A", D("100.05"), D("100.00"), None, None, 1, T),     # +0.05% → 0.1
        (2, 1, "B", D("99.95"), D("100.00"), None, None, 1, T),      # −0.05% → −0.1
        (3, 1, "C", D("5.00"), D("0.00"), None, None, 1, T),
    ])
    got = {r["store_name"]: r["diff_pct"] for r in M.compare_stores(h, _products(spark)).collect()}
    assert got == {"A": 0.1, "B": -0.1, "C": None}


def test_qualifying_offer_threshold_is_strict_in_decimal(spark):
    h = _history(spark, [
        (1, 1, "A", D("97.00"), D("100.00"), None, None, 1, T),
        (2, 2, "A", D("96.99"), D("100.00"), None, None, 1, T),
    ])
    got = [r["product_id"] for r in M.qualifying_offers(h, _products(spark, 2)).collect()]
    assert got == [2]


def test_daily_series_weighs_snapshots_by_offer_count(spark):
    morning, evening = T.replace(hour=6), T.replace(hour=18)
    h = _history(spark, [(i, 1, f"s{i}", D("1.00"), D("100.00"), None, None, 3, morning) for i in range(1, 4)]
                 + [(4, 1, "x", D("1.00"), D("200.00"), None, None, 1, evening)])
    row = FC.daily_price_series(h, _products(spark)).first()
    assert row["y"] == 125.0 and row["rows"] == 4


@pytest.mark.parametrize("days,trainable,weekly", [(1, False, False), (2, True, False), (13, True, False), (14, True, True)])
def test_forecast_eligibility_thresholds(spark, days, trainable, weekly):
    h = _history(spark, [(i, 1, "s", D("1.00"), D("100.00"), None, None, 1, T - dt.timedelta(days=i)) for i in range(days)])
    row = FC.forecast_eligibility(_products(spark), FC.daily_price_series(h, _products(spark))).first()
    assert (row["n_days"], row["trainable"], row["weekly"]) == (days, trainable, weekly)


def test_insight_needs_seven_future_days(spark):
    deals = spark.createDataFrame([(1, 10, D("100.00"))], "product_id BIGINT, anomaly_id BIGINT, avg_price DECIMAL(12,2)")
    as_of = "2026-11-28 00:00:00"
    def lines(last):
        return spark.createDataFrame([(1, 0.0, 100.0, last, 5)],
                                     "product_id BIGINT, slope DOUBLE, intercept DOUBLE, last_day DATE, n_days INT")
    fresh = FC.forecast_insight(FC.predict_lines(lines(dt.date(2026, 11, 5)), 30), deals, as_of).collect()
    stale = FC.forecast_insight(FC.predict_lines(lines(dt.date(2026, 11, 4)), 30), deals, as_of).collect()
    assert len(fresh) == 1 and fresh[0]["trend"] == "stable" and stale == []


def test_deal_filter_is_strict_at_minus_ten(spark):
    scored = spark.createDataFrame(
        [(1, 1, "c", "s", D("1"), D("1"), -10.0, -1), (2, 1, "c", "s", D("1"), D("1"), -10.01, -1),
         (3, 1, "c", "s", D("1"), D("1"), 40.0, -1), (4, 1, "c", "s", D("1"), D("1"), -50.0, 1)],
        "id BIGINT, product_id BIGINT, category STRING, store_name STRING, price DECIMAL(12,2), "
        "avg_price DECIMAL(12,2), discount_pct DOUBLE, anomaly INT")
    assert [r["id"] for r in X.filter_deals(scored).collect()] == [2]


def test_features_are_zero_without_a_positive_mean(spark):
    h = _history(spark, [(1, 1, "a", D("10.00"), None, D("5.00"), D("20.00"), 1, T),
                         (2, 1, "b", D("10.00"), D("0.00"), D("5.00"), D("20.00"), 1, T)])
    rows = X.offer_features(h, _products(spark)).collect()
    assert {(r["discount_pct"], r["price_spread"]) for r in rows} == {(0.0, 0.0)}


def test_unscored_when_table_or_category_is_small(spark):
    nine = _history(spark, [(i, 1, "s", D("10.00"), D("100.00"), None, None, 1, T) for i in range(9)])
    assert {r["anomaly"] for r in X.stand_in_labels(nine, _products(spark)).collect()} == {0}
    two_cats = spark.createDataFrame(
        [(1, "a", "A", "big", None, None, T, T), (2, "b", "B", "small", None, None, T, T)], SCHEMAS["products"])
    rows = [(i, 1, "s", D("10.00"), D("100.00"), None, None, 1, T) for i in range(20)]
    rows += [(100 + i, 2, "s", D("10.00"), D("100.00"), None, None, 1, T) for i in range(4)]
    labels = {(r["category"], r["anomaly"]) for r in X.stand_in_labels(_history(spark, rows), two_cats).collect()}
    assert labels == {("big", -1), ("small", 0)}


def test_digest_does_not_count_an_offer_exactly_a_day_old(spark):
    as_of = dt.datetime(2026, 11, 28)
    h = _history(spark, [(1, 1, "s", D("1"), None, None, None, 1, as_of - dt.timedelta(hours=24)),
                         (2, 1, "s", D("1"), None, None, None, 1, as_of - dt.timedelta(hours=23)),
                         (3, 1, "s", D("1"), None, None, None, 1, as_of + dt.timedelta(hours=1))])
    a = spark.createDataFrame([], SCHEMAS["anomalies"])
    row = H.digest_counts(_products(spark), h, a, "2026-11-28 00:00:00").first()
    assert (row["products"], row["offers_24h"], row["active_anomalies"]) == (1, 2, 0)


def test_system_stats_on_empty_tables(spark):
    p = spark.createDataFrame([], SCHEMAS["products"])
    h = spark.createDataFrame([], SCHEMAS["price_history"])
    a = spark.createDataFrame([], SCHEMAS["anomalies"])
    row = H.system_stats(p, h, a).first()
    assert tuple(row) == (0, 0, 0, None)


def test_snapshot_check_reasons(spark):
    t2 = T + dt.timedelta(hours=6)
    t3 = T + dt.timedelta(hours=12)
    t4 = T + dt.timedelta(hours=18)
    rows = [
        (1, 1, "A", D("100.00"), D("100.00"), D("100.00"), D("100.00"), 1, T),          # fine
        (2, 1, "A", D("100.00"), None, D("100.00"), D("100.00"), 1, t2),                # null_stats
        (3, 1, "A", D("100.00"), D("100.00"), D("100.00"), D("100.00"), 1, t3),
        (4, 1, "B", D("90.00"), D("95.00"), D("90.00"), D("100.00"), 2, t3),            # mixed_stats
        (5, 1, "A", D("100.00"), D("100.00"), D("100.00"), D("100.00"), 1, t4),
        (6, 1, "A", D("100.00"), D("100.00"), D("100.00"), D("100.00"), 1, t4),         # replayed
        (1, 1, "A", D("100.00"), D("100.00"), D("100.00"), D("100.00"), 1, T),          # id copy: one row
    ]
    got = {r["collected_at"]: r["reason"] for r in H.snapshot_stats_check(_history(spark, rows)).collect()}
    assert got == {t2: "null_stats", t3: "mixed_stats", t4: "replayed"}


def test_late_snapshot_lag(spark):
    rows = [(1, 1, "A", D("1"), None, None, None, 1, T), (2, 2, "A", D("1"), None, None, None, 1, T + dt.timedelta(days=3)),
            (3, 3, "A", D("1"), None, None, None, 1, T + dt.timedelta(hours=1))]
    got = [(r["product_id"], r["first_id"], r["lag_hours"]) for r in H.late_snapshots(_history(spark, rows)).collect()]
    assert got == [(3, 3, 71.0)]


def test_mean_half_up_in_cents(spark):
    from vitrine.functions.money import mean_half_up

    df = spark.createDataFrame([(1, 2), (3, 2), (-1, 2), (267, 100)], "s LONG, n LONG")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [D("0.01"), D("0.02"), D("0.00"), D("0.03")]
