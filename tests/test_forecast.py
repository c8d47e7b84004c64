"""Forecast queries: training series and line forecasts against reference SQL; trend-model laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.oracle import assert_matches_sql
from vitrine.operators import forecast as FC

CASES = [
    ("daily_price_series", FC.run_daily_price_series, FC.DAILY_PRICE_SERIES_SQL),
    ("category_price_index", FC.run_category_price_index, FC.CATEGORY_PRICE_INDEX_SQL),
    ("forecast_eligibility", FC.run_forecast_eligibility, FC.FORECAST_ELIGIBILITY_SQL),
    ("model_status", FC.run_model_status, FC.MODEL_STATUS_SQL),
    ("forecast_milestones", FC.run_forecast_milestones, FC.FORECAST_MILESTONES_SQL),
    ("forecast_insight", FC.run_forecast_insight, FC.FORECAST_INSIGHT_SQL),
    ("forecast_report", FC.run_forecast_report, FC.FORECAST_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    n = assert_matches_sql(run(spark, root), sql, root)
    assert n > 0


def _series(spark, rows):
    return spark.createDataFrame(rows, "product_id BIGINT, ds DATE, y DOUBLE")


def test_trend_model_laws(spark):
    start = dt.date(2026, 1, 1)
    rows = [(1, start, 100.0), (1, start + dt.timedelta(days=3), 106.0)]          # two days: a line
    rows += [(2, start + dt.timedelta(days=i), 200.0 + 2.0 * i) for i in range(40)]  # exactly linear
    rng = np.random.default_rng(0)
    rows += [(3, start + dt.timedelta(days=i), float(300.0 - i + 5 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 1)))
             for i in range(60)]                                                  # trend, weekly wave, noise
    rows += [(4, start, 50.0)]                                                    # one day: skipped
    models = FC.fit_forecasts(_series(spark, rows)).cache()
    status = {r["product_id"]: r["status"] for r in models.collect()}
    assert status == {1: "trained", 2: "trained", 3: "trained", 4: "skipped"}
    fc = {(r["product_id"], r["ds"]): r for r in FC.predict_prices(models, 30).collect()}
    assert len(fc) == 90
    for r in fc.values():
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
    # two days: on the line through (day 0, 100) and (day 3, 106)
    d = start + dt.timedelta(days=10)
    assert fc[(1, d)]["yhat"] == pytest.approx(100.0 + 2.0 * 10, rel=1e-9)
    # exactly linear series continued within 1%
    for h in range(1, 31):
        day = start + dt.timedelta(days=39 + h)
        assert fc[(2, day)]["yhat"] == pytest.approx(200.0 + 2.0 * (39 + h), rel=0.01)
    # falling trend recovered
    assert fc[(3, start + dt.timedelta(days=89))]["yhat"] < fc[(3, start + dt.timedelta(days=60))]["yhat"]


def test_trend_model_does_not_depend_on_partitioning(spark):
    start = dt.date(2026, 3, 1)
    rows = [(p, start + dt.timedelta(days=i), 100.0 + p + ((i * 7919 + p) % 13)) for p in range(1, 9) for i in range(20)]
    a = FC.predict_prices(FC.fit_forecasts(_series(spark, rows).repartition(1)), 10)
    b = FC.predict_prices(FC.fit_forecasts(_series(spark, rows).repartition(7, "ds")), 10)
    ra = sorted((r["product_id"], r["ds"], round(r["yhat"], 9)) for r in a.collect())
    rb = sorted((r["product_id"], r["ds"], round(r["yhat"], 9)) for r in b.collect())
    assert ra == rb


def test_report_falls_back_to_last_milestone(spark):
    # a model whose last day is 2026-11-27 has 29 future days after 2026-11-28: milestone 14 wins
    lines = spark.createDataFrame([(1, 1.0, 0.0, dt.date(2026, 11, 27), 5)],
                                  "product_id BIGINT, slope DOUBLE, intercept DOUBLE, last_day DATE, n_days INT")
    current = spark.createDataFrame([(1, 20000.0)], "product_id BIGINT, avg_price DOUBLE")
    report = FC.forecast_report(FC.predict_lines(lines, 30), current, 30, "2026-11-28 00:00:00").first()
    assert [m["day"] for m in report["milestones"]] == [7, 14]
    assert report["final_price"] == report["milestones"][-1]["yhat"]
    short = FC.forecast_report(FC.predict_lines(lines, 5), current, 5, "2026-11-28 00:00:00").first()
    assert short["final_price"] == 20000.0 and short["change_pct"] == 0.0 and short["trend"] == "stable"


def test_trend_thresholds(spark):
    df = spark.createDataFrame([(-5.01,), (-5.0,), (5.0,), (5.01,)], "c DOUBLE")
    got = [r[0] for r in df.select(FC.trend_of(df["c"])).collect()]
    assert got == ["falling", "stable", "stable", "rising"]


def test_model_table_lists_every_product_keyed_by_id(spark, sf001):
    from vitrine.sources.tables import read_table

    got = {r["product_id"]: r["status"] for r in FC.run_model_tables(spark, sf001).collect()}
    products = {r["id"] for r in read_table(spark, sf001, "products").collect()}
    eligible = {r["product_id"] for r in FC.run_forecast_eligibility(spark, sf001).collect() if r["trainable"]}
    assert set(got) == products
    assert {p for p, s in got.items() if s == "trained"} == eligible


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trend_advice_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = FC.run_trend_advice(spark, root)
    assert assert_matches_sql(df, FC.TREND_ADVICE_TREND_SQL, root, columns=["product_id", "change_pct", "trend"]) > 0
    for r in df.collect():
        word = {"falling": "fall", "rising": "rise", "stable": "steady"}[r["trend"]]
        assert word in r["advice"] and "30 days" in r["advice"]


def test_models_solved_together_equal_models_solved_alone():
    rng = np.random.default_rng(4)
    series = [(np.arange(n) * 2 + 20_000, 100 + rng.normal(size=n).cumsum()) for n in (2, 9, 20, 40, 40, 60, 60, 60)]
    together = FC.fit_trend_models([*series, (np.arange(40), np.full(40, np.nan))])
    for fit, one in zip(together, series):  # the last one, without prices, spoils no other
        alone = FC.fit_trend_models([one])[0]
        assert all(fit[name] == pytest.approx(alone[name], abs=1e-9) for name in alone)
