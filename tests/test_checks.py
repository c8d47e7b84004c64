"""Deals checked against the latest snapshot, repaired statistics, and the readability of fetched pages."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests.oracle import assert_matches_sql
from vitrine.operators import checks
from vitrine.operators.ingest import drop_reason, parse_prices
from vitrine.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(checks.run_verify_deals, checks.VERIFY_DEALS_SQL), (checks.run_restore_snapshot_stats, checks.RESTORE_SNAPSHOT_STATS_SQL)])
def test_matches_reference_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_matches_sql(run(spark, root), sql, root) > 0


def test_repairing_twice_changes_nothing(spark, sf001):
    once = checks.restore_snapshot_stats(read_table(spark, sf001, "price_history")).cache()
    assert once.filter("restored").count() > 0
    assert once.filter("avg_price is null or min_price is null or max_price is null or num_stores is null").count() == 0
    twice = checks.restore_snapshot_stats(once)
    assert twice.filter("restored").count() == 0
    assert sorted(map(str, twice.drop("restored").collect())) == sorted(map(str, once.drop("restored").collect()))


def test_page_health_of_made_up_pages(spark):
    at = dt.datetime(2026, 11, 20, 13)
    card = '<div class="OfferCardMin_OfferCardWrapper__a"><p>{}</p></div>'
    html = "<h1>T</h1>" + card.format("R$ 10,00") + card.format("Indisponível")
    pages = [("https://www.comparador.example/a/x", html), ("https://www.comparador.example/a", html), ("https://www.comparador.example/a/y", card.format("R$ 1,00")),
             ("https://www.comparador.example/a/z", "<h1>T</h1>" + card.format("R$ 0,00"))]
    rows = [(url, "a", text, dt.datetime(2026, 11, 1), at) for url, text in pages]
    rows += [rows[0], (pages[0][0], "a", html, dt.datetime(2026, 11, 1), at + dt.timedelta(hours=6))]
    found = {r["run_start"].hour: tuple(r)[2:] for r in checks.page_health(spark.createDataFrame(rows, SCHEMAS["product_pages"])).collect()}
    assert found == {12: (4, 1, 1, 1, 1, 6, 3), 18: (1, 0, 0, 0, 1, 2, 1)}


def test_page_health_adds_up(spark, sf001):
    pages = read_table(spark, sf001, "product_pages").distinct()
    health = checks.page_health(pages).collect()
    reasons = Counter(r["reason"] for r in drop_reason(pages).collect())
    assert [sum(r[c] for r in health) for c in ("no_slug", "no_title", "no_offer", "usable")] == [reasons[r] for r in ("no_slug", "no_title", "no_offer", None)]
    prices = [r["price"] for r in parse_prices(pages).collect()]
    assert sum(r["cards"] for r in health) == len(prices) and sum(r["priced_cards"] for r in health) == sum(p is not None and p > 0 for p in prices)


def test_restoring_statistics_deals_the_history_out_by_snapshot_only(spark, sf001):
    plan = checks.restore_snapshot_stats(read_table(spark, sf001, "price_history"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and "hashpartitioning(id" not in plan
