"""Rows of the ingest and detection queries that no reference SQL states, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.operators import features as X
from vitrine.operators import ingest as I
from vitrine.plans import alerting, detect
from vitrine.sources.tables import SCHEMAS, empty_table, read_table

T0 = dt.datetime(2026, 11, 29, 6)
SITE = "https://www.comparador.example"


def _card(text: str) -> str:
    return f'<div class="OfferCardMin_OfferCardWrapper__a"><img alt="Loja"><p>{text}</p></div>'


def test_every_card_gets_its_amount(spark):
    # Product pages made up for the test, one without cards and one without html.
    html = "<h1>x</h1>" + "".join(map(_card, ["R$ 1.299,90", "Esgotado", "R$ 0,00"]))
    pages = [(f"{SITE}/tablet/a", "tablets", html, T0, T0), (f"{SITE}/tablet/b", "tablets", "<h1>y</h1>", T0, T0), (None, None, None, T0, T0)]
    got = I.parse_prices(spark.createDataFrame(pages, SCHEMAS["product_pages"])).orderBy("pos").collect()
    assert [(r["pos"], r["price"]) for r in got] == [(1, Decimal("1299.90")), (2, None), (3, Decimal("0.00"))]


def test_category_conflicts_count_distinct_pages(spark):
    # Pages made up for the test: product "a" belongs to tablets and was found twice under audio.
    html = "<h1>x</h1>" + _card("R$ 10,00")
    later = T0 + dt.timedelta(days=1)
    pages = [(f"{SITE}/tablet/a", c, html, t, t) for c, t in [("audio", later), ("audio", T0), ("audio", T0), ("tablets", T0)]]
    products = [(1, "a", "A", "tablets", None, None, T0, T0), (2, "b", "B", "audio", None, None, T0, T0)]
    got = I.product_category_conflicts(spark.createDataFrame(pages, SCHEMAS["product_pages"]), spark.createDataFrame(products, SCHEMAS["products"]))
    assert list(map(tuple, got.collect())) == [("a", "tablets", "audio", 2, T0)]


def test_links_come_from_the_first_pages_of_mapped_categories(spark):
    # Result pages made up for the test.
    page = lambda *links: "".join(f'<div data-testid="product-card"><a href="/t/{x}">{x}</a></div>' for x in links)
    rows = [("tablets", 2, page("c", "a"), T0), ("tablets", 1, page("a", "b"), T0), ("tablets", 3, page("d"), T0), ("unmapped", 1, page("e"), T0)]
    listing = spark.createDataFrame(rows, SCHEMAS["listing_pages"])
    got = I.discover_product_links(listing, spark.createDataFrame([("tablets", "tablet")], SCHEMAS["category_map"])).orderBy("rank").collect()
    assert list(map(tuple, got)) == [("tablets", n, f"{SITE}/t/{x}") for n, x in enumerate("abc", 1)]


def test_without_deals_the_old_deal_table_stays(spark):
    old = spark.createDataFrame([(7, 1, "A", "s", Decimal("60"), Decimal("100"), -40.0, True, T0)], SCHEMAS["anomalies"])
    assert X.replace_anomalies(spark, old, empty_table(spark, "anomalies")).collect() == old.collect()


def test_detected_deals_are_a_few_cheap_offers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    deals = detect.run_detect_anomalies(spark, folder)
    rows = X.enriched_history(read_table(spark, folder, "price_history"), read_table(spark, folder, "products"))
    per_category = dict(rows.groupBy("category").count().collect())
    found = deals.select("id", "discount_pct", "price", "avg_price").join(rows.select("id", "category", "price", "avg_price"), ["id", "price", "avg_price"]).collect()
    assert len(found) == deals.count() > 0 and all(r["discount_pct"] < X.DEAL_THRESHOLD_PCT for r in found)
    for category, n in per_category.items():
        assert sum(r["category"] == category for r in found) <= -(-n // 20)


def test_deals_and_best_offers_both_get_a_forecast(spark):
    # Made up for the test: a deal on product 1, whose market has moved since, and a good offer in a category without deals.
    sixty, ninety, hundred = map(Decimal, ("60.00", "90.00", "100.00"))
    products = spark.createDataFrame([(n, f"s{n}", "P", "tablets" if n == 1 else "audio", "https://x/p", None, T0, T0) for n in (1, 2, 3)], SCHEMAS["products"])
    deals = spark.createDataFrame([(7, 1, "P", "s", sixty, ninety, -33.3, False, T0)], SCHEMAS["anomalies"])
    history = [(n, n, "s", low, hundred, low, hundred, 2, T0) for n, low in ((1, sixty), (2, sixty), (3, hundred))]
    channels = spark.createDataFrame([("canal", 1, None, ["tablets", "audio"])], SCHEMAS["channels"])
    outlook = spark.createDataFrame([(n, 30, 80.0) for n in (1, 2, 3)], "product_id BIGINT, future_days INT, last_price DOUBLE")
    store = alerting.AlertStore(spark)
    alerting.alert_cycle(spark, deals, products, spark.createDataFrame(history, SCHEMAS["price_history"]), channels, store, "c", outlook=outlook)
    got = store.cards.latest().select("product_id", "anomaly_id", "base_price", "change_30d", "trend").collect()
    assert sorted(map(tuple, got)) == [(1, 7, ninety, -11.1, "falling"), (2, None, hundred, -20.0, "falling")]


def test_pages_fetched_at_once_are_decided_by_the_smallest_html(spark):
    # Pages made up for the test: the smallest html of "a" has no title, so the next one counts; "b" has an earlier page.
    def page(slug, price, lead, fetched=T0):
        return f"{SITE}/tablet/{slug}", "tablets", f"{lead}<h1>x</h1>" + _card(f"R$ {price},00"), T0, fetched

    later = T0 + dt.timedelta(hours=1)
    pages = [page("a", 30, "<i>3</i>"), page("a", 20, "<i>2</i>"), page("a", 20, "<i>2</i>"), page("b", 50, "<i>1</i>", later), page("b", 60, "<i>9</i>"),
             (f"{SITE}/tablet/a", "tablets", "<i>1</i>" + _card("R$ 10,00"), T0, T0)]
    got = I.market_stats(spark.createDataFrame(pages, SCHEMAS["product_pages"])).orderBy("slug").collect()
    assert [(r["slug"], r["avg_price"], r["num_stores"]) for r in got] == [("a", Decimal("20.00"), 1), ("b", Decimal("60.00"), 1)]
    assert I.dedupe_offers(spark.createDataFrame(pages[1:3], SCHEMAS["product_pages"])).count() == 1
