"""Page extraction and ingest: edge cases, an exact render-and-extract round trip, a brute-force
check of snapshot statistics over the stored pages, and replay safety of the batch ingest."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import parse_price, slug_from_url
from vitrine.operators import ingest as I
from vitrine.sources.html import listing_links, product_page
from vitrine.sources.tables import read_table

PAGE_SCHEMA = "url STRING, category STRING, html STRING, collected_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ"


def test_price_text_edge_cases(spark):
    rows = [("R$ 1.299,90",), ("R$ 1.299,90",), ("10x de R$ 129,99 ou R$ 1.299,90",), ("R$ 12,345",),
            ("R$ 1.299",), ("",), (None,), ("Indisponível",), ("R$ 0,00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t STRING").select(parse_price(F.col("t"))).collect()]
    assert got == [Decimal("1299.90"), Decimal("1299.90"), Decimal("129.99"), Decimal("12.34"), None, None, None,
                   None, Decimal("0.00")]


def test_slug_edge_cases(spark):
    rows = [("https://www.comparador.example/tablet/a/b?x=1",), ("https://www.comparador.example/tablet",),
            ("https://www.comparador.example/tablet/x" + "y" * 300,), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "u STRING").select(slug_from_url(F.col("u"))).collect()]
    assert got[0] == "a/b" and got[1] is None and len(got[2]) == 200 and got[3] is None


def test_smallest_pages_from_the_selectors():
    card = '<div data-testid="product-card"><a href="/tablet/tab-11?src=list">Tab 11</a></div>'
    assert listing_links(card) == [{"pos": 1, "href": "/tablet/tab-11?src=list"}]
    page = ('<h1> Tab 11 </h1><div class="Hero_x"><img src="https://img.example/1.jpg"></div>'
            '<div class="OfferCardMin_OfferCardWrapper__a"><img alt="Loja A"><b>R$ 1.299,90</b></div>'
            '<div class="OfferCardMin_OfferCardWrapper__a"><b>R$&nbsp;1.100,10</b></div>')
    got = product_page(page)
    assert got["title"] == "Tab 11" and got["thumbnail"] == "https://img.example/1.jpg"
    assert [(c["pos"], c["alt"]) for c in got["cards"]] == [(1, "Loja A"), (2, None)]
    assert " " in got["cards"][1]["text"]


# Made-up offers rendered into product pages for the round trip.
OFFERS = [
    ("Loja A", "1299.90", "normal"), ("Loja B", "1100.10", "nbsp"), ("Loja A", "1299.90", "normal"),
    ("", "999.00", "noalt"), ("Loja C", "15.00", "instalment"), ("Loja D", "0.00", "zero"),
    ("Loja E", None, "unavailable"), ("Loja F", "2500.00", "nested"),
]


def _money(v: str) -> str:
    whole, cents = v.split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return ".".join(groups) + "," + cents


def _card(store, price, kind) -> str:
    img = '<img src="logo.png">' if kind == "noalt" else f'<div class="Store"><img alt="{store}"></div>'
    if kind == "unavailable":
        body = "<p>Indisponível</p>"
    elif kind == "nbsp":
        body = f"<p>R$&nbsp;{_money(price)}</p>"
    elif kind == "instalment":
        body = f"<span>10x de R$ {_money(price)}</span><p>R$ {_money(str(Decimal(price) * 10))}</p>"
    elif kind == "nested":
        body = f"<div><section><p>R$ <b>{_money(price)}</b></p></section></div>"
    else:
        body = f"<p>R$ {_money(price)}</p>"
    return f'<div class="OfferCardMin_OfferCardWrapper__k x">{img}{body}</div>'


def test_render_and_extract_round_trip(spark):
    html = ("<html><body><h1>\n\t Produto Teste  </h1><div class='gallery'><p><img src='g.webp'></p></div>"
            + "".join(_card(*o) for o in OFFERS) + "</body></html>")
    t0 = dt.datetime(2026, 11, 29, 6)
    pages = spark.createDataFrame(
        [("https://www.comparador.example/tablet/produto-teste-1?ref=x", "tablets", html, t0, t0),
         ("https://www.comparador.example/tablet", "tablets", html, t0, t0)], PAGE_SCHEMA)
    products = I.extract_products(pages).collect()
    assert len(products) == 1
    assert products[0]["slug"] == "produto-teste-1" and products[0]["title"] == "Produto Teste".strip()
    assert products[0]["thumbnail"] == "g.webp"
    offers = [(r["pos"], r["store_name"], r["price"]) for r in I.extract_offers(pages).orderBy("pos").collect()]
    assert offers == [(1, "Loja A", Decimal("1299.90")), (2, "Loja B", Decimal("1100.10")), (3, "Loja A", Decimal("1299.90")),
                      (4, "Desconhecida", Decimal("999.00")), (5, "Loja C", Decimal("15.00")), (8, "Loja F", Decimal("2500.00"))]
    stats = I.market_stats(pages).first()
    kept = [Decimal("1299.90"), Decimal("1100.10"), Decimal("999.00"), Decimal("15.00"), Decimal("2500.00")]
    mean = (sum(kept) / len(kept)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert (stats["avg_price"], stats["min_price"], stats["max_price"], stats["num_stores"]) == (mean, min(kept), max(kept), 5)


def test_snapshot_statistics_match_brute_force(spark, sf001):
    pages = read_table(spark, sf001, "product_pages")
    got = {(r["slug"], r["collected_at"]): r for r in I.market_stats(pages).collect()}
    pattern = re.compile(r"R\$\s*([\d.]+,\d{2})")
    best = {}
    for r in pages.collect():
        m = re.search(r"comparador\.example/[^/]+/([^?]+)", r["url"])
        if not m:
            continue
        page = product_page(r["html"])
        offers = []
        for c in page["cards"]:
            found = pattern.search(c["text"])
            if not found:
                continue
            price = Decimal(found.group(1).replace(".", "").replace(",", "."))
            if price > 0:
                offers.append((c["alt"][:200] if c["alt"] else "Desconhecida", price))
        if not page["has_h1"] or not offers:
            continue
        key = (m.group(1)[:200], r["collected_at"])
        rank = (r["fetched_at"], r["html"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, list(dict.fromkeys(offers)))
    assert set(got) == set(best)
    for key, (_rank, offers) in best.items():
        prices = [p for _s, p in offers]
        mean = (sum(prices) / len(prices)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        row = got[key]
        assert (row["avg_price"], row["min_price"], row["max_price"], row["num_stores"]) == (mean, min(prices), max(prices), len(prices))


def test_links_are_cleaned_in_first_seen_order(spark):
    # A result page made up for the test, with an advert link and a card without a link.
    t0 = dt.datetime(2026, 11, 27)
    html = ('<div data-testid="product-card"><a href="/t/a?x=1">a</a></div>'
            '<div data-testid="product-card"><span>no link</span></div>'
            '<div data-testid="product-card"><a href="/t/a?x=2">a again</a></div>'
            '<div data-testid="product-card"><a href="/t/b?next=/lead">advert</a></div>'
            '<div data-testid="product-card"><a>none</a><a href="https://www.comparador.example/t/c">c</a></div>')
    pages = spark.createDataFrame([("tablets", 1, html, t0)], "category STRING, page INT, html STRING, collected_at TIMESTAMP_NTZ")
    links = I.extract_listing_links(pages).orderBy("pos").collect()
    assert [r["pos"] for r in links] == [1, 3, 4, 5]
    got = [(r["rank"], r["url"]) for r in I.normalize_links(I.extract_listing_links(pages)).orderBy("rank").collect()]
    assert got == [(1, "https://www.comparador.example/t/a"), (2, "https://www.comparador.example/t/c")]


def test_search_frontier_skips_unmapped_and_trims(spark):
    cmap = spark.createDataFrame([("tablets", "tablet android  128gb")], "category STRING, query STRING")
    rows = I.search_frontier(cmap, [" tablets ", "consoles"], 2).orderBy("page").collect()
    assert [r["url"] for r in rows] == [
        "https://www.comparador.example/search?q=tablet+android++128gb&page=1",
        "https://www.comparador.example/search?q=tablet+android++128gb&page=2",
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frontier_and_slugs_match_reference_sql(spark, request, folder):
    from tests.oracle import assert_matches_sql

    root = request.getfixturevalue(folder)
    assert assert_matches_sql(I.run_search_frontier(spark, root), I.SEARCH_FRONTIER_SQL, root) > 0
    assert assert_matches_sql(I.run_product_slugs(spark, root), I.PRODUCT_SLUGS_SQL, root) > 0


def test_first_card_of_each_store_and_price_pair_stays(spark):
    # A product page made up for the test: store A twice at 100, once at 90, store B at 110.
    t0 = dt.datetime(2026, 11, 29, 6)
    cards = "".join(
        f'<div class="OfferCardMin_OfferCardWrapper__a"><img alt="{s}"><p>R$ {p}</p></div>'
        for s, p in [("A", "100,00"), ("A", "100,00"), ("A", "90,00"), ("B", "110,00")]
    )
    url = "https://www.comparador.example/tablet/par-1"
    pages = spark.createDataFrame([(url, "tablets", f"<h1>P</h1>{cards}", t0, t0)] * 2, PAGE_SCHEMA)
    offers = sorted((r["pos"], r["store_name"], r["price"]) for r in I.dedupe_offers(pages).collect())
    assert offers == [(1, "A", Decimal("100.00")), (3, "A", Decimal("90.00")), (4, "B", Decimal("110.00"))]
    row = I.market_stats(pages).first()
    assert (row["avg_price"], row["min_price"], row["max_price"], row["num_stores"]) == (
        Decimal("100.00"), Decimal("90.00"), Decimal("110.00"), 3)
