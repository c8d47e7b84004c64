"""The page-reading helper on broken and tricky markup (all pages here are made up for the test)."""

from __future__ import annotations

from vitrine.sources.html import listing_links, product_page


def test_unclosed_and_mismatched_tags_do_not_lose_cards():
    page = ('<html><body><h1>T&iacute;tulo &amp; mais</h1><div class="OfferCardMin_OfferCardWrapper__a">'
            '<img alt="Loja &quot;A&quot;"><p>R$ 10,00</div></span>'
            '<div class="OfferCardMin_OfferCardWrapper__a"><p>R$ 20,00<p>outra</div>')
    got = product_page(page)
    assert got["title"] == "Título & mais"
    assert [c["alt"] for c in got["cards"]] == ['Loja "A"', None]
    assert "R$ 10,00" in got["cards"][0]["text"] and "R$ 20,00" in got["cards"][1]["text"]


def test_script_text_is_not_card_text_and_nested_cards_both_count():
    page = ('<h1>x</h1><div class="OfferCardMin_OfferCardWrapper__outer"><script>var p = "R$ 1,00";</script>'
            '<div class="OfferCardMin_OfferCardWrapper__inner"><img alt="B"><p>R$ 5,00</p></div></div>')
    got = product_page(page)
    assert len(got["cards"]) == 2
    assert "R$ 1,00" not in got["cards"][0]["text"] and "R$ 5,00" in got["cards"][0]["text"]
    assert got["cards"][0]["alt"] == "B" and got["cards"][1]["alt"] == "B"


def test_thumbnail_rules():
    assert product_page('<div class="swiper"><img src="a.jpg"></div>')["thumbnail"] == "a.jpg"
    assert product_page('<div class="swiper-slide"><img src="a.jpg"></div>')["thumbnail"] == ""
    assert product_page('<div class="x gallery-main"><p><img></p></div>')["thumbnail"] == ""
    assert product_page('<img src="out.jpg"><div class="Hero"><img src="in.jpg"></div>')["thumbnail"] == "in.jpg"
    assert product_page(None) == {"has_h1": False, "title": None, "thumbnail": "", "cards": []}


def test_listing_link_is_the_first_anchor_with_an_href():
    html = ('<div data-testid="product-card"><a name="x">no href</a><a href="">empty</a><a href="/t/b">b</a></div>'
            '<div data-testid="other"><a href="/t/c">c</a></div>')
    assert listing_links(html) == [{"pos": 1, "href": ""}]
