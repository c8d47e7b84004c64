"""Reading fetched HTML pages.

Pages nest and can be broken, so regexes are not enough: a small tree is built with the standard
library's ``html.parser`` (end tags close the most recent open element of that name, unknown end
tags are ignored, void elements never open). The helpers return raw strings only (card text, image
``alt``, link ``href``); prices, slugs and store names are derived from them by JVM-side column
expressions. They run as Arrow-batched pandas UDFs that receive only the ``html`` column, so the
other page columns never leave the JVM.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements whose text is not page text.
NON_TEXT_TAGS = frozenset({"script", "style", "template"})

LISTING_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType()),
]))
CARD_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("alt", T.StringType()),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("has_h1", T.BooleanType()), T.StructField("title", T.StringType()),
    T.StructField("thumbnail", T.StringType()), T.StructField("cards", T.ArrayType(CARD_SCHEMA)),
])
CARD_MARKER = "OfferCardMin_OfferCardWrapper"
CARD_TESTID = "product-card"


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """This element and every descendant element, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def text(self) -> str:
        """Concatenated text of all descendants, skipping script, style and template content."""
        out, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in NON_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def first(self, pred):
        """First descendant element (not this one) satisfying ``pred``, or None."""
        it = self.iter()
        next(it)
        for node in it:
            if pred(node):
                return node
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_tree(html: str | None) -> Node:
    """Element tree of a page; broken markup never raises."""
    builder = _Builder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


def _is_card(node: Node) -> bool:
    return node.attrs.get("data-testid") == CARD_TESTID


def _is_offer(node: Node) -> bool:
    return CARD_MARKER in node.attrs.get("class", "")


def _is_gallery(node: Node) -> bool:
    cls = node.attrs.get("class", "")
    return "Hero" in cls or "gallery" in cls or "swiper" in cls.split()


def listing_links(html: str | None) -> list[dict]:
    """Every product card of a result page in document order, with the href of its first link."""
    out = []
    cards = [n for n in parse_tree(html).iter() if _is_card(n)]
    for pos, card in enumerate(cards, start=1):
        link = card.first(lambda n: n.tag == "a" and "href" in n.attrs)
        out.append({"pos": pos, "href": None if link is None else link.attrs["href"]})
    return out


def _thumbnail(root: Node) -> str:
    inside: set[int] = set()
    for node in root.iter():
        if _is_gallery(node):
            for d in node.iter():
                if d is not node:
                    inside.add(id(d))
    for node in root.iter():
        if node.tag == "img" and id(node) in inside:
            return node.attrs.get("src", "")
    return ""


def product_page(html: str | None) -> dict:
    """Title, thumbnail and raw offer cards (text and first image ``alt``) of a product page."""
    root = parse_tree(html)
    h1 = root.first(lambda n: n.tag == "h1")
    cards = []
    for pos, card in enumerate((n for n in root.iter() if _is_offer(n)), start=1):
        img = card.first(lambda n: n.tag == "img")
        cards.append({"pos": pos, "text": card.text(), "alt": None if img is None else img.attrs.get("alt")})
    return {
        "has_h1": h1 is not None,
        "title": None if h1 is None else h1.text().strip(),
        "thumbnail": _thumbnail(root),
        "cards": cards,
    }


@pandas_udf(LISTING_SCHEMA)
def _listing_udf(html: pd.Series) -> pd.Series:
    return html.map(listing_links)


@pandas_udf(PRODUCT_SCHEMA)
def _product_udf(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([product_page(h) for h in html], columns=["has_h1", "title", "thumbnail", "cards"])


def listing_cards(html: Column) -> Column:
    """Column of ``array<struct<pos, href>>``: the product cards of a result page."""
    return _listing_udf(html)


def product_fields(html: Column) -> Column:
    """Column of ``struct<has_h1, title, thumbnail, cards>``: the raw fields of a product page.

    Marked non-deterministic, so a filter on the result is never pushed below it and each page is parsed once.
    """
    return _product_udf.asNondeterministic()(html)
