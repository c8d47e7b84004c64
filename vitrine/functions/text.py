"""String expressions used when reading pages and configuration."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Site host of the comparison site whose pages are ingested.
DEFAULT_HOST = "comparador.example"
#: Scheme and host put in front of relative links.
DEFAULT_BASE_URL = "https://www.comparador.example"
#: Store name used when an offer card shows no store logo text.
UNKNOWN_STORE = "Desconhecida"
#: Longest stored slug and store name.
MAX_KEY_CHARS = 200

# Unicode white space at either end (spaces, tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# First 'R$' amount: digits and dots, a comma and two digits, after optional Unicode white space.
PRICE_PATTERN = r"(?U)R\$\s*([0-9.]+,[0-9]{2})"


def strip_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_price(text: Column) -> Column:
    """The first ``R$`` amount in ``text`` as DECIMAL(12,2), or NULL when there is none.

    ``R$ 1.299,90`` gives 1299.90, ``R$ 12,345`` gives 12.34, ``R$ 1.299`` gives NULL, and in
    ``10x de R$ 129,99 ou R$ 1.299,90`` the instalment 129.99 wins because it comes first.
    """
    raw = F.regexp_extract(text, PRICE_PATTERN, 1)
    number = F.translate(raw, ",.", ".")
    return F.when(raw != "", number.try_cast("decimal(12,2)"))


def slug_pattern(host: str = DEFAULT_HOST) -> str:
    """Regex whose first group is the slug: the path after the host and its first segment."""
    return re.escape(host) + r"/[^/?]+/([^?]+)"


def slug_from_url(url: Column, host: str = DEFAULT_HOST) -> Column:
    """Path after ``<host>/<segment>/`` up to the first ``?``, first 200 characters, else NULL."""
    found = F.regexp_extract(url, slug_pattern(host), 1)
    return F.when(found != "", F.substring(found, 1, MAX_KEY_CHARS))


def absolute_link(href: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Prefix the site address to links not starting with ``http`` and cut at the first ``?``."""
    full = F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base_url), href))
    return F.substring_index(full, "?", 1)
