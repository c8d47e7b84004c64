"""Money arithmetic as column expressions.

Prices are DECIMAL(12,2). Means and percentages that must round exactly are computed in integer
cents, so no binary-float tie ever decides a cent: a double like 2.675 would otherwise round
differently in different engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def cents(c: Column) -> Column:
    """A DECIMAL(12,2) amount as a whole number of cents."""
    return (c * 100).cast("long")


def money_from_cents(c: Column) -> Column:
    """A whole number of cents back as DECIMAL(12,2), exactly."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded to a whole number, halves upwards; ``den`` must be positive."""
    return F.floor((num * 2 + den) / (den * 2)).cast("long")


def mean_half_up(sum_cents: Column, n: Column) -> Column:
    """Exact mean of ``n`` amounts summing to ``sum_cents``, rounded half-up to the cent."""
    return money_from_cents(half_up_div(sum_cents, n))


def pct_half_away(num_cents: Column, den_cents: Column, digits: int) -> Column:
    """``num / den × 100`` rounded to ``digits`` decimals, halves away from zero, as a double.

    NULL when the denominator is NULL or not positive.
    """
    scale = 10 ** digits
    scaled = F.abs(num_cents) * (100 * scale)
    q = F.floor((scaled * 2 + den_cents) / (den_cents * 2))
    value = F.signum(num_cents) * q / F.lit(float(scale))
    return F.when(den_cents > 0, value)


def gap_pct(price: Column, mean: Column, digits: int = 1) -> Column:
    """Percent gap of ``price`` to ``mean``, exact and rounded half away from zero."""
    return pct_half_away(cents(price) - cents(mean), cents(mean), digits)


def brl(c: Column) -> Column:
    """Format an amount the Brazilian way: ``1234567.5`` becomes ``R$ 1.234.567,50``."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(c, 2), ",.", ".,"))


def percent_text(c: Column) -> Column:
    """A percentage with one decimal digit and a point, then ``%``: ``-25.3%``."""
    return F.format_string("%.1f%%", F.round(c, 1))
