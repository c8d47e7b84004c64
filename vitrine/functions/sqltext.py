"""Fragments for the reference SQL that states, in plain SQL over the stored tables, what some
queries return. The statements are written for DuckDB and are used to test the DataFrame plans."""

from __future__ import annotations


def cents_sql(col: str) -> str:
    """A DECIMAL(12,2) column as whole cents."""
    return f"CAST({col} * 100 AS BIGINT)"


def pct_half_away_sql(num_cents: str, den_cents: str, digits: int) -> str:
    """``num / den × 100`` rounded to ``digits`` decimals, halves away from zero; NULL unless den > 0."""
    scale = 10 ** digits
    return (
        f"CASE WHEN ({den_cents}) > 0 THEN sign({num_cents}) * "
        f"floor((2 * abs({num_cents}) * {100 * scale} + ({den_cents})) / (2 * ({den_cents}))) / {float(scale)} END"
    )


def gap_pct_sql(price: str, mean: str, digits: int = 1) -> str:
    """Percent gap of ``price`` to ``mean``, exact, rounded half away from zero."""
    return pct_half_away_sql(f"({cents_sql(price)} - {cents_sql(mean)})", cents_sql(mean), digits)


def mean_half_up_sql(sum_cents: str, n: str) -> str:
    """Exact mean in cents rounded half-up, as DECIMAL(12,2)."""
    return f"CAST(CAST(floor((2 * ({sum_cents}) + ({n})) / (2 * ({n}))) AS BIGINT) / 100 AS DECIMAL(12,2))"
