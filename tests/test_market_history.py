"""Market and history queries against their reference SQL, on regular and on messy tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from vitrine.operators import history as H
from vitrine.operators import market as M

CASES = [
    ("compare_stores", M.run_compare_stores, M.COMPARE_STORES_SQL),
    ("compare_summary", M.run_compare_summary, M.COMPARE_SUMMARY_SQL),
    ("current_market", M.run_current_market, M.CURRENT_MARKET_SQL),
    ("best_offers", M.run_best_offers, M.BEST_OFFERS_SQL),
    ("qualifying_offers", M.run_qualifying_offers, M.QUALIFYING_OFFERS_SQL),
    ("cheapest_prices", M.run_cheapest_prices, M.CHEAPEST_PRICES_SQL),
    ("price_lows", M.run_price_lows, M.PRICE_LOWS_SQL),
    ("store_vs_market", M.run_store_vs_market, M.STORE_VS_MARKET_SQL),
    ("price_drops", M.run_price_drops, M.PRICE_DROPS_SQL),
    ("store_reliability", M.run_store_reliability, M.STORE_RELIABILITY_SQL),
    ("store_price_leaders", M.run_store_price_leaders, M.STORE_PRICE_LEADERS_SQL),
    ("enriched_history", H.run_enriched_history, H.ENRICHED_HISTORY_SQL),
    ("system_stats", H.run_system_stats, H.SYSTEM_STATS_SQL),
    ("digest_counts", H.run_digest_counts, H.DIGEST_COUNTS_SQL),
    ("collection_summary", H.run_collection_summary, H.COLLECTION_SUMMARY_SQL),
    ("snapshot_changes", H.run_snapshot_changes, H.SNAPSHOT_CHANGES_SQL),
    ("snapshot_stats_check", H.run_snapshot_stats_check, H.SNAPSHOT_STATS_CHECK_SQL),
    ("late_snapshots", H.run_late_snapshots, H.LATE_SNAPSHOTS_SQL),
    ("dedupe_history", H.run_dedupe_history, H.DEDUPE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    n = assert_matches_sql(run(spark, root), sql, root)
    assert n > 0
