"""Typed scans with quarantine against their reference SQL, and each rule on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_matches_sql
from vitrine.sources import scan as SC
from vitrine.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(SC.run_scan_tables(spark, root), SC.SCAN_TABLES_SQL, root)


def test_each_rule(spark, tmp_path):
    # Rows made up for the test, each breaking one rule.
    t = dt.datetime(2026, 1, 1)
    products = spark.createDataFrame([
        (1, "a", "A", "tablets", None, None, t, t), (2, "a", "A2", "tablets", None, None, t, t),
        (None, "b", "B", "tablets", None, None, t, t), (3, None, "C", "tablets", None, None, t, t),
        (4, "d", "D", "tablets", None, None, t, t), (4, "d", "D", "tablets", None, None, t, t),
        (5, "e", "E", "tablets", None, None, t, t), (5, "e", "E changed", "tablets", None, None, t, t),
    ], SCHEMAS["products"])
    history = spark.createDataFrame([
        (10, 1, "s", Decimal("1.00"), None, None, None, 1, t), (11, 1, "s", Decimal("0.00"), None, None, None, 1, t),
        (12, 99, "s", Decimal("1.00"), None, None, None, 1, t), (13, None, "s", Decimal("1.00"), None, None, None, 1, t),
    ], SCHEMAS["price_history"])
    anomalies = spark.createDataFrame([], SCHEMAS["anomalies"])
    SC.split_tables(SC.scan_tables(products, history, anomalies), str(tmp_path))
    got = {(r["table_name"], r["id"], r["reason"]) for r in SC.rejected_rows(spark, str(tmp_path)).collect()}
    assert got == {
        ("products", 2, "duplicate_slug"), ("products", None, "null_key"), ("products", 3, "null_required"),
        ("products", 5, "duplicate_id"), ("price_history", 11, "bad_price"), ("price_history", 12, "unknown_product"),
        ("price_history", 13, "null_required"),
    }
    for name, table in (("products", products), ("price_history", history), ("anomalies", anomalies)):
        accepted, rejected = (spark.read.schema(table.schema).parquet(f"{tmp_path}/{part}/{name}.parquet") for part in ("accepted", "quarantine"))
        together = sorted(map(str, accepted.union(rejected).collect()))
        assert together == sorted(map(str, table.distinct().collect()))
