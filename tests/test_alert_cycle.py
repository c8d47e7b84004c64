"""Alert cycles with their writes: idempotent outbox, best-deal-only marking, batching."""

from __future__ import annotations

import datetime as dt
import json

from tests.oracle import assert_matches_sql
from vitrine.plans import alerting as AL
from vitrine.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 27, 23, 30)


def _tables(spark, deals, n_products=1, category="tablets"):
    # Catalogue, deals and the channel (with its role id) are made up for the test.
    products = spark.createDataFrame(
        [(i, f"slug-{i}", f"Produto {i}", category, f"https://x/{i}", "", T0, T0) for i in range(1, n_products + 1)],
        SCHEMAS["products"])
    anomalies = spark.createDataFrame(
        [(aid, pid, f"Produto {pid}", "Loja", price, avg, d, False, T0) for aid, pid, price, avg, d in deals],
        SCHEMAS["anomalies"])
    history = spark.createDataFrame([], SCHEMAS["price_history"])
    channels = spark.createDataFrame([("canal", 1, "42", [" tablets ", ""])], SCHEMAS["channels"])
    return anomalies, products, history, channels


def test_best_deal_first_then_next_best(spark):
    from decimal import Decimal as D
    anomalies, products, history, channels = _tables(spark, [(1, 1, D("65.00"), D("100.00"), -35.0), (2, 1, D("85.00"), D("100.00"), -15.0)])
    store = AL.AlertStore(spark)
    cards, outbox, deals = AL.alert_cycle(spark, anomalies, products, history, channels, store, cycle="c1")
    assert [r["anomaly_id"] for r in cards.collect()] == [1]
    flags = {r["id"]: r["notified"] for r in deals.collect()}
    assert flags == {1: True, 2: False}
    cards2, _o, deals2 = AL.alert_cycle(spark, deals, products, history, channels, store, cycle="c2")
    assert [r["anomaly_id"] for r in cards2.collect()] == [2]
    assert {r["id"]: r["notified"] for r in deals2.collect()} == {1: True, 2: True}


def test_repeating_a_cycle_adds_nothing(spark):
    from decimal import Decimal as D
    anomalies, products, history, channels = _tables(spark, [(1, 1, D("65.00"), D("100.00"), -35.0)])
    store = AL.AlertStore(spark)
    AL.alert_cycle(spark, anomalies, products, history, channels, store, cycle="c1")
    AL.alert_cycle(spark, anomalies, products, history, channels, store, cycle="c1")
    assert store.outbox().count() == 1
    assert store.log().count() == 1
    payload = json.loads(store.outbox().first()["payload"])
    assert payload["username"] == "vitrine" and payload["content"] == "<@&42>"
    assert payload["embeds"][0]["fields"][0]["value"] == "R$ 65,00"
