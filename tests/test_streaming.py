"""Streaming jobs equal their batch versions over several micro-batches, a restart and a replay."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vitrine.operators import history as H
from vitrine.operators import ingest as I
from vitrine.streaming import jobs as S
from vitrine.sources.tables import read_table


def _land(df, folder: str, order: str, parts: int) -> list:
    """Split ``df`` by ``order`` into ``parts`` files written one by one (arrival order)."""
    rows = df.orderBy(order).collect()
    size = -(-len(rows) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    return chunks


def _write_chunk(spark, chunk, schema, folder, i):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def test_stream_market_stats_equals_batch(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    pages = read_table(spark, sf001, "product_pages")
    landing = f"{tmp}/pages"
    for i, chunk in enumerate(_land(pages, landing, "fetched_at", 3)):
        _write_chunk(spark, chunk, pages.schema, landing, i)
    stream = S.table_stream(spark, f"{landing}/*", "product_pages", max_files=1)
    S._run(S.stream_market_stats(stream, f"{tmp}/stats", f"{tmp}/ckpt"))
    # a restart with nothing new changes nothing
    S._run(S.stream_market_stats(S.table_stream(spark, f"{landing}/*", "product_pages", max_files=1), f"{tmp}/stats", f"{tmp}/ckpt"))
    got = sorted(tuple(r) for r in S.emitted_stats(spark, f"{tmp}/stats").collect())
    want = sorted(tuple(r) for r in I.market_stats(pages).collect())
    assert got == want


def test_stream_offer_counts_equal_collection_summary(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    history = read_table(spark, sf001, "price_history")
    landing = f"{tmp}/history"
    chunks = _land(history, landing, "id", 3)
    for i, chunk in enumerate(chunks[:2]):
        _write_chunk(spark, chunk, history.schema, landing, i)
    for q in S.stream_offer_counts(S.table_stream(spark, f"{landing}/*", "price_history", max_files=1), f"{tmp}/counts"):
        S._run(q)
    _write_chunk(spark, chunks[2], history.schema, landing, 2)
    _write_chunk(spark, chunks[0], history.schema, landing, 3)          # the first file arrives again
    for q in S.stream_offer_counts(S.table_stream(spark, f"{landing}/*", "price_history", max_files=1), f"{tmp}/counts"):
        S._run(q)
    got = sorted(tuple(r) for r in S.offer_counts(spark, f"{tmp}/counts").collect())
    want = sorted(tuple(r) for r in H.collection_summary(history).select("run_start", "snapshots", "offers").collect())
    assert got == want


def test_stream_alerts_announce_each_deal_once(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    anomalies = read_table(spark, sf001, "anomalies")
    products, history, channels = (read_table(spark, sf001, n) for n in ("products", "price_history", "channels"))
    landing = f"{tmp}/deals"
    for i, chunk in enumerate(_land(anomalies, landing, "id", 3)):
        _write_chunk(spark, chunk, anomalies.schema, landing, i)
    from vitrine.plans.alerting import AlertStore

    store = AlertStore(spark, f"{tmp}/alerts")
    S._run(S.stream_alerts(S.table_stream(spark, f"{landing}/*", "anomalies", max_files=1), products, history, channels, store, f"{tmp}/ckpt"))
    sent = store.outbox().select(F.explode("sent_ids").alias("id"))
    assert sent.count() == sent.distinct().count() > 0
    pending_before = anomalies.filter(~F.col("notified")).select("id")
    assert sent.join(pending_before, "id", "left_anti").count() == 0


def test_replayed_alert_cycle_sends_nothing_more(spark, sf001):
    from vitrine.plans.alerting import AlertStore

    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    anomalies = read_table(spark, sf001, "anomalies")
    products, history, channels = (read_table(spark, sf001, n) for n in ("products", "price_history", "channels"))
    _write_chunk(spark, anomalies.collect(), anomalies.schema, f"{tmp}/deals", 0)
    store, sent = AlertStore(spark, f"{tmp}/alerts"), []
    for checkpoint in ("first", "lost"):  # without its checkpoint the stream runs the same batch again
        deals = S.table_stream(spark, f"{tmp}/deals/*", "anomalies", max_files=1)
        S._run(S.stream_alerts(deals, products, history, channels, store, f"{tmp}/{checkpoint}"))
        sent.append(sorted(map(str, store.outbox().collect())))
    assert sent[0] == sent[1] != []


def test_stream_scoring_of_the_training_history_gives_the_batch_deals(spark, sf001):
    from vitrine.operators.features import deal_table, filter_deals
    from vitrine.plans import detect as DT

    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    history, products = read_table(spark, sf001, "price_history"), read_table(spark, sf001, "products")
    models = DT.ModelStore(spark, f"{tmp}/models")
    batch = deal_table(filter_deals(DT.detect(history, products, models)), products)
    landing = f"{tmp}/history"
    for i, chunk in enumerate(_land(history, landing, "id", 3)):
        _write_chunk(spark, chunk, history.schema, landing, i)
    stream = S.table_stream(spark, f"{landing}/*", "price_history", max_files=1)
    S._run(S.stream_score_offers(stream, products, models, f"{tmp}/deals", f"{tmp}/ckpt"))
    got = sorted(r["id"] for r in spark.read.parquet(f"{tmp}/deals").collect())
    want = sorted(r["id"] for r in batch.collect())
    assert got == want and len(got) > 0


def test_monitoring_cycle_runs_every_step(spark, data_dir):
    from vitrine.plans import cycle
    from vitrine.sources.versions import VersionedTable

    base = tempfile.mkdtemp(prefix="vitrine-cycle-") + "/run"
    names = ["product_pages", "listing_pages", "category_map", "products", "price_history", "anomalies", "channels"]
    tables = {n: read_table(spark, f"{data_dir}/sf0.001", n) for n in names}
    steps = {r["step"]: r["rows"] for r in cycle.monitoring_cycle(spark, tables, base).collect()}
    assert set(steps) == {"offers_appended", "pages_quarantined", "links_to_fetch", "deals", "models_trained",
                          "alert_cards", "alert_messages", "digest_messages"}
    assert steps["offers_appended"] > 0 and steps["deals"] > 0 and steps["digest_messages"] > 0
    # the deal table itself carries the flags of the deals just sent
    assert VersionedTable(spark, f"{base}/anomalies").latest().filter("notified").count() > 0


def test_a_backlog_of_many_files_is_one_micro_batch(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="vitrine-stream-")
    read_table(spark, sf001, "price_history").repartition(6).write.parquet(f"{tmp}/history")
    batches = []
    stream = S.table_stream(spark, f"{tmp}/history", "price_history")
    S._run(stream.writeStream.foreachBatch(lambda batch, n: batches.append(batch.count())).option(
        "checkpointLocation", f"{tmp}/ckpt").trigger(availableNow=True).start())
    assert batches == [read_table(spark, sf001, "price_history").count()]


def test_replayed_counts_stay_and_late_copies_count_once(spark):
    sink = tempfile.mkdtemp(prefix="vitrine-counts-")
    rows = lambda *ids: spark.createDataFrame([(dt.datetime(2026, 6, day), i) for day, i in ids], "run_start TIMESTAMP_NTZ, id BIGINT")
    parts = [rows((1, 1), (1, 2), (2, 3)), rows((2, 3), (2, 4), (1, 2), (1, 5))]
    for n in (0, 1, 1, 0):
        S.count_batch(parts[n], n, sink)
    counts = spark.read.parquet(f"{sink}/counts").groupBy("run_start").agg(F.sum("n")).collect()
    assert sorted((r[0].day, r[1]) for r in counts) == [(1, 3), (2, 2)]
