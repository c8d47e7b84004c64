"""Structured Streaming versions of ingest, snapshot statistics, run counts, alerts and scoring.

Each job reads a table as a file stream with a fixed schema and keeps its progress in a
checkpoint. Jobs that write tables do it in ``foreachBatch`` with writes keyed by the batch or by
natural keys, so a replayed micro-batch adds nothing and a restart resumes where it stopped.
Counting keeps the keys it has counted in a table, not in executor memory, and forgets none: rows
arriving days late still count in their own run.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.time import run_start
from vitrine.operators.features import deal_table, filter_deals
from vitrine.operators.history import DEFAULT_AS_OF
from vitrine.operators.ingest import market_stats
from vitrine.plans.alerting import OUTBOX_COLUMNS, AlertStore, alert_cycle
from vitrine.plans.collect import APPENDED_COLUMNS, IngestStore, collect_prices
from vitrine.plans.offers import BestOffers, catalogue_offers
from vitrine.plans.detect import ModelStore, detect, score_new_offers
from vitrine.session import run_dir
from vitrine.sources.tables import ANOMALY_COLUMNS, SCHEMAS, read_table
from vitrine.sources.versions import read_or_empty

STATS_SCHEMA = (
    "slug STRING, collected_at TIMESTAMP_NTZ, avg_price DECIMAL(12,2), min_price DECIMAL(12,2), "
    "max_price DECIMAL(12,2), num_stores INT"
)


def table_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream of table ``name`` from ``path`` (a folder of Parquet files or a glob), files in arrival order.

    A micro-batch takes all files that have arrived since the last one, or at most ``max_files`` of them. Every
    micro-batch has fixed costs, so a limit makes a long backlog of small files slow.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(path)


def stored_table_path(root: str, name: str) -> str:
    """Glob matching exactly the stored file of table ``name`` in ``root`` (streams need a glob)."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------------------------
# Ingest


def stream_collect(pages: DataFrame, products: DataFrame, history: DataFrame, store: IngestStore,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest each micro-batch of product pages (upsert catalogue, append history) as it arrives."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        collect_prices(batch.sparkSession, batch, products, history, store, batch_id).count()

    writer = pages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_offers(store: IngestStore, products: DataFrame) -> DataFrame:
    """All offers the ingest appended so far, with their slug and snapshot statistics."""
    slugs = store.products(products).select(F.col("id").alias("product_id"), "slug")
    return store.appended().join(slugs, "product_id").select(*APPENDED_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Snapshot statistics


def stream_market_stats(pages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each snapshot's statistics once, from the earliest-fetched page seen for it.

    Batch ``n`` writes the partition ``batch_id=n`` (overwritten on a replay) holding the snapshots
    not emitted by earlier batches, so replays and restarts never duplicate or lose a snapshot.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        emit_stats_batch(batch, batch_id, sink)

    writer = pages.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emit_stats_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Write micro-batch ``batch_id``'s new snapshots to ``sink`` (a replay rewrites the same rows)."""
    spark = batch.sparkSession
    seen = read_or_empty(spark, sink, STATS_SCHEMA + ", batch_id BIGINT").filter(F.col("batch_id") < batch_id)
    fresh = market_stats(batch).join(seen.select("slug", "collected_at"), ["slug", "collected_at"], "left_anti")
    fresh.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def emitted_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Snapshot statistics emitted so far."""
    return read_or_empty(spark, sink, STATS_SCHEMA + ", batch_id BIGINT").drop("batch_id")


# ---------------------------------------------------------------------------------------------
# Run counts


def count_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Add the keys of micro-batch ``batch_id``, rows of ``run_start`` and key columns, to the counts in ``sink``.

    Keys counted by earlier batches are looked up among those of the batch's runs only. The batch has parts of its
    own in both tables, which a replay rewrites with the same rows.
    """
    spark, keys = batch.sparkSession, batch.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
    seen = read_or_empty(spark, f"{sink}/keys", f"{schema}, batch_id BIGINT").filter(F.col("batch_id") < batch_id)
    fresh = batch.distinct()
    if batch_id > 0:
        first, last = batch.agg(F.min("run_start"), F.max("run_start")).first()
        known = seen.filter(F.col("run_start").between(first, last) | F.col("run_start").isNull()).alias("known")
        fresh = fresh.alias("fresh").join(known, reduce(and_, (F.col(f"fresh.{k}").eqNullSafe(F.col(f"known.{k}")) for k in keys)), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{sink}/keys/batch_id={batch_id}")
    counted = spark.read.schema(batch.schema).parquet(f"{sink}/keys/batch_id={batch_id}").groupBy("run_start").agg(F.count(F.lit(1)).alias("n"))
    counted.write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")


def _count_stream(history: DataFrame, keys: list[str], sink: str, checkpoint: str) -> StreamingQuery:
    def count(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, sink)

    rows = history.select(run_start(F.col("collected_at")).alias("run_start"), *keys)
    return rows.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_offer_counts(history: DataFrame, base: str) -> list[StreamingQuery]:
    """Offers (distinct ids) and snapshots per run, kept current as history rows stream in."""
    return [
        _count_stream(history, ["id"], f"{base}/offers", f"{base}/_checkpoint_offers"),
        _count_stream(history, ["product_id", "collected_at"], f"{base}/snapshots", f"{base}/_checkpoint_snapshots"),
    ]


def offer_counts(spark: SparkSession, base: str) -> DataFrame:
    """The current per-run counts written by ``stream_offer_counts``."""
    offers, snaps = (
        read_or_empty(spark, f"{base}/{name}/counts", "run_start TIMESTAMP_NTZ, n BIGINT").groupBy("run_start").agg(F.sum("n").alias(name))
        for name in ("offers", "snapshots")
    )
    return snaps.join(offers, "run_start", "full").select(
        "run_start", F.coalesce("snapshots", F.lit(0)).alias("snapshots"), F.coalesce("offers", F.lit(0)).alias("offers")
    )


# ---------------------------------------------------------------------------------------------
# Best offers


def stream_best_offers(history: DataFrame, offers: BestOffers, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Bring the best-offer table up to date with each micro-batch of history rows.

    After every batch the table holds what ``market.best_offers`` picks from all rows read so far.
    """

    def update(batch: DataFrame, _batch_id: int) -> None:
        offers.update(batch)

    writer = history.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# Alerts


def stream_alerts(deals: DataFrame, products: DataFrame, history: DataFrame, channels: DataFrame, store: AlertStore,
                  checkpoint: str, available_now: bool = True, offers: BestOffers | None = None) -> StreamingQuery:
    """Run one alert cycle per micro-batch of new deals over every deal seen so far.

    Fallback offers come from the best-offer table ``offers``, which the ingest may go on updating meanwhile.
    Only if it is empty is it filled from ``history``, once before the first batch.

    Deals are remembered in a table (keyed by id); the notification log survives batches and
    restarts, so a deal is announced once and a product's next best deal surfaces next cycle.
    """
    seen_path = f"{store.base}/seen_deals"
    offers = offers or BestOffers(store.spark, f"{store.base}/best_offers")
    if offers.is_empty():
        offers.update(history)

    def cycle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_or_empty(spark, seen_path, SCHEMAS["anomalies"])
        batch.select(*ANOMALY_COLUMNS).dropDuplicates(["id"]).join(seen.select("id"), "id", "left_anti").write.mode(
            "append"
        ).parquet(seen_path)
        pool = read_or_empty(spark, seen_path, SCHEMAS["anomalies"])
        # A replayed batch must see the flags it saw at first, so its own log rows don't count.
        logged = store.log().filter(F.col("cycle") != f"batch-{batch_id}").select("id").distinct().withColumn("_sent", F.lit(True))
        current = pool.join(logged, "id", "left").withColumn(
            "notified", F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("notified"))
        ).drop("_sent")
        alert_cycle(spark, current, products, offers.read(), channels, store, cycle=f"batch-{batch_id}")

    writer = deals.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# Scoring new offers


def stream_score_offers(history: DataFrame, products: DataFrame, models: ModelStore, sink: str, checkpoint: str,
                        as_of: str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Score each micro-batch of new history rows against the stored forests; append new deals.

    Deals are keyed by history id; ids already in the sink are not written again.
    """

    def score(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        scored = score_new_offers(batch, products, models)
        rows = deal_table(filter_deals(scored), products, as_of)
        done = read_or_empty(spark, sink, SCHEMAS["anomalies"]).select("id")
        rows.join(done, "id", "left_anti").write.mode("append").parquet(sink)

    writer = history.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_stream_collect(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fetched pages of ``root`` through the ingest; returns the appended offers."""
    store = IngestStore(spark)
    products, history = read_table(spark, root, "products"), read_table(spark, root, "price_history")
    pages = table_stream(spark, stored_table_path(root, "product_pages"), "product_pages")
    _run(stream_collect(pages, products, history, store, f"{store.base}/_checkpoint"))
    return ingested_offers(store, products)


def run_stream_market_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fetched pages of ``root`` into snapshot statistics; returns what was emitted."""
    base = run_dir(spark, "stream-market-stats")
    pages = table_stream(spark, stored_table_path(root, "product_pages"), "product_pages")
    _run(stream_market_stats(pages, f"{base}/stats", f"{base}/_checkpoint"))
    return emitted_stats(spark, f"{base}/stats")


def run_stream_offer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the history of ``root`` into per-run counts; returns the counts."""
    base = run_dir(spark, "stream-offer-counts")
    history = table_stream(spark, stored_table_path(root, "price_history"), "price_history")
    for q in stream_offer_counts(history, base):
        _run(q)
    return offer_counts(spark, base)


def run_stream_best_offers(spark: SparkSession, root: str) -> DataFrame:
    """Stream the history of ``root`` into the best-offer table; returns those of catalogue products."""
    base = run_dir(spark, "stream-best-offers")
    offers = BestOffers(spark, f"{base}/best_offers")
    _run(stream_best_offers(table_stream(spark, stored_table_path(root, "price_history"), "price_history"), offers, f"{base}/_checkpoint"))
    return catalogue_offers(offers.read(), read_table(spark, root, "products"))


def run_stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the deal table of ``root`` through alert cycles; returns the outbox."""
    store = AlertStore(spark)
    products, history, channels = (read_table(spark, root, n) for n in ("products", "price_history", "channels"))
    deals = table_stream(spark, stored_table_path(root, "anomalies"), "anomalies")
    _run(stream_alerts(deals, products, history, channels, store, f"{store.base}/_checkpoint"))
    return store.outbox().select("cycle", *OUTBOX_COLUMNS)


def run_stream_score_offers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Train forests on the history of ``root``, then score the history as a stream; returns the deals."""
    models = ModelStore(spark)
    products, history = read_table(spark, root, "products"), read_table(spark, root, "price_history")
    detect(history, products, models).count()
    base = run_dir(spark, "stream-score")
    stream = table_stream(spark, stored_table_path(root, "price_history"), "price_history")
    _run(stream_score_offers(stream, products, models, f"{base}/deals", f"{base}/_checkpoint", as_of))
    return read_or_empty(spark, f"{base}/deals", SCHEMAS["anomalies"])
