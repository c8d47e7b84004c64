"""The whole recurring monitoring cycle as one job.

1. ingest the fetched product pages (catalogue version, history appends, quarantine);
2. discover the product links of the mapped categories' result pages (the next fetch list);
3. score the whole history with per-category isolation forests and publish the deal table;
4. train a trend model per product and forecast 30 days;
5. send one alert cycle with forecast insights on the cards, then the daily digest.

Every step reads what the previous one wrote, so a rerun of a step after a failure starts from
stored tables. The result is one row per step with the number of rows it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.forecast import daily_price_series, fit_forecasts, outlook, predict_prices
from vitrine.operators.history import DEFAULT_AS_OF
from vitrine.operators.ingest import discover_product_links
from vitrine.plans.alerting import AlertStore, alert_cycle, digest_cycle
from vitrine.plans.collect import IngestStore, collect_prices
from vitrine.plans.detect import ModelStore, detect_anomalies
from vitrine.session import run_dir
from vitrine.sources.tables import read_table
from vitrine.sources.versions import VersionedTable


def monitoring_cycle(spark: SparkSession, tables: dict[str, DataFrame], base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run one full cycle over ``tables`` writing under ``base``; returns (step, rows) counts."""
    ingest = IngestStore(spark, f"{base}/ingest")
    appended = collect_prices(spark, tables["product_pages"], tables["products"], tables["price_history"], ingest).count()
    quarantined = ingest.quarantined().count()
    products = ingest.products(tables["products"])
    history = ingest.history(tables["price_history"])

    links = discover_product_links(tables["listing_pages"], tables["category_map"])
    links.write.mode("errorifexists").parquet(f"{base}/fetch_list")
    n_links = spark.read.parquet(f"{base}/fetch_list").count()

    deals_table = VersionedTable(spark, f"{base}/anomalies")
    deals = detect_anomalies(spark, history, products, tables["anomalies"], as_of, ModelStore(spark, f"{base}/models"),
                             deals_table)

    models = VersionedTable(spark, f"{base}/forecast_models").publish(fit_forecasts(daily_price_series(history, products)))

    alerts = AlertStore(spark, f"{base}/alerts", deals_table)
    cards, outbox, _flags = alert_cycle(spark, deals, products, history, tables["channels"], alerts, cycle=as_of,
                                        outlook=outlook(predict_prices(models, 30), as_of))
    digest = digest_cycle(spark, products, history, deals, tables["channels"], alerts, as_of, as_of)
    counts = [
        ("offers_appended", appended), ("pages_quarantined", quarantined), ("links_to_fetch", n_links),
        ("deals", deals.count()), ("models_trained", models.filter(F.col("status") == "trained").count()),
        ("alert_cards", cards.count()), ("alert_messages", outbox.count()), ("digest_messages", digest.count()),
    ]
    return spark.createDataFrame(counts, "step STRING, rows BIGINT")


def run_monitoring_cycle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One full monitoring cycle over the tables in ``root``, written to a fresh run folder."""
    names = ["product_pages", "listing_pages", "category_map", "products", "price_history", "anomalies", "channels"]
    tables = {n: read_table(spark, root, n) for n in names}
    return monitoring_cycle(spark, tables, run_dir(spark, "cycle"), as_of)
