"""One alert cycle with its writes: outbox messages, the notification log and the deal table.

The outbox is keyed by (cycle, kind, channel, batch_no) and the notification log by (cycle, id);
rows already present for a key are never written again, so repeating a cycle adds nothing. The
``notified`` flag is derived from the log and published as a new version of the deal table, so
only the deals actually written to the outbox are marked and the next best deal of a product
surfaces in the next cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.alerts import (
    BATCH_SIZE, INSIGHT_COLUMNS, SENDER, batched_cards, apply_notifications, daily_digest, digest_messages, outbox_messages, sent_deal_ids,
)
from vitrine.operators.forecast import outlook, predict_prices, run_fit_forecasts
from vitrine.operators.history import DEFAULT_AS_OF
from vitrine.session import run_dir
from vitrine.sources.tables import ANOMALY_COLUMNS, read_table
from vitrine.sources.versions import VersionedTable, read_or_empty

OUTBOX_SCHEMA = (
    "cycle STRING, kind STRING, channel STRING, batch_no INT, sender STRING, cards INT, titles ARRAY<STRING>, "
    "content STRING, payload STRING, sent_ids ARRAY<BIGINT>"
)
LOG_SCHEMA = "cycle STRING, id BIGINT"
OUTBOX_COLUMNS = ["channel", "batch_no", "sender", "cards", "titles", "content", "payload"]


class AlertStore:
    """Where alert cycles write: the outbox, the notification log, the cards and digests they were made
    from, and versions of the deal table (``deals``, or one of the store's own)."""

    def __init__(self, spark: SparkSession, base: str | None = None, deals: VersionedTable | None = None):
        self.spark = spark
        self.base = (base or run_dir(spark, "alerts")).rstrip("/")
        self.outbox_path = f"{self.base}/outbox"
        self.log_path = f"{self.base}/notification_log"
        self.deals = deals or VersionedTable(spark, f"{self.base}/anomalies")
        self.cards = VersionedTable(spark, f"{self.base}/cards")
        self.digests = VersionedTable(spark, f"{self.base}/digests")

    def outbox(self) -> DataFrame:
        return read_or_empty(self.spark, self.outbox_path, OUTBOX_SCHEMA)

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def append_outbox(self, messages: DataFrame, cycle: str, kind: str) -> DataFrame:
        """Append messages of ``cycle`` whose (kind, channel, batch) is not yet in the outbox."""
        rows = messages.select(F.lit(cycle).alias("cycle"), F.lit(kind).alias("kind"), *[
            c for c in ["channel", "batch_no", "sender", "cards", "titles", "content", "payload"]
        ], (messages["sent_ids"] if "sent_ids" in messages.columns else F.array().cast("array<bigint>")).alias("sent_ids"))
        done = self.outbox().filter((F.col("cycle") == cycle) & (F.col("kind") == kind)).select("channel", "batch_no")
        rows.join(done, ["channel", "batch_no"], "left_anti").write.mode("append").parquet(self.outbox_path)
        return self.outbox().filter((F.col("cycle") == cycle) & (F.col("kind") == kind))

    def append_log(self, ids: DataFrame, cycle: str) -> None:
        """Record ``ids`` as sent in ``cycle`` (ids already logged for the cycle are skipped)."""
        done = self.log().filter(F.col("cycle") == cycle).select("id")
        ids.select("id").distinct().join(done, "id", "left_anti").select(F.lit(cycle).alias("cycle"), "id").write.mode(
            "append"
        ).parquet(self.log_path)


def alert_cycle(spark: SparkSession, anomalies: DataFrame, products: DataFrame, history: DataFrame, channels: DataFrame,
                store: AlertStore, cycle: str, size: int = BATCH_SIZE, sender: str = SENDER,
                outlook: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run one cycle: write its outbox messages and log the sent deals, then publish the deal table
    with flags derived from the log. With an ``outlook`` from stored forecasts, cards say where the price is
    going. Returns (numbered cards, outbox rows of the cycle, new deals)."""
    batched = store.cards.publish(batched_cards(anomalies, products, history, channels, size, outlook))
    outbox = store.append_outbox(outbox_messages(batched, sender), cycle, "alert")
    store.append_log(sent_deal_ids(outbox), cycle)
    deals = store.deals.publish(apply_notifications(anomalies.select(*ANOMALY_COLUMNS), store.log()))
    cards = batched.select(
        "channel", "batch_no", F.col("position").alias("card_no"), "kind", "product_id", "anomaly_id", "mention"
    )
    return cards, outbox, deals


def digest_cycle(spark: SparkSession, products: DataFrame, history: DataFrame, anomalies: DataFrame, channels: DataFrame,
                 store: AlertStore, cycle: str, as_of: str = DEFAULT_AS_OF, sender: str = SENDER) -> DataFrame:
    """Write one digest message per channel for ``cycle``; returns the per-channel digest rows."""
    digest = store.digests.publish(daily_digest(products, history, anomalies, channels, as_of))
    store.append_outbox(digest_messages(digest, sender), cycle, "digest")
    return digest


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in ("anomalies", "products", "price_history", "channels")]


def run_send_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert cycle over the tables in ``root``: writes outbox and log; returns the numbered cards."""
    store = AlertStore(spark)
    cards, _outbox, _deals = alert_cycle(spark, *_inputs(spark, root), store, cycle=as_of)
    return cards


def run_alert_outbox(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The outbox messages one alert cycle over ``root`` writes (read back from the outbox)."""
    store = AlertStore(spark)
    _cards, outbox, _deals = alert_cycle(spark, *_inputs(spark, root), store, cycle=as_of)
    return outbox.select(*OUTBOX_COLUMNS)


def run_card_insights(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert cycle over ``root`` whose cards carry price trends, from trend models trained and stored
    first; returns what each card says and from which figures."""
    store = AlertStore(spark)
    forecast = predict_prices(run_fit_forecasts(spark, root), 30)
    alert_cycle(spark, *_inputs(spark, root), store, cycle=as_of, outlook=outlook(forecast, as_of))
    return store.cards.latest().select("channel", "position", "kind", "product_id", *INSIGHT_COLUMNS)


def run_mark_notified(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Notified flags after one alert cycle over ``root``, derived from the notification log."""
    store = AlertStore(spark)
    _cards, _outbox, deals = alert_cycle(spark, *_inputs(spark, root), store, cycle=as_of)
    return deals.select("id", "notified")


def run_daily_digest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-channel digest of ``root``, with one digest message per channel written to the outbox."""
    store = AlertStore(spark)
    products, history, anomalies, channels = (read_table(spark, root, n) for n in ("products", "price_history", "anomalies", "channels"))
    return digest_cycle(spark, products, history, anomalies, channels, store, as_of, as_of)

