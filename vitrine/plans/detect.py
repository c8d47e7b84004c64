"""Deal detection: features → per-category scalers → isolation forests → scores → new deal table.

Every run refits on and scores the whole stored history (callers may filter by time first). The
scaler and forest tables are written as model versions before they are used, so scoring reads a
fixed model and a lost executor recomputes the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.features import (
    DEAL_THRESHOLD_PCT, apply_scaler, coverage_divisor, deal_table, feature_rows, filter_deals, fit_scaler,
    replace_anomalies, with_offer_features, with_store_coverage,
)
from vitrine.operators.history import DEFAULT_AS_OF, enriched_history
from vitrine.operators.isolation_forest import (
    Forests, category_thresholds, fit_isolation_forests, label_scores, raw_scores, scoring_gates,
)
from vitrine.session import run_dir, work_partitions
from vitrine.sources.tables import read_table
from vitrine.sources.versions import VersionedTable

SCORED_KEEP = ["product_id", "store_name", "price", "avg_price", "discount_pct"]


class ModelStore:
    """Versioned model tables under one folder: coverage divisor, scalers, forests, thresholds."""

    def __init__(self, spark: SparkSession, base: str | None = None):
        self.spark = spark
        self.base = (base or run_dir(spark, "models")).rstrip("/")
        self.scalers = VersionedTable(spark, f"{self.base}/scalers")
        self.forests = VersionedTable(spark, f"{self.base}/forests")
        self.thresholds = VersionedTable(spark, f"{self.base}/thresholds")
        self.divisors = VersionedTable(spark, f"{self.base}/coverage")
        self.features = VersionedTable(spark, f"{self.base}/features")
        self.scores = VersionedTable(spark, f"{self.base}/scores")
        self._ready: tuple[int | None, Forests | None] = None, None

    def ready_forests(self) -> Forests:
        """The newest forests, packed and broadcast once for each version."""
        version = self.forests.latest_version()
        if self._ready[0] != version or self._ready[1] is None:
            self._ready = version, Forests(self.forests.latest())
        return self._ready[1]


def scaled_features(history: DataFrame, products: DataFrame, store: ModelStore) -> DataFrame:
    """Z-scored features of every offer, with the coverage divisor and scaler written to ``store`` first.

    The enriched rows with their gap and spread features are written once to the model folder; the
    divisor, the scaler, the forest sample and the scoring pass all read that table, so the
    history is de-duplicated and joined to the catalogue a single time (and lineage stops there). Its rows are dealt
    out over all cores, so that scoring, which is heavy on the processor, takes them where they lie.
    """
    parts = work_partitions(history.sparkSession)
    base = store.features.publish(with_offer_features(enriched_history(history, products, parts=parts)))
    divisor = store.divisors.publish(coverage_divisor(base))
    features = with_store_coverage(base, divisor).withColumn("price_d", F.col("price").cast("double"))
    scaler = store.scalers.publish(fit_scaler(features))
    return apply_scaler(features, scaler)


def trained_forests(scaled: DataFrame, store: ModelStore) -> DataFrame:
    """Fit the per-category forests and write them to ``store``; returns the written table."""
    return store.forests.publish(fit_isolation_forests(scaled))


def detect(history: DataFrame, products: DataFrame, store: ModelStore) -> DataFrame:
    """Every offer scored by its category's forest, with the fields a deal row needs.

    The per-category thresholds and scoring gates are written to ``store`` so that new offers can
    later be scored against the same model.
    """
    scaled = scaled_features(history, products, store)
    trained_forests(scaled, store)
    keep = ["id", "category", *SCORED_KEEP]
    raw = store.scores.publish(raw_scores(scaled, store.ready_forests(), keep))
    gates = scoring_gates(scaled)
    thresholds = store.thresholds.publish(category_thresholds(raw).join(gates, "category", "right"))
    return label_scores(raw, thresholds, keep)


def score_new_offers(history: DataFrame, products: DataFrame, store: ModelStore) -> DataFrame:
    """Score new offers against the newest stored model (divisor, scalers, forests, thresholds)."""
    divisor = store.divisors.latest()
    features = feature_rows(history, products, divisor, work_partitions(history.sparkSession))
    scaled = apply_scaler(features, store.scalers.latest())
    keep = ["id", "category", *SCORED_KEEP]
    raw = raw_scores(scaled, store.ready_forests(), keep)
    return label_scores(raw, store.thresholds.latest(), keep)


def detect_anomalies(spark: SparkSession, history: DataFrame, products: DataFrame, old_anomalies: DataFrame,
                     as_of: str | dt.datetime = DEFAULT_AS_OF, store: ModelStore | None = None,
                     deals_table: VersionedTable | None = None, threshold: float = DEAL_THRESHOLD_PCT) -> DataFrame:
    """Score the history and publish its cheap outliers as the new deal table (old one kept if none)."""
    store = store or ModelStore(spark)
    scored = detect(history, products, store)
    new_rows = deal_table(filter_deals(scored, threshold), products, as_of)
    return replace_anomalies(spark, old_anomalies, new_rows, deals_table)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_fit_isolation_forests(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store the per-category forests of the tables in ``root``; returns the forest table."""
    store = ModelStore(spark)
    scaled = scaled_features(read_table(spark, root, "price_history"), read_table(spark, root, "products"), store)
    return trained_forests(scaled, store)


def run_score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Score every offer of the tables in ``root`` with freshly fitted forests."""
    scored = detect(read_table(spark, root, "price_history"), read_table(spark, root, "products"), ModelStore(spark))
    return scored.select("id", "category", "anomaly", "anomaly_score")


def run_detect_anomalies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish a new deal table from the forests' cheap outliers over the tables in ``root``."""
    return detect_anomalies(
        spark, read_table(spark, root, "price_history"), read_table(spark, root, "products"),
        read_table(spark, root, "anomalies"), as_of,
    )

