"""Price monitoring on Spark.

From tables (or streams) of fetched product pages and stored store offers, vitrine builds a product
catalogue and price history, compares stores with the market, flags unusually cheap offers with a
per-category isolation forest, forecasts each product's price, and writes routed alerts and daily
digests. Every operator is a DataFrame transformation; jobs that must write (catalogue versions,
history appends, outboxes) write to a shared folder taken from the session.

Packages:

* ``vitrine.sources``   typed table scans, HTML page extraction, versioned tables
* ``vitrine.functions`` column expressions shared by operators (money, text, time, ranking)
* ``vitrine.operators`` the data work: market figures, features, models, forecasts, alerts
* ``vitrine.plans``     multi-step jobs (ingest, detection, training, alert cycle)
* ``vitrine.streaming`` Structured Streaming versions of ingest, counting and alerting
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
