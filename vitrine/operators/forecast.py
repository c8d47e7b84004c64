"""Price forecasts per product.

The training series is each product's daily mean of ``avg_price`` (a snapshot weighs by its
offer count; missing days stay missing). Two model families share the downstream operators:

* the **linear model**: the least-squares line of y on day number (``regr_slope`` /
  ``regr_intercept``), a plain aggregate that needs no Python and whose results SQL can state exactly;
* the **trend model** (Taylor and Letham, 2018 family): piecewise-linear trend with up to 25
  changepoints in the first 80% of the series under a Laplace(0.05) prior, plus a weekly Fourier
  term of order 3 for series of 14 days or more. It is fitted in Python tasks, many products at once,
  and predicted with column expressions.

Forecast rows are ``(product_id, ds, yhat, yhat_lower, yhat_upper)`` for the ``days`` days after the
last observed day; milestones, reports and card insights count only rows after ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import number_rows
from vitrine.functions.trend import advice_of, change_pct, trend_of
from vitrine.operators.alerts import pending_deals
from vitrine.operators.history import DEFAULT_AS_OF, enriched_history
from vitrine.operators.market import current_market
from vitrine.session import run_dir, ship_package, work_partitions
from vitrine.sources.tables import read_table
from vitrine.sources.versions import VersionedTable, publish_version

DEFAULT_DAYS = 30
#: Day from which a backtest compares forecasts with what was observed.
DEFAULT_CUTOFF = "2026-10-29"
MILESTONES = (7, 14, 30, 60, 90)
MIN_DAYS = 2
WEEKLY_MIN_DAYS = 14
CHANGEPOINT_PRIOR = 0.05
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 3
INTERVAL_Z = 1.2815515655446004  # two-sided 80% normal interval
EPOCH = "1970-01-01"

MODEL_SCHEMA = (
    "product_id BIGINT, n_days INT, weekly BOOLEAN, first_day DATE, last_day DATE, t_scale DOUBLE, "
    "y_scale DOUBLE, k DOUBLE, m DOUBLE, changepoints ARRAY<DOUBLE>, deltas ARRAY<DOUBLE>, "
    "fourier ARRAY<DOUBLE>, sigma DOUBLE, cp_rate DOUBLE, laplace_b DOUBLE, status STRING"
)

MODEL_COLUMNS = [column.split()[0] for column in MODEL_SCHEMA.split(", ")]
#: Series whose models are solved at once, about 3 MB of matrices.
FITTED_TOGETHER = 256


def _check_days(days: int) -> None:
    if not 1 <= days <= 365:
        raise ValueError("days must be between 1 and 365")


def as_of_date(as_of: str | dt.datetime | dt.date) -> Column:
    """The calendar date of ``as_of`` as a DATE literal."""
    return F.to_date(F.lit(str(as_of)[:10]))


# ---------------------------------------------------------------------------------------------
# Training series


def daily_price_series(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and calendar day: mean ``avg_price`` over rows with a positive mean, and rows."""
    rows = enriched_history(history, products, ["product_id", "avg_price", "collected_at"]).filter(F.col("avg_price") > 0)
    return rows.groupBy("product_id", F.to_date("collected_at").alias("ds")).agg(
        F.avg(F.col("avg_price").cast("double")).alias("y"), F.count(F.lit(1)).alias("rows")
    )


def price_volatility(series: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per product, the range of its daily means over the last ``days`` days as a percentage of its mean
    over all days before ``as_of``; NULL without a recent day."""
    end = as_of_date(as_of)
    recent = F.when(F.col("ds") >= F.date_sub(end, days), F.col("y"))
    return series.filter(F.col("ds") < end).groupBy("product_id").agg(
        F.count(recent).cast("int").alias("recent_days"), F.min(recent).alias("recent_low"), F.max(recent).alias("recent_high"), F.avg("y").alias("long_mean")
    ).withColumn("volatility_pct", (F.col("recent_high") - F.col("recent_low")) / F.col("long_mean") * 100)


def forecast_eligibility(products: DataFrame, series: DataFrame) -> DataFrame:
    """Per catalogue product: observed days, whether it can be forecast and get a weekly term."""
    days = series.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return products.select(F.col("id").alias("product_id"), "title", "category").join(days, "product_id", "left").select(
        "product_id", "title", "category", n.alias("n_days"), (n >= MIN_DAYS).alias("trainable"),
        (n >= WEEKLY_MIN_DAYS).alias("weekly"),
    )


def model_status(products: DataFrame, models: DataFrame) -> DataFrame:
    """Every catalogue product with 'trained' when a model row exists for it, else 'untrained'.

    Models are keyed by product id, so products whose slugs share a prefix never collide.
    """
    have = models.select("product_id", "last_day")
    return products.select(F.col("id").alias("product_id"), "slug").join(have, "product_id", "left").select(
        "product_id", "slug",
        F.when(F.col("last_day").isNotNull(), "trained").otherwise("untrained").alias("status"), "last_day",
    )


def category_price_index(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and day, the mean of its products' daily means relative to each product's first
    observed day (= 100): a market-wide price movement that new or dropped products do not bend.

    The base per product is an aggregate (its earliest day's mean), joined back, so no window spans
    a product or a category.
    """
    series = daily_price_series(history, products)
    base = series.groupBy("product_id").agg(F.min_by("y", "ds").alias("base"))
    cats = products.select(F.col("id").alias("product_id"), "category")
    rel = series.join(base, "product_id").join(cats, "product_id").filter(F.col("base") > 0)
    return rel.groupBy("category", "ds").agg(
        F.avg(F.col("y") / F.col("base") * 100).alias("index"), F.count(F.lit(1)).alias("products")
    )


# ---------------------------------------------------------------------------------------------
# Linear model


def day_number(ds: Column) -> Column:
    """Days since 1970-01-01."""
    return F.datediff(ds, F.to_date(F.lit(EPOCH)))


def fit_lines(series: DataFrame) -> DataFrame:
    """Least-squares line of y on day number per product with at least 2 observed days."""
    x = day_number(F.col("ds")).cast("double")
    return series.groupBy("product_id").agg(
        F.regr_slope("y", x).alias("slope"), F.regr_intercept("y", x).alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("ds").alias("last_day"),
    ).filter(F.col("n_days") >= MIN_DAYS)


def predict_lines(lines: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Line forecasts for the ``days`` days after each product's last day; bounds equal yhat."""
    _check_days(days)
    rows = lines.select("product_id", "slope", "intercept", "last_day", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("h"))
    rows = rows.withColumn("ds", F.date_add("last_day", F.col("h")))
    yhat = F.col("intercept") + F.col("slope") * day_number(F.col("ds")).cast("double")
    return rows.select("product_id", "ds", yhat.alias("yhat"), yhat.alias("yhat_lower"), yhat.alias("yhat_upper"))


# ---------------------------------------------------------------------------------------------
# Downstream of any forecast


def future_rows(forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Forecast rows after the ``as_of`` date, numbered 1.. by ds per product (``position``)."""
    fut = forecast.filter(F.col("ds") > as_of_date(as_of))
    return number_rows(fut, ["product_id"], [F.col("ds")], "position")


def forecast_milestones(forecast: DataFrame, current: DataFrame, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Forecast at 7, 14, 30, 60 and 90 future days (those within ``days`` and available), with
    values rounded to 2 decimals and the change against the current market mean."""
    marks = [m for m in MILESTONES if m <= days]
    fut = future_rows(forecast, as_of).filter(F.col("position").isin(marks))
    cur = current.select("product_id", F.col("avg_price").cast("double").alias("current"))
    yhat = F.round("yhat", 2)
    return fut.join(cur, "product_id").select(
        "product_id", F.col("position").alias("day"), "ds", yhat.alias("yhat"), F.round("yhat_lower", 2).alias("yhat_lower"),
        F.round("yhat_upper", 2).alias("yhat_upper"), change_pct(yhat, F.col("current"), 2).alias("change_pct"),
    )


def forecast_report(forecast: DataFrame, current: DataFrame, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per forecast product: current mean, milestones, final price and change, trend and advice.

    The final figure is the forecast at position ``days`` when the horizon is whole, else the last
    milestone, else the current price with change 0.
    """
    fut = future_rows(forecast, as_of)
    cur = current.select("product_id", F.col("avg_price").cast("double").alias("current_price"))
    at_end = fut.filter(F.col("position") == days).select("product_id", F.round("yhat", 2).alias("_end"))
    ms = forecast_milestones(forecast, current, days, as_of)
    nested = ms.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "ds", "yhat", "change_pct"))).alias("milestones")
    )
    products = forecast.select("product_id").distinct()
    out = products.join(cur, "product_id").join(at_end, "product_id", "left").join(nested, "product_id", "left")
    last = F.element_at("milestones", -1)
    end_change = change_pct(F.col("_end"), F.col("current_price"), 2)
    final = F.coalesce(F.col("_end"), last["yhat"], F.col("current_price"))
    change = F.when(F.col("_end").isNotNull(), end_change).otherwise(F.coalesce(last["change_pct"], F.lit(0.0)))
    return out.select(
        "product_id", "current_price", final.alias("final_price"), change.alias("change_pct"),
        trend_of(change).alias("trend"), advice_of(change, days).alias("advice"),
        F.coalesce("milestones", F.array().cast("array<struct<day:int,ds:date,yhat:double,change_pct:double>>")).alias("milestones"),
    )


def forecast_insight(forecast: DataFrame, deals: DataFrame, as_of: str = DEFAULT_AS_OF, horizon: int = 30, min_future: int = 7) -> DataFrame:
    """Trend insight per pending deal from a 30-day forecast against the deal's own mean.

    No row when the product has no forecast or fewer than 7 future days.
    """
    fut = future_rows(forecast, as_of)
    counts = fut.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pick = fut.join(counts, "product_id").filter(
        (F.col("n") >= min_future) & (F.col("position") == F.least(F.lit(horizon), F.col("n")))
    ).select("product_id", "yhat")
    base = deals.select("product_id", "anomaly_id", F.col("avg_price").cast("double").alias("base"))
    change = change_pct(F.col("yhat"), F.col("base"), 1)
    return base.join(pick, "product_id").select("product_id", "anomaly_id", change.alias("change_30d"), trend_of(change).alias("trend"))


def outlook(forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per forecast product how many forecast days lie after ``as_of``, and the price of the last of them."""
    future = forecast.filter(F.col("ds") > as_of_date(as_of))
    return future.groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("future_days"), F.max_by("yhat", "ds").alias("last_price"))


# ---------------------------------------------------------------------------------------------
# Trend model


def _changepoint_matrix(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, t[:, None] - cps[None, :]) if len(cps) else np.zeros((len(t), 0))


def _fourier(days_since_epoch: np.ndarray, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        w = 2.0 * math.pi * n * days_since_epoch / 7.0
        cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols) if cols else np.zeros((len(days_since_epoch), 0))


def _lasso(G: np.ndarray, c: np.ndarray, start: np.ndarray, penalized: np.ndarray, lam: np.ndarray, iters: int = 3000, tol: float = 1e-12) -> np.ndarray:
    """Minimise ½‖y − Xβ‖² + lam Σ_{penalized} |β_j| for many series at once by accelerated proximal gradient (FISTA).

    Works on each series' Gram matrix ``G = XᵀX`` and ``c = Xᵀy``, so a step is a small matrix-vector product
    whatever the series length, and one NumPy call takes it for all series. A series that has converged is left as it is.
    """
    step = 1.0 / np.maximum(np.linalg.eigvalsh(G).max(axis=1), 1e-12)[:, None]
    thresh = lam[:, None] * step * penalized
    out, live, done = start.copy(), np.arange(len(G)), np.zeros(len(G), dtype=bool)
    beta, z, t = start, start, 1.0
    for _ in range(iters):
        g = z - step * (np.matmul(G, z[:, :, None])[:, :, 0] - c)
        new = np.sign(g) * np.maximum(np.abs(g) - thresh, 0.0)
        t_next = 0.5 * (1.0 + math.sqrt(1.0 + 4.0 * t * t))
        moved = new - beta
        z = new + ((t - 1.0) / t_next) * moved
        beta, t = new, t_next
        ended = ~done & (np.abs(moved).max(axis=1) < tol)
        if ended.any():
            out[live[ended]] = beta[ended]
            done |= ended
            if done.all():
                return out
            if 4 * done.sum() > len(done):
                G, c, step, thresh, beta, z, live = (x[~done] for x in (G, c, step, thresh, beta, z, live))
                done = np.zeros(len(live), dtype=bool)
    out[live[~done]] = beta[~done]
    return out


def _design(day: np.ndarray, y: np.ndarray) -> dict:
    """What the fit of one daily series needs: its scales, changepoints, regressors and their products."""
    order = np.argsort(day)
    day, y = day[order].astype(float), y[order].astype(float)
    span = max(day[-1] - day[0], 1.0)
    t = (day - day[0]) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys, n = y / y_scale, len(y)
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    n_cp = max(0, min(N_CHANGEPOINTS, hist - 1))
    cps = t[np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]] if n_cp > 0 else np.zeros(0)
    S = _fourier(day, FOURIER_ORDER) if n >= WEEKLY_MIN_DAYS else np.zeros((n, 0))
    X = np.column_stack([t, np.ones(n), _changepoint_matrix(t, cps), S])
    penalized = np.zeros(X.shape[1], dtype=bool)
    penalized[2 : 2 + n_cp] = True
    start = np.zeros(X.shape[1])
    start[~penalized] = np.linalg.lstsq(X[:, ~penalized], ys, rcond=None)[0]
    return {"X": X, "ys": ys, "G": X.T @ X, "c": X.T @ ys, "start": start, "penalized": penalized, "cps": cps,
            "t_scale": float(span), "y_scale": y_scale}


def fit_trend_models(series: Sequence[tuple[np.ndarray, np.ndarray]], prior: float = CHANGEPOINT_PRIOR) -> list[dict | None]:
    """Fit the piecewise-linear trend (plus weekly term) to each daily series of day numbers and prices.

    Series with the same number of changepoints and terms are solved together. A series that can't be fitted gives None.
    """
    designs: list[dict | None] = []
    alike: dict[tuple[int, int], list[int]] = {}
    for i, (day, y) in enumerate(series):
        try:
            designs.append(_design(day, y))
            alike.setdefault((len(designs[i]["cps"]), len(designs[i]["start"])), []).append(i)
        except (np.linalg.LinAlgError, ValueError):
            designs.append(None)
    out: list[dict | None] = [None] * len(designs)
    for (n_cp, _), members in alike.items():
        group = [designs[i] for i in members]
        G, c, start = (np.stack([d[name] for d in group]) for name in ("G", "c", "start"))
        sigma = np.zeros(len(group))
        for _ in range(2):
            beta = _lasso(G, c, start, group[0]["penalized"], np.maximum(sigma, 1e-3) ** 2 / prior)
            sigma = np.array([np.sqrt(np.mean((d["ys"] - d["X"] @ b) ** 2)) if len(d["ys"]) > 2 else 0.0 for d, b in zip(group, beta)])
        for i, d, b, s in zip(members, group, beta, sigma):
            deltas = b[2 : 2 + n_cp]
            out[i] = {
                "k": float(b[0]), "m": float(b[1]), "changepoints": d["cps"].tolist(), "deltas": deltas.tolist(),
                "fourier": b[2 + n_cp :].tolist(), "sigma": max(float(s), 1e-4), "cp_rate": float(n_cp),
                "laplace_b": float(np.mean(np.abs(deltas))) if n_cp else 0.0, "t_scale": d["t_scale"], "y_scale": d["y_scale"],
            }
    return out


def _fit_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Model-table rows of products, each a row with its observed ``days`` and their prices ``ys``."""
    date = lambda day: dt.date(1970, 1, 1) + dt.timedelta(days=int(day))
    for whole in batches:
        for at in range(0, len(whole), FITTED_TOGETHER):
            pdf = whole.iloc[at : at + FITTED_TOGETHER]
            series = [(np.asarray(days), np.asarray(ys, dtype=float)) for days, ys in zip(pdf["days"], pdf["ys"])]
            fits = iter(fit_trend_models([s for s in series if len(s[0]) >= MIN_DAYS]))
            rows = []
            for product_id, (days, _) in zip(pdf["product_id"], series):
                fit = next(fits) if len(days) >= MIN_DAYS else None
                status = "skipped" if len(days) < MIN_DAYS else "failed" if fit is None else "trained"
                rows.append({**dict.fromkeys(MODEL_COLUMNS), "product_id": product_id, "n_days": len(days), "weekly": len(days) >= WEEKLY_MIN_DAYS,
                             "first_day": date(days.min()) if fit else None, "last_day": date(days.max()), **(fit or {}), "status": status})
            yield pd.DataFrame(rows)


def fit_forecasts(series: DataFrame) -> DataFrame:
    """Fit the trend model to every product's daily series; one model-table row per product.

    ``status`` is 'trained', 'skipped' (under 2 days) or 'failed'; only trained rows carry
    parameters. A product's row holds one price per observed day, so it stays small.
    """
    spark = series.sparkSession
    ship_package(spark)
    spread = series.filter(F.col("ds").isNotNull()).select("product_id", F.struct(F.unix_date("ds").alias("day"), "y").alias("seen")).repartition(
        work_partitions(spark), "product_id")
    products = spread.groupBy("product_id").agg(F.sort_array(F.collect_list("seen")).alias("seen"))
    return products.select("product_id", F.col("seen.day").alias("days"), F.col("seen.y").alias("ys")).mapInPandas(_fit_products, MODEL_SCHEMA)


def predicted(rows: DataFrame) -> DataFrame:
    """The forecast for each day ``ds`` of ``rows``, which hold a trained model's columns.

    Trend and weekly terms are column expressions; the 80% interval combines the noise with the
    variance of future slope changes, so bounds are repeatable and always bracket the estimate.
    """
    day = day_number(F.col("ds")).cast("double")
    t = (F.datediff("ds", "first_day").cast("double")) / F.col("t_scale")
    hinge = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda c, d: d * F.greatest(F.lit(0.0), t - c)), F.lit(0.0), lambda a, x: a + x
    )
    season = F.aggregate(
        F.transform("fourier", lambda b, i: b * F.when(i % 2 == 0, F.sin(2 * math.pi * (F.floor(i / 2) + 1) * day / 7))
                    .otherwise(F.cos(2 * math.pi * (F.floor(i / 2) + 1) * day / 7))),
        F.lit(0.0), lambda a, x: a + x,
    )
    yhat = (F.col("k") * t + F.col("m") + hinge + season) * F.col("y_scale")
    horizon = t - F.lit(1.0)
    trend_var = F.col("cp_rate") * 2 * F.col("laplace_b") ** 2 * F.pow(horizon, 3) / 3
    half = F.lit(INTERVAL_Z) * F.sqrt(F.col("sigma") ** 2 + trend_var) * F.col("y_scale")
    return rows.select("product_id", "ds", yhat.alias("yhat"), (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"))


def predict_prices(models: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Forecast rows of trained models for the ``days`` days after their last day."""
    _check_days(days)
    trained = models.filter(F.col("status") == "trained")
    return predicted(trained.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn("ds", F.date_add("last_day", F.col("h"))))


def model_forecast_report(products: DataFrame, history: DataFrame, models: DataFrame, slugs: Sequence[str] | None = None,
                          days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Price outlook per catalogue product, or per product of ``slugs``, from stored trend ``models``.

    Products without a model are 'untrained' and have no figures. The final price is the forecast ``days``
    days ahead, else the last milestone's, else today's price. With ``slugs``, models and history are filtered
    to these products' ids in the scan, so one product costs one model and its own offers.
    """
    chosen = products.select(F.col("id").alias("product_id"), "slug")
    if slugs is not None:
        chosen = chosen.filter(F.col("slug").isin(list(slugs)))
        ids = [r["product_id"] for r in chosen.collect()]  # at most one per slug asked for
        models, history, products = models.filter(F.col("product_id").isin(ids)), history.filter(F.col("product_id").isin(ids)), products.filter(F.col("id").isin(ids))
    current = current_market(history, products).select("product_id", F.col("avg_price").alias("current_price"))
    future = future_rows(predict_prices(models, days), as_of).filter(F.col("position").isin([*MILESTONES, days])).join(current, "product_id")
    price = F.round("yhat", 2)
    change = change_pct(price, F.col("current_price").cast("double"), 2)
    day = F.struct(F.col("position").alias("day"), "ds", price.alias("yhat"), F.round("yhat_lower", 2).alias("yhat_lower"),
                   F.round("yhat_upper", 2).alias("yhat_upper"), change.alias("change_pct"))
    found = future.groupBy("product_id").agg(F.sort_array(F.collect_list(F.when(F.col("position").isin([m for m in MILESTONES if m <= days]), day))).alias("milestones"),
                                             F.max(F.when(F.col("position") == days, day)).alias("end"))
    trained = models.filter(F.col("status") == "trained").select("product_id", F.lit(True).alias("trained"))
    rows = chosen.join(trained, "product_id", "left").join(current, "product_id", "left").join(found, "product_id", "left")
    last = F.coalesce("end", F.try_element_at("milestones", F.lit(-1)))
    final_change = F.when(F.col("trained"), F.coalesce(last["change_pct"], F.lit(0.0)))
    none = F.array().cast("array<struct<day:int,ds:date,yhat:double,yhat_lower:double,yhat_upper:double,change_pct:double>>")
    return rows.select(
        "product_id", "slug", F.when(F.col("trained"), "trained").otherwise("untrained").alias("status"),
        F.when(F.col("trained"), F.col("current_price")).alias("current_price"),
        F.when(F.col("trained"), F.coalesce(last["yhat"], F.col("current_price").cast("double"))).alias("final_price"),
        final_change.alias("change_pct"), trend_of(final_change).alias("trend"), F.when(F.col("trained"), F.coalesce("milestones", none)).alias("milestones"))


def backtest_forecasts(series: DataFrame, products: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far forecasts made at ``cutoff`` miss the 30 days from it on, by category and distance.

    Models see only days before the cutoff. The naive forecast, to compare with, repeats the last price before
    it. Errors are mean absolute percentages over product days; ``inside_share`` is the share of days
    within the 80% interval. ``band`` 7 is the first week, 14 the second, 30 the rest.
    """
    spark, cut = series.sparkSession, F.to_date(F.lit(str(cutoff)[:10]))
    series = publish_version(spark, series.select("product_id", "ds", "y"), "daily-series")
    before = series.filter(F.col("ds") < cut)
    models = publish_version(spark, fit_forecasts(before), "backtest-models").filter(F.col("status") == "trained")
    naive = before.groupBy("product_id").agg(F.max_by("y", "ds").alias("naive"))
    observed = series.filter((F.col("ds") >= cut) & (F.col("ds") < F.date_add(cut, 30)))
    forecast = predicted(observed.select("product_id", "ds").join(models, "product_id"))
    rows = observed.join(forecast, ["product_id", "ds"]).join(naive, "product_id").join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    ahead = F.datediff("ds", cut)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("y")) / F.col("y") * 100)
    return rows.groupBy("category", F.when(ahead < 7, 7).when(ahead < 14, 14).otherwise(30).alias("band")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("product_id").alias("products"), error("naive").alias("naive_error"), error("yhat").alias("model_error"),
        F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")).alias("inside_share"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _series(spark: SparkSession, root: str) -> DataFrame:
    return daily_price_series(read_table(spark, root, "price_history"), read_table(spark, root, "products"))


def _line_forecast(spark: SparkSession, root: str, days: int) -> DataFrame:
    return predict_lines(fit_lines(_series(spark, root)), days)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_market(read_table(spark, root, "price_history"), read_table(spark, root, "products"))


def run_daily_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily training series of the tables in ``root``."""
    return _series(spark, root)


def run_price_volatility(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How much each product's price moved lately, from the tables in ``root``."""
    return price_volatility(_series(spark, root), as_of)


def run_category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily price index per category of the tables in ``root``."""
    return category_price_index(read_table(spark, root, "price_history"), read_table(spark, root, "products"))


def run_forecast_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Forecast eligibility of every catalogue product in ``root``."""
    return forecast_eligibility(read_table(spark, root, "products"), _series(spark, root))


def run_model_status(spark: SparkSession, root: str) -> DataFrame:
    """Model status of every catalogue product in ``root`` under line models (2+ days)."""
    return model_status(read_table(spark, root, "products"), fit_lines(_series(spark, root)))


def run_forecast_milestones(spark: SparkSession, root: str, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Line-forecast milestones of the tables in ``root``."""
    return forecast_milestones(_line_forecast(spark, root, days), _current(spark, root), days, as_of)


def run_forecast_report(spark: SparkSession, root: str, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Line-forecast report per product of the tables in ``root``."""
    return forecast_report(_line_forecast(spark, root, days), _current(spark, root), days, as_of).drop("advice")


def run_trend_advice(spark: SparkSession, root: str, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trend and advice per product from the line-forecast report of the tables in ``root``."""
    report = forecast_report(_line_forecast(spark, root, days), _current(spark, root), days, as_of)
    return report.select("product_id", "change_pct", "trend", "advice")


def run_forecast_insight(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Card insights of the pending deals in ``root`` from 30-day line forecasts."""
    deals = pending_deals(read_table(spark, root, "anomalies"), read_table(spark, root, "products"))
    return forecast_insight(_line_forecast(spark, root, 30), deals, as_of)


def run_fit_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store trend models for the tables in ``root``; returns the model table."""
    models = fit_forecasts(_series(spark, root))
    return VersionedTable(spark, f"{run_dir(spark, 'forecast-models')}/models").publish(models)


def run_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Train and store trend models for ``root``, reload the model table, and list every catalogue
    product with 'trained' or 'untrained' (models are keyed by product id)."""
    models = run_fit_forecasts(spark, root).filter(F.col("status") == "trained")
    return model_status(read_table(spark, root, "products"), models)


def run_predict_prices(spark: SparkSession, root: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Trend-model forecasts of the tables in ``root``, read from the model table just written."""
    return predict_prices(run_fit_forecasts(spark, root), days)


def run_model_forecast_report(spark: SparkSession, root: str, slugs: Sequence[str] | None = None, days: int = DEFAULT_DAYS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Train trend models for ``root`` and report every product's outlook from the stored model table."""
    models = run_fit_forecasts(spark, root)
    return model_forecast_report(read_table(spark, root, "products"), read_table(spark, root, "price_history"), models, slugs, days, as_of)


def run_backtest_forecasts(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far forecasts made at ``cutoff`` would have missed, from the tables in ``root``."""
    return backtest_forecasts(_series(spark, root), read_table(spark, root, "products"), cutoff)


def run_train_price_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Train trend models for the tables in ``root`` and report which products got one."""
    models = run_fit_forecasts(spark, root)
    return models.select("product_id", "n_days", "last_day", "weekly", "status")


# ---------------------------------------------------------------------------------------------
# Reference SQL over the stored tables (DuckDB dialect)

_SERIES = """
  e AS (SELECT DISTINCT h.* FROM price_history h JOIN products p ON p.id = h.product_id),
  s AS (SELECT product_id, CAST(collected_at AS DATE) AS ds, avg(avg_price::DOUBLE) AS y, count(*) AS rows
        FROM e WHERE avg_price > 0 GROUP BY 1, 2)"""

_LINES = f"""
  lines AS (SELECT product_id, regr_slope(y, date_diff('day', DATE '{EPOCH}', ds)::DOUBLE) AS slope,
                   regr_intercept(y, date_diff('day', DATE '{EPOCH}', ds)::DOUBLE) AS intercept,
                   max(ds) AS last_day, count(*) AS n
            FROM s GROUP BY product_id HAVING count(*) >= {MIN_DAYS}),
  fc AS (SELECT product_id, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS ds,
                intercept + slope * date_diff('day', DATE '{EPOCH}', CAST(last_day + CAST(h AS INTEGER) AS DATE))::DOUBLE AS yhat
         FROM lines, range(1, 31) r(h)),
  fut AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ds) AS position
          FROM fc WHERE ds > DATE '{DEFAULT_AS_OF[:10]}'),
  cur AS (SELECT product_id, avg_price::DOUBLE AS current
          FROM (SELECT h.*, row_number() OVER (PARTITION BY h.product_id ORDER BY h.collected_at DESC, h.id DESC) AS rn
                FROM price_history h JOIN products p ON p.id = h.product_id WHERE h.avg_price > 0)
          WHERE rn = 1)"""

DAILY_PRICE_SERIES_SQL = f"WITH {_SERIES} SELECT * FROM s"

PRICE_VOLATILITY_SQL = f"""
WITH {_SERIES}, d AS (SELECT *, CASE WHEN ds >= DATE '{DEFAULT_AS_OF[:10]}' - 30 THEN y END AS r FROM s WHERE ds < DATE '{DEFAULT_AS_OF[:10]}')
SELECT product_id, CAST(count(r) AS INT) AS recent_days, min(r) AS recent_low, max(r) AS recent_high, avg(y) AS long_mean,
       (max(r) - min(r)) / avg(y) * 100 AS volatility_pct
FROM d GROUP BY product_id"""

FORECAST_ELIGIBILITY_SQL = f"""
WITH {_SERIES}, n AS (SELECT product_id, count(*) AS n FROM s GROUP BY product_id)
SELECT p.id AS product_id, p.title, p.category, CAST(coalesce(n.n, 0) AS INT) AS n_days,
       coalesce(n.n, 0) >= {MIN_DAYS} AS trainable, coalesce(n.n, 0) >= {WEEKLY_MIN_DAYS} AS weekly
FROM products p LEFT JOIN n ON n.product_id = p.id"""

MODEL_STATUS_SQL = f"""
WITH {_SERIES}, n AS (SELECT product_id, count(*) AS n, max(ds) AS last_day FROM s GROUP BY product_id)
SELECT p.id AS product_id, p.slug, CASE WHEN n.n >= {MIN_DAYS} THEN 'trained' ELSE 'untrained' END AS status,
       CASE WHEN n.n >= {MIN_DAYS} THEN n.last_day END AS last_day
FROM products p LEFT JOIN n ON n.product_id = p.id"""

FORECAST_MILESTONES_SQL = f"""
WITH {_SERIES}, {_LINES}
SELECT fut.product_id, CAST(position AS INT) AS day, ds, round(yhat, 2) AS yhat, round(yhat, 2) AS yhat_lower,
       round(yhat, 2) AS yhat_upper, round((round(yhat, 2) - current) / current * 100, 2) AS change_pct
FROM fut JOIN cur USING (product_id)
WHERE position IN (7, 14, 30)"""

FORECAST_INSIGHT_SQL = f"""
WITH {_SERIES}, {_LINES},
  pend AS (SELECT a.product_id, a.id AS anomaly_id, a.avg_price::DOUBLE AS base
           FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY discount_pct ASC, id ASC) AS rn
                 FROM anomalies WHERE notified = false) a
           JOIN products p ON p.id = a.product_id WHERE a.rn = 1),
  cnt AS (SELECT product_id, count(*) AS n FROM fut GROUP BY product_id),
  pick AS (SELECT fut.product_id, yhat FROM fut JOIN cnt USING (product_id)
           WHERE n >= 7 AND position = least(30, n)),
  ch AS (SELECT pend.product_id, anomaly_id, round((yhat - base) / base * 100, 1) AS change_30d
         FROM pend JOIN pick USING (product_id))
SELECT product_id, anomaly_id, change_30d,
       CASE WHEN change_30d < -5 THEN 'falling' WHEN change_30d > 5 THEN 'rising' ELSE 'stable' END AS trend
FROM ch"""

FORECAST_REPORT_SQL = f"""
WITH {_SERIES}, {_LINES},
  ms AS (SELECT fut.product_id, CAST(position AS INT) AS day, ds, round(yhat, 2) AS yhat,
                round((round(yhat, 2) - current) / current * 100, 2) AS change_pct
         FROM fut JOIN cur USING (product_id) WHERE position IN (7, 14, 30)),
  endp AS (SELECT product_id, round(yhat, 2) AS e FROM fut WHERE position = 30),
  agg AS (SELECT product_id,
                 list({{'day': day, 'ds': ds, 'yhat': yhat, 'change_pct': change_pct}} ORDER BY day) AS milestones,
                 arg_max(yhat, day) AS last_yhat, arg_max(change_pct, day) AS last_change
          FROM ms GROUP BY product_id),
  r AS (SELECT l.product_id, c.current AS current_price, endp.e, agg.milestones, agg.last_yhat, agg.last_change,
               CASE WHEN endp.e IS NOT NULL THEN round((endp.e - c.current) / c.current * 100, 2)
                    ELSE coalesce(agg.last_change, 0.0) END AS change
        FROM lines l JOIN cur c USING (product_id) LEFT JOIN endp USING (product_id) LEFT JOIN agg USING (product_id))
SELECT product_id, current_price, coalesce(e, last_yhat, current_price) AS final_price, change AS change_pct,
       CASE WHEN change < -5 THEN 'falling' WHEN change > 5 THEN 'rising' ELSE 'stable' END AS trend,
       coalesce(milestones, []) AS milestones
FROM r"""

TREND_ADVICE_TREND_SQL = f"""
WITH report AS ({FORECAST_REPORT_SQL})
SELECT product_id, change_pct, trend FROM report"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH {_SERIES},
  b AS (SELECT product_id, arg_min(y, ds) AS base FROM s GROUP BY product_id)
SELECT p.category, s.ds, avg(s.y / b.base * 100) AS index, count(*) AS products
FROM s JOIN b USING (product_id) JOIN products p ON p.id = s.product_id
WHERE b.base > 0
GROUP BY p.category, s.ds"""
