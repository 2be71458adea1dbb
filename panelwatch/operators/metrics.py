"""Forecast scores: MASE against a training scale, sMAPE, MSE, RMSE, MAPE,
interval coverage; rolling seven-day scores; monitoring KPIs; update-log
summaries.

All metrics drop rows without an actual or a forecast first and are plain
conditional aggregates, so they combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import by_series, clean_token, series_order


def train_scale(split_rows: DataFrame, s: int = 24) -> DataFrame:
    """MASE scale per series: mean |y_t - y_{t-s}| over its train rows in
    order (lag 1 when it has fewer than ``s`` train rows); NULL if empty or 0."""
    w = series_order()
    tr = F.col("split") == "train"
    d_s = F.abs(F.col("load") - F.lag("load", s).over(w))
    d_1 = F.abs(F.col("load") - F.lag("load", 1).over(w))
    df = split_rows.select("series_id", tr.alias("tr"), d_s.alias("d_s"), d_1.alias("d_1"))
    agg = df.groupBy("series_id").agg(
        F.count_if("tr").alias("n_train"),
        F.avg(F.when(F.col("tr"), F.col("d_s"))).alias("a_s"),
        F.avg(F.when(F.col("tr"), F.col("d_1"))).alias("a_1"))
    scale = F.when(F.col("n_train") < s, F.col("a_1")).otherwise(F.col("a_s"))
    return agg.select("series_id", F.when(scale != 0, scale).alias("scale"))


def hit(y: Column, lo: Column, hi: Column) -> Column:
    """y inside [lo, hi]; a missing bound counts as a miss."""
    return F.coalesce((lo <= y) & (y <= hi), F.lit(False))


def score_aggregates(coverage: bool = True) -> list[Column]:
    """Metric aggregates over rows with ``e``, ``y_true``, ``yhat``, ``lo``,
    ``hi`` and ``scale`` (rows without actual or forecast already dropped)."""
    e, y, f = F.col("e"), F.col("y_true"), F.col("yhat")
    den = (F.abs(y) + F.abs(f)) / 2
    mse = F.avg(e * e)
    aggs = [
        (F.avg(F.abs(e)) / F.first("scale")).alias("mase"),
        (100.0 * F.avg(F.when(den > 0, F.abs(e) / den))).alias("smape"),
        mse.alias("mse"), F.sqrt(mse).alias("rmse"),
        (100.0 * F.avg(F.when(y != 0, F.abs(e / y)))).alias("mape"),
    ]
    if coverage:
        cov = 100.0 * F.avg(hit(y, F.col("lo"), F.col("hi")).cast("double"))
        aggs.append(F.when((F.count("lo") > 0) & (F.count("hi") > 0), cov).alias("coverage_80"))
    aggs.append(F.count(F.lit(1)).alias("n_forecasts"))
    return aggs


def evaluate(rows: DataFrame, scale: DataFrame, by: list[str], coverage: bool = True) -> DataFrame:
    """Score forecast rows (with ``y_true``) per group ``by``."""
    valid = rows.where(F.col("y_true").isNotNull() & F.col("yhat").isNotNull())
    valid = valid.withColumn("e", F.col("y_true") - F.col("yhat"))
    valid = valid.join(scale, "series_id", "left")
    return valid.groupBy(*by).agg(*score_aggregates(coverage))


def rolling_week_scores(rows: DataFrame, scale: DataFrame, window: int = 168) -> DataFrame:
    """MASE (train scale) and coverage over each row and the ``window - 1``
    rows before it; NULL until the window is full.  Prefix sums + ``lag``."""
    w = series_order()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = rows.withColumn("ae", F.abs(F.col("y_true") - F.col("yhat")))
    df = df.withColumn("h", hit(F.col("y_true"), F.col("lo"), F.col("hi")).cast("long"))
    df = (df.withColumn("i", F.row_number().over(w))
            .withColumn("S", F.sum("ae").over(run)).withColumn("K", F.sum("h").over(run)))
    sw = F.col("S") - F.coalesce(F.lag("S", window).over(w), F.lit(0.0))
    kw = F.col("K") - F.coalesce(F.lag("K", window).over(w), F.lit(0))
    full = F.col("i") >= window
    df = df.withColumn("sw", sw).withColumn("kw", kw).join(scale, "series_id", "left")
    return df.select("series_id", "ts",
                     F.when(full, F.col("sw") / window / F.col("scale")).alias("mase_7d"),
                     F.when(full, 100.0 * F.col("kw") / window).alias("coverage_7d"))


def last_week_kpis(rows: DataFrame, window: int = 168, s: int = 24) -> DataFrame:
    """KPI MASE (scale from the lag-s pairs inside the last ``window`` rows)
    and coverage over the last ``window`` rows; NULL when shorter."""
    w = series_order()
    r = F.row_number().over(series_order(F.col("ts").desc()))
    df = (rows.withColumn("r", r)
              .withColumn("d", F.abs(F.col("y_true") - F.lag("y_true", s).over(w)))
              .withColumn("n", F.count(F.lit(1)).over(by_series())))
    df = df.where(F.col("r") <= window)
    inside = F.col("r") <= window - s
    agg = df.groupBy("series_id").agg(
        F.max("n").alias("n"),
        F.avg(F.abs(F.col("y_true") - F.col("yhat"))).alias("mae"),
        F.avg(F.when(inside, F.col("d"))).alias("den"),
        (100.0 * F.avg(hit(F.col("y_true"), F.col("lo"), F.col("hi")).cast("double"))).alias("cov"),
        F.to_date(F.max("ts")).alias("as_of"))
    full = F.col("n") >= window
    return agg.select("series_id",
                      F.when(full & (F.col("den") != 0), F.col("mae") / F.col("den")).alias("kpi_mase"),
                      F.when(full, F.col("cov")).alias("kpi_coverage"), "as_of")


def update_before_after(updates: DataFrame) -> DataFrame:
    """Mean rolling MASE / coverage before and after updates logging both."""
    both_m = F.col("mase_before").isNotNull() & F.col("mase_after").isNotNull()
    both_c = F.col("pi_coverage_before").isNotNull() & F.col("pi_coverage_after").isNotNull()
    return updates.groupBy("series_id").agg(
        F.count_if(both_m).alias("n_mase"),
        F.avg(F.when(both_m, F.col("mase_before"))).alias("mase_before_mean"),
        F.avg(F.when(both_m, F.col("mase_after"))).alias("mase_after_mean"),
        F.count_if(both_c).alias("n_cov"),
        F.avg(F.when(both_c, F.col("pi_coverage_before"))).alias("cov_before_mean"),
        F.avg(F.when(both_c, F.col("pi_coverage_after"))).alias("cov_after_mean"))


def update_reason_summary(updates: DataFrame) -> DataFrame:
    """Updates per normalised reason with failures and mean refit duration."""
    return (updates.withColumn("reason", clean_token("reason"))
            .groupBy("series_id", "reason").agg(
                F.count(F.lit(1)).alias("n_updates"),
                F.count_if(F.col("status") == "failed").alias("n_failed"),
                F.round(F.avg("duration_s"), 2).alias("mean_duration_s")))


def recent_updates(updates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent updates per series (ties: greater update_id)."""
    r = F.row_number().over(series_order(F.col("ts").desc(), F.col("update_id").desc()))
    return (updates.withColumn("__r", r).where(F.col("__r") <= n)
            .select("update_id", "series_id", "ts", "strategy", clean_token("reason").alias("reason"),
                    "duration_s", "mase_before", "mase_after", "pi_coverage_before",
                    "pi_coverage_after"))


def last_update(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Last update time and update count of every catalogued series."""
    per = updates.groupBy("series_id").agg(F.max("ts").alias("last_update"),
                                           F.count(F.lit(1)).alias("n_updates"))
    return (catalog.select("series_id").join(per, "series_id", "left")
            .select("series_id", "last_update",
                    F.coalesce("n_updates", F.lit(0)).alias("n_updates")))


def approx_interval_bounds(forecasts: DataFrame, z: float = 1.28, k: float = 0.1) -> DataFrame:
    """Bounds ``yhat -/+ z*k*sd`` with sd the population std of the origin's path."""
    sd = F.stddev_pop("yhat").over(by_series("model", "train_end"))
    df = forecasts.withColumn("__sd", sd)
    half = F.lit(z * k) * F.col("__sd")
    return df.select("forecast_id", "series_id", "model", "train_end", "horizon", "ts", "yhat",
                     (F.col("yhat") - half).alias("lo"), (F.col("yhat") + half).alias("hi"))


def preferred_source(forecasts: DataFrame, primary: str = "online",
                     fallback: str = "backtest") -> DataFrame:
    """Per series the ``primary`` model's rows if it has any, else ``fallback``."""
    has = F.max((F.col("model") == primary).cast("int")).over(by_series())
    df = forecasts.where(F.col("model").isin(primary, fallback)).withColumn("__has", has)
    keep = F.when(F.col("__has") == 1, F.col("model") == primary).otherwise(F.col("model") == fallback)
    return df.where(keep).select("forecast_id", "series_id", F.col("model").alias("source"),
                                 "train_end", "horizon", "ts", "yhat", "lo", "hi")


def interval_margins(dev: DataFrame, percent: int = 80) -> DataFrame:
    """(series_id, model, n_dev, margin): the least number, possibly negative,
    by which intervals must grow on both sides to hold ``percent`` of the rows."""
    short = F.greatest(F.col("lo") - F.col("y_true"), F.col("y_true") - F.col("hi"))
    w = by_series("model")
    ranked = dev.withColumn("short", short).withColumn("n", F.count(F.lit(1)).over(w)) \
        .withColumn("r", F.row_number().over(w.orderBy("short")))
    enough = F.col("r") * 100 >= F.col("n") * percent
    return ranked.groupBy("series_id", "model").agg(
        F.count(F.lit(1)).alias("n_dev"), F.min(F.when(enough, F.col("short"))).alias("margin"))


def interval_coverage(rows: DataFrame) -> DataFrame:
    """Coverage and mean width of the logged bounds (lo, hi) and of the new
    ones (new_lo, new_hi); new bounds that cross hold nothing."""
    share = lambda lo, hi: 100.0 * F.avg(F.col("y_true").between(F.col(lo), F.col(hi)).cast("double"))
    return rows.groupBy("series_id", "model").agg(
        F.count(F.lit(1)).alias("n_test"), share("lo", "hi").alias("coverage_before"),
        share("new_lo", "new_hi").alias("coverage_after"), F.avg(F.col("hi") - F.col("lo")).alias("width_before"),
        F.avg(F.when(F.col("new_hi") >= F.col("new_lo"), F.col("new_hi") - F.col("new_lo"))
              .when(F.col("new_hi") < F.col("new_lo"), 0.0)).alias("width_after"))
