"""The online adaptation job replayed over history as one batch plan.

At every served hour the online system tests for drift, decides whether to
refit (scheduled at 00:00 UTC, on drift, or the initial fit), refits a
seasonal ARIMA on the last 90 days (2160 clean rows, the current hour
included), logs a 24-hour forecast after scheduled and initial refits and
writes an update-log row with the rolling seven-day scores around the update.

Nothing here walks the hours one by one: all refits of a series are solved in
one pass over its loads (``sarima.refits``), each from its own window alone, and
the before/after scores are as-of lookups on the rolling-score table.  Forecast
steps are aligned on clock time: the forecast made at hour ``t`` covers
``t + 1h .. t + 24h``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.operators.sarima import ORDER_COLS

LOGGED_REASONS = ("scheduled", "initial")


def before_service(split_rows: DataFrame, triggers: DataFrame) -> DataFrame:
    """The split rows with only what precedes a series' first served hour as
    training rows, so that scales know nothing later.
    Series that are not served keep their split."""
    first = triggers.groupBy("series_id").agg(F.min("ts").alias("served_from"))
    split = F.when(F.col("served_from").isNull(), F.col("split")) \
        .when(F.col("ts") < F.col("served_from"), "train").otherwise("served")
    return split_rows.join(first, "series_id", "left").withColumn("split", split).drop("served_from")


def forecast_log(fits: DataFrame) -> DataFrame:
    """One row per logged forecast step: origin ``train_end`` = refit hour +
    1 h, ``ts = train_end + (horizon - 1) h``."""
    logged = fits.where(F.col("reason").isin(*LOGGED_REASONS) & (F.col("status") == "ok"))
    steps = logged.select("series_id", F.col("ts").alias("refit_ts"),
                          F.posexplode(F.arrays_zip("yhat", "lo", "hi")).alias("i", "f"))
    train_end = F.col("refit_ts") + F.expr("INTERVAL 1 HOUR")
    return steps.select(
        "series_id", train_end.alias("train_end"), (F.col("i") + 1).cast("int").alias("horizon"),
        (train_end + F.make_interval(hours=F.col("i"))).alias("ts"),
        F.col("f.yhat").alias("yhat"), F.col("f.lo").alias("lo"), F.col("f.hi").alias("hi"))


def served_forecasts(log: DataFrame) -> DataFrame:
    """The forecast in force at each hour: the newest origin covering it."""
    w = Window.partitionBy("series_id", "ts").orderBy(F.col("train_end").desc())
    return log.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def asof(points: DataFrame, table: DataFrame, cols: list[str], shift_hours: int = 0,
         prefix: str = "") -> DataFrame:
    """For each (series_id, ts) point, ``cols`` of the latest ``table`` row
    with ``ts <= point ts + shift_hours``: a time-ordered union and
    ``last(ignorenulls)``, so it stays one sort per series (no range join)."""
    key = points.select("series_id", "ts").distinct()
    probe = key.select("series_id", (F.col("ts") + F.make_interval(hours=F.lit(shift_hours)))
                       .alias("at"), F.col("ts").alias("point_ts"), F.lit(1).alias("kind"),
                       *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in cols])
    facts = table.select("series_id", F.col("ts").alias("at"),
                         F.lit(None).cast("timestamp").alias("point_ts"),
                         F.lit(0).alias("kind"), *cols)
    u = facts.unionByName(probe)
    w = (Window.partitionBy("series_id").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    for c in cols:
        u = u.withColumn(c, F.last(c, ignorenulls=True).over(w))
    got = u.where(F.col("kind") == 1).select(
        "series_id", F.col("point_ts").alias("ts"), *[F.col(c).alias(prefix + c) for c in cols])
    return points.join(got, ["series_id", "ts"], "left")


def update_log(fits: DataFrame, scores: DataFrame, after_hours: int = 24) -> DataFrame:
    """Update-log rows: reason, status, window size and the rolling scores
    before the update (at the refit hour) and after it (once the refitted
    model has served ``after_hours`` hours).  ``scores`` holds (series_id,
    ts, mase_7d, coverage_7d) of the served forecasts."""
    base = fits.select("series_id", "ts", F.lit("rolling_refit").alias("strategy"), "reason",
                       "status", "error", F.col("n_train").alias("n_window"), *ORDER_COLS)
    cols = ["mase_7d", "coverage_7d"]
    before = asof(base, scores, cols, 0, "b_")
    both = asof(before, scores, cols, after_hours, "a_")
    failed = F.col("status") != "ok"
    return both.select(
        "series_id", "ts", "strategy", "reason", "status", "error", "n_window", *ORDER_COLS,
        F.col("b_mase_7d").alias("mase_before"),
        F.when(~failed, F.col("a_mase_7d")).alias("mase_after"),
        F.col("b_coverage_7d").alias("pi_coverage_before"),
        F.when(~failed, F.col("a_coverage_7d")).alias("pi_coverage_after"))
