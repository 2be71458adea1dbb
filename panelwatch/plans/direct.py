"""Queries of the learned direct multi-horizon forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.functions import by_series
from panelwatch.operators import direct as D
from panelwatch.operators import metrics as M
from panelwatch.operators import pooled
from panelwatch.operators import sarima as A
from panelwatch.operators import splits as S
from panelwatch.operators.forecast import pool_tail
from panelwatch.plans import inputs as I
from panelwatch.plans.forecast import order_grid_of
from panelwatch.plans.output import fresh, keep_by_series
from panelwatch.plans.splits import model_rows
from panelwatch.session import materialize

Z80, SPREAD = 1.28, 0.1  # interval half-width = Z80 * SPREAD * spread of the path
STEP = ["series_id", "train_end", "horizon"]


def direct_steps(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Forecast of the direct model for each step of each scheduled origin,
    with interval bounds from the spread of the path."""
    steps = D.direct_forecasts(rows, schedule).select(
        "series_id", "train_end", "n_windows", F.posexplode("yhat").alias("i", "yhat"))
    half = F.lit(Z80 * SPREAD) * F.stddev_pop("yhat").over(by_series("train_end"))
    return steps.select("series_id", "train_end", (F.col("i") + 1).cast("int").alias("horizon"), "yhat",
                        (F.col("yhat") - half).alias("lo"), (F.col("yhat") + half).alias("hi"), "n_windows")


def neural_direct_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Test-origin forecasts of the direct 168 -> 24 model, refitted at each
    origin on the capped history, laid out on clock hours with the actual
    load and approximate interval bounds."""
    rows = model_rows(spark, base)
    sched = S.retrain_schedule(rows).where("fit_pos IS NOT NULL")
    layout = S.clock_horizon(sched, rows, D.H)
    df = layout.join(direct_steps(rows, sched), STEP, "left") \
        .join(sched.select("series_id", "train_end", "refit", "fit_pos"), ["series_id", "train_end"], "left")
    return df.select("series_id", "train_end", "horizon", "ts", "y_true", "yhat", "lo", "hi",
                     "refit", "fit_pos", "n_windows")


def seasonal_arima_steps(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Forecast of the seasonal ARIMA for the same hours, fitted at each origin
    on the train rows and the test rows before it."""
    at = schedule.select("series_id", F.col("train_end").alias("ts"), F.lit(D.H).alias("H"))
    known = S.load_split(rows, "test").select("series_id", "ts", "load", "split").join(at, ["series_id", "ts"], "left")
    return A.forecast_at_origins(known, A.best_orders(order_grid_of(rows)), by_hour=True)


def direct_forecast_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the direct model and the seasonal ARIMA at the same test
    origins, beside the MASE of repeating the last day."""
    rows = model_rows(spark, base)
    sched = materialize(S.retrain_schedule(rows).where("fit_pos IS NOT NULL"))
    steps = materialize(S.clock_horizon(sched, rows, D.H))
    last_day = pool_tail(rows, {"test": (D.H, D.H)}, D.H).select("series_id", F.col("ts").alias("train_end"), "tail")
    naive = steps.join(last_day, ["series_id", "train_end"]).select(
        *STEP, F.get("tail", F.col("horizon") - 1).alias("yhat"),
        *[F.lit(None).cast("double").alias(c) for c in ("lo", "hi")])
    scale = materialize(M.train_scale(rows))
    out = steps.groupBy("series_id").agg(F.count_distinct("train_end").alias("n_origins"), F.count("y_true").alias("n_steps"))
    metrics = ["n", "mase", "smape", "mse", "rmse", "mape", "coverage_80"]
    models = {"naive": naive, "direct": direct_steps(rows, sched), "sarima": seasonal_arima_steps(rows, sched)}
    for name, forecasts in models.items():
        scores = M.evaluate(steps.join(forecasts.select(*STEP, "yhat", "lo", "hi"), STEP), scale, ["series_id"]) \
            .withColumnRenamed("n_forecasts", "n")
        out = out.join(scores.select("series_id", *[F.col(m).alias(f"{name}_{m}") for m in metrics]), "series_id", "left")
    return out.fillna(0, ["direct_n", "sarima_n"]).select(
        "series_id", "n_origins", "n_steps", "naive_mase", *[f"{n}_{m}" for n in ("direct", "sarima") for m in metrics])


def pooled_forecast_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the forecasts of the panel's common model per series, origin and
    hour; return each series' scores and next day."""
    steps = pooled.pooled_steps(materialize(I.clean_load(spark, base).select("series_id", "ts", "load")))
    return pooled.pooled_scores(keep_by_series(spark, steps, out, "steps"))


def pooled_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One model for all series, scored on later days, and every series' next 24 hours."""
    return pooled_forecast_job(spark, base, fresh(spark, "pooled-forecast"))
