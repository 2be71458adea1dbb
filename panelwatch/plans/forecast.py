"""Queries of the order search, forecast and backtest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import diagnose as D
from panelwatch.operators import forecast as FC
from panelwatch.operators import metrics as M
from panelwatch.operators import sarima as A
from panelwatch.operators import splits as S
from panelwatch.plans import inputs as I
from panelwatch.plans.output import fresh, keep_by_series, keep_table
from panelwatch.plans.splits import model_rows, split_rows
from panelwatch.session import materialize


def order_grid_of(rows: DataFrame) -> DataFrame:
    """The 16 small orders of every series fitted on the train rows of the split rows ``rows``."""
    return A.search_orders(rows.where("split = 'train'")).withColumn("s", F.lit(A.PERIOD))


def order_grid(spark: SparkSession, base: str) -> DataFrame:
    return order_grid_of(split_rows(spark, base))


def order_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """All 16 seasonal ARIMA candidates per series (fitted on train rows)
    with AIC, BIC, failures and the chosen order flagged."""
    return A.mark_selected(order_grid(spark, base))


def full_order_search_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write all 144 candidates of every series with their criteria, the best
    under each choice of differencing and the choice that the unit root tests advise; return them."""
    rows = materialize(I.clean_load(spark, base).select("series_id", "ts", "load"))
    advice = D.differencing_advice(D.adf(rows), rows).select("series_id", F.struct("d", "sd").alias("advice"))
    found = A.mark_selected(A.search_all_orders(rows)).join(advice, "series_id", "left")
    advised = F.coalesce(F.struct("d", "sd") == F.col("advice"), F.lit(False))
    return keep_table(spark, found.withColumn("advised", advised).drop("advice"), out, "orders")


def full_order_search(spark: SparkSession, base: str) -> DataFrame:
    return full_order_search_job(spark, base, fresh(spark, "full-order-search"))


def sarima_forecast(spark: SparkSession, base: str, H: int = 24) -> DataFrame:
    """Forecast ``H`` hours past the end of each series with orders chosen and
    coefficients fitted on all its rows; failed fits give NULL forecasts."""
    rows = materialize(I.clean_load(spark, base).select("series_id", "ts", "load"))
    last = rows.groupBy("series_id").agg(F.max("ts").alias("ts")).withColumn("reason", F.lit("future"))
    fits = A.refits(rows, last, window=A.ALL_ROWS, steps=H)
    path = F.arrays_zip(*[F.coalesce(c, F.array_repeat(F.lit(None).cast("double"), H)).alias(c) for c in ("yhat", "lo", "hi")])
    steps = fits.select("series_id", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("train_end"), *A.ORDER_COLS,
                        F.posexplode(path).alias("i", "f"))
    return steps.select("series_id", "train_end", (F.col("i") + 1).alias("horizon"),
                        (F.col("train_end") + F.make_interval(hours=F.col("i"))).alias("ts"), "f.*", *A.ORDER_COLS)


#: Horizon and stride of day-ahead backtests on both evaluated splits.
DAY_AHEAD = {"dev": (24, 24), "test": (24, 24)}


def day_ahead_steps(split: DataFrame, grid: DataFrame, with_calendar: bool = False) -> DataFrame:
    """Day-ahead forecasts over dev and test: the history of an origin is the
    train rows and the earlier rows of its own split."""
    origins = S.origin_rows(split, DAY_AHEAD).where("is_origin").select("series_id", "ts", "H")
    steps = [A.forecast_at_origins(
        S.load_split(split, part).select("series_id", "ts", "load", "split").join(
            origins, ["series_id", "ts"], "left"), A.best_orders(grid), with_calendar=with_calendar) for part in DAY_AHEAD]
    return steps[0].unionByName(steps[1])


def calendar_backtest_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the day-ahead forecasts of a seasonal ARIMA that knows the hour of day
    and the day of week, and their scores beside those of repeating the last day; return the scores."""
    rows = model_rows(spark, base)
    steps = keep_by_series(spark, day_ahead_steps(rows, materialize(order_grid_of(rows)), True), out, "steps")
    key, scale = ["series_id", "split"], M.train_scale(rows)
    counts = steps.groupBy(*key).agg(F.count_distinct("train_end").alias("n_origins"), F.count(F.lit(1)).alias("n_steps"))
    naive = M.evaluate(FC.seasonal_naive_steps(rows, DAY_AHEAD), scale, key, coverage=False)
    scores = counts.join(M.evaluate(steps, scale, key), key, "left") \
        .join(naive.select(*key, F.col("mase").alias("naive_mase")), key, "left").fillna(0, ["n_forecasts"])
    return keep_table(spark, scores.select(*key, "n_origins", "n_steps", "n_forecasts", "mase", "smape", "mse", "rmse", "mape",
                                           "coverage_80", "naive_mase"), out, "scores")


def calendar_model_backtest(spark: SparkSession, base: str) -> DataFrame:
    return calendar_backtest_job(spark, base, fresh(spark, "calendar-backtest"))


def backtest_of(split: DataFrame, grid: DataFrame) -> DataFrame:
    """Rolling-origin forecasts over dev (24 h, stride 24) and test (168 h,
    stride 168) of the split rows ``split`` with the orders chosen from
    ``grid``: the model at each origin is fitted on every row before it."""
    return A.forecast_at_origins(S.with_horizons(split), A.best_orders(grid))


def expanding_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Backtest forecasts of every series, step by step."""
    rows = model_rows(spark, base)
    return backtest_of(rows, order_grid_of(rows))


def backtest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Standard metrics of the backtest per series and split."""
    rows = model_rows(spark, base)
    return M.evaluate(backtest_of(rows, order_grid_of(rows)), M.train_scale(rows), ["series_id", "split"])
