"""The selection job: each series gets the forecaster that did best on dev."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import anomaly as N
from panelwatch.operators import direct as D
from panelwatch.operators import forecast as FC
from panelwatch.operators import metrics as M
from panelwatch.operators import sarima as A
from panelwatch.operators import splits as S
from panelwatch.plans.forecast import DAY_AHEAD, day_ahead_steps, order_grid_of
from panelwatch.plans.splits import model_rows
from panelwatch.session import materialize

#: The forecasters, in the order in which ties are decided.
MODELS = ("naive", "sarima", "direct")
HOURS = 24


def direct_day_ahead(split: DataFrame) -> DataFrame:
    """Day-ahead forecasts of the learned model over dev and test.  It works on
    test rows, so dev rows take their place for the dev part."""
    dev = split.where("split <> 'test'").withColumns({
        "split": F.when(F.col("split") == "dev", "test").otherwise(F.col("split")), "n": F.col("n_trdev"), "n_trdev": F.col("n_tr")})
    parts = []
    for name, rows in (("dev", dev), ("test", split)):
        paths = D.direct_forecasts(rows, S.retrain_schedule(rows).where("fit_pos IS NOT NULL"))
        parts.append(paths.select("series_id", F.lit(name).alias("split"), "train_end", F.posexplode("yhat").alias("i", "yhat")))
    return parts[0].unionByName(parts[1]).withColumn("horizon", (F.col("i") + 1).cast("int")).drop("i")


def next_day(rows: DataFrame) -> DataFrame:
    """(series_id, model, forecast): what each model says about the hours after a
    series' last load, from all its loads."""
    last = rows.groupBy("series_id").agg(F.max("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
    day = N.latest_rows(rows.select("series_id", "ts", "load"), HOURS).groupBy("series_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "load"))), lambda x: x["load"]).alias("forecast"))
    naive = day.where(F.size("forecast") == HOURS).select("series_id", F.lit("naive").alias("model"), "forecast")
    fits = A.refits(rows, last.select("series_id", "ts", F.lit("future").alias("reason")), A.ALL_ROWS, HOURS)
    sarima = fits.select("series_id", F.lit("sarima").alias("model"), F.col("yhat").alias("forecast"))
    schedule = last.select("series_id", F.col("ts").alias("train_end"), F.lit(0).alias("origin_pos"), F.lit(0).alias("fit_pos"))
    direct = D.direct_forecasts(rows.withColumn("split", F.lit("train")), schedule.toDF(*schedule.columns)) \
        .select("series_id", F.lit("direct").alias("model"), F.col("yhat").alias("forecast"))
    return naive.unionByName(sarima).unionByName(direct)


def champion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Per series the dev score of every forecaster, the best of them, its test
    score beside that of repeating the last day, and its forecast of the next 24 hours."""
    rows = model_rows(spark, base)
    naive = materialize(FC.seasonal_naive_steps(rows, DAY_AHEAD).select("series_id", "split", "train_end", "horizon", "y_true", "yhat"))
    step = ["series_id", "split", "train_end", "horizon"]
    forecasts = {"naive": naive.select(*step, "yhat"), "direct": direct_day_ahead(rows).select(*step, "yhat"),
                 "sarima": day_ahead_steps(rows, materialize(order_grid_of(rows))).select(*step, "yhat")}
    scale, scores = M.train_scale(rows), None
    for name in MODELS:
        part = M.evaluate(naive.drop("yhat").join(forecasts[name], step, "left"), scale, ["series_id", "split"], coverage=False) \
            .select("series_id", "split", F.lit(name).alias("model"), "mase")
        scores = part if scores is None else scores.unionByName(part)
    scores = materialize(scores)
    mase = lambda split, name: F.max(F.when((F.col("split") == split) & (F.col("model") == name), F.col("mase")))
    out = naive.where("split = 'dev'").select("series_id").distinct().join(scores.groupBy("series_id").agg(
        *[mase("dev", n).alias(f"{n}_dev_mase") for n in MODELS], *[mase("test", n).alias(f"{n}_test_mase") for n in MODELS]),
        "series_id", "left")
    least = F.least(*[f"{n}_dev_mase" for n in MODELS])
    champion, test = F.lit(MODELS[0]), F.col("naive_test_mase")
    for n in reversed(MODELS):
        champion = F.when(F.col(f"{n}_dev_mase") == least, n).otherwise(champion)
        test = F.when(F.col("champion") == n, F.col(f"{n}_test_mase")).otherwise(test)
    out = out.withColumn("champion", champion).withColumn("champion_test_mase", test)
    future = next_day(rows).withColumnRenamed("model", "champion")
    return out.join(future, ["series_id", "champion"], "left").select(
        "series_id", *[f"{n}_dev_mase" for n in MODELS], "champion", "champion_test_mase", "naive_test_mase", "forecast")
