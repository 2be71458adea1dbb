"""The seasonal-naive model, which scales all scores, and its rolling-origin backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import series_order
from panelwatch.operators.splits import DEFAULT_PLAN, horizon_steps


def seasonal_naive(load_rows: DataFrame, s: int = 24) -> DataFrame:
    """``yhat`` = the load ``s`` rows earlier (row order); first ``s`` rows drop."""
    w = series_order()
    return (load_rows.select("series_id", "ts", F.col("load").alias("y_true"),
                             F.lag("load", s).over(w).alias("yhat"),
                             F.row_number().over(w).alias("__r"))
            .where(F.col("__r") > s).drop("__r"))


def pool_tail(split_rows: DataFrame, plan=None, s: int = 24) -> DataFrame:
    """Evaluated-split rows with ``tail`` = the last ``s`` pool values before
    the row, where the pool is the train rows followed by the split's rows
    (dev rows never enter a test pool)."""
    plan = plan or DEFAULT_PLAN
    train = split_rows.where((F.col("split") == "train") & (F.col("pos") >= F.col("n_tr") - s))  # no tail reaches further back
    parts = []
    for v in plan:
        parts.append(train.withColumn("view", F.lit(v)).withColumn("pidx", F.col("pos")))
        start = F.col("n_tr") if v == "dev" else F.col("n_trdev")
        parts.append(split_rows.where(F.col("split") == v).withColumn("view", F.lit(v))
                     .withColumn("pidx", F.col("n_tr") + F.col("pos") - start))
    pool = parts[0]
    for p in parts[1:]:
        pool = pool.unionByName(p)
    w = Window.partitionBy("series_id", "view").orderBy("pidx")
    pool = pool.withColumn("tail", F.collect_list("load").over(w.rowsBetween(-s, -1)))
    return pool.where(F.col("split") == F.col("view")).drop("view", "pidx")


def seasonal_naive_steps(split_rows: DataFrame, plan=None, warmup: int = 1440,
                         s: int = 24) -> DataFrame:
    """Seasonal-naive backtest: at each origin the last ``s`` pool values
    repeat over the horizon, ``yhat_h = tail[(h-1) mod s]``."""
    rows = pool_tail(split_rows, plan, s)
    steps = horizon_steps(rows, plan, warmup, origin_cols=("tail",))
    yhat = F.when(F.size("tail") == s,
                  F.element_at("tail", ((F.col("horizon") - 1) % s + 1).cast("int")))
    return steps.select("series_id", "split", "train_end", "horizon", "ts",
                        F.col("load").alias("y_true"), yhat.alias("yhat"))
