"""The batch chain as one entry point: every stage writes its table and the
next stage reads that table back.

Stages: retention of the wide export, its tidy zone table, the clean
metering table, seasonality diagnostics, the chronological split, the order
search, the rolling-origin backtest and its scores.  Writing each stage
bounds the lineage a lost executor has to recompute to one stage, and lets a
failed run be inspected or resumed from the last table written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import cleaning as C
from panelwatch.operators import metrics as M
from panelwatch.operators import splits as S
from panelwatch.operators import wide as W
from panelwatch.plans import inputs as I
from panelwatch.plans.diagnose import diagnostics_of
from panelwatch.plans.forecast import backtest_of, order_grid_of
from panelwatch.plans.wide import wide
from panelwatch.session import run_dir

STAGES = ("retained", "tidy", "clean", "diagnostics", "splits", "order_grid", "backtest",
          "scores")


def _stage(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    path = os.path.join(out, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_batch_chain(spark: SparkSession, base: str, out: str, years: int = 3) -> dict[str, str]:
    """Run every stage on the tables in ``base`` and write them under ``out``;
    returns the path of each stage's table."""
    retained = _stage(spark, W.retention_cut(wide(spark, base), years), out, "retained")
    stamped = retained.withColumn("utc_timestamp", F.to_timestamp("utc_timestamp"))
    _stage(spark, W.tidy_clean(W.to_tidy(stamped)), out, "tidy")
    clean = _stage(spark, I.clean(spark, base), out, "clean")
    rows = C.with_load(clean)
    _stage(spark, diagnostics_of(rows), out, "diagnostics")
    split = _stage(spark, S.split_positions(rows), out, "splits")
    grid = _stage(spark, order_grid_of(split), out, "order_grid")
    steps = _stage(spark, backtest_of(split, grid), out, "backtest")
    scores = M.evaluate(steps, M.train_scale(split), ["series_id", "split"])
    _stage(spark, scores, out, "scores")
    return {name: os.path.join(out, name) for name in STAGES}


def end_to_end_batch(spark: SparkSession, base: str) -> DataFrame:
    """Run the chain and return its last table: backtest scores per series
    and split."""
    paths = run_batch_chain(spark, base, run_dir(spark, "batch-chain"))
    return spark.read.parquet(paths["scores"]).orderBy("series_id", F.col("split").desc())
