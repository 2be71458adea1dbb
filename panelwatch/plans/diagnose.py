"""Queries of the seasonality diagnostics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import cleaning as C
from panelwatch.operators import diagnose as D
from panelwatch.plans import inputs as I
from panelwatch.plans.output import fresh, keep_by_series, keep_table
from panelwatch.session import materialize


def differencing(spark: SparkSession, base: str, d: int = 1, D_: int = 1) -> DataFrame:
    """Regular and seasonal differences of every clean series (row order)."""
    return D.difference(I.clean_load(spark, base), d, D_)


def autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return D.acf(D.difference(I.clean_load(spark, base), 1, 1), 48)


def partial_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return D.pacf(autocorrelation(spark, base))


def seasonal_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Robust additive decomposition (period 24) of every clean series."""
    return D.decompose(I.clean_load(spark, base), 24)


def history_repair_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every series' hourly history with outlying and missing loads
    replaced, partitioned by series, and how many hours that were; return the
    history."""
    rows = keep_by_series(spark, D.repair(C.densify_hourly(I.clean(spark, base))), out, "repaired")
    keep_table(spark, rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_if(F.col("status") == "outlier").alias("n_outliers"),
        F.count_if(F.col("status") == "missing").alias("n_missing")), out, "repairs")
    return rows


def history_repair(spark: SparkSession, base: str) -> DataFrame:
    """Outlying and missing loads replaced from the robust trend and daily pattern."""
    return history_repair_job(spark, base, fresh(spark, "history-repair"))


def adf_unit_root(spark: SparkSession, base: str) -> DataFrame:
    """ADF test on level, first difference and lag-24 difference."""
    return D.adf(I.clean_load(spark, base), 24)


def differencing_advice(spark: SparkSession, base: str) -> DataFrame:
    return advice_of(I.clean_load(spark, base))


def advice_of(rows: DataFrame) -> DataFrame:
    return D.differencing_advice(D.adf(rows, 24), rows, 24)


def seasonality_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """One row per series: component summary, level ADF result and advice."""
    return diagnostics_of(I.clean_load(spark, base))


def diagnostics_of(rows: DataFrame) -> DataFrame:
    """Diagnostics of clean rows with load (series_id, ts, load).  The rows and
    the test results (three per series) are stored once because the
    decomposition, the tests and the advice all read them."""
    rows = materialize(rows.select("series_id", "ts", "load"))
    summary = D.component_summary(D.decompose(rows, 24))
    tests = materialize(D.adf(rows, 24))
    level = tests.where(F.col("variant") == "level").select(
        "series_id", F.col("adf_stat").alias("level_adf_stat"),
        F.col("p_value").alias("level_p_value"), F.col("used_lag").alias("level_used_lag"))
    advice = D.differencing_advice(tests, rows, 24)
    return summary.join(level, "series_id", "left").join(advice, "series_id", "left")


# Reference SQL (DuckDB) for the differenced series.
DIFFERENCING_SQL = """
WITH clean AS (
  SELECT series_id, date_trunc('hour', timezone('UTC', ts)) AS ts,
         CASE WHEN isnan(load) THEN NULL ELSE load END AS load
  FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY series_id, date_trunc('hour', timezone('UTC', ts))
                             ORDER BY revision DESC, received_at DESC, reading_id DESC) = 1),
t AS (SELECT * FROM clean WHERE load IS NOT NULL),
x AS (SELECT *, load - lag(load) OVER (PARTITION BY series_id ORDER BY ts) AS x1,
             row_number() OVER (PARTITION BY series_id ORDER BY ts) AS r FROM t),
w AS (SELECT *, x1 - lag(x1, 24) OVER (PARTITION BY series_id ORDER BY ts) AS v FROM x)
SELECT series_id, ts, v AS value FROM w WHERE r > 25
"""
