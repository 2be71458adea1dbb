"""Shared derived inputs of the query plans (clean readings, forecast rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import anomaly as A
from panelwatch.operators import cleaning as C
from panelwatch.session import dealt_by_size
from panelwatch.sources import read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "meter_readings")


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean metering table: one row per series and hour."""
    feed = readings(spark, base)
    return C.dedupe_readings(feed, feed.count())


def clean_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with a load value."""
    return C.with_load(clean(spark, base))


def whole_series(spark: SparkSession, base: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Clean rows with a load value, each series in one task, for windows over it.
    ``cleaned``, here and below, is the stored clean table, if the caller has it."""
    return dealt_by_size(C.with_load(cleaned or clean(spark, base)), readings(spark, base).count(), "series_id")


def forecast_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecast_log")


def forecast_rows(spark: SparkSession, base: str, model: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Newest forecast per (series_id, ts) of ``model`` with its actual load."""
    fc = A.newest_forecasts(forecast_log(spark, base), model)
    return A.attach_actuals(fc, cleaned or clean(spark, base))


def anomaly_rows(spark: SparkSession, base: str) -> DataFrame:
    """Backtest forecasts with residual z-scores, CUSUM, flags and labels."""
    return A.anomaly_rows(forecast_rows(spark, base, "backtest"))


def online_rows(spark: SparkSession, base: str) -> DataFrame:
    """Served (online) forecasts with actuals, NULL actual or forecast dropped."""
    return (forecast_rows(spark, base, "online")
            .where(F.col("y_true").isNotNull() & F.col("yhat").isNotNull()))
