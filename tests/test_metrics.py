"""Scoring and monitoring queries against DuckDB formulations."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelwatch.operators.known_then import DAYS, known_loads
from panelwatch.plans import metrics as P
from panelwatch.sources import read_table
from tests.conftest import check_against_sql, to_pandas


def test_forecast_evaluation(spark, odd):
    check_against_sql(P.forecast_evaluation(spark, odd), odd, P.FORECAST_EVALUATION_SQL,
                      ["series_id", "model", "split"], rel=1e-9)


def test_rolling_week_scores(spark, odd):
    check_against_sql(P.rolling_week_scores(spark, odd), odd, P.ROLLING_WEEK_SCORES_SQL,
                      ["series_id", "ts"], rel=1e-9)


def test_update_summaries(spark, sf01):
    check_against_sql(P.update_before_after(spark, sf01), sf01, P.UPDATE_BEFORE_AFTER_SQL,
                      ["series_id"])
    check_against_sql(P.update_reason_summary(spark, sf01), sf01, P.UPDATE_REASON_SUMMARY_SQL,
                      ["series_id", "reason"])
    check_against_sql(P.recent_updates(spark, sf01), sf01, P.RECENT_UPDATES_SQL, ["update_id"])
    check_against_sql(P.last_update(spark, sf01), sf01, P.LAST_UPDATE_SQL, ["series_id"])


def test_forecast_views(spark, odd):
    check_against_sql(P.approx_interval_bounds(spark, odd), odd, P.APPROX_INTERVAL_BOUNDS_SQL,
                      ["forecast_id"])
    check_against_sql(P.preferred_forecast_source(spark, odd), odd,
                      P.PREFERRED_FORECAST_SOURCE_SQL, ["forecast_id"])


def test_dashboard_kpis_shape(spark, sf01):
    pdf = to_pandas(P.dashboard_kpis(spark, sf01))
    assert pdf.series_id.is_unique
    assert (pdf.anomaly_hours >= 0).all()


def test_kpi_day_of_a_series_without_loads(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "forecast_log")
    online = log.where("model = 'online'")
    silent = online.where(F.col("series_id") == online.agg(F.min("series_id")).first()[0]).withColumn("series_id", F.lit(7).cast("long"))
    log.unionByName(silent).write.parquet(str(tmp_path / "forecast_log.parquet"))
    for name in ("meter_readings", "model_updates"):
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    row = P.dashboard_kpis(spark, str(tmp_path)).where("series_id = 7").first()
    assert row.as_of == silent.agg(F.to_date(F.max("ts"))).first()[0]
    assert row.kpi_mase is None and row.anomaly_hours == 0


def test_naive_forecasts_from_what_was_known(spark, odd):
    check_against_sql(P.issue_time_benchmark(spark, odd), odd, P.ISSUE_TIME_BENCHMARK_SQL,
                      ["series_id", "model", "horizon"], rel=1e-9)


def test_late_readings_never_change_a_naive_forecast():
    known = pd.DataFrame([(1, 10, 0, 1, 5.0), (3, 30, 0, 2, 7.0), (3, 50, 1, 3, 8.0), (4, 40, 0, 4, np.nan)],
                         columns=["day", "received", "revision", "reading_id", "load"])
    # forecasts of day 5: before anything arrived, and as readings and a revision came in
    got = known_loads(known, np.full(6, 5), np.array([9, 10, 30, 45, 50, 99]))
    assert np.array_equal(got, [np.nan, 5, 7, 7, 8, 8], equal_nan=True)
    assert np.isnan(known_loads(known, np.array([1, 0]), np.array([99, 99]))).all()
    assert np.isnan(known_loads(known[:0], np.array([5]), np.array([99]))).all()


def test_clock_hours_of_one_series_stay_apart():
    # made-up readings: hour 0 has day 3, hour 1 has days 1 and 4, each received on the day after
    days = np.array([3, DAYS + 1, DAYS + 4])
    known = pd.DataFrame({"day": days, "received": [4, 2, 5], "revision": 0, "reading_id": [1, 2, 3], "load": [30.0, 110.0, 140.0]})
    got = known_loads(known, np.array([5, 3, DAYS + 5, DAYS + 5, DAYS + 1]), np.array([9, 9, 9, 4, 9]))
    assert np.array_equal(got, [30, np.nan, 140, 110, np.nan], equal_nan=True)
