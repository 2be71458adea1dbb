"""Queries of the scoring job and the monitoring views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import anomaly as A
from panelwatch.operators import known_then as K
from panelwatch.operators import metrics as M
from panelwatch.plans import inputs as I
from panelwatch.plans.output import fresh, keep_table
from panelwatch.plans.splits import SPLIT_CTE, split_rows
from panelwatch.sources import read_table


def scored_forecasts(spark: SparkSession, base: str, rows: DataFrame | None = None) -> DataFrame:
    """Unique logged forecasts with actual load and the split of their hour.
    ``rows`` are the stored split rows, if the caller has them."""
    fc = A.unique_forecasts(I.forecast_log(spark, base))
    labels = (rows or split_rows(spark, base)).select("series_id", "ts", F.col("load").alias("y_true"), "split")
    return fc.join(labels, ["series_id", "ts"])


def evaluation_of(spark: SparkSession, base: str, rows: DataFrame | None = None) -> DataFrame:
    """MASE, sMAPE, MSE, RMSE, MAPE and coverage per series, model and split."""
    scale = M.train_scale(rows or split_rows(spark, base))
    return M.evaluate(scored_forecasts(spark, base, rows), scale, ["series_id", "model", "split"])


def test_comparison_of(summary: DataFrame) -> DataFrame:
    """Models side by side on the test split of a score summary."""
    return (summary.where(F.col("split") == "test")
            .select("series_id", "model", "mase", "smape", "rmse", "coverage_80"))


def forecast_evaluation_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the score summary and, from it, the test-only comparison;
    return the summary."""
    summary = keep_table(spark, evaluation_of(spark, base), out, "evaluation")
    keep_table(spark, test_comparison_of(summary), out, "test_comparison")
    return summary


def forecast_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """MASE, sMAPE, MSE, RMSE, MAPE and coverage per series, model and split."""
    return forecast_evaluation_job(spark, base, fresh(spark, "forecast-evaluation"))


def test_split_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Models side by side on the test split."""
    return test_comparison_of(evaluation_of(spark, base))


def interval_recalibration_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Learn on dev how far the logged intervals must move to cover 80 percent,
    write the test forecasts with their new bounds and return the check on them."""
    rows = keep_table(spark, scored_forecasts(spark, base).where(
        "split IN ('dev', 'test') AND yhat IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL"), out, "scored")
    key = ["series_id", "model"]
    margins = keep_table(spark, M.interval_margins(rows.where("split = 'dev'")), out, "margins")
    test = rows.where("split = 'test'").join(margins.select(*key, "margin"), key, "left") \
        .withColumn("new_lo", F.col("lo") - F.col("margin")).withColumn("new_hi", F.col("hi") + F.col("margin")).drop("margin")
    checked = M.interval_coverage(keep_table(spark, test, out, "recalibrated_forecasts"))
    return margins.join(checked, key, "full").fillna(0, ["n_dev", "n_test"]).select(
        *key, "n_dev", "n_test", "margin", "coverage_before", "coverage_after", "width_before", "width_after")


def interval_recalibration(spark: SparkSession, base: str) -> DataFrame:
    """Forecast intervals moved to cover 80 percent on dev, and how they do on test."""
    return interval_recalibration_job(spark, base, fresh(spark, "interval-recalibration"))


def rolling_week_scores(spark: SparkSession, base: str) -> DataFrame:
    scale = M.train_scale(split_rows(spark, base))
    return M.rolling_week_scores(I.online_rows(spark, base), scale)


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One monitoring row per served series.  ``as_of`` is the day of its last
    scored hour, or of its last forecast where no load has arrived."""
    online = A.newest_forecasts(I.forecast_log(spark, base), "online")
    served = online.groupBy("series_id").agg(F.to_date(F.max("ts")).alias("last_served"))
    kpi = M.last_week_kpis(I.online_rows(spark, base))
    z = A.residual_zscore(I.forecast_rows(spark, base, "backtest")).select(
        "series_id", F.to_date("ts").alias("day"), "flag_z")
    flagged = (z.where(F.col("flag_z") == 1).groupBy("series_id", "day")
               .agg(F.count(F.lit(1)).alias("anomaly_hours")))
    upd = (read_table(spark, base, "model_updates").groupBy("series_id")
           .agg(F.max("ts").alias("last_update")))
    out = served.join(kpi, "series_id", "left").withColumn("as_of", F.coalesce("as_of", "last_served"))
    out = out.join(flagged, (out.series_id == flagged.series_id) & (out.as_of == flagged.day),
                   "left").drop(flagged.series_id)
    out = out.join(upd, "series_id", "left")
    return out.select("series_id", "kpi_mase", "kpi_coverage", "as_of",
                      F.coalesce("anomaly_hours", F.lit(0)).cast("long").alias("anomaly_hours"),
                      "last_update")


def update_before_after(spark: SparkSession, base: str) -> DataFrame:
    return M.update_before_after(read_table(spark, base, "model_updates"))


def update_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.update_reason_summary(read_table(spark, base, "model_updates"))


def recent_updates(spark: SparkSession, base: str) -> DataFrame:
    return M.recent_updates(read_table(spark, base, "model_updates"))


def last_update(spark: SparkSession, base: str) -> DataFrame:
    return M.last_update(read_table(spark, base, "series_catalog"),
                         read_table(spark, base, "model_updates"))


def approx_interval_bounds(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_interval_bounds(A.unique_forecasts(I.forecast_log(spark, base)))


def preferred_forecast_source(spark: SparkSession, base: str) -> DataFrame:
    return M.preferred_source(A.unique_forecasts(I.forecast_log(spark, base)))


def issue_time_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Logged forecasts by lead time against a naive forecast made only from the
    readings that had arrived when they were issued."""
    forecasts = A.attach_actuals(A.unique_forecasts(I.forecast_log(spark, base)), I.clean_load(spark, base))
    return K.skill_by_lead_time(K.with_known_naive(forecasts.where("y_true IS NOT NULL"), I.readings(spark, base)))


# Reference SQL (DuckDB) restating the score queries.
ISSUE_TIME_BENCHMARK_SQL = """
WITH r AS (SELECT DISTINCT series_id, date_trunc('hour', timezone('UTC', ts)) AS hour, received_at, revision, reading_id,
                  CASE WHEN NOT isnan(load) THEN load END AS load FROM meter_readings),
f AS (SELECT DISTINCT forecast_id, series_id, model, horizon, timezone('UTC', ts) AS ts, issued_at, yhat FROM forecast_log),
truth AS (SELECT series_id, hour, arg_max(struct_pack(load := load), (revision, received_at, reading_id)).load AS y_true
          FROM r GROUP BY ALL),
day AS (SELECT f.forecast_id, r.hour, arg_max(struct_pack(load := r.load), (r.revision, r.received_at, r.reading_id)).load AS load
        FROM f JOIN r ON r.series_id = f.series_id AND r.hour < f.ts AND r.received_at <= f.issued_at
                     AND hour(r.hour) = hour(f.ts) AND date_trunc('hour', f.ts) = f.ts
        GROUP BY ALL),
naive AS (SELECT forecast_id, arg_max(load, hour) AS naive FROM day WHERE load IS NOT NULL GROUP BY ALL)
SELECT series_id, model, horizon, count(*) AS n_forecasts, avg(abs(y_true - yhat)) AS model_mae,
       avg(abs(y_true - naive)) AS naive_mae,
       CASE WHEN avg(abs(y_true - naive)) <> 0 THEN 1 - avg(abs(y_true - yhat)) / avg(abs(y_true - naive)) END AS skill
FROM f JOIN naive USING (forecast_id) JOIN truth USING (series_id)
WHERE truth.hour = f.ts AND y_true IS NOT NULL AND yhat IS NOT NULL AND NOT isnan(yhat)
GROUP BY ALL
"""

SCORE_CTE = SPLIT_CTE + """,
sc AS (
  SELECT series_id,
    CASE WHEN count(*) FILTER (WHERE split = 'train') < 24
         THEN nullif(avg(d1) FILTER (WHERE split = 'train'), 0)
         ELSE nullif(avg(d24) FILTER (WHERE split = 'train'), 0) END AS scale
  FROM (SELECT *, abs(load - lag(load, 24) OVER (PARTITION BY series_id ORDER BY ts)) AS d24,
               abs(load - lag(load, 1) OVER (PARTITION BY series_id ORDER BY ts)) AS d1 FROM sp)
  GROUP BY series_id),
fu AS (SELECT DISTINCT forecast_id, series_id, model, timezone('UTC', train_end) AS train_end,
              horizon, timezone('UTC', ts) AS ts, yhat, lo, hi FROM forecast_log)"""

FORECAST_EVALUATION_SQL = "WITH " + SCORE_CTE + """,
r AS (SELECT f.*, s.load AS y, s.split, f.yhat AS f_, s.load - f.yhat AS e
      FROM fu f JOIN sp s ON s.series_id = f.series_id AND s.ts = f.ts WHERE f.yhat IS NOT NULL)
SELECT r.series_id, model, split,
  avg(abs(e)) / any_value(sc.scale) AS mase,
  100 * avg(CASE WHEN (abs(y) + abs(f_)) / 2 > 0 THEN abs(e) / ((abs(y) + abs(f_)) / 2) END) AS smape,
  avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  100 * avg(CASE WHEN y <> 0 THEN abs(e / y) END) AS mape,
  CASE WHEN count(lo) > 0 AND count(hi) > 0
       THEN 100 * avg(CASE WHEN lo <= y AND y <= hi THEN 1.0 ELSE 0.0 END) END AS coverage_80,
  count(*) AS n_forecasts
FROM r LEFT JOIN sc USING (series_id) GROUP BY r.series_id, model, split
"""

ROLLING_WEEK_SCORES_SQL = "WITH " + SCORE_CTE + """,
ol AS (SELECT * FROM fu WHERE model = 'online'
       QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY train_end DESC, forecast_id DESC) = 1),
r AS (SELECT o.series_id, o.ts, c.load AS y, o.yhat, o.lo, o.hi FROM ol o
      JOIN clean c ON c.series_id = o.series_id AND c.ts = o.ts
      WHERE c.load IS NOT NULL AND o.yhat IS NOT NULL),
w AS (SELECT *, count(*) OVER w7 AS k, avg(abs(y - yhat)) OVER w7 AS mae,
             100 * avg(CASE WHEN lo <= y AND y <= hi THEN 1.0 ELSE 0.0 END) OVER w7 AS cov
      FROM r WINDOW w7 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW))
SELECT w.series_id, ts, CASE WHEN k >= 168 THEN mae / sc.scale END AS mase_7d,
       CASE WHEN k >= 168 THEN cov END AS coverage_7d
FROM w LEFT JOIN sc USING (series_id)
"""

UPDATE_BEFORE_AFTER_SQL = """
SELECT series_id,
  count(*) FILTER (WHERE mase_before IS NOT NULL AND mase_after IS NOT NULL) AS n_mase,
  avg(mase_before) FILTER (WHERE mase_before IS NOT NULL AND mase_after IS NOT NULL) AS mase_before_mean,
  avg(mase_after) FILTER (WHERE mase_before IS NOT NULL AND mase_after IS NOT NULL) AS mase_after_mean,
  count(*) FILTER (WHERE pi_coverage_before IS NOT NULL AND pi_coverage_after IS NOT NULL) AS n_cov,
  avg(pi_coverage_before) FILTER (WHERE pi_coverage_before IS NOT NULL AND pi_coverage_after IS NOT NULL) AS cov_before_mean,
  avg(pi_coverage_after) FILTER (WHERE pi_coverage_before IS NOT NULL AND pi_coverage_after IS NOT NULL) AS cov_after_mean
FROM model_updates GROUP BY series_id
"""

UPDATE_REASON_SUMMARY_SQL = """
SELECT series_id, lower(trim(reason)) AS reason, count(*) AS n_updates,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       round(avg(duration_s), 2) AS mean_duration_s
FROM model_updates GROUP BY 1, 2
"""

RECENT_UPDATES_SQL = """
SELECT update_id, series_id, timezone('UTC', ts) AS ts, strategy, lower(trim(reason)) AS reason,
       duration_s, mase_before, mase_after, pi_coverage_before, pi_coverage_after
FROM model_updates
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, update_id DESC) <= 10
"""

LAST_UPDATE_SQL = """
SELECT c.series_id, timezone('UTC', max(u.ts)) AS last_update, count(u.update_id) AS n_updates
FROM series_catalog c LEFT JOIN model_updates u USING (series_id) GROUP BY c.series_id
"""

APPROX_INTERVAL_BOUNDS_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecast_log),
s AS (SELECT *, stddev_pop(yhat) OVER (PARTITION BY series_id, model, train_end) AS sd FROM f)
SELECT forecast_id, series_id, model, timezone('UTC', train_end) AS train_end, horizon,
       timezone('UTC', ts) AS ts, yhat, yhat - 1.28 * 0.1 * sd AS lo, yhat + 1.28 * 0.1 * sd AS hi
FROM s
"""

PREFERRED_FORECAST_SOURCE_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecast_log WHERE model IN ('online', 'backtest')),
h AS (SELECT *, max(CASE WHEN model = 'online' THEN 1 ELSE 0 END) OVER (PARTITION BY series_id) AS has FROM f)
SELECT forecast_id, series_id, model AS source, timezone('UTC', train_end) AS train_end, horizon,
       timezone('UTC', ts) AS ts, yhat, lo, hi
FROM h WHERE (has = 1 AND model = 'online') OR (has = 0 AND model = 'backtest')
"""
