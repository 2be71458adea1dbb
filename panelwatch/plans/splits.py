"""Queries of the split / origin / training-window layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import forecast as FC
from panelwatch.operators import metrics as M
from panelwatch.operators import splits as S
from panelwatch.plans import inputs as I
from panelwatch.plans.cleaning import CLEAN_CTE
from panelwatch.plans.output import fresh, keep_by_series, keep_table
from panelwatch.session import materialize
from panelwatch.sources import read_table


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with load, ranked and labelled train / dev / test."""
    return S.split_positions(I.whole_series(spark, base))


def model_rows(spark: SparkSession, base: str) -> DataFrame:
    """The split rows with only what forecasting jobs read, stored once."""
    return materialize(split_rows(spark, base).select("series_id", "ts", "load", "n", "pos", "n_tr", "n_trdev", "split"))


def chrono_split_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the split table partitioned by series and split; return it."""
    rows = split_rows(spark, base).select("series_id", "ts", "load", "split")
    return keep_by_series(spark, rows, out, "splits", "split", rows=I.readings(spark, base).count())


def chrono_split(spark: SparkSession, base: str) -> DataFrame:
    """80/10/10 chronological split of every clean series."""
    return chrono_split_job(spark, base, fresh(spark, "chrono-split"))


def split_report(spark: SparkSession, base: str) -> DataFrame:
    return S.split_report(split_rows(spark, base))


def forecast_origins(spark: SparkSession, base: str) -> DataFrame:
    """Dev (24 h / stride 24) and test (168 h / stride 168) backtest origins."""
    return S.forecast_origins(split_rows(spark, base))


def horizon_expansion(spark: SparkSession, base: str) -> DataFrame:
    return S.horizon_expansion(split_rows(spark, base))


def expanding_pool_moments(spark: SparkSession, base: str) -> DataFrame:
    return S.expanding_pool_moments(split_rows(spark, base))


def rolling_pool_moments(spark: SparkSession, base: str) -> DataFrame:
    updates = read_table(spark, base, "model_updates")
    return S.rolling_pool_moments(updates, I.whole_series(spark, base), rows=I.readings(spark, base).count())


def retrain_schedule(spark: SparkSession, base: str) -> DataFrame:
    return S.retrain_schedule(split_rows(spark, base))


def sliding_sequences(spark: SparkSession, base: str) -> DataFrame:
    train = split_rows(spark, base).where(F.col("split") == "train")
    return S.sliding_sequences(train)


def minmax_scaling(spark: SparkSession, base: str) -> DataFrame:
    return S.minmax_scaling(split_rows(spark, base))


def neural_horizon_stamps(spark: SparkSession, base: str) -> DataFrame:
    """Clock-hour step layout of the learned forecaster's test origins."""
    sched = retrain_schedule(spark, base).where(F.col("fit_pos").isNotNull())
    return S.clock_horizon(sched, I.clean(spark, base), 24)


def seasonal_naive_forecast(spark: SparkSession, base: str) -> DataFrame:
    return FC.seasonal_naive(I.clean_load(spark, base))


def seasonal_naive_steps(spark: SparkSession, base: str) -> DataFrame:
    return FC.seasonal_naive_steps(split_rows(spark, base))


def seasonal_naive_backtest_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the step-level seasonal-naive forecasts of every dev and test
    origin per series, then their scores per series and split; return the
    scores."""
    rows = materialize(split_rows(spark, base))
    steps = keep_by_series(spark, FC.seasonal_naive_steps(rows), out, "naive_steps")
    scores = M.evaluate(steps, M.train_scale(rows), ["series_id", "split"], coverage=False)
    return keep_table(spark, scores, out, "naive_scores")


def seasonal_naive_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal-naive backtest at every dev and test origin, scored per split."""
    return seasonal_naive_backtest_job(spark, base, fresh(spark, "naive-backtest"))


# Reference SQL (DuckDB) restating the split queries.
SPLIT_CTE = CLEAN_CTE + """,
t AS (SELECT * FROM clean WHERE load IS NOT NULL),
sp AS (
  SELECT *, CASE WHEN pos < tr THEN 'train' WHEN pos < de THEN 'dev' ELSE 'test' END AS split
  FROM (SELECT *, floor(n * 0.8::DOUBLE)::BIGINT AS tr, floor(n * (0.8::DOUBLE + 0.1::DOUBLE))::BIGINT AS de
        FROM (SELECT *, count(*) OVER (PARTITION BY series_id) AS n,
                     row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos FROM t))),
ev AS (
  SELECT *, pos - CASE WHEN split = 'dev' THEN tr ELSE de END AS q,
         CASE WHEN split = 'dev' THEN de - tr ELSE n - de END AS m,
         CASE WHEN split = 'dev' THEN 24 ELSE 168 END AS hl
  FROM sp WHERE split IN ('dev', 'test')),
orig AS (SELECT * FROM ev WHERE q % hl = 0 AND q + hl <= m AND tr + q >= 1440)"""

CHRONO_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT series_id, ts, load, split FROM sp"

SPLIT_REPORT_SQL = "WITH " + SPLIT_CTE + """
SELECT series_id, split, count(*) AS n_rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS pct,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM sp GROUP BY series_id, split
"""

FORECAST_ORIGINS_SQL = "WITH " + SPLIT_CTE + """
SELECT series_id, split, q::INT AS origin_pos, ts AS train_end, hl AS horizon_len,
       (tr + q)::BIGINT AS history_rows FROM orig
"""

HORIZON_EXPANSION_SQL = "WITH " + SPLIT_CTE + """
SELECT o.series_id, o.split, o.ts AS train_end, (e.q - o.q + 1)::INT AS horizon, e.ts, e.load AS y_true
FROM orig o JOIN ev e ON e.series_id = o.series_id AND e.split = o.split
 AND e.q >= o.q AND e.q < o.q + o.hl
"""

EXPANDING_POOL_MOMENTS_SQL = "WITH " + SPLIT_CTE + """
SELECT o.series_id, o.split, o.ts AS train_end, count(*) AS n_pool,
       avg(p.load) AS mean_load, stddev_samp(p.load) AS sd_load
FROM orig o JOIN sp p ON p.series_id = o.series_id
 AND (p.split = 'train' OR (p.split = o.split AND p.pos - CASE WHEN o.split = 'dev' THEN o.tr ELSE o.de END < o.q))
GROUP BY 1, 2, 3
"""

ROLLING_POOL_MOMENTS_SQL = "WITH " + SPLIT_CTE + """,
u AS (SELECT update_id, series_id, timezone('UTC', ts) AS ts FROM model_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS k FROM t),
j AS (SELECT u.update_id, u.series_id, u.ts, x.ts AS xts, x.load,
             row_number() OVER (PARTITION BY u.update_id ORDER BY x.ts DESC) AS back
      FROM u LEFT JOIN t x ON x.series_id = u.series_id AND x.ts <= u.ts)
SELECT update_id, series_id, ts, count(load) AS n_window, min(xts) AS window_start,
       avg(load) AS mean_load, stddev_samp(load) AS sd_load
FROM j WHERE back <= 2160 GROUP BY 1, 2, 3
"""

RETRAIN_SCHEDULE_SQL = "WITH " + SPLIT_CTE + """,
o AS (SELECT series_id, q, ts, tr FROM ev WHERE split = 'test' AND q % 24 = 0 AND q + 24 <= m),
f AS (SELECT *, min(CASE WHEN tr + q >= 1440 THEN q END) OVER (PARTITION BY series_id) AS qw FROM o)
SELECT series_id, q::INT AS origin_pos, ts AS train_end, least(tr + q, 8760)::BIGINT AS history_rows,
       coalesce(tr + q >= 1440 AND (q - qw) % 24 = 0, false) AS refit,
       CASE WHEN tr + q >= 1440 THEN q END::INT AS fit_pos
FROM f
"""

MINMAX_SCALING_SQL = "WITH " + SPLIT_CTE + """,
b AS (SELECT *, min(CASE WHEN split = 'train' THEN load END) OVER (PARTITION BY series_id) AS lo,
             max(CASE WHEN split = 'train' THEN load END) OVER (PARTITION BY series_id) AS hi FROM sp)
SELECT series_id, ts, split, load,
       CASE WHEN lo IS NULL OR hi = lo THEN load ELSE (load - lo) / (hi - lo) END AS scaled, lo, hi
FROM b
"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH " + SPLIT_CTE + """
SELECT series_id, ts, load AS y_true, lag(load, 24) OVER (PARTITION BY series_id ORDER BY ts) AS yhat
FROM t QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts) > 24
"""
