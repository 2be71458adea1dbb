"""Queries over the cleaned metering feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import cleaning as C
from panelwatch.operators import feed
from panelwatch.plans import inputs as I
from panelwatch.plans.output import fresh, keep_by_series


def reading_dedupe_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the clean table (one row per series and hour) partitioned by
    series under ``out`` and return it."""
    return keep_by_series(spark, I.clean(spark, base).select(*C.CLEAN_COLUMNS), out, "clean")


def reading_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per series and hour from the delivered metering feed."""
    return reading_dedupe_job(spark, base, fresh(spark, "reading-dedupe"))


def series_profile(spark: SparkSession, base: str) -> DataFrame:
    return C.series_profile(I.clean(spark, base))


def cadence_report(spark: SparkSession, base: str) -> DataFrame:
    return C.cadence_report(I.readings(spark, base))


def densify_hourly(spark: SparkSession, base: str) -> DataFrame:
    return C.densify_hourly(I.clean(spark, base))


def mean_imputation(spark: SparkSession, base: str) -> DataFrame:
    return C.impute_means(I.clean(spark, base))


def series_thinning(spark: SparkSession, base: str, max_points: int = 2000) -> DataFrame:
    return C.thin_series(I.clean(spark, base), max_points)


def last_rows_per_series(spark: SparkSession, base: str, n: int = 168) -> DataFrame:
    return C.last_rows(I.clean(spark, base), n)


def late_row_report(spark: SparkSession, base: str) -> DataFrame:
    return C.late_row_report(I.readings(spark, base))


def feed_delay_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Per source and hour of arrival: how late its readings came, and whether
    their delay was out of the ordinary for the source."""
    return feed.delays_by_hour(feed.delay_scores(I.readings(spark, base)))


# Reference SQL (DuckDB, tables registered as views under their names).  Each
# restates what one query returns with plain window/group SQL; the tests
# compare the Spark plans with them.
CLEAN_CTE = "clean AS (" + C.READING_DEDUPE_SQL + ")"

SERIES_PROFILE_SQL = "WITH " + CLEAN_CTE + """
SELECT series_id, min(zone_code) AS zone_code, count(*) AS n_rows,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE load IS NULL) AS null_load,
       count(*) FILTER (WHERE wind IS NULL) AS null_wind,
       count(*) FILTER (WHERE solar IS NULL) AS null_solar
FROM clean GROUP BY series_id
"""

CADENCE_REPORT_SQL = """
WITH r AS (SELECT series_id, timezone('UTC', ts) AS ts FROM meter_readings),
h AS (SELECT series_id, date_trunc('hour', ts) AS hour, count(*) AS n,
             count(*) FILTER (WHERE ts <> date_trunc('hour', ts)) AS off
      FROM r GROUP BY 1, 2),
g AS (SELECT *, (epoch(hour) - epoch(lag(hour) OVER (PARTITION BY series_id ORDER BY hour))) / 3600 - 1 AS miss
      FROM h)
SELECT series_id, sum(n)::BIGINT AS n_rows, sum(off)::BIGINT AS off_hour_rows,
       count(*) AS n_hours, (sum(n) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE miss > 0) AS n_gaps,
       coalesce(sum(miss) FILTER (WHERE miss > 0), 0)::BIGINT AS missing_hours,
       coalesce(max(miss) FILTER (WHERE miss > 0), 0)::BIGINT AS max_gap_hours
FROM g GROUP BY series_id
"""

DENSIFY_HOURLY_SQL = "WITH " + CLEAN_CTE + """,
b AS (SELECT series_id, min(ts) AS a, max(ts) AS z FROM clean GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS ts FROM b)
SELECT g.series_id, g.ts, c.load, c.wind, c.solar, c.series_id IS NOT NULL AS observed
FROM g LEFT JOIN clean c ON c.series_id = g.series_id AND c.ts = g.ts
"""

MEAN_IMPUTATION_SQL = "WITH " + CLEAN_CTE + """
SELECT series_id, ts, load,
       coalesce(wind, avg(wind) OVER (PARTITION BY series_id), 0.0) AS wind,
       coalesce(solar, avg(solar) OVER (PARTITION BY series_id), 0.0) AS solar
FROM clean WHERE load IS NOT NULL
"""

SERIES_THINNING_SQL = "WITH " + CLEAN_CTE + """
SELECT series_id, ts, load FROM (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS n,
         row_number() OVER (PARTITION BY series_id ORDER BY ts) AS r FROM clean)
WHERE n <= 2000 OR (r - 1) % (n // 2000) = 0
"""

LAST_ROWS_SQL = "WITH " + CLEAN_CTE + """
SELECT series_id, ts, load, rank_from_end FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rank_from_end
  FROM clean) WHERE rank_from_end <= 168
"""

LATE_ROW_REPORT_SQL = """
WITH d AS (
  SELECT series_id, revision,
         (epoch_us(timezone('UTC', received_at))
          - epoch_us(date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR)) / 3.6e9 AS delay
  FROM meter_readings)
SELECT series_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 48) AS n_late,
       max(delay) AS max_delay_hours, count(*) FILTER (WHERE revision > 0) AS n_revisions
FROM d GROUP BY series_id
"""
