"""Queries over the raw wide export."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwatch.operators import wide as W
from panelwatch.plans.output import fresh, keep_by_series, keep_table
from panelwatch.sources.tables import read_wide, table_path
from panelwatch.sources.wide_csv import RAW, read_records



def wide(spark: SparkSession, base: str) -> DataFrame:
    """The wide export, read with a schema declared from its header."""
    return read_wide(spark, table_path(base, "grid_wide"))


MAP_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("source_column", T.StringType()), T.StructField("fallback", T.BooleanType()),
])


def measure_column_map(spark: SparkSession, base: str) -> DataFrame:
    """Which raw column feeds each zone's load, wind and solar."""
    rows = [(m.series_id, m.measure, m.source_column, m.fallback)
            for m in W.measure_map(wide(spark, base).columns)]
    return spark.createDataFrame(rows, MAP_SCHEMA)


def wide_to_tidy_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the tidy table partitioned by zone, then its per-zone profile
    (rows, time range, NULL counts), which is also printed; return the tidy
    table.  A zone without a load column fails before anything runs."""
    tidy = keep_by_series(spark, W.tidy_clean(W.to_tidy(wide(spark, base))), out, "tidy")
    profile = keep_table(spark, tidy_profile(tidy), out, "tidy_profile")
    for row in profile.orderBy("series_id").toLocalIterator():
        print(f"zone {row.series_id}: {row.n_rows} rows, {row.first_ts} .. {row.last_ts}, "
              f"NULL load/wind/solar {row.null_load}/{row.null_wind}/{row.null_solar}")
    return tidy


def wide_to_tidy(spark: SparkSession, base: str) -> DataFrame:
    """Tidy (zone, hour) table of load, wind and solar, cleaned and imputed."""
    return wide_to_tidy_job(spark, base, fresh(spark, "wide-to-tidy"))


def csv_import_job(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load the CSV files of the export in ``source`` into a typed table under
    ``out`` and return it; unreadable records go to ``out/quarantine`` with
    their raw text."""
    records = keep_table(spark, read_records(spark, source), out, "records")
    keep_table(spark, records.where(F.col(RAW).isNotNull()).select(RAW), out, "quarantine")
    return keep_table(spark, records.where(F.col(RAW).isNull()).drop(RAW), out, "grid_wide")


def retention_cut_job(spark: SparkSession, base: str, out: str, years: int = 3) -> DataFrame:
    """Write the kept rows as the new raw table and the kept / removed report
    under ``out`` (the input is never overwritten); return the kept rows."""
    raw = wide(spark, base)
    keep_table(spark, W.retention_report(raw, years), out, "retention_report")
    return keep_table(spark, W.retention_cut(raw, years), out, "grid_wide")


def retention_cut(spark: SparkSession, base: str, years: int = 3) -> DataFrame:
    """Trailing three calendar years of the wide export."""
    return retention_cut_job(spark, base, fresh(spark, "retention-cut"), years)


def retention_report(spark: SparkSession, base: str, years: int = 3) -> DataFrame:
    return W.retention_report(wide(spark, base), years)


def tidy_series_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, time range and NULL counts of every zone of the tidy table."""
    return tidy_profile(W.tidy_clean(W.to_tidy(wide(spark, base))))


def tidy_profile(tidy: DataFrame) -> DataFrame:
    """Per-zone rows, time range and NULL counts of a tidy table."""
    return tidy.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("load", "wind", "solar")])


# Reference SQL (DuckDB) for the candidates before the open per-stamp choice:
# the tests check the tidy table against it row for row where a stamp is
# unique, and by membership where it repeats.
TIDY_CANDIDATES_SQL = """
WITH c AS (
  SELECT 'bal' AS series_id, utc_timestamp AS ts, bal_load_actual_entsoe_transparency AS load,
         bal_wind_generation_actual AS wind, bal_solar_generation_actual AS solar FROM grid_wide
  UNION ALL SELECT 'dor', utc_timestamp, dor_load_actual_entsoe_transparency,
         dor_wind_onshore_generation_actual, dor_solar_generation_actual FROM grid_wide
  UNION ALL SELECT 'fen', utc_timestamp, fen_load_actual_tso, fen_wind_generation_actual,
         NULL FROM grid_wide
  UNION ALL SELECT 'gim', utc_timestamp, gim_load_actual_entsoe_transparency, NULL,
         gim_solar_generation_actual FROM grid_wide),
n AS (SELECT series_id, timezone('UTC', ts) AS ts,
             CASE WHEN isnan(load) THEN NULL ELSE load END AS load,
             CASE WHEN isnan(wind) THEN NULL ELSE wind END AS wind,
             CASE WHEN isnan(solar) THEN NULL ELSE solar END AS solar FROM c),
k AS (SELECT * FROM n WHERE load IS NOT NULL AND ts IS NOT NULL)
SELECT series_id, ts, load,
       coalesce(wind, avg(wind) OVER (PARTITION BY series_id), 0.0) AS wind,
       coalesce(solar, avg(solar) OVER (PARTITION BY series_id), 0.0) AS solar
FROM k
"""

RETENTION_CUT_SQL = """
SELECT strftime(timezone('UTC', utc_timestamp), '%Y-%m-%dT%H:%M:%SZ') AS utc_timestamp,
       * EXCLUDE (utc_timestamp)
FROM grid_wide
WHERE utc_timestamp >= (SELECT max(utc_timestamp) FROM grid_wide) - INTERVAL 3 YEAR
"""
