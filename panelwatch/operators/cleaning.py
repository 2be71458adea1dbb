"""Cleaning of the metering feed: de-duplication, profiles, cadence checks,
densification, imputation, thinning and tail selection.

The clean table (one row per series and hour) is the input of almost every
other operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import (
    by_series, clean_token, hour_of, hours_between, nan_to_null, series_order,
)
from panelwatch.session import dealt_by_size

CLEAN_COLUMNS = ["series_id", "ts", "zone_code", "load", "wind", "solar",
                 "revision", "received_at", "source"]


def best_readings(readings: DataFrame, rows: int = 0) -> DataFrame:
    """One raw row per (series_id, whole hour): the greatest ``revision``,
    then the latest ``received_at``, then the greatest ``reading_id``.  Rows are
    ranked within their hour, so a hot series spreads over all its hours and
    columns that nobody reads are never moved.  Values are kept as delivered.
    ``rows``, the size of a large feed, keeps the tasks small."""
    best_first = Window.partitionBy("series_id", "ts").orderBy(F.desc("revision"), F.desc("received_at"), F.desc("reading_id"))
    dealt = dealt_by_size(readings.withColumn("ts", hour_of("ts")), rows, "series_id", "ts")
    return dealt.withColumn("__r", F.row_number().over(best_first)).where("__r = 1").select(
        "series_id", "ts", "reading_id", "zone_code", "load", "wind", "solar", "revision", "received_at", "source")


def clean_columns(best: DataFrame) -> DataFrame:
    """The clean table's columns from best rows: NaN measures become NULL and
    ``source`` is lower-cased and stripped."""
    return best.select(
        "series_id", "ts", "zone_code",
        nan_to_null("load").alias("load"),
        nan_to_null("wind").alias("wind"),
        nan_to_null("solar").alias("solar"),
        "revision", "received_at",
        clean_token("source").alias("source"),
    )


def dedupe_readings(readings: DataFrame, rows: int = 0) -> DataFrame:
    """One row per (series_id, whole hour) from a delivered metering feed.

    The surviving row is the one with the greatest ``revision``, then the
    latest ``received_at``, then the greatest ``reading_id``; exact
    re-deliveries collapse.  NaN measures become NULL and ``source`` is
    lower-cased and stripped.
    """
    return clean_columns(best_readings(readings, rows))


def with_load(clean: DataFrame) -> DataFrame:
    """Clean rows that carry a load value: the series every model works on."""
    return clean.where(F.col("load").isNotNull())


def series_profile(clean: DataFrame) -> DataFrame:
    """Rows, first/last hour and NULL counts per measure for each series."""
    return clean.groupBy("series_id").agg(
        F.min("zone_code").alias("zone_code"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("load").isNull()).alias("null_load"),
        F.count_if(F.col("wind").isNull()).alias("null_wind"),
        F.count_if(F.col("solar").isNull()).alias("null_solar"),
    )


def cadence_report(readings: DataFrame) -> DataFrame:
    """Hourly cadence check of a delivered feed per series.

    Counts rows, off-hour stamps, distinct hours, duplicate rows, gaps between
    consecutive distinct hours, missing hours and the longest gap.  The first
    aggregate (series, hour) is map-side combined; the gap window then runs on
    the already series-partitioned distinct hours.
    """
    hours = (readings
             .withColumn("hour", hour_of("ts"))
             .groupBy("series_id", "hour")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("ts") != F.col("hour")).alias("off")))
    step = hours_between(F.col("hour"),
                         F.lag("hour").over(series_order("hour"))).cast("long")
    gaps = hours.withColumn("missing", F.greatest(step - 1, F.lit(0)))
    return gaps.groupBy("series_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("off").alias("off_hour_rows"),
        F.count(F.lit(1)).alias("n_hours"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.count_if(F.col("missing") > 0).alias("n_gaps"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing_hours"),
        F.coalesce(F.max("missing"), F.lit(0)).cast("long").alias("max_gap_hours"),
    )


def densify_hourly(clean: DataFrame) -> DataFrame:
    """Complete hourly grid per series from its first to its last hour.

    Each clean row expands into itself plus the empty hours up to the next
    row (``lead`` + ``sequence``), so no spine table and no join is needed.
    """
    nxt = F.lead("ts").over(series_order())
    with_next = clean.withColumn("__next", nxt)
    last_hour = F.coalesce(F.col("__next") - F.expr("INTERVAL 1 HOUR"), F.col("ts"))
    grid = with_next.select(
        "series_id", "ts", "load", "wind", "solar",
        F.explode(F.sequence(F.col("ts"), last_hour,
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    observed = F.col("hour") == F.col("ts")
    return grid.select(
        "series_id", F.col("hour").alias("ts"),
        *[F.when(observed, F.col(c)).alias(c) for c in ("load", "wind", "solar")],
        observed.alias("observed"),
    )


def impute_means(clean: DataFrame, measures=("wind", "solar"),
                 required: str = "load") -> DataFrame:
    """Drop rows without ``required``; fill NULL ``measures`` with the series
    mean over the remaining rows, 0 when the series has none."""
    kept = clean.where(F.col(required).isNotNull())
    w = by_series()
    return kept.select(
        "series_id", "ts", required,
        *[F.coalesce(F.col(m), F.avg(m).over(w), F.lit(0.0)).alias(m)
          for m in measures],
    )


def thin_series(clean: DataFrame, max_points: int = 2000,
                value: str = "load") -> DataFrame:
    """Keep every k-th row (k = n // max_points) of series longer than
    ``max_points`` rows, for display."""
    n = F.count(F.lit(1)).over(by_series())
    r = F.row_number().over(series_order())
    k = F.floor(n / F.lit(max_points))
    keep = (n <= max_points) | ((r - 1) % k == 0)
    return (clean.select("series_id", "ts", value, keep.alias("_keep"))
            .where("_keep").drop("_keep"))


def last_rows(clean: DataFrame, n: int = 168, value: str = "load") -> DataFrame:
    """The ``n`` most recent rows of every series, ``rank_from_end`` 1 = newest."""
    r = F.row_number().over(series_order(F.col("ts").desc()))
    return (clean.select("series_id", "ts", value, r.alias("rank_from_end"))
            .where(F.col("rank_from_end") <= n))


def late_row_report(readings: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Delivery delay per series: rows arriving more than ``late_hours`` after
    their hour closed, the worst delay and revised rows (copies counted)."""
    delay = hours_between(F.col("received_at"),
                          hour_of("ts") + F.expr("INTERVAL 1 HOUR"))
    return (readings.select("series_id", "revision", delay.alias("delay"))
            .groupBy("series_id").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("delay") > late_hours).alias("n_late"),
                F.max("delay").alias("max_delay_hours"),
                F.count_if(F.col("revision") > 0).alias("n_revisions")))


# Reference SQL (DuckDB) for the clean table: an independent formulation
# (row_number per series and hour) that the tests compare the aggregate with.
READING_DEDUPE_SQL = """
SELECT series_id, hts AS ts, zone_code,
       CASE WHEN isnan(load) THEN NULL ELSE load END AS load,
       CASE WHEN isnan(wind) THEN NULL ELSE wind END AS wind,
       CASE WHEN isnan(solar) THEN NULL ELSE solar END AS solar,
       revision, timezone('UTC', received_at) AS received_at,
       lower(trim(source)) AS source
FROM (
  SELECT *, date_trunc('hour', timezone('UTC', ts)) AS hts,
         row_number() OVER (PARTITION BY series_id, date_trunc('hour', timezone('UTC', ts))
                            ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rn
  FROM meter_readings
) r
WHERE rn = 1
"""
