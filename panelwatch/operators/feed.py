"""Health of the metering feed: how late the readings of each source arrive.

All readings of a source form one sequence, and one source may deliver most of
a feed, so the sequence is worked on in blocks (``long_series``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.functions import clean_token, hour_of, hours_between
from panelwatch.operators.anomaly import residual_zscore_of
from panelwatch.operators.long_series import BLOCK_ROWS, cusum_of_blocks, in_blocks
from panelwatch.operators.rolling import ewma, ewma_block
from panelwatch.session import dealt_by_size


def delay_scores(readings: DataFrame, window: int = 336, min_periods: int = 168, alpha: float = 0.1,
                 alarm: float = 5.0, rows: int = BLOCK_ROWS) -> DataFrame:
    """Every reading once, in order of arrival within its source, with its delay
    in hours after its hour closed, the delay's z-score, CUSUM and EWMA."""
    delay = hours_between("received_at", hour_of("ts") + F.expr("INTERVAL 1 HOUR"))
    arrivals = dealt_by_size(readings.select(
        clean_token("source").alias("series_id"), "received_at", "reading_id", delay.alias("residual")), readings.count(), "reading_id")
    arrivals = arrivals.dropDuplicates(["reading_id"])
    # the smoothed delay has forgotten its start after ``ewma_block`` rows
    blocks = in_blocks(arrivals, ("received_at", "reading_id"), max(window, ewma_block(alpha)), rows)
    inside = {"order": ("position",), "extra": ("block",)}
    scored = ewma(residual_zscore_of(blocks, window, min_periods, **inside), "residual", alpha, **inside)
    summed = cusum_of_blocks(scored.where(~F.col("repeated")), "z")
    return summed.select(F.col("series_id").alias("source"), "received_at", "reading_id", "position",
                         F.col("residual").alias("delay"), "z", "flag_z", "ewma", "cusum_max",
                         (F.col("cusum_max") > alarm).cast("int").alias("flag_cusum"))


def delays_by_hour(scores: DataFrame) -> DataFrame:
    """One row per source and hour of arrival."""
    return scores.groupBy("source", hour_of("received_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay"),
        F.max_by("ewma", "position").alias("last_ewma"), F.sum("flag_z").alias("n_flag_z"),
        F.sum("flag_cusum").alias("n_flag_cusum"), F.max("cusum_max").alias("max_cusum"))
