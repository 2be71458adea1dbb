"""The naive forecast that could really have been made when a forecast was issued.

Readings arrive late and are revised later, so the load of a day ago isn't
always known.  Here each forecast gets the load of the newest earlier day at
the same hour, as the feed stood at the forecast's time of issue."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.functions import hour_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Room for the days of one clock hour, so that all hours of a series share one ascending number.
DAYS = 1 << 32


def known_loads(known: pd.DataFrame, day: np.ndarray, issued: np.ndarray) -> np.ndarray:
    """For each forecast of ``day``, the load of the latest earlier day whose best
    reading received by ``issued`` has one; NaN if there is none.

    ``known`` holds readings (day, received, revision, reading_id, load) of one series.  Days are
    numbered within their clock hour, which counts ``DAYS``, and never looked for in another one."""
    known = known.sort_values(["revision", "received", "reading_id"]).reset_index(drop=True)
    loads = known.load.to_numpy(float)
    arrivals = known.assign(best=known.index).sort_values(["day", "received", "best"])
    best = arrivals.groupby("day").best.cummax().to_numpy()  # the feed's view after each arrival
    moments = np.unique(arrivals.received)
    span = len(moments) + 1
    days = arrivals.day.to_numpy()
    numbers, place = np.unique(days, return_inverse=True)
    keys = place * span + np.searchsorted(moments, arrivals.received) + 1
    seen = np.searchsorted(moments, issued, side="right")
    found, back, open_ = np.full(len(day), np.nan), day - 1, np.arange(len(day))
    while len(open_):
        # the last arrival by then for that day or, where it had none, for an earlier day
        place = np.searchsorted(numbers, back[open_], side="right") - 1
        at = np.searchsorted(keys, place * span + seen[open_], side="right") - 1
        there = (place >= 0) & (at >= 0)
        there[there] = days[at[there]] // DAYS == day[open_[there]] // DAYS
        open_, at = open_[there], at[there]
        here = days[at] == back[open_]
        found[open_[here]] = loads[best[at[here]]]
        back[open_] = np.where(here, back[open_] - 1, days[at])  # days without a known reading are skipped
        open_ = open_[np.isnan(found[open_])]
    return found


def with_known_naive(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """``forecasts`` (series_id, model, horizon, ts, issued_at, yhat, y_true) with
    ``naive``.  A group is one series, with a reading an hour and its revisions."""
    day_length = 24 * 3600

    def placed(df: DataFrame, stamp) -> DataFrame:
        clock = F.pmod(F.unix_seconds(stamp), F.lit(day_length))
        return df.withColumn("day", (clock * 2 + 1) * F.lit(DAYS // 2) + F.floor(F.unix_seconds(stamp) / day_length))

    asked = placed(forecasts, F.col("ts")).withColumn("issued", F.unix_micros("issued_at")).select(
        "series_id", "day", "issued", "model", "horizon", "y_true", "yhat")
    known = placed(readings, hour_of("ts")).select(
        "series_id", "day", F.unix_micros("received_at").alias("received"), "revision", "reading_id", "load")

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        naive = known_loads(right, left.day.to_numpy(), left.issued.to_numpy())
        return left[["series_id", "model", "horizon", "y_true", "yhat"]].assign(naive=naive)

    return asked.groupBy("series_id").cogroup(known.groupBy("series_id")).applyInPandas(
        run, "series_id long, model string, horizon int, y_true double, yhat double, naive double")


def skill_by_lead_time(rows: DataFrame) -> DataFrame:
    """Errors of forecasts and naive forecasts per series, model and horizon."""
    there = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("y_true", "yhat", "naive"))
    scores = rows.where(there).groupBy("series_id", "model", "horizon").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(F.col("y_true") - F.col("yhat"))).alias("model_mae"),
        F.avg(F.abs(F.col("y_true") - F.col("naive"))).alias("naive_mae"))
    return scores.withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.col("model_mae") / F.col("naive_mae")))
