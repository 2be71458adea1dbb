"""One forecaster for the whole panel: 168 successive loads map to the next 24 hours.

Each window is brought to the same level and spread, so series of any size
teach one linear model.  It needs only sums of products over all windows: every
series adds up its own, Spark adds up those of all series, and a matrix of fixed
size reaches the driver, however large the panel is."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAST, AHEAD, DAY = 168, 24, 24
#: Values further than this many mean deviations from a window's mean count as that far.
FARTHEST = 6.0
RIDGE = 1e-3
#: Windows whose products are added up at a time.
BLOCK = 4096
STEPS = ("series_id long, origin timestamp, horizon int, ts timestamp, y_true double, yhat double, naive double, "
         "scale double, latest boolean")


def level_and_spread(past: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median and mean absolute deviation of each row."""
    level = np.median(past, axis=1, keepdims=True)
    return level, np.abs(past - level).mean(axis=1, keepdims=True)


def products(load: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """Sums of products of ``[1, past, next]`` over the windows whose last day has no gap."""
    total = np.zeros((1 + PAST + AHEAD,) * 2)
    if len(load) < PAST + AHEAD:
        return total
    windows = np.lib.stride_tricks.sliding_window_view(load, PAST + AHEAD)
    whole = np.flatnonzero(hour[PAST + AHEAD - 1:] - hour[PAST - 1:len(hour) - AHEAD] == AHEAD)
    for a in range(0, len(whole), BLOCK):
        w = windows[whole[a:a + BLOCK]]
        level, spread = level_and_spread(w[:, :PAST])
        varied = spread[:, 0] > 0
        z = np.clip((w[varied] - level[varied]) / spread[varied], -FARTHEST, FARTHEST)
        z = np.column_stack([np.ones(len(z)), z])
        total += z.T @ z
    return total


def fit(load_rows: DataFrame) -> np.ndarray:
    """Coefficients (1 + past, next) from clean rows (series_id, hour, load)."""
    def of_series(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        return pd.DataFrame({"sums": [products(rows.load.to_numpy(float), rows.hour.to_numpy()).ravel()]})

    sums = (load_rows.groupBy("series_id").applyInPandas(of_series, "sums array<double>")
            .select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("part")).toPandas())
    size = 1 + PAST + AHEAD
    total = np.zeros(size * size)
    total[sums["at"].to_numpy(int)] = sums.part
    total = total.reshape(size, size)
    inputs = 1 + PAST
    penalty = (RIDGE * total[0, 0] + 1e-9) * np.eye(inputs)
    return np.linalg.solve(total[:inputs, :inputs] + penalty, total[:inputs, inputs:])


def predict(past: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The next loads for each row of ``past``; a constant past goes on as it is."""
    level, spread = level_and_spread(past)
    z = np.clip((past - level) / np.where(spread > 0, spread, 1), -FARTHEST, FARTHEST)
    return level + spread * (np.column_stack([np.ones(len(z)), z]) @ model)


def series_steps(rows: pd.DataFrame, model: np.ndarray, start: int) -> pd.DataFrame:
    """Forecasts of one series at every midnight from hour ``start`` on that has
    enough loads before it and any in the day after, then after its last load."""
    rows = rows.sort_values("hour")
    load, hour = rows.load.to_numpy(float), rows.hour.to_numpy()
    if len(load) < PAST:
        return pd.DataFrame(columns=[c.split()[0] for c in STEPS.split(", ")])
    days = np.unique(hour[hour >= start] // DAY) * DAY
    origins = days[np.searchsorted(hour, days) >= PAST]
    change = np.abs(load[DAY:] - load[:-DAY])[:max(np.searchsorted(hour, origins[0]) - DAY, 0)] if len(origins) else []
    origins = np.append(origins, hour[-1] + 1)
    known = np.searchsorted(hour, origins)
    past = np.stack([load[n - PAST:n] for n in known])
    ahead = (origins[:, None] + np.arange(AHEAD)).ravel()
    at = np.minimum(np.searchsorted(hour, ahead), len(hour) - 1)
    stamp = lambda hours: pd.to_datetime(hours * 3600, unit="s")
    return pd.DataFrame({
        "series_id": rows.series_id.iloc[0], "origin": stamp(np.repeat(origins, AHEAD)),
        "horizon": np.tile(np.arange(1, AHEAD + 1), len(origins)), "ts": stamp(ahead),
        "y_true": np.where(hour[at] == ahead, load[at], np.nan), "yhat": predict(past, model).ravel(),
        "naive": past[:, -AHEAD:].ravel(), "scale": np.mean(change) if len(change) else np.nan,
        "latest": np.repeat(np.arange(len(origins)) == len(origins) - 1, AHEAD)})


def pooled_steps(load_rows: DataFrame, share: float = 0.9) -> DataFrame:
    """Fit on the first ``share`` of the panel's time, then forecast every series
    (at most one row per hour of history in a group)."""
    rows = load_rows.select("series_id", F.floor(F.unix_seconds("ts") / 3600).alias("hour"), "load")
    first, last = rows.agg(F.min("hour"), F.max("hour")).first()
    start = 0 if first is None else int((first + share * (last - first)) // DAY + 1) * DAY
    model = fit(rows.where(F.col("hour") < start))
    return rows.groupBy("series_id").applyInPandas(lambda r: series_steps(r, model, start), STEPS)


def pooled_scores(steps: DataFrame) -> DataFrame:
    """Per series: errors against those of repeating the last day, and the forecast after its last load."""
    scored = ~F.col("latest") & F.col("y_true").isNotNull() & ~F.isnan("y_true")
    error = lambda c: F.avg(F.when(scored, F.abs(F.col("y_true") - F.col(c))))
    scale = F.max(F.when(~F.isnan("scale") & (F.col("scale") > 0), F.col("scale")))
    path = F.array_sort(F.collect_list(F.when(F.col("latest"), F.struct("horizon", "yhat"))))
    return steps.groupBy("series_id").agg(
        F.count_distinct(F.when(scored, F.col("origin"))).alias("n_origins"), F.count_if(scored).alias("n_steps"),
        (error("yhat") / scale).alias("mase"), (error("naive") / scale).alias("naive_mase"),
        F.transform(path, lambda p: p["yhat"]).alias("forecast"))
