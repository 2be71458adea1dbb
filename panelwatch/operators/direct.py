"""Direct multi-horizon forecaster: the last 168 hourly loads map to the
next 24 through one linear model per series, refitted at every test origin.

The model is a ridge regression with 24 right-hand sides that share one
design matrix, so a fit needs only the Gram matrix of ``[1, x, y]`` over the
training windows.  Values are min-max scaled with bounds frozen on the
training rows.

Windows and origins live on a series' pool: its train rows followed by its
test rows.  A fit at pool index ``o`` uses the windows whose targets end
before ``o`` and whose inputs lie within the last ``cap`` rows.  From one fit
to the next the Gram matrix only gains and loses the windows at its ends.  Many
windows at a time need no product each: they overlap, so entries with the
same distance in time are sums of the same products except near both ends.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.operators.sarima import dealt

cloudpickle.register_pickle_by_value(sys.modules[__name__])

L, H = 168, 24
LAGS = list(range(1, L + 1))
RIDGE = 1e-3

FORECAST_SCHEMA = "series_id long, train_end timestamp, n_windows long, yhat array<double>"


class WindowGram:
    """Gram matrix of ``[1, x, y]`` over a moving range of training windows.

    The window at index ``a`` has the values at ``lags`` before ``a`` as inputs
    and the ``horizon`` values from ``a`` on as targets."""

    def __init__(self, values: np.ndarray, lags: list[int], horizon: int):
        self.longest, self.width = max(lags), max(lags) + horizon
        self.columns = np.concatenate([self.longest - np.array(lags), np.arange(self.longest, self.width)])
        self.values = np.append(values, np.zeros(self.width))
        self.spans = np.lib.stride_tricks.sliding_window_view(self.values, self.width)
        self.first = self.end = self.longest
        self.sum = np.zeros((1 + len(lags) + horizon,) * 2)

    def _outer(self, first: int, end: int) -> np.ndarray:
        first, end = first - self.longest, end - self.longest  # where the windows' inputs begin
        if end - first > 2 * self.width:
            return self._overlapping(first, end)
        span = self.spans[first:max(first, end)]
        z = np.column_stack([np.ones(len(span)), span[:, self.columns]])
        return z.T @ z

    def _overlapping(self, first: int, end: int) -> np.ndarray:
        """The same for many windows.  Nothing is subtracted, so extreme values cost the others no digits."""
        v, last = self.values, self.width - 1
        inner = np.correlate(v[first + last:end + last], v[first + last:end], "valid")
        products = np.zeros((self.width, self.width + 1))  # by the earlier column, and the distance to the later one or the 1
        for at, way in ((slice(first, first + last), -1), (slice(end, end + last), 1)):
            ends = np.column_stack([self.spans[at] * v[at, None], v[at]])[::way].cumsum(0)[::way]
            products[slice(0, last) if way < 0 else slice(1, None)] += ends
        products += np.append(inner, v[first + last:end].sum())
        i, j = np.minimum.outer(self.columns, self.columns), np.abs(np.subtract.outer(self.columns, self.columns))
        total = np.empty_like(self.sum)
        total[0, 0], total[1:, 1:] = end - first, products[i, j]
        total[0, 1:] = total[1:, 0] = products[self.columns, -1]
        return total

    def move(self, first: int, end: int) -> None:
        """Cover the windows from ``first`` to before ``end``; neither may go back."""
        self.sum += self._outer(max(self.end, first), end)
        if first > self.first:
            self.sum -= self._outer(self.first, min(first, self.end))
        self.first, self.end = first, max(end, first)


def series_forecasts(load: np.ndarray, n_train: int, origins: pd.DataFrame, cap: int, horizon: int,
                     lags: list[int]) -> list[tuple[int, list[float] | None]]:
    """(training windows, forecast) for each of one series' ``origins``, which
    are in time order; no forecast where the fit has too few windows."""
    train = load[:n_train]
    low, span = (train.min(), np.ptp(train)) if n_train and np.ptp(train) > 0 else (0.0, 1.0)
    v = (load - low) / span
    longest, n_x = max(lags), len(lags) + 1
    if len(v) < longest + horizon:
        return [(0, None)] * len(origins)
    gram, fitted, beta, out = WindowGram(v, lags, horizon), None, None, []
    for origin, fit in zip(n_train + origins.origin_pos, n_train + origins.fit_pos):
        if fit != fitted:
            first = max(longest, fit - cap + longest)
            gram.move(first, max(first, fit - horizon + 1))
            fitted, beta, n = fit, None, gram.end - gram.first
            if n > n_x:
                penalty = RIDGE * n * np.diag([0.0] + [1.0] * len(lags))
                beta = np.linalg.solve(gram.sum[:n_x, :n_x] + penalty, gram.sum[:n_x, n_x:])
        path = None
        if beta is not None:
            path = (np.append(1.0, v[origin - np.array(lags)]) @ beta * span + low).tolist()
        out.append((n, path))
    return out


def direct_forecasts(split_rows: DataFrame, schedule: DataFrame, cap: int = 8760, horizon: int = H,
                     lags: list[int] = LAGS) -> DataFrame:
    """Forecast paths (``yhat`` arrays) for every scheduled origin that has a
    fit: ``schedule`` rows carry (series_id, origin_pos, train_end, fit_pos).

    A group holds one series, so at most one row per hour of its history."""
    pool = split_rows.where(F.col("split").isin("train", "test")).select(
        "series_id", "pos", (F.col("split") == "train").alias("train"), "load")
    origins = schedule.where("fit_pos IS NOT NULL").select("series_id", "train_end", "origin_pos", "fit_pos")

    def run(pool: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        pool, origins = pool.sort_values("pos"), origins.sort_values("origin_pos")
        found = series_forecasts(pool.load.to_numpy(float), int(pool.train.sum()), origins, cap, horizon, lags) \
            if len(origins) else []
        return origins[["series_id", "train_end"]].assign(
            n_windows=[n for n, _ in found],
            yhat=pd.Series([path for _, path in found], origins.index, dtype=object))

    return dealt(pool, "series_id").groupBy("series_id").cogroup(dealt(origins, "series_id").groupBy("series_id")) \
        .applyInPandas(run, FORECAST_SCHEMA)
