"""Seasonality and stationarity diagnostics of every series at once.

* Differencing, autocorrelation (one window pass with 49 lag products and one
  aggregate) and partial autocorrelation (Durbin-Levinson on the 49 ACF
  values of a series).
* A robust additive decomposition by running medians, once over the same hour
  of neighbouring days (daily pattern) and once over neighbouring hours (trend);
  the remainder follows by subtraction (``observed = trend + seasonal + remainder``).
* The repair of outlying and missing loads from that decomposition.
* The augmented Dickey-Fuller test, one grouped pass per series: the Gram
  matrix of the lagged regressors gives the fit at every lag, from which AIC
  selects one, its t-ratio and the MacKinnon approximate p-value.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import by_series, series_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def difference(load_rows: DataFrame, d: int = 1, D: int = 1, s: int = 24,
               value: str = "load") -> DataFrame:
    """Regular (lag 1, if ``d``) then seasonal (lag ``s``, if ``D``)
    differences in row order; the ``d + s*D`` leading rows drop."""
    w = series_order()
    x = F.col(value)
    df = load_rows.select("series_id", "ts", x.alias("value"))
    if d:
        df = df.withColumn("value", F.col("value") - F.lag("value", 1).over(w))
    if D:
        df = df.withColumn("value", F.col("value") - F.lag("value", s).over(w))
    drop = d + s * D
    return (df.withColumn("__r", F.row_number().over(w))
              .where(F.col("__r") > drop).drop("__r"))


def acf(diffed: DataFrame, lags: int = 48) -> DataFrame:
    """(series_id, lag, acf) for lag 0..``lags`` of series with more than
    ``lags`` values; a zero denominator gives NULL for lag >= 1."""
    w = series_order()
    df = (diffed.withColumn("m", F.count(F.lit(1)).over(by_series()))
                .withColumn("c", F.col("value") - F.avg("value").over(by_series())))
    df = df.where(F.col("m") > lags)
    cols = [(F.col("c") * (F.lag("c", k).over(w) if k else F.col("c"))).alias(f"p{k}")
            for k in range(lags + 1)]
    sums = df.select("series_id", *cols).groupBy("series_id").agg(
        *[F.sum(f"p{k}").alias(f"p{k}") for k in range(lags + 1)])
    stacked = sums.select("series_id", "p0", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"p{k}").alias("num")) for k in range(lags + 1)
    ])).alias("a"))
    val = F.when(F.col("a.lag") == 0, F.lit(1.0)).when(
        F.col("p0") != 0, F.col("a.num") / F.col("p0"))
    return stacked.select("series_id", F.col("a.lag").cast("int").alias("lag"), val.alias("acf"))


def _durbin_levinson(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    r = pdf.acf.to_numpy(dtype=float)
    K = len(r) - 1
    out = np.full(K + 1, np.nan)
    out[0] = 1.0
    if not np.isnan(r[1:]).any():
        phi = np.zeros(K + 1)
        for k in range(1, K + 1):
            if k == 1:
                pk = r[1]
            else:
                num = r[k] - np.dot(phi[1:k], r[k - 1:0:-1])
                den = 1.0 - np.dot(phi[1:k], r[1:k])
                pk = num / den if den != 0 else np.nan
            new = phi.copy()
            new[k] = pk
            for j in range(1, k):
                new[j] = phi[j] - pk * phi[k - j]
            phi = new
            out[k] = pk
    return pd.DataFrame({"series_id": pdf.series_id.iloc[0], "lag": pdf.lag.to_numpy(),
                         "pacf": out})


def pacf(acf_rows: DataFrame) -> DataFrame:
    """Partial autocorrelation from the ACF rows of each series (one bounded
    group of ``lags + 1`` rows per series)."""
    return acf_rows.groupBy("series_id").applyInPandas(
        _durbin_levinson, "series_id long, lag int, pacf double")


def _running_medians(x: np.ndarray, reach: int) -> np.ndarray:
    """Median of each value of a column and up to ``reach`` before and after it,
    without NaN; NaN where there is no other."""
    padded = np.pad(x, ((reach, reach), (0, 0)), constant_values=np.nan)
    near = np.sort(np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1, axis=0), axis=-1)
    n = np.count_nonzero(~np.isnan(near), axis=-1)[..., None]
    middle = [np.take_along_axis(near, at, axis=-1)[..., 0] for at in (np.maximum(n - 1, 0) // 2, np.minimum(n // 2, 2 * reach))]
    return (middle[0] + middle[1]) / 2


def _filled(x: np.ndarray) -> np.ndarray:
    """NaN replaced by the line between its neighbours, or by the nearest value."""
    known = np.flatnonzero(~np.isnan(x))
    return np.interp(np.arange(len(x)), known, x[known])


def robust_parts(x: np.ndarray, period: int = 24, days: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal part of evenly spaced values (NaN: missing), never NaN.

    The pattern of a period comes from medians over the same phase of up to
    ``days`` periods before and after, so it can change over the year.  The trend
    is the running median of what is left over a period: it follows a lasting
    change at once and ignores anything shorter than half a period."""
    n, half = len(x), period // 2
    if not n or np.isnan(x).all():
        return np.full(n, np.nan), np.full(n, np.nan)
    grid = np.full(-(-n // period) * period, np.nan)
    grid[:n] = x
    smooth = _filled(_running_medians(grid.reshape(-1, period), days).ravel())
    weights = np.ones(2 * half + 1)
    if period % 2 == 0:
        weights[[0, -1]] = 0.5
    around = np.concatenate([smooth[period - half:period], smooth, smooth[-period:len(smooth) - period + half]])
    level = np.convolve(around, weights / period, "valid")
    pattern = _running_medians((smooth - level).reshape(-1, period), days)
    seasonal = (pattern - pattern.mean(axis=1, keepdims=True)).ravel()[:n]
    return _filled(_running_medians((x - seasonal)[:, None], half)[:, 0]), seasonal


def decompose(load_rows: DataFrame, period: int = 24) -> DataFrame:
    """Trend / seasonal / remainder of each series (row order, phase = position
    mod ``period``).  A group holds one series, so at most one row per hour of
    its history."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        x = rows.observed.to_numpy(float)
        trend, seasonal = robust_parts(x, period)
        return rows.assign(trend=trend, seasonal=seasonal, remainder=x - trend - seasonal)

    return load_rows.select("series_id", "ts", F.col("load").alias("observed")).groupBy("series_id").applyInPandas(
        run, "series_id long, ts timestamp, observed double, trend double, seasonal double, remainder double")


def repair(hours: DataFrame, least: int = 48, spread: float = 3.0) -> DataFrame:
    """Hourly rows (series_id, ts, load; no hour left out) with outlying and
    missing loads replaced by trend + seasonal, so that models train on sound history.

    A load is an outlier when it is further than ``spread`` robust standard
    deviations from its decomposition.  Series with fewer than ``least`` loads
    have no rows in the result."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        x = rows.load.to_numpy(float)
        if np.count_nonzero(~np.isnan(x)) < least:
            return rows.iloc[:0].assign(trend=0.0, seasonal=0.0, status="", repaired_load=0.0)
        trend, seasonal = robust_parts(x)
        off = np.abs(x - trend - seasonal)
        outlier = off > spread * 1.4826 * np.nanmedian(off) + 1e-6 * np.abs(x)
        status = np.where(np.isnan(x), "missing", np.where(outlier, "outlier", "kept"))
        return rows.assign(trend=trend, seasonal=seasonal, status=status,
                           repaired_load=np.where(status == "kept", x, trend + seasonal))

    return hours.select("series_id", "ts", "load").groupBy("series_id").applyInPandas(
        run, "series_id long, ts timestamp, load double, trend double, seasonal double, status string, repaired_load double")


def component_summary(parts: DataFrame) -> DataFrame:
    """Mean and sample std of every component per series."""
    aggs = []
    for c in ("observed", "trend", "seasonal", "remainder"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return parts.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


# MacKinnon (1994) response-surface constants for the ADF test with a
# constant and one integrated variable: tau bounds, and the polynomial
# coefficients of the normal-quantile approximation below / above tau*.
ADF_TAU_MAX, ADF_TAU_MIN, ADF_TAU_STAR = 2.74, -18.83, -1.61
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of an ADF t-ratio (constant, N = 1)."""
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if tau <= ADF_TAU_STAR else ADF_LARGEP
    q = sum(c * tau ** i for i, c in enumerate(coef))
    return 0.5 * math.erfc(-q / math.sqrt(2.0))


def adf_maxlag(n: int) -> int:
    return max(0, min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2))


#: Rows of lagged regressors built at a time.
BLOCK = 8192


def adf_test(v: np.ndarray) -> tuple[int, int, float] | None:
    """(observations, lag, t-ratio) of the ADF regression with a constant; the
    lag is the best by AIC over ``0..adf_maxlag`` on common rows, the final fit
    uses all rows valid at that lag.  None where the test is undefined."""
    n = len(v)
    if n < 10:
        return None
    y, dy, most = v - v[0], np.diff(v), adf_maxlag(n)

    def gram(first: int, end: int, lags: int) -> np.ndarray:
        """Outer products of [change, 1, level before, earlier changes]."""
        total = np.zeros((3 + lags, 3 + lags))
        for a in range(first, end, BLOCK):
            at = np.arange(a, min(a + BLOCK, end))
            z = np.column_stack([dy[at], np.ones(len(at)), y[at], dy[at[:, None] - np.arange(1, lags + 1)]])
            total += z.T @ z
        return total

    def fit(g: np.ndarray, lags: int) -> tuple[np.ndarray, float]:
        beta = np.linalg.solve(g[1:3 + lags, 1:3 + lags], g[1:3 + lags, 0])
        return beta, max(g[0, 0] - beta @ g[1:3 + lags, 0], 1e-300)

    common = gram(most, n - 1, most)
    if common[0, 0] <= 0:
        return None  # no variation to test
    try:
        rows = n - 1 - most
        lag = min(range(most + 1), key=lambda p: rows * math.log(fit(common, p)[1] / rows) + 2 * p)
        g = common[:3 + lag, :3 + lag] + gram(lag, most, lag)
        beta, ssr = fit(g, lag)
        rows = n - 1 - lag
        spread = ssr / (rows - 2 - lag) * np.linalg.inv(g[1:, 1:])[1, 1]
        return rows, lag, float(beta[1] / math.sqrt(spread))
    except (np.linalg.LinAlgError, ValueError, ZeroDivisionError):
        return None


ADF_SCHEMA = ("series_id long, variant string, n_obs long, used_lag int, adf_stat double, "
              "p_value double, stationary boolean")


def adf(load_rows: DataFrame, s: int = 24) -> DataFrame:
    """ADF tests of every series' level, lag-1 and lag-``s`` differences.

    A group holds one series, so at most one row per hour of its history."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values("ts").load.to_numpy(float)
        out = []
        for variant, v in (("level", x), ("diff1", x[1:] - x[:-1]), (f"sdiff{s}", x[s:] - x[:-s])):
            if len(v):
                n_obs, lag, tau = adf_test(v) or (None, None, None)
                p = None if tau is None else mackinnon_p(tau)
                out.append((rows.series_id.iloc[0], variant, n_obs, lag, tau, p, p is not None and p < 0.05))
        return pd.DataFrame(out, columns=[c.split()[0] for c in ADF_SCHEMA.split(", ")])

    return load_rows.select("series_id", "ts", "load").groupBy("series_id").applyInPandas(run, ADF_SCHEMA)


def differencing_advice(adf_rows: DataFrame, load_rows: DataFrame, s: int = 24) -> DataFrame:
    """d = 1 unless the level is stationary; D = 1 when the series has more
    than 2s rows and its lag-s difference is not stationary."""
    n = load_rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    piv = adf_rows.groupBy("series_id").agg(
        F.max(F.when(F.col("variant") == "level", F.col("stationary").cast("int"))).alias("lev"),
        F.max(F.when(F.col("variant") == f"sdiff{s}", F.col("stationary").cast("int"))).alias("sea"))
    j = n.join(piv, "series_id", "left")
    lev = F.coalesce(F.col("lev"), F.lit(0)) == 1
    sea = F.coalesce(F.col("sea"), F.lit(0)) == 1
    return j.select("series_id", F.when(lev, 0).otherwise(1).alias("d"),
                    F.when((F.col("n") > 2 * s) & ~sea, 1).otherwise(0).alias("sd"),
                    lev.alias("stationary"))
