"""Diagnostics: differencing SQL, ACF/PACF identities, decomposition
identity and the ADF test against a direct least-squares implementation."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelwatch.operators import diagnose as D
from panelwatch.plans import diagnose as P
from panelwatch.plans import splits as PS
from tests.conftest import check_against_sql, to_pandas


def test_differencing(spark, odd):
    check_against_sql(P.differencing(spark, odd), odd, P.DIFFERENCING_SQL, ["series_id", "ts"])


def test_acf_pacf(spark, sf001):
    diffed = to_pandas(P.differencing(spark, sf001)).sort_values(["series_id", "ts"])
    a = to_pandas(P.autocorrelation(spark, sf001))
    p = to_pandas(P.partial_autocorrelation(spark, sf001))
    for sid, g in diffed.groupby("series_id"):
        w = g.value.to_numpy()
        if len(w) <= 48:
            assert (a.series_id != sid).all()
            continue
        c = w - w.mean()
        want = [1.0] + [np.sum(c[:-k] * c[k:]) / np.sum(c * c) for k in range(1, 49)]
        got = a[a.series_id == sid].sort_values("lag").acf.to_numpy()
        assert np.allclose(got, want)
        pp = p[p.series_id == sid].sort_values("lag").pacf.to_numpy()
        assert np.isclose(pp[1], got[1]) and pp[0] == 1.0


def test_decomposition_identity(spark, sf001):
    d = to_pandas(P.seasonal_decomposition(spark, sf001)).dropna(subset=["trend"])
    assert np.allclose(d.observed, d.trend + d.seasonal + d.remainder)


def _adf_direct(x):
    n = len(x)
    L = max(0, min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2))
    dx = np.diff(x)

    def design(p, start):
        rows = range(start, n)
        X = [[1.0, x[t - 1]] + [dx[t - 1 - j] for j in range(1, p + 1)] for t in rows]
        y = [dx[t - 1] for t in rows]
        return np.array(X), np.array(y)

    best = None
    for p in range(L + 1):
        X, y = design(p, L + 1)
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        ssr = np.sum((y - X @ b) ** 2)
        m = len(y)
        aic = m * (math.log(2 * math.pi) + math.log(ssr / m) + 1) + 2 * X.shape[1]
        if best is None or (aic, p) < best:
            best = (aic, p)
    p = best[1]
    X, y = design(p, p + 1)
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ b
    s2 = res @ res / (len(y) - X.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    return len(y), p, b[1] / se


def test_adf_matches_direct_least_squares(spark, sf001):
    got = to_pandas(P.adf_unit_root(spark, sf001))
    rows = to_pandas(PS.split_rows(spark, sf001).select("series_id", "ts", "load"))
    for sid, g in rows.sort_values("ts").groupby("series_id"):
        x = g.load.to_numpy()
        variants = {"level": x, "diff1": x[1:] - x[:-1], "sdiff24": x[24:] - x[:-24]}
        for var, v in variants.items():
            r = got[(got.series_id == sid) & (got.variant == var)].iloc[0]
            if len(v) < 10 or np.ptp(v) == 0:
                assert np.isnan(r.adf_stat) and not r.stationary
                continue
            try:
                n_obs, lag, tau = _adf_direct(v)
            except ValueError:
                # an exact fit (nearly constant meter) has no finite AIC
                continue
            assert r.n_obs == n_obs and r.used_lag == lag
            assert np.isclose(r.adf_stat, tau, rtol=1e-6)
            assert r.stationary == (D.mackinnon_p(tau) < 0.05)


def test_mackinnon_p_monotone():
    vals = [D.mackinnon_p(t) for t in np.linspace(-20, 3, 200)]
    assert all(a <= b + 1e-12 for a, b in zip(vals, vals[1:]))
    assert D.mackinnon_p(-2.86) < 0.06 and D.mackinnon_p(-2.86) > 0.04


def test_advice_and_bundle(spark, sf001):
    adv = to_pandas(P.differencing_advice(spark, sf001))
    assert set(adv.d.unique()) <= {0, 1} and set(adv.sd.unique()) <= {0, 1}
    bundle = to_pandas(P.seasonality_diagnostics(spark, sf001))
    assert bundle.series_id.is_unique


def _days(noise=0.02, n=28):
    rng = np.random.default_rng(6)
    day = 100 + 30 * np.sin(np.arange(24) * np.pi / 12) + 10 * (np.arange(24) == 18)
    return day, np.tile(day, n) * (1 + noise * (2 * rng.random(24 * n) - 1))


def test_equal_days_split_into_mean_and_pattern():
    day, _ = _days()
    trend, seasonal = D.robust_parts(np.tile(day, 3)[:60])
    assert np.allclose(trend, day.mean()) and np.allclose(seasonal, np.tile(day - day.mean(), 3)[:60])


def test_one_spike_leaves_its_neighbours_alone():
    day, load = _days()
    before = D.robust_parts(load)
    for at in (0, 5, 30, 340, len(load) - 20, len(load) - 1):
        spiked = load.copy()
        spiked[at] *= 1000
        for a, b in zip(before, D.robust_parts(spiked)):
            assert np.abs(a - b).max() < 0.05 * np.median(load)


def test_repair(spark):
    _, load = _days()
    load[300:] += 80  # a lasting change of level
    true = load.copy()
    load[100], load[150:155], load[500] = 1e6, np.nan, -50.0
    ts = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(len(load)), unit="h")
    rows = pd.concat([pd.DataFrame({"series_id": 1, "ts": ts, "load": load}),
                      pd.DataFrame({"series_id": 2, "ts": ts[:47], "load": 1.0})])
    hours = spark.createDataFrame(rows).withColumn("load", F.nanvl("load", F.lit(None).cast("double")))
    got = to_pandas(D.repair(hours)).sort_values("ts").reset_index(drop=True)
    assert (got.series_id == 1).all() and len(got) == len(load)
    assert set(got.index[got.status == "missing"]) == set(range(150, 155))
    outliers = set(got.index[got.status == "outlier"])
    assert {100, 500} <= outliers and len(outliers) < 10
    assert np.abs(got.repaired_load - true).max() < 0.2 * np.median(true)
    assert got.trend.notna().all() and got.seasonal.notna().all()
