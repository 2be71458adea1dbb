"""Direct multi-horizon forecaster: the moving Gram matrix gives the same
forecasts as fitting each origin on its explicitly built training windows."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelwatch.operators import direct as D
from panelwatch.operators import splits as S

LAGS, H, STRIDE, CAP, WARMUP, RIDGE = [1, 2, 3, 6], 4, 4, 60, 20, 1e-3


def _panel(spark):
    """Three made-up series: a seasonal one with noise, a constant one and
    one too short to reach any warm origin."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        rows.append((1, i, 50 + 10 * np.sin(2 * np.pi * i / 6) + rng.normal()))
        rows.append((2, i, 5.0))
    for i in range(12):
        rows.append((3, i, float(i)))
    pdf = pd.DataFrame(rows, columns=["series_id", "h", "load"])
    df = spark.createDataFrame(pdf)
    return df.select(F.col("series_id").cast("long"),
                     F.timestamp_seconds(F.col("h") * 3600).alias("ts"), "load")


def _brute(split_pdf, sched_pdf):
    out = {}
    for sid, g in split_pdf.groupby("series_id"):
        g = g.sort_values("pos")
        tr = g[g.split == "train"]
        pool = pd.concat([tr, g[g.split == "test"]])
        v = pool.load.to_numpy(dtype=float)
        lo, hi = tr.load.min(), tr.load.max()
        same = hi == lo
        if not same:
            v = (v - lo) / (hi - lo)
        n_tr = len(tr)
        for r in sched_pdf[(sched_pdf.series_id == sid) & sched_pdf.fit_pos.notna()].itertuples():
            of = n_tr + int(r.fit_pos)
            X, Y = [], []
            for a in range(max(LAGS), of - H + 1):
                if a - max(LAGS) < of - CAP:
                    continue
                X.append([1.0] + [v[a - j] for j in LAGS])
                Y.append(v[a:a + H])
            X, Y = np.array(X), np.array(Y)
            n = len(X)
            A = X.T @ X + RIDGE * n * np.diag([0.0] + [1.0] * len(LAGS))
            B = np.linalg.solve(A, X.T @ Y)
            o = n_tr + int(r.origin_pos)
            yh = np.array([1.0] + [v[o - j] for j in LAGS]) @ B
            out[(sid, r.train_end)] = yh if same else yh * (hi - lo) + lo
    return out


def test_direct_forecasts_equal_explicit_fits(spark):
    rows = S.split_positions(_panel(spark))
    sched = S.retrain_schedule(rows, horizon=H, stride=STRIDE, every=STRIDE, warmup=WARMUP,
                               cap=CAP)
    got = D.direct_forecasts(rows, sched, CAP, H, LAGS).toPandas()
    want = _brute(rows.toPandas(), sched.toPandas())
    assert len(got) == len(want) > 0
    assert 3 not in set(got.series_id)
    for r in got.itertuples():
        assert np.allclose(r.yhat, want[(r.series_id, r.train_end)], rtol=1e-6, atol=1e-6)
    const = got[got.series_id == 2]
    assert all(np.allclose(p, 5.0) for p in const.yhat)


def test_many_windows_are_added_up_without_building_them():
    v = np.random.default_rng(4).normal(size=7000)  # made-up values with one extreme
    v[3000] = 1e6
    gram = D.WindowGram(v, D.LAGS, D.H)
    tracemalloc.start()
    gram.move(168, 6900)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    z = np.array([[1.0, *v[a - 168:a][::-1], *v[a:a + 24]] for a in range(168, 6900)])
    assert np.allclose(gram.sum, z.T @ z, rtol=1e-9, atol=1e-3) and peak < z.nbytes / 2
