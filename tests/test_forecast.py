"""Seasonal ARIMA models against plain loops, the order searches and the backtest."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from panelwatch.operators import sarima as A
from panelwatch.plans import diagnose
from panelwatch.plans import forecast as P
from panelwatch.plans.splits import seasonal_naive_backtest, split_rows
from panelwatch.session import materialize
from tests.conftest import to_pandas


def plain_innovations(w, order, beta, s):
    """The model's recursion, one value after the other."""
    p, q, P_, Q = order
    ar, ma, sar, sma = np.split(beta, np.cumsum([p, q, P_]))
    left = {0: 1.0, **{j + 1: -c for j, c in enumerate(ar)}}
    right = {0: 1.0, **{j + 1: c for j, c in enumerate(ma)}}
    season = lambda poly, c: {a + b: x * y for a, x in poly.items() for b, y in ({0: 1.0} | ({s: c} if c is not None else {})).items()}
    left, right = season(left, -sar[0] if P_ else None), season(right, sma[0] if Q else None)
    e = np.zeros(len(w))
    for t in range(len(w)):
        e[t] = sum(c * w[t - j] for j, c in left.items() if j <= t) - sum(c * e[t - j] for j, c in right.items() if 0 < j <= t)
    return e


COEFFICIENT = st.floats(-0.45, 0.45)


@settings(max_examples=60, deadline=None)
@given(st.sampled_from(A.FULL_GRID), st.lists(COEFFICIENT, min_size=6, max_size=6), st.integers(1, 90))
def test_innovations_and_slopes(order, beta, n):
    beta, w = np.array(beta[:sum(order)]), np.random.default_rng(n).normal(size=n)
    model = A.Differenced(w, s=5)
    way = model.innovations(order, beta)
    got = [way[-1], *model.slopes(order, beta, way)]
    assert np.allclose(got[0] * model.spread, plain_innovations(w, order, beta, 5))
    for k in range(len(beta)):
        step = np.eye(len(beta))[k] * 1e-6
        slope = (model.innovations(order, beta + step)[-1] - model.innovations(order, beta - step)[-1]) / 2e-6
        assert np.allclose(got[k + 1], slope, atol=1e-5)


def made_up_loads(n, seed=0, s=24):
    """A made-up seasonal series with a known model of its differences."""
    e = np.random.default_rng(seed).normal(size=n)
    w, y = np.zeros(n), 100 + 10 * np.sin(np.arange(n) * 2 * np.pi / s)
    for t in range(s + 1, n):
        w[t] = 0.6 * w[t - 1] + e[t] - 0.7 * e[t - s]
        y[t] = y[t - s] + w[t]
    return y


def test_fit_finds_the_model():
    w = A.difference(made_up_loads(4000), 0, 1)
    fit = A.Differenced(w).fit((1, 0, 0, 1))
    assert np.allclose(fit.beta, [0.6, -0.7], atol=0.05) and abs(fit.squares / fit.n - 1) < 0.05
    # no coefficients near by leave fewer squares in the plain recursion
    part = A.Differenced(w[:600])
    fit = part.fit((1, 1, 0, 1))
    least = (plain_innovations(w[:600], fit.order, fit.beta, 24) ** 2).sum()
    assert np.isclose(fit.squares, least)
    for step in np.random.default_rng(1).normal(0, 0.02, (20, 3)):
        assert (plain_innovations(w[:600], fit.order, fit.beta + step, 24) ** 2).sum() > least * (1 - 1e-6)


def test_long_series_are_divided_in_blocks():
    x = np.random.default_rng(2).normal(size=(2, 1001))
    for c in ((0.5, 0.2), (-0.99,), (-1.9, 0.95)):
        a, b = (*c, 0.0)[:2]
        want = np.zeros((2, 1003))
        for t in range(1001):
            want[:, t + 2] = x[:, t] - a * want[:, t + 1] - b * want[:, t]
        assert np.allclose(A.over(x, c), want[:, 2:], atol=1e-9)


def test_slopes_are_found_once_a_step(monkeypatch):
    """A refit that starts from its own result needs one step, hence one set of slopes."""
    model, calls, slopes = A.Differenced(A.difference(made_up_loads(2000), 0, 1)), [], A.Differenced.slopes
    start = model.fit((1, 0, 0, 1)).beta
    monkeypatch.setattr(A.Differenced, "slopes", lambda self, *a: calls.append(1) or slopes(self, *a))
    model.fit((1, 0, 0, 1), start, A.ROUGHLY)
    assert len(calls) == 1


def test_next_origin_starts_from_known_innovations(monkeypatch):
    """Where the fit before ended, the innovations are known: only those of each step are found."""
    y, order, calls, innovations = made_up_loads(2000), (1, 0, 0, 1), [], A.Differenced.innovations
    monkeypatch.setattr(A.Differenced, "innovations", lambda self, *a: calls.append(1) or innovations(self, *a))
    fit, _, way = A._without_calendar(y, 1500, 1524, order, None, None, 0, 24, 24)
    calls.clear()
    plain = A.Differenced(A.difference(y[:1524], 0, 1)).fit(order, fit.beta, A.ROUGHLY)
    before = len(calls)
    later, path, _ = A._without_calendar(y, 1524, 1524, order, fit.beta, way, 0, 24, 24)
    assert len(calls) - before == before - 1
    assert np.allclose(later.beta, plain.beta, rtol=1e-9) and np.allclose(path[0], A.forecast(plain, y[:1524], 0, 1, 24)[0])


def test_forecast_continues_the_recursion():
    y = made_up_loads(900)
    for d in (0, 1):
        fit = A.Differenced(A.difference(y, d, 1)).fit((1, 1, 1, 1))
        path, lo, hi = A.forecast(fit, y, d, 1, 50)
        longer = A.difference(np.append(y, path), d, 1)
        assert np.allclose(plain_innovations(longer, fit.order, fit.beta, 24)[-50:], 0, atol=1e-6)
        assert (np.diff(hi - lo) >= -1e-9).all()
    # a plain seasonal difference repeats the last day
    fit = A.Differenced(A.difference(y, 0, 1)).fit((0, 0, 0, 0))
    path, lo, hi = A.forecast(fit, y, 0, 1, 48)
    assert np.allclose(path, np.tile(y[-24:], 2)) and np.allclose((hi - lo)[24:], np.sqrt(2) * (hi - lo)[0])


def test_hours_without_load_and_long_gaps():
    places = A.clock_places(np.array([5, 6, 8, 8 + 400]))
    assert places.tolist() == [0, 1, 3, 3 + 16]
    assert A.filled(np.array([0, 2, 24 + 3]), np.array([1.0, 3, 9]))[:5].tolist() == [1, 1, 3, 3, 3]


def test_full_order_search(spark, sf001):
    got = to_pandas(P.full_order_search(spark, sf001))
    advice = to_pandas(diagnose.differencing_advice(spark, sf001)).set_index("series_id")
    assert not got.duplicated(["series_id", "p", "d", "q", "sp", "sd", "sq"]).any()
    for (sid, d, sd), g in got.groupby(["series_id", "d", "sd"]):
        assert len(g) == 36 and g.advised.nunique() == 1
        assert g.advised.iloc[0] == ((d, sd) == tuple(advice.loc[sid, ["d", "sd"]]))
        ok = g[g.converged]
        assert g[~g.converged][["log_likelihood", "aic", "bic"]].isna().all(None) and g[~g.converged].error.notna().all()
        assert g.selected.sum() == min(len(ok), 1) and ok.n_obs.nunique() <= 1
        if len(ok):
            plain = ok[(ok[["p", "q", "sp", "sq"]] == 0).all(axis=1)].log_likelihood
            assert (ok.log_likelihood >= plain.iloc[0]).all()
            k = ok[["p", "q", "sp", "sq"]].sum(axis=1) + 1
            assert np.allclose(ok.aic, 2 * k - 2 * ok.log_likelihood) and np.allclose(ok.bic, k * np.log(ok.n_obs) - 2 * ok.log_likelihood)
            assert ok.bic[ok.selected].iloc[0] == ok.bic.min()
    assert got.converged.mean() > 0.5


def test_series_without_a_model_keep_their_rows(spark):
    rows = [(1, i, 5.0) for i in range(200)] + [(2, 0, 1.0)]
    df = spark.createDataFrame(rows, "series_id long, h long, load double").withColumn("ts", F.timestamp_seconds(F.col("h") * 3600))
    got = A.search_all_orders(df).toPandas()
    assert len(got) == 288 and not got[(got.series_id == 2) | (got.d == 1)].converged.any()
    assert A.search_all_orders(df.limit(0)).count() == A.search_orders(df.limit(0)).count() == 0


def test_grid_selects_least_bic(spark, sf001):
    for _, g in to_pandas(P.order_grid_search(spark, sf001)).groupby("series_id"):
        ok = g[g.converged]
        assert len(g) == 16 and g.selected.sum() == min(len(ok), 1)
        assert not len(ok) or g[g.selected].bic.iloc[0] == ok.bic.min()


def test_backtest_has_no_look_ahead(spark, sf01):
    rows = split_rows(spark, sf01)
    changed = rows.withColumn("load", F.when(F.col("split") == "test", 3 * F.col("load") + 7).otherwise(F.col("load")))
    steps = []
    for r in (rows, changed):
        r = materialize(r)
        df = to_pandas(P.backtest_of(r, P.order_grid_of(r)).where("split = 'dev'"))
        steps.append(df.sort_values(["series_id", "train_end", "horizon"]).reset_index(drop=True))
    assert len(steps[0]) > 0 and steps[0].equals(steps[1])
    got = steps[0].dropna(subset=["yhat"])
    assert (got.lo <= got.yhat).all() and (got.yhat <= got.hi).all()


def test_backtest_beats_seasonal_naive(spark, sf01):
    scores = to_pandas(P.backtest_scores(spark, sf01)).merge(
        to_pandas(seasonal_naive_backtest(spark, sf01)), on=["series_id", "split"], suffixes=("", "_naive"))
    for split, g in scores.groupby("split"):
        assert (g.mase < g.mase_naive).mean() > 0.5, split
        assert g.mase.mean() < g.mase_naive.mean(), split


@pytest.mark.parametrize("known", [False, True])
def test_refits_know_their_window_alone(spark, known):
    y = made_up_loads(3000)
    frame = lambda y: spark.createDataFrame(pd.DataFrame({"series_id": 1, "h": np.arange(len(y)), "load": y})) \
        .withColumn("ts", F.timestamp_seconds(F.col("h") * 3600))
    at = [(2400, "scheduled"), (2500, "drift"), (2880, "scheduled"), (5000, "initial")]
    points = spark.createDataFrame([(1, h, r) for h, r in at], "series_id long, h long, reason string") \
        .select("series_id", F.timestamp_seconds(F.col("h") * 3600).alias("ts"), "reason")
    want = A.refits(frame(y), points)
    spiked = np.where(np.arange(3000) < 200, 1e9, y)  # extreme readings that have left the windows
    spiked[2881:] *= 3  # and later ones
    if known:
        carried = F.struct(*[c for c in want.columns if c not in ("series_id", "ts", "reason")]).alias("known")
        points = points.join(want.select("series_id", "ts", carried), ["series_id", "ts"], "left")
    got = A.refits(frame(spiked), points)
    rows = [r.asDict() for r in want.orderBy("ts").collect()]
    assert [r["n_train"] for r in rows] == [2160, 2160, 2160, 2160] and [r["status"] for r in rows] == ["ok"] * 3 + ["failed"]
    assert [len(r["yhat"] or []) for r in rows] == [24, 0, 24, 0]
    assert [r.asDict() for r in got.orderBy("ts").collect()][:3] == rows[:3]


def test_models_fitted_together_equal_single_ones():
    rng = np.random.default_rng(3)
    series = [A.difference(np.cumsum(rng.normal(size=n)) + 9 * np.sin(np.arange(n) * np.pi / 12), 1, 1)
              for n in (60, 90, *range(300, 900, 60))] + [np.zeros(400), np.zeros(0)]
    together = A.fit_all(series, A.SMALL_GRID)
    for w, found in zip(series, together):
        for order, want in A._one_by_one(w, A.SMALL_GRID, A.ENOUGH, A.PERIOD).items():
            if isinstance(want, A.FitError):
                assert str(found[order]) == str(want)
            else:
                assert np.allclose(found[order].beta, want.beta, atol=1e-6) and np.isclose(found[order].bic, want.bic)
                assert np.allclose(found[order].residuals, want.residuals[-48:], atol=1e-5)


def test_many_windows_take_few_passes(monkeypatch):
    asked, fitted, rng = [], A.side_by_side.fitted, np.random.default_rng(4)
    monkeypatch.setattr(A.side_by_side, "fitted", lambda w, *rest: asked.append(w.shape[1]) or fitted(w, *rest))
    A.fit_all([rng.normal(size=500) for _ in range(40)], A.REFIT_GRID)
    assert sum(asked) == 40 * len(A.REFIT_GRID) and len(asked) <= 6
