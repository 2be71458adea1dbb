"""Least squares of many seasonal ARIMA models at a time, of orders of at most 1 and without regressors.

Series stand beside each other in the columns of one table, so that a sum over a season or
a step is one operation for all of them.  Shorter series start later; the zeros before them
add nothing to a model.  Coefficients are in the rows ar, ma, seasonal ar and seasonal ma.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _over_season(x: np.ndarray, c: np.ndarray, s: int) -> np.ndarray:
    """Columns of ``x`` divided by 1 + c B^s."""
    if not c.any():
        return x
    seasons = x.reshape(-1, s, x.shape[1]).copy()
    owed, before = np.empty(seasons.shape[1:]), seasons[0]
    c = np.broadcast_to(c, owed.shape).copy()
    for now in seasons[1:]:
        np.multiply(before, c, owed)
        np.subtract(now, owed, now)
        before = now
    return seasons.reshape(x.shape)


def _over_step(x: np.ndarray, c: np.ndarray, s: int) -> np.ndarray:
    """Columns of ``x`` divided by 1 + c B: first every season by itself, then with what the one before it hands on."""
    if not c.any():
        return x
    seasons = x.reshape(-1, s, x.shape[1]).copy()
    for i in range(1, s):
        seasons[:, i] -= c * seasons[:, i - 1]
    echo = (-c) ** np.arange(1, s + 1)[:, None]
    ends = seasons[:, -1].copy()
    for before, now in zip(ends, ends[1:]):
        now += echo[-1] * before
    for i in range(s):
        seasons[1:, i] += echo[i] * ends[:-1]
    return seasons.reshape(x.shape)


def _times(x: np.ndarray, c: np.ndarray, lag: int) -> np.ndarray:
    """Columns of ``x`` times 1 + c B^lag."""
    if not c.any():
        return x
    out = x.copy()
    out[lag:] += c * x[:-lag]
    return out


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", a, b)


def _passed(w: np.ndarray, beta: np.ndarray, s: int) -> list[np.ndarray]:
    """``w`` after the moving-average part, then the autoregressive one, then the seasonal autoregressive one."""
    passed = _over_step(_over_season(w, beta[3], s), beta[1], s)
    half = _times(passed, -beta[0], 1)
    return [passed, half, _times(half, -beta[2], s)]


def _step(way: list[np.ndarray], beta: np.ndarray, free: np.ndarray, s: int) -> np.ndarray:
    """The Gauss-Newton step of every model from the innovations found by ``way``."""
    passed, half, e = way
    made = (lambda: _times(passed, -beta[2], s), lambda: _over_step(e, beta[1], s), lambda: half, lambda: _over_season(e, beta[3], s))
    used = [r for r in range(4) if free[r].any()]
    slopes, lags = {r: made[r]() for r in used}, (1, 1, s, s)
    normal, right = np.zeros((e.shape[1], 4, 4)), np.zeros((e.shape[1], 4))
    for r in used:
        right[:, r] = _dot(slopes[r][:-lags[r]], e[lags[r]:]) * free[r]
        for t in used[:used.index(r) + 1]:
            skip = max(lags[r], lags[t])
            a, b = (slopes[i][skip - lags[i]:len(e) - lags[i]] for i in (r, t))
            normal[:, r, t] = normal[:, t, r] = _dot(a, b) * (free[r] & free[t])
    ridge = 1e-9 * np.trace(normal, axis1=1, axis2=2) / free.sum(0)
    normal[:, range(4), range(4)] += np.where(free & (ridge > 0), ridge, 1.0).T
    return np.linalg.solve(normal, right[..., None])[..., 0].T


def fitted(w: np.ndarray, free: np.ndarray, start: np.ndarray, bounds: np.ndarray, steps: int, enough: float,
           s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, squares, innovations of the last two seasons and whether it converged, of a model for each column of ``w``.

    A model starts from ``start`` and keeps what isn't ``free``.  Coefficients stay within ``bounds``; a fit ends
    when a step takes less than the share ``enough`` off the squares, and fails after ``steps`` of them."""
    live, beta, way = np.arange(w.shape[1]), start.copy(), _passed(w, start, s)
    squares = _dot(way[-1], way[-1])
    found, least, last, converged = beta.copy(), squares.copy(), way[-1][-2 * s:].copy(), ~free.any(0)
    for turn in range(steps + 1):
        on = ~converged[live]
        if not on.all():
            live, beta, squares, w, way = live[on], beta[:, on], squares[on], w[:, on], [v[:, on] for v in way]
        if not len(live) or turn == steps:
            break
        step, gain = _step(way, beta, free[:, live], s), np.zeros(len(live))
        waiting = np.ones(len(live), bool)
        for _ in range(12):  # shorter until the squares fall
            at = np.flatnonzero(waiting & (np.abs(beta + step) < bounds).all(0))
            if len(at):
                tried = _passed(w if len(at) == len(live) else w[:, at], (beta + step)[:, at], s)
                after = _dot(tried[-1], tried[-1])
                fell = after < squares[at]
                better = at[fell]
                if len(better) == len(live):
                    way = tried
                else:
                    way = [v.copy() for v in way]
                    for v, t in zip(way, tried):
                        v[:, better] = t[:, fell]
                gain[better], waiting[better] = squares[better] - after[fell], False
                squares[better], beta[:, better] = after[fell], (beta + step)[:, better]
            if not waiting.any():
                break
            step[:, waiting] /= 2
        found[:, live], least[live], last[:, live] = beta, squares, way[-1][-2 * s:]
        converged[live] = waiting | (gain < enough * squares)
    return found, least, last, converged
