"""Multiplicative seasonal ARIMA models of single series, fitted by least squares.

A model (p, d, q)(P, D, Q) of period ``s`` turns the differenced series ``w``
into innovations ``e`` with ``phi(B) Phi(B^s) w = theta(B) Theta(B^s) e``.  The
coefficients minimise the sum of squared innovations, values before the first
counting as 0 (conditional least squares), in a few Gauss-Newton steps.  Larger
models start from the smaller ones they contain, hence never fit worse.

Dividing by a polynomial in ``B`` looks like a loop over time.  It isn't one here:
``1 / P(B) = P(-B) / Q(B^2)``, and after a few such steps ``Q`` reaches back beyond
the first value or has vanished, so a division is a dozen sums of shifted series.
Over single hours it is faster still to cut the series into short blocks, divide them all by one
matrix product and add what a block owes to the last two values before it.

One series has at most one load an hour, which bounds what a task holds.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field
from itertools import groupby, product
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.operators import side_by_side

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD = 24
Z80 = 1.2815515655446004  # standard normal 0.90 quantile: central 80 % interval
#: Largest modulus of the roots of the moving-average and autoregressive parts, per step and per season.
MA_ROOT, SEASONAL_MA_ROOT, AR_ROOT = 0.995, 0.98, 0.9999
STEPS, ENOUGH = 40, 1e-7  # Gauss-Newton steps at most; share of squares whose gain ends a fit
ROUGHLY = 1e-5  # the same share where many models of one series follow each other
UNIT_ROOT_5PCT = -2.86  # Dickey-Fuller critical value
LONG_GAP = 96  # hours
ALL_ROWS = 1 << 40  # a window that holds any history
ORDER_COLS = ["p", "q", "sp", "sq"]
#: Orders (p, q, P, Q): all, those of the small search, and those tried at every refit.
FULL_GRID = list(product((0, 1, 2), (0, 1, 2), (0, 1), (0, 1)))
SMALL_GRID = list(product((0, 1), repeat=4))
REFIT_GRID = [(0, 0, 0, 1), (1, 0, 0, 1), (0, 1, 0, 1), (1, 1, 0, 1), (1, 1, 1, 1)]
TOGETHER, FEW = 48, 8  # models fitted at a time, and the number of series from which on that is faster


#: Values of a block in a division, and where its matrix finds the echo of each value in each later one.
BLOCK = 32
ECHO = np.where(np.triu(np.ones((BLOCK, BLOCK), bool)), np.arange(BLOCK) - np.arange(BLOCK)[:, None], BLOCK + 1)


def times(x: np.ndarray, c: np.ndarray | tuple[float, ...], lag: int = 1) -> np.ndarray:
    """``x`` times 1 + c1 B^lag + c2 B^2lag, along the last axis."""
    out = x.copy()
    for j, v in enumerate(c, 1):
        if v and j * lag < x.shape[-1]:
            out[..., j * lag:] += v * x[..., :-j * lag]
    return out


def over(x: np.ndarray, c: np.ndarray | tuple[float, ...], lag: int = 1) -> np.ndarray:
    """``x`` divided by 1 + c1 B^lag + c2 B^2lag, along the last axis."""
    a, b = (*map(float, c), 0.0, 0.0)[:2]
    n = x.shape[-1]
    if lag > 1 or n < 8 * BLOCK:
        while lag < n and max(abs(a), abs(b)) > 1e-13:
            x = times(x, (-a, b), lag)
            a, b, lag = 2 * b - a * a, b * b, 2 * lag
        return x
    echo = [0.0, 1.0]  # what a single 1 turns into
    for _ in range(BLOCK):
        echo.append(-a * echo[-1] - b * echo[-2])
    echo = np.array(echo[1:] + [0.0])
    blocks = np.zeros((*x.shape[:-1], -(-n // BLOCK) * BLOCK))
    blocks[..., :n] = x
    out = (blocks.reshape(-1, BLOCK) @ echo.take(ECHO)).reshape(*x.shape[:-1], -1, BLOCK)
    carry = np.stack([echo[1:-1], -b * echo[:-2]])
    ends, pass_on, back = np.ascontiguousarray(out[..., :-3:-1]), np.ascontiguousarray(carry[:, :-3:-1]), 1
    while back < out.shape[-2] and max(map(abs, pass_on.ravel().tolist())) > 1e-17:
        ends[..., back:, :] += ends[..., :-back, :] @ pass_on
        pass_on, back = pass_on @ pass_on, 2 * back
    out[..., 1:, :] += ends[..., :-1, :] @ carry
    return out.reshape(*x.shape[:-1], -1)[..., :n]


def parts(order: tuple[int, int, int, int], beta: np.ndarray) -> tuple[np.ndarray, ...]:
    """Coefficients ar, ma, seasonal ar, seasonal ma and of regressors."""
    p, q, P, Q = order
    return beta[:p], beta[p:p + q], beta[p + q:p + q + P], beta[p + q + P:p + q + P + Q], beta[p + q + P + Q:]


def difference(y: np.ndarray, d: int, sd: int, s: int = PERIOD) -> np.ndarray:
    """``y`` (last axis) differenced ``sd`` times over a season and ``d`` times over a step."""
    for lag in [s] * sd + [1] * d:
        y = y[..., lag:] - y[..., :-lag]
    return y


@dataclass
class Fit:
    """Coefficients in the order ar, ma, seasonal ar, seasonal ma, regressors."""
    order: tuple[int, int, int, int]  # p, q, P, Q
    beta: np.ndarray
    squares: float
    n: int
    residuals: np.ndarray = field(repr=False)

    @property
    def log_likelihood(self) -> float:
        return -self.n / 2 * (math.log(2 * math.pi * self.squares / self.n) + 1)

    @property
    def k(self) -> int:
        return len(self.beta) + 1

    @property
    def aic(self) -> float:
        return 2 * self.k - 2 * self.log_likelihood

    @property
    def bic(self) -> float:
        return self.k * math.log(self.n) - 2 * self.log_likelihood

    def polynomials(self, s: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of both sides of the model on ``w`` and ``e``, by lag."""
        p, q, P, Q = self.order
        ar, ma, sar, sma = np.split(self.beta[:p + q + P + Q], np.cumsum([p, q, P]))
        season = lambda c: np.append(1.0, np.append(np.zeros(s - 1), c) if len(c) else [])
        return np.convolve(np.append(1.0, -ar), season(-sar)), np.convolve(np.append(1.0, ma), season(sma))


class FitError(ValueError):
    """Why a series has no model of an order."""


def _stable(c: np.ndarray, root: float) -> bool:
    """Whether 1 + c1 B + c2 B^2 has its roots within ``root`` of the unit circle's centre."""
    a, b = (*c, 0.0, 0.0)[:2]
    return abs(b) < root ** 2 and abs(a) / root < 1 + b / root ** 2


class Differenced:
    """A differenced series, with regressors if any, and models fitted to it.

    Models know nothing of its last ``later`` values.  ``way`` leads to the innovations of the model fitted last
    and goes on over those values: a fit that knows more of the series can start from there."""

    def __init__(self, w: np.ndarray, x: np.ndarray | None = None, s: int = PERIOD, later: int = 0):
        self.n, self.s, self.way = len(w) - later, s, None
        self.x = np.zeros((0, self.n)) if x is None else x
        spread = float(np.sqrt(np.mean(w[:self.n] ** 2))) if self.n > 0 else 0.0
        if not spread > 0 or not math.isfinite(spread):
            raise FitError("the differenced series does not vary")
        self.w, self.spread = w / spread, spread
        self.fits: dict[tuple[int, int, int, int], Fit] = {}

    def _passed(self, v: np.ndarray, order: tuple[int, int, int, int], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``v`` after the moving-average part, then the autoregressive one, then the seasonal autoregressive one."""
        ar, ma, sar, sma, _ = parts(order, beta)
        passed = over(over(v, sma, self.s), ma)
        half = times(passed, -ar) if len(ar) else passed
        return passed, half, times(half, -sar, self.s) if len(sar) else half

    def innovations(self, order: tuple[int, int, int, int], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The innovations, last, and the steps on the way to them."""
        return self._passed(self.w - beta[sum(order):] @ self.x if len(self.x) else self.w, order, beta)

    def slopes(self, order: tuple[int, int, int, int], beta: np.ndarray, way: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """How the innovations found by ``way`` change with each coefficient, a row each."""
        ar, ma, sar, sma, _ = parts(order, beta)
        (passed, half, e), s, out, row = way, self.s, np.zeros((len(beta), self.n)), 0
        rows = [(times(passed, -sar, s), range(1, len(ar) + 1))] if len(ar) else []
        rows += [(over(e, ma), range(1, len(ma) + 1))] if len(ma) else []
        rows += [(half, [s])] * len(sar) + ([(over(e, sma, s), [s])] if len(sma) else [])
        for u, lags in rows:
            for lag in lags:
                np.negative(u[:-lag], out=out[row, lag:])
                row += 1
        if len(self.x):
            np.negative(self._passed(self.x, order, beta)[-1], out=out[row:])
        return out

    def _allowed(self, order: tuple[int, int, int, int], beta: np.ndarray) -> bool:
        ar, ma, sar, sma, _ = parts(order, beta)
        return (_stable(-ar, AR_ROOT) and _stable(ma, MA_ROOT) and all(abs(c) < AR_ROOT for c in sar)
                and all(abs(c) < SEASONAL_MA_ROOT for c in sma))

    def start(self, order: tuple[int, int, int, int]) -> np.ndarray:
        """Coefficients of the best fitted model that ``order`` contains, with 0 for the others."""
        inner = [f for o, f in self.fits.items() if all(a <= b for a, b in zip(o, order))]
        beta = np.zeros(sum(order) + len(self.x))
        if inner:
            best = min(inner, key=lambda f: f.squares)
            ends = np.cumsum(order)
            for size, at, part in zip(best.order, ends - np.array(order), np.split(best.beta, np.cumsum(best.order))):
                beta[at:at + size] = part
            beta[ends[-1]:] = best.beta[sum(best.order):]
        return beta

    def fit(self, order: tuple[int, int, int, int], start: np.ndarray | None = None, enough: float = ENOUGH,
            way: list[np.ndarray] | None = None) -> Fit:
        """The model (p, q, P, Q) with the least squares that can be reached from
        ``start`` (coefficients without those of regressors), or from the models it contains.
        ``way`` is that of an earlier fit that ended at ``start``."""
        k = sum(order) + len(self.x)
        if self.n <= 2 * max(order[0], order[1]) + 2 * self.s * max(order[2:]) + k + 1:
            raise FitError("too few values for the orders")
        beta = self.start(order)
        if start is not None:
            beta[:len(start)] = start
        n = self.n
        way = [v / self.spread for v in way] if way and len(way[-1]) >= n else self.innovations(order, beta)
        squares = float(way[-1][:n] @ way[-1][:n])
        for _ in range(STEPS if k else 0):
            j = self.slopes(order, beta, [v[:n] for v in way])
            normal = j @ j.copy().T  # far faster than the product of one array with itself
            step = -np.linalg.lstsq(normal + 1e-9 * np.trace(normal) / k * np.eye(k), j @ way[-1][:n], rcond=None)[0]
            for _ in range(12):  # shorter until the squares fall
                if self._allowed(order, beta + step):
                    tried = self.innovations(order, beta + step)
                    after = float(tried[-1][:n] @ tried[-1][:n])
                    if after < squares:
                        break
                step = step / 2
            else:
                break
            beta, way, gain, squares = beta + step, tried, squares - after, after
            if gain < enough * squares:
                break
        else:
            if k:
                raise FitError(f"no convergence in {STEPS} steps")
        if not squares > 1e-18 * self.n:
            raise FitError("the model leaves nothing unexplained")
        reg = beta.copy()
        reg[sum(order):] *= self.spread
        self.way = [v * self.spread for v in way]
        found = Fit(order, reg, squares * self.spread ** 2, n, self.way[-1][:n])
        self.fits[order] = Fit(order, beta, squares, n, way[-1][:n])
        return found


def _tried(w: Differenced, grid: list[tuple[int, int, int, int]], enough: float) -> dict[tuple[int, int, int, int], Fit | FitError]:
    """The model of every order of ``grid``, or the reason why there is none."""
    out = {}
    for order in sorted(grid, key=sum):
        try:
            out[order] = w.fit(order, enough=enough)
        except FitError as e:
            out[order] = e
    return out


def _one_by_one(w: np.ndarray, grid: list[tuple[int, int, int, int]], enough: float, s: int) -> dict[tuple[int, int, int, int], Fit | FitError]:
    try:
        return _tried(Differenced(w, s=s), grid, enough)
    except FitError as e:
        return dict.fromkeys(sorted(grid, key=sum), e)


def fit_all(series: list[np.ndarray], grid: list[tuple[int, int, int, int]], enough: float = ENOUGH,
            s: int = PERIOD) -> list[dict[tuple[int, int, int, int], Fit | FitError]]:
    """Every order of ``grid``, none above 1, fitted to every differenced series, or the reason why it has no model.

    The models are those of ``Differenced``; fitting ``TOGETHER`` of them at a time takes a third of the time where
    series are a few months long.  Of its innovations a model keeps the last two seasons, from which it can forecast."""
    if len(series) < FEW:
        return [_one_by_one(w, grid, enough, s) for w in series]
    out: list[dict] = [{} for _ in series]
    scaled: list[dict] = [{} for _ in series]  # squares and coefficients
    length = -(-max(map(len, series), default=0) // s) * s
    table, spread = np.zeros((length, len(series))), [float(np.sqrt(np.mean(w ** 2))) if len(w) else 0.0 for w in series]
    for i, w in enumerate(series):
        if 0 < spread[i] < math.inf:
            table[length - len(w):, i] = w / spread[i]

    def start(i: int, order: tuple[int, int, int, int]) -> np.ndarray:
        inner = [f for o, f in scaled[i].items() if all(a <= b for a, b in zip(o, order))]
        return min(inner, key=lambda f: f[0])[1] if inner else np.zeros(4)

    for _, orders in groupby(sorted(grid, key=sum), key=sum):  # none of these contains another
        asked = []
        for order, (i, w) in product(orders, enumerate(series)):
            if not 0 < spread[i] < math.inf:
                out[i][order] = FitError("the differenced series does not vary")
            elif len(w) <= 2 * max(order[:2]) + 2 * s * max(order[2:]) + sum(order) + 1:
                out[i][order] = FitError("too few values for the orders")
            else:
                asked.append((i, order))
        for first in range(0, len(asked), TOGETHER):
            some = asked[first:first + TOGETHER]
            free = np.array([order for _, order in some], bool).T
            found = side_by_side.fitted(table[:, [i for i, _ in some]], free, np.array([start(*a) for a in some]).T,
                                        np.array([[AR_ROOT], [MA_ROOT], [AR_ROOT], [SEASONAL_MA_ROOT]]), STEPS, enough, s)
            for (i, order), beta, squares, last, converged in zip(some, found[0].T, found[1], found[2].T, found[3]):
                n = len(series[i])
                if not converged:
                    out[i][order] = FitError(f"no convergence in {STEPS} steps")
                elif not squares > 1e-18 * n:
                    out[i][order] = FitError("the model leaves nothing unexplained")
                else:
                    scaled[i][order] = squares, beta
                    out[i][order] = Fit(order, beta[np.array(order, bool)], float(squares) * spread[i] ** 2, n, last[-n:] * spread[i])
    return [{order: fits[order] for order in sorted(grid, key=sum)} for fits in out]


def least_bic(fits: list[Fit | FitError]) -> Fit:
    """The converged model of least BIC, then AIC, then order."""
    found = [f for f in fits if isinstance(f, Fit)]
    if not found:
        raise fits[-1] if fits else FitError("no orders to fit")
    return min(found, key=lambda f: (f.bic, f.aic, f.order))


def best_fit(w: Differenced, grid: list[tuple[int, int, int, int]], enough: float = ENOUGH) -> Fit:
    return least_bic([*_tried(w, grid, enough).values()])


def regular_differences(y: np.ndarray, s: int = PERIOD) -> int:
    """0 where a Dickey-Fuller test on the seasonally differenced series rejects a unit root at 5 %, else 1."""
    w = difference(y, 0, 1, s)
    a, b = w[:-1], w[1:]
    xx = float(a @ a)
    if len(a) < 3 or not xx > 0:
        return 1
    slope = float(a @ b) / xx
    error = math.sqrt(max(float(b @ b) - slope * float(a @ b), 0.0) / (len(a) - 1) / xx)
    return int(slope - 1 >= UNIT_ROOT_5PCT * error)


def forecast(fit: Fit, y: np.ndarray, d: int, sd: int, steps: int, s: int = PERIOD,
             z: float = Z80) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``steps`` values after ``y`` and their lower and upper bounds.  ``y``
    is what the model's differenced series came from, regressors taken off."""
    ar, ma = fit.polynomials(s)
    for lag in [s] * sd + [1] * d:
        longer = np.append(ar, np.zeros(lag))
        longer[lag:] -= ar
        ar = longer
    # what the values and innovations up to now add to each step, and the echo of a 1 in the steps after it
    past = np.convolve(np.append(np.zeros(len(ar)), y[-len(ar):])[-len(ar):], ar)[len(ar):][:steps]
    news = np.convolve(np.append(np.zeros(len(ma)), fit.residuals[-len(ma):])[-len(ma):], ma)[len(ma):][:steps]
    owed, echo = np.zeros(steps), np.eye(1, steps)[0]
    owed[:len(past)] -= past
    owed[:len(news)] += news
    p, _, P, _ = fit.order
    echo = over(over(echo, -fit.beta[:p]), -fit.beta[p + fit.order[1]:][:P], s)
    for lag in [s] * sd + [1] * d:
        echo = over(echo, (-1.0,), lag)
    path, psi = np.convolve(echo, owed)[:steps], np.convolve(echo, ma)[:steps]
    wide = z * np.sqrt(fit.squares / fit.n * np.cumsum(psi ** 2))
    return path, path - wide, path + wide


def clock_places(hours: np.ndarray, s: int = PERIOD) -> np.ndarray:
    """Places of ascending hour numbers on a grid of hours.  Of a gap of more than
    ``LONG_GAP`` hours whole days are left out, as nothing is known about them."""
    gap = np.diff(hours)
    return np.concatenate([[0], np.cumsum(np.where(gap > LONG_GAP, (gap - 1) % s + 1, gap))]).astype(int)


def filled(places: np.ndarray, loads: np.ndarray, s: int = PERIOD) -> np.ndarray:
    """Loads on the grid; an hour without one repeats the day before, in the first day the hour before."""
    y = np.full(int(places[-1]) + 1, np.nan)
    y[places] = loads
    for i in np.flatnonzero(np.isnan(y)):
        y[i] = y[i - s] if i >= s else y[i - 1]
    return y


def _hours(ts: pd.Series) -> np.ndarray:
    return ts.to_numpy("datetime64[h]").astype(np.int64)


def dealt(df: DataFrame, *key: str) -> DataFrame:
    """``df`` dealt by ``key`` into more tasks than its size asks for: fitting a
    series takes far longer than reading it."""
    tasks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *key)


ORDER_SCHEMA = ("series_id long, p int, d int, q int, sp int, sd int, sq int, n_obs long, log_likelihood double, "
                "aic double, bic double, converged boolean, error string")


def _scored(series: int, y: np.ndarray, d: int, sd: int, grid: list[tuple[int, int, int, int]], s: int) -> pd.DataFrame:
    """Every model of ``grid`` on ``y`` with its criteria, or the reason why it has none."""
    w = difference(y, d, sd, s) if len(y) > d + sd * s else np.zeros(0)
    try:
        model, trouble = Differenced(w, s=s), None
    except FitError as e:
        model, trouble = None, str(e)
    out = []
    for p, q, sp, sq in sorted(grid, key=sum):
        found, error = None, trouble
        if model:
            try:
                found = model.fit((p, q, sp, sq))
            except FitError as e:
                error = str(e)
        criteria = (found.log_likelihood, found.aic, found.bic) if found else (None, None, None)
        out.append((series, p, d, q, sp, sd, sq, len(w), *criteria, found is not None, error))
    return pd.DataFrame(out, columns=[c.split()[0] for c in ORDER_SCHEMA.split(", ")])


def search_all_orders(load_rows: DataFrame, s: int = PERIOD) -> DataFrame:
    """All of ``FULL_GRID`` fitted to every series (series_id, ts, load), row
    after row, under each of the four choices of differencing, which are tasks of their own."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _scored(key[0], rows.sort_values("ts").load.to_numpy(float), key[1], key[2], FULL_GRID, s)

    choices = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.lit(sd).alias("sd")) for d in (0, 1) for sd in (0, 1)]))
    spread = load_rows.select("series_id", "ts", "load", choices.alias("c")).select("series_id", "ts", "load", "c.*")
    return dealt(spread, "series_id", "d", "sd").groupBy("series_id", "d", "sd").applyInPandas(run, ORDER_SCHEMA)


def search_orders(load_rows: DataFrame, s: int = PERIOD) -> DataFrame:
    """The 16 small orders fitted to every series, differenced over a season
    and, where a unit root is left, over an hour."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        y = filled(clock_places(_hours(rows.ts), s), rows.load.to_numpy(float), s)
        return _scored(rows.series_id.iloc[0], y, regular_differences(y, s), 1, SMALL_GRID, s)

    return dealt(load_rows.select("series_id", "ts", "load"), "series_id").groupBy("series_id").applyInPandas(run, ORDER_SCHEMA)


def mark_selected(candidates: DataFrame) -> DataFrame:
    """Add ``selected``: under each choice of differencing the converged
    candidate of least BIC, then AIC, then orders."""
    w = Window.partitionBy("series_id", "d", "sd").orderBy(F.desc("converged"), "bic", "aic", "p", "q", "sp", "sq")
    return candidates.withColumn("selected", (F.row_number().over(w) == 1) & F.col("converged"))


def best_orders(candidates: DataFrame) -> DataFrame:
    return mark_selected(candidates).where("selected").select("series_id", "d", *ORDER_COLS)


STEP_SCHEMA = ("series_id long, split string, train_end timestamp, horizon int, ts timestamp, y_true double, "
               "yhat double, lo double, hi double, p int, q int, sp int, sq int")


def calendar(hours: np.ndarray) -> np.ndarray:
    """(29, hours): whether an hour is each of a day's but the first, and on each of a week's days but the first."""
    hour, day = hours % 24, hours // 24 % 7
    return np.concatenate([hour == np.arange(1, 24)[:, None], day == np.arange(1, 7)[:, None]]).astype(float)


def _without_calendar(y: np.ndarray, known: int, then: int, order: tuple[int, int, int, int], start: np.ndarray | None,
                      way: list[np.ndarray] | None, d: int, steps: int, s: int) -> tuple[Fit, list[np.ndarray], list[np.ndarray]]:
    """Model of the first ``known`` values of ``y``, the ``steps`` values after them, and the way from which
    a fit that knows ``then`` values can start."""
    w = difference(y[:then], d, 1, s)
    later = then - known if np.isfinite(w[max(known - s - d, 0):]).all() else 0
    model = Differenced(w[:max(known - s - d, 0) + later], s=s, later=later)
    fit = model.fit(order, start, ROUGHLY, way)
    return fit, forecast(fit, y[:known], d, 1, steps, s), model.way


def _with_calendar(y: np.ndarray, x: np.ndarray, known: int, order: tuple[int, int, int, int], start: np.ndarray | None,
                   d: int, steps: int, s: int, moved: np.ndarray | None = None) -> tuple[Fit, list[np.ndarray]]:
    """Model of the first ``known`` values of ``y`` on the regressors ``x`` (``moved`` once differenced), and
    the ``steps`` values after them.  Regressors that differencing turns to zero drop out."""
    moved = (difference(x, d, 1, s) if moved is None else moved)[:, :max(known - s - d, 0)]
    used = moved.any(1)
    x, moved = x[used, :known + steps], moved[used]
    fit = Differenced(difference(y[:known], d, 1, s), moved, s).fit(order, start, ROUGHLY)
    part = fit.beta[sum(order):] @ x if len(x) else np.zeros(known + steps)
    return fit, [v + part[known:known + steps] for v in forecast(fit, y[:known] - part[:known], d, 1, steps, s)]


def forecast_at_origins(rows: DataFrame, orders: DataFrame, by_hour: bool = False, with_calendar: bool = False, s: int = PERIOD) -> DataFrame:
    """Forecasts of the ``H`` rows, or with ``by_hour`` the ``H`` clock hours (then
    without ``y_true``), from each origin on; origins are the rows whose ``H`` is set.

    ``rows`` has series_id, ts, load, split and H; ``orders`` the orders of the
    series, by default (1, d, 1)(1, 1, 1).  The model at an origin is fitted on all
    rows before it, starting from the one at the origin before; ``with_calendar`` gives it
    the hour of day and the day of week as regressors.  A failed fit gives NULLs."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts").reset_index(drop=True)
        loads, places = rows.load.to_numpy(float), clock_places(_hours(rows.ts), s)
        y, first = filled(places, loads, s), rows.iloc[0]
        order = tuple(int(first[c]) for c in ORDER_COLS)
        d, start, way, out = int(first.d), None, None, []
        if with_calendar:
            clock = np.full(len(y) + s * 8, -1, np.int64)
            clock[places] = _hours(rows.ts)
            for i in np.flatnonzero(clock < 0):
                clock[i] = clock[i - 1] + 1
            x = calendar(clock)
            moved = difference(x, d, 1, s)
            moved, x = moved[moved.any(1)], x[moved.any(1)]
        origins = np.flatnonzero(rows.H.notna())
        H = rows.H[origins].to_numpy(int)
        for i, h, then in zip(origins, H, [*places[origins[1:]], 0]):
            steps = np.arange(h) if by_hour else places[i:i + h] - places[i]
            try:
                if with_calendar:
                    fit, path = _with_calendar(y, x, places[i], order, start, d, int(steps[-1]) + 1, s, moved)
                else:
                    fit, path, way = _without_calendar(y, places[i], max(then, places[i]), order, start, way, d, int(steps[-1]) + 1, s)
                start, path = fit.beta[:sum(order)], [v[steps] for v in path]
            except FitError:
                way, path = None, [np.full(len(steps), np.nan)] * 3
            out.append(path)
        names = [c.split()[0] for c in STEP_SCHEMA.split(", ")]
        if not out:
            return pd.DataFrame(columns=names)
        sizes = [len(path[0]) for path in out]
        origin, step = np.repeat(origins, sizes), np.concatenate([np.arange(n) for n in sizes])
        ts = rows.ts.to_numpy()
        return pd.DataFrame({
            "series_id": first.series_id, "split": rows.split.to_numpy()[origin], "train_end": ts[origin], "horizon": step + 1,
            "ts": ts[origin] + step * np.timedelta64(1, "h") if by_hour else ts[origin + step],
            "y_true": np.nan if by_hour else loads[origin + step],
            **dict(zip(("yhat", "lo", "hi"), np.concatenate(out, axis=1))), **dict(zip(ORDER_COLS, order))})[names]

    known = rows.select("series_id", "ts", "load", "split", "H").join(orders.select("series_id", "d", *ORDER_COLS), "series_id", "left")
    return dealt(known.fillna(1, ["d", *ORDER_COLS]), "series_id").groupBy("series_id").applyInPandas(run, STEP_SCHEMA)


REFIT_SCHEMA = ("series_id long, ts timestamp, reason string, n_train long, status string, error string, d int, p int, q int, "
                "sp int, sq int, yhat array<double>, lo array<double>, hi array<double>, window long")


def refits(load_rows: DataFrame, points: DataFrame, window: int = 2160, steps: int = 24, s: int = PERIOD) -> DataFrame:
    """The model of every point (series_id, ts, reason), fitted on the last
    ``window`` loads up to its hour alone, orders included, and its forecast of the next ``steps`` hours.

    A point whose reason is drift, or whose fit failed, has no forecast.  ``window``
    in the result is a checksum of what the fit knew.  Points that carry it
    from an earlier run in ``known``, a struct of all columns from n_train on, are fitted again only
    if it has changed."""
    names = [c.split()[0] for c in REFIT_SCHEMA.split(", ")]

    def run(loads: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        loads, out = loads.sort_values("ts"), []
        hours, values = _hours(loads.ts), loads.load.to_numpy(float)

        def fitted(due: list[tuple]) -> None:
            ys = [filled(clock_places(hours[at], s), values[at], s) for _, at, _, there in due if there]
            ds = [regular_differences(y, s) for y in ys]
            models = zip(ys, ds, fit_all([difference(y, d, 1, s) for y, d in zip(ys, ds)], REFIT_GRID, ROUGHLY, s))
            for point, at, seen, there in due:
                found, path, error = (None, None, None, None, None), (None, None, None), None
                try:
                    if not there:
                        raise FitError("no load at the hour")
                    y, d, fits = next(models)
                    fit = least_bic([*fits.values()])
                    found = (d, *fit.order)
                    if point.reason != "drift":
                        path = [v.tolist() for v in forecast(fit, y, d, 1, steps, s)]
                except FitError as e:
                    error = str(e)
                d, p, q, sp, sq = found
                out.append((point.series_id, point.ts, point.reason, at.stop - at.start, "failed" if error else "ok", error,
                            d, p, q, sp, sq, *path, seen))

        due = []
        for point, hour in zip(points.itertuples(index=False), _hours(points.ts)):
            end = int(np.searchsorted(hours, hour, side="right"))
            at = slice(max(0, end - window), end)
            seen = crc32(values[at].tobytes(), crc32(hours[at].tobytes(), int(point.reason != "drift")))
            if getattr(point, "known", None) and point.known["window"] == seen:
                out.append((point.series_id, point.ts, point.reason, *[point.known[c] for c in names[3:]]))
            else:
                due.append((point, at, seen, end > 0 and hours[end - 1] == hour))
        for first in range(0, len(due), 2 * TOGETHER):
            fitted(due[first:first + 2 * TOGETHER])
        return pd.DataFrame(out, columns=names)

    points = points.toDF(*points.columns)  # columns of its own, as points often stem from the same loads
    asked = load_rows.select("series_id", "ts", "load").join(points.select("series_id").distinct(), "series_id", "left_semi")
    return dealt(asked, "series_id").groupBy("series_id").cogroup(dealt(points, "series_id").groupBy("series_id")) \
        .applyInPandas(run, REFIT_SCHEMA)
