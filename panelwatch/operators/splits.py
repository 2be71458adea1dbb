"""Chronological splits, backtest origins, horizon expansion, training-pool
moments, learned-model windows and scaling.

Positions are row ranks per series (``row_number`` over the shared window),
never clock hours, so gaps in a series shift stamps exactly like a
position-indexed array would.  Pool statistics come from running sums, so no
training pool is ever materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import by_series, series_order
from panelwatch.operators.rolling import trailing_moments
from panelwatch.session import dealt_by_size

SPLITS = ("dev", "test")


def split_positions(rows: DataFrame, train: float = 0.8, dev: float = 0.1) -> DataFrame:
    """Add ``pos`` (0-based rank by ts), ``n``, ``n_tr``, ``n_trdev`` and
    ``split`` ('train' / 'dev' / 'test') per series.

    ``n_tr = floor(n*train)`` and ``n_trdev = floor(n*(train+dev))`` in
    binary double arithmetic, half-open.
    """
    n = F.count(F.lit(1)).over(by_series())
    pos = F.row_number().over(series_order()) - 1
    df = rows.withColumn("n", n).withColumn("pos", pos)
    df = (df.withColumn("n_tr", F.floor(F.col("n") * F.lit(float(train))).cast("long"))
            .withColumn("n_trdev", F.floor(F.col("n") * F.lit(float(train + dev))).cast("long")))
    split = (F.when(F.col("pos") < F.col("n_tr"), "train")
              .when(F.col("pos") < F.col("n_trdev"), "dev").otherwise("test"))
    return df.withColumn("split", split)


def split_report(split_rows: DataFrame) -> DataFrame:
    """Size, share and time range of each split of each series."""
    per = split_rows.groupBy("series_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    total = F.sum("n_rows").over(by_series())
    return per.select("series_id", "split", "n_rows",
                      (100.0 * F.col("n_rows") / total).alias("pct"), "first_ts", "last_ts")


def _split_rank(df: DataFrame) -> DataFrame:
    """Rank ``q`` inside the row's split and the split's length ``m``."""
    start = F.when(F.col("split") == "dev", F.col("n_tr")).otherwise(F.col("n_trdev"))
    end = F.when(F.col("split") == "dev", F.col("n_trdev")).otherwise(F.col("n"))
    return df.withColumn("q", F.col("pos") - start).withColumn("m", end - start)


def _plan_column(split: Column, plan: dict[str, tuple[int, int]], idx: int) -> Column:
    expr = None
    for s, v in plan.items():
        expr = (F.when(split == s, F.lit(v[idx])) if expr is None
                else expr.when(split == s, F.lit(v[idx])))
    return expr


DEFAULT_PLAN = {"dev": (24, 24), "test": (168, 168)}


def origin_rows(split_rows: DataFrame, plan: dict[str, tuple[int, int]] | None = None,
                warmup: int = 1440) -> DataFrame:
    """Evaluated-split rows with ``q``, ``m``, horizon ``H``, ``stride``,
    ``history_rows`` and ``is_origin``.

    Origins sit at ``q = 0, stride, ...`` with ``q + H <= m`` and at least
    ``warmup`` history rows (train rows plus earlier rows of the same split).
    """
    plan = plan or DEFAULT_PLAN
    return _marked(split_rows.where(F.col("split").isin(*plan.keys())), plan, warmup)


def _marked(split_rows: DataFrame, plan: dict[str, tuple[int, int]], warmup: int) -> DataFrame:
    df = _split_rank(split_rows)
    df = (df.withColumn("H", _plan_column(F.col("split"), plan, 0))
            .withColumn("stride", _plan_column(F.col("split"), plan, 1))
            .withColumn("history_rows", F.col("n_tr") + F.col("q")))
    valid = ((F.col("q") % F.col("stride") == 0) & (F.col("q") + F.col("H") <= F.col("m"))
             & (F.col("history_rows") >= warmup))
    return df.withColumn("is_origin", valid)


def with_horizons(split_rows: DataFrame, plan: dict[str, tuple[int, int]] | None = None, warmup: int = 1440) -> DataFrame:
    """All rows with ``H``, which is set at the origins alone."""
    at = F.col("is_origin") & F.col("series_id").isNotNull() & F.col("ts").isNotNull()
    return _marked(split_rows, plan or DEFAULT_PLAN, warmup).select(
        "series_id", "ts", "load", "split", F.when(at, F.col("H")).alias("H"))


def forecast_origins(split_rows: DataFrame, plan=None, warmup: int = 1440) -> DataFrame:
    """One row per backtest origin with its length and usable history."""
    o = origin_rows(split_rows, plan, warmup).where("is_origin")
    return o.select("series_id", "split", F.col("q").cast("int").alias("origin_pos"),
                    F.col("ts").alias("train_end"), F.col("H").cast("int").alias("horizon_len"),
                    F.col("history_rows").cast("long").alias("history_rows"))


def horizon_steps(split_rows: DataFrame, plan=None, warmup: int = 1440,
                  origin_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every (origin, step) of the backtests with the target row's columns.

    A row at split rank q is step ``h = q - q0 + 1`` of every origin q0 with
    ``q0 <= q < q0 + H``.  The candidate origins are generated per row
    (``sequence`` of block numbers), validated with the origin rule, and
    the origin's stamp comes from a join on (series, split, origin rank).
    """
    plan = plan or DEFAULT_PLAN
    rows = origin_rows(split_rows, plan, warmup)
    origins = rows.where("is_origin").select(
        "series_id", "split", F.col("q").alias("q0"), F.col("ts").alias("train_end"),
        *origin_cols)
    rows = rows.drop(*origin_cols)
    kmax = F.floor(F.col("q") / F.col("stride"))
    kmin = F.greatest(F.ceil((F.col("q") - F.col("H") + 1) / F.col("stride")), F.lit(0))
    cand = rows.withColumn("k", F.explode(F.sequence(kmin.cast("long"), kmax.cast("long"))))
    cand = cand.withColumn("q0", F.col("k") * F.col("stride"))
    steps = cand.join(origins, ["series_id", "split", "q0"])
    return steps.withColumn("horizon", (F.col("q") - F.col("q0") + 1).cast("int"))


def horizon_expansion(split_rows: DataFrame, plan=None, warmup: int = 1440) -> DataFrame:
    """One row per origin and step with the stamp and actual load of the
    target row (row ranks, not clock hours)."""
    s = horizon_steps(split_rows, plan, warmup)
    return s.select("series_id", "split", "train_end", "horizon", "ts",
                    F.col("load").alias("y_true"))


def expanding_pool_moments(split_rows: DataFrame, plan=None, warmup: int = 1440) -> DataFrame:
    """Size, mean and sample std of the expanding pool behind every origin:
    all train rows plus the split's rows ranked before the origin."""
    df = split_rows
    whole = series_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.withColumn("c0", F.first("load").over(whole))
    x = F.col("load") - F.col("c0")
    tr = F.col("split") == "train"
    w = by_series()
    df = (df.withColumn("t_n", F.count_if(tr).over(w))
            .withColumn("t_s1", F.coalesce(F.sum(F.when(tr, x)).over(w), F.lit(0.0)))
            .withColumn("t_s2", F.coalesce(F.sum(F.when(tr, x * x)).over(w), F.lit(0.0))))
    before = series_order(extra=("split",)).rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("p_s1", F.coalesce(F.sum(x).over(before), F.lit(0.0)))
            .withColumn("p_s2", F.coalesce(F.sum(x * x).over(before), F.lit(0.0))))
    o = origin_rows(df, plan, warmup).where("is_origin")
    n = F.col("t_n") + F.col("q")
    s1 = F.col("t_s1") + F.col("p_s1")
    s2 = F.col("t_s2") + F.col("p_s2")
    var = F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0))
    return o.select("series_id", "split", F.col("ts").alias("train_end"),
                    n.cast("long").alias("n_pool"),
                    F.when(n > 0, s1 / n + F.col("c0")).alias("mean_load"),
                    F.when(n >= 2, F.sqrt(var)).alias("sd_load"))


def rolling_pool_moments(updates: DataFrame, clean_load: DataFrame,
                         window: int = 2160, rows: int = 0) -> DataFrame:
    """Size, start, mean and sample std of the last ``window`` clean rows at
    or before each update (as-of by time, current hour included).

    Every clean row gets the moments of its trailing window, put together without
    subtraction; each update then picks those of its as-of row from a
    time-ordered union of readings and updates (no range join).  ``rows``, the
    size of a large table, keeps the tasks small.
    """
    w = series_order()
    c = trailing_moments(clean_load.select("series_id", "ts", "load"), "load", window)
    c = c.withColumn("m_start", F.coalesce(F.lag("ts", window - 1).over(w), F.first("ts").over(w)))
    cols = ["m_n", "m_mean", "m_std", "m_start"]
    facts = c.select("series_id", "ts", F.lit(None).cast("long").alias("update_id"), F.struct(*cols).alias("m"))
    u = facts.unionByName(updates.select("series_id", "ts", "update_id", F.lit(None).cast(facts.schema["m"].dataType).alias("m")))
    u = dealt_by_size(u, rows, "series_id")
    asof = Window.partitionBy("series_id").orderBy("ts", F.asc_nulls_first("update_id"))
    u = u.withColumn("m", F.last("m", ignorenulls=True).over(asof.rowsBetween(Window.unboundedPreceding, 0)))
    return u.where("update_id IS NOT NULL").select(
        "update_id", "series_id", "ts", F.coalesce("m.m_n", F.lit(0)).cast("long").alias("n_window"),
        F.col("m.m_start").alias("window_start"), F.col("m.m_mean").alias("mean_load"), F.col("m.m_std").alias("sd_load"))


def retrain_schedule(split_rows: DataFrame, horizon: int = 24, stride: int = 24,
                     every: int = 24, warmup: int = 1440, cap: int = 8760) -> DataFrame:
    """Test origins of the learned forecaster with refit / reuse decisions.

    Refits happen at the first warm origin and then at the first origin at
    least ``every`` rows later, i.e. every ``ceil(every/stride)`` origins, so
    ``fit_pos`` has a closed form and no sequential walk is needed.
    """
    plan = {"test": (horizon, stride)}
    rows = origin_rows(split_rows, plan, 0).where("is_origin")
    n_tr = F.col("n_tr")
    step = math.ceil(every / stride) * stride
    q_w = F.greatest(F.ceil((F.lit(warmup) - n_tr) / stride) * stride, F.lit(0))
    warm = n_tr + F.col("q") >= warmup
    fit = q_w + F.floor((F.col("q") - q_w) / step) * step
    return rows.select(
        "series_id", F.col("q").cast("int").alias("origin_pos"), F.col("ts").alias("train_end"),
        F.least(n_tr + F.col("q"), F.lit(cap)).cast("long").alias("history_rows"),
        (warm & ((F.col("q") - q_w) % step == 0)).alias("refit"),
        F.when(warm, fit).cast("int").alias("fit_pos"))


def sliding_sequences(train_rows: DataFrame, L: int = 168, H: int = 24,
                      stride: int = 1, value: str = "load") -> DataFrame:
    """Training windows: ``x`` = L consecutive values, ``y`` = the next H."""
    w = series_order()
    n = F.count(F.lit(1)).over(by_series())
    i = F.row_number().over(w) - 1
    df = (train_rows.withColumn("__n", n).withColumn("__i", i)
          .withColumn("x", F.collect_list(value).over(w.rowsBetween(0, L - 1)))
          .withColumn("y", F.collect_list(value).over(w.rowsBetween(L, L + H - 1))))
    keep = (F.col("__i") % stride == 0) & (F.col("__i") + L + H <= F.col("__n"))
    return df.where(keep).select("series_id", F.col("ts").alias("start_ts"), "x", "y")


def minmax_scaling(split_rows: DataFrame) -> DataFrame:
    """Scale load to 0..1 with bounds of the series' train rows; constant or
    train-less series keep their values."""
    w = by_series()
    tr = F.col("split") == "train"
    df = (split_rows.withColumn("lo", F.min(F.when(tr, F.col("load"))).over(w))
                    .withColumn("hi", F.max(F.when(tr, F.col("load"))).over(w)))
    same = F.col("lo").isNull() | (F.col("hi") == F.col("lo"))
    scaled = F.when(same, F.col("load")).otherwise(
        (F.col("load") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return df.select("series_id", "ts", "split", "load", scaled.alias("scaled"), "lo", "hi")


def clock_horizon(origins: DataFrame, clean: DataFrame, H: int = 24) -> DataFrame:
    """One row per origin and step on clock hours ``train_end + (h-1) h``,
    with the clean load there (NULL where no reading exists)."""
    steps = origins.select("series_id", "train_end",
                           F.explode(F.sequence(F.lit(1), F.lit(H))).alias("horizon"))
    steps = steps.withColumn("ts", F.col("train_end")
                             + F.make_interval(hours=F.col("horizon") - 1))
    actual = clean.select("series_id", "ts", F.col("load").alias("y_true"))
    return steps.join(actual, ["series_id", "ts"], "left").select(
        "series_id", "train_end", "horizon", "ts", "y_true")


def inverse_minmax(scaled_rows: DataFrame, col: str = "scaled", out: str = "restored") -> DataFrame:
    """Undo ``minmax_scaling`` with the frozen ``lo``/``hi`` of each row
    (constant or train-less series were left unchanged, so stay unchanged)."""
    same = F.col("lo").isNull() | (F.col("hi") == F.col("lo"))
    value = F.when(same, F.col(col)).otherwise(F.col(col) * (F.col("hi") - F.col("lo")) + F.col("lo"))
    return scaled_rows.withColumn(out, value)


def load_split(split_rows: DataFrame, split: str) -> DataFrame:
    """Training rows plus the rows of ``split``: the history a backtest of
    that split may draw on."""
    return split_rows.where(F.col("split").isin("train", split))
