"""Residual anomaly detection on logged forecasts.

Rolling z-scores, two-sided CUSUM, silver labels, detection rates, the online
z-score with its EWMA drift test and the refit trigger rule.  Every step is a
window over one series in time order; the whole chain shares one exchange on
``series_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import by_series, flag, series_order
from panelwatch.operators.long_series import BLOCK_ROWS, in_blocks
from panelwatch.operators.rolling import cusum, ewma, rolling_quantile, trailing_moments

FORECAST_FIELDS = ["train_end", "horizon", "yhat", "lo", "hi", "forecast_id"]


def unique_forecasts(forecast_log: DataFrame) -> DataFrame:
    """The forecast log with exact copies (same ``forecast_id``) counted once."""
    return forecast_log.dropDuplicates(["forecast_id"])


def newest_forecasts(forecast_log: DataFrame, model: str) -> DataFrame:
    """One forecast row per (series_id, ts) of ``model``: the newest origin.

    Copies of a row collapse in the same aggregate (equal payload), so no
    separate de-duplication pass is needed.
    """
    payload = F.struct(*FORECAST_FIELDS)
    return (forecast_log.where(F.col("model") == model)
            .groupBy("series_id", "ts")
            .agg(F.max_by(payload, F.struct("train_end", "forecast_id")).alias("f"))
            .select("series_id", "ts", *[F.col(f"f.{c}").alias(c) for c in FORECAST_FIELDS]))


def hourly_step_forecasts(steps: DataFrame) -> DataFrame:
    """Every hour of each series from its first to its last forecast, with the
    forecast of the newest origin or, where ``has_forecast`` is false, NULLs.

    Each forecast row expands into itself plus the empty hours up to the next
    one, so no table of hours and no join is needed."""
    fields = ["train_end", "horizon", "yhat", "lo", "hi"]
    hour = F.date_trunc("hour", "ts")
    newest = (steps.groupBy("series_id", hour.alias("ts"))
              .agg(F.max_by(F.struct(*fields), F.struct("train_end", "step_id")).alias("f")))
    one = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.lead("ts").over(series_order()) - one, F.col("ts"))
    grid = newest.withColumn("last", last).withColumn("hour", F.explode(F.sequence("ts", "last", one)))
    logged = F.col("hour") == F.col("ts")
    return grid.select("series_id", F.col("hour").alias("ts"), logged.alias("has_forecast"),
                       *[F.when(logged, F.col(f"f.{c}")).alias(c) for c in fields])


def attach_actuals(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Left-join the clean load at the forecast stamp as ``y_true``."""
    actual = clean.select("series_id", "ts", F.col("load").alias("y_true"))
    return forecasts.join(actual, ["series_id", "ts"], "left")


def residual_zscore(rows: DataFrame, window: int = 336, min_periods: int = 168,
                    threshold: float = 3.0) -> DataFrame:
    """Residual, trailing mean / sample std over ``window`` rows (current row
    included, NULL below ``min_periods`` non-NULL residuals), z-score and
    ``flag_z = |z| >= threshold``."""
    df = rows.withColumn("residual", F.col("y_true") - F.col("yhat"))
    return residual_zscore_of(df, window, min_periods, threshold)


def residual_zscore_of(df: DataFrame, window: int = 336, min_periods: int = 168,
                       threshold: float = 3.0, **sequence) -> DataFrame:
    """z-score and flag of an existing ``residual`` column.  ``sequence`` may
    name another ``order`` and ``extra`` keys of the rows that follow each other."""
    df = trailing_moments(df, "residual", window, prefix="roll", **sequence)
    ok = F.col("roll_n") >= min_periods
    df = (df.withColumn("mean_roll", F.when(ok, F.col("roll_mean")))
            .withColumn("std_roll", F.when(ok, F.col("roll_std")))
            .drop("roll_n", "roll_mean", "roll_std"))
    z = (F.col("residual") - F.col("mean_roll")) / (F.col("std_roll") + F.lit(1e-8))
    return (df.withColumn("z", z)
              .withColumn("flag_z", flag(F.abs(F.col("z")) >= threshold)))


def cusum_flags(zrows: DataFrame, k: float = 0.5, h: float = 5.0) -> DataFrame:
    """Two-sided CUSUM on ``z`` (NULL as 0) with ``flag_cusum`` when either sum
    exceeds ``h`` (strict).  No reset after an alarm."""
    df = cusum(zrows, "z", k)
    return df.withColumn(
        "flag_cusum", flag((F.col("cusum_plus") > h) | (F.col("cusum_minus") > h)))


def silver_labels(zrows: DataFrame, hi: float = 3.5, mid: float = 2.5,
                  lo: float = 1.0) -> DataFrame:
    """Silver label from |z| and the interval: 1 anomalous, 0 normal, -1 unsure.

    ``outside`` is false and ``inside`` true when a bound is missing.
    """
    y, l, h = F.col("y_true"), F.col("lo"), F.col("hi")
    outside = F.coalesce((y < l) | (y > h), F.lit(False))
    # inside is true whenever a bound is missing; with both bounds it needs y
    inside = F.when(l.isNull() | h.isNull(), F.lit(True)).otherwise(
        F.coalesce((l <= y) & (y <= h), F.lit(False)))
    a = F.abs(F.coalesce(F.col("z"), F.lit(0.0)))
    label = (F.when((a >= hi) | (outside & (a >= mid)), 1)
              .when((a < lo) & inside, 0).otherwise(-1))
    return zrows.withColumn("silver_label", label.cast("int"))


def anomaly_rows(rows: DataFrame, window: int = 336, min_periods: int = 168,
                 threshold: float = 3.0, k: float = 0.5, h: float = 5.0) -> DataFrame:
    """Whole detection chain on forecast rows with actuals: z, CUSUM, flags,
    silver labels (all columns kept)."""
    z = residual_zscore(rows, window, min_periods, threshold)
    return silver_labels(cusum_flags(z, k, h))


def detection_rates(anomalies: DataFrame) -> DataFrame:
    """Per series: flag counts and shares, silver label counts."""
    n = F.count(F.lit(1))
    return anomalies.groupBy("series_id").agg(
        n.alias("n_rows"),
        F.count_if(F.col("flag_z") == 1).alias("n_flag_z"),
        (100.0 * F.count_if(F.col("flag_z") == 1) / n).alias("pct_flag_z"),
        F.count_if(F.col("flag_cusum") == 1).alias("n_flag_cusum"),
        (100.0 * F.count_if(F.col("flag_cusum") == 1) / n).alias("pct_flag_cusum"),
        F.count_if(F.col("silver_label") == 1).alias("n_label_pos"),
        F.count_if(F.col("silver_label") == 0).alias("n_label_neg"),
        F.count_if(F.col("silver_label") == -1).alias("n_label_unsure"),
    )


def online_zscore(rows: DataFrame, window: int = 336) -> DataFrame:
    """z of each residual against the mean and population std of the
    ``window`` residuals before it (NULL until that many exist)."""
    df = (rows.withColumn("residual", F.col("y_true") - F.col("yhat"))
              .where(F.col("residual").isNotNull()))
    df = trailing_moments(df, "residual", window, prefix="prev",
                          exclude_current=True, sample=False)
    z = F.when(F.col("prev_n") >= window,
               (F.col("residual") - F.col("prev_mean")) / (F.col("prev_std") + F.lit(1e-8)))
    return df.withColumn("z", z).drop("prev_n", "prev_mean", "prev_std")


def ewma_drift(zrows: DataFrame, alpha: float = 0.1, q: float = 0.95,
               window: int = 720) -> DataFrame:
    """Drift test per row of non-NULL z: EWMA of |z| above the ``q`` quantile
    (linear interpolation) of |z| over the last ``window`` rows."""
    df = (zrows.where(F.col("z").isNotNull())
               .withColumn("abs_z", F.abs(F.col("z"))))
    df = rolling_quantile(ewma(df, "abs_z", alpha), "abs_z", q, window, "threshold")
    return df.withColumn(
        "drift", F.coalesce(F.col("ewma") > F.col("threshold"), F.lit(False)))


def daily_change_drift(load_rows: DataFrame, alpha: float = 0.1, q: float = 0.95, window: int = 8760,
                       least: int = 720, day: int = 24, rows: int = BLOCK_ROWS) -> DataFrame:
    """Drift test that needs no forecast: the smoothed change of load against
    the row ``day`` rows earlier, above the ``q`` quantile of the past ``window``
    changes.  No threshold until ``least`` changes exist.  A series is worked on
    in blocks, so its length isn't bounded by one task."""
    blocks = in_blocks(load_rows.select("series_id", "ts", "load"), ("ts",), window - 1 + day, rows)
    earlier = F.lag("load", day).over(series_order("position", extra=("block",)))
    inside = {"extra": ("block",)}
    df = blocks.withColumn("change", F.abs(F.col("load") - earlier)).where("change IS NOT NULL").drop("load")
    df = rolling_quantile(ewma(df, "change", alpha, order=("position",), **inside), "change", q, window, "threshold",
                          order="position", least=least, **inside)
    return df.where(~F.col("repeated")).select(
        "series_id", "ts", "change", "ewma", "threshold",
        F.coalesce(F.col("ewma") > F.col("threshold"), F.lit(False)).alias("drift"))


def refit_triggers(hours: DataFrame, drift: DataFrame) -> DataFrame:
    """Refit reason per served hour: 'scheduled' at 00:00 UTC, else 'drift',
    else 'initial' on the series' first hour; hours without a reason drop.

    ``hours`` holds (series_id, ts) of the served hours, ``drift`` the
    (series_id, ts, drift) rows of the drift test.
    """
    df = hours.join(drift.select("series_id", "ts", "drift"), ["series_id", "ts"], "left")
    first = F.row_number().over(series_order()) == 1
    midnight = (F.hour("ts") == 0) & (F.minute("ts") == 0) & (F.second("ts") == 0)
    reason = (F.when(midnight, "scheduled")
               .when(F.coalesce(F.col("drift"), F.lit(False)), "drift")
               .when(first, "initial"))
    return (df.select("series_id", "ts", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))


def served_hours(clean_load: DataFrame, online: DataFrame) -> DataFrame:
    """Clean reading hours of each series from its first online forecast on."""
    start = online.groupBy("series_id").agg(F.min("ts").alias("start"))
    return (clean_load.select("series_id", "ts")
            .join(start, "series_id")
            .where(F.col("ts") >= F.col("start")).drop("start"))


def trailing_days(df: DataFrame, days: int) -> DataFrame:
    """Rows within ``days`` days of each series' greatest ts (inclusive)."""
    m = F.max("ts").over(by_series())
    return (df.withColumn("__m", m)
              .where(F.col("ts") >= F.col("__m") - F.expr(f"INTERVAL {int(days)} DAYS"))
              .drop("__m"))


def latest_rows(df: DataFrame, n: int, order=("ts",)) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` per series."""
    r = F.row_number().over(Window.partitionBy("series_id")
                            .orderBy(*[F.col(c).desc() for c in order]))
    return df.withColumn("__r", r).where(F.col("__r") <= n).drop("__r")


def anomalies_on_day(rows: DataFrame, as_of: str | None = None) -> DataFrame:
    """Counts of z, CUSUM and either flag per series on the UTC date ``as_of``
    (default: the date of each series' greatest ts)."""
    day = F.to_date("ts")
    if as_of is None:
        target = F.max(day).over(by_series())
    else:
        target = F.to_date(F.lit(as_of))
    df = rows.withColumn("as_of", target)
    on = day == F.col("as_of")
    per = df.groupBy("series_id").agg(
        F.max("as_of").alias("as_of"),
        F.count_if(on & (F.col("flag_z") == 1)).alias("n_z"),
        F.count_if(on & (F.col("flag_cusum") == 1)).alias("n_cusum"),
        F.count_if(on & ((F.col("flag_z") == 1) | (F.col("flag_cusum") == 1))).alias("n_any"))
    return per


def anomaly_suffix(rows: DataFrame, halo: DataFrame, state: DataFrame, window: int = 336,
                   min_periods: int = 168, threshold: float = 3.0, k: float = 0.5,
                   h: float = 5.0) -> DataFrame:
    """The anomaly chain for the rows of a series from some hour on, given
    what came before: exactly ``anomaly_rows`` restricted to those rows.

    ``rows`` (series_id, ts, y_true, yhat) are every forecast row from the
    start hour on; ``halo`` (series_id, ts, residual) the ``window - 1`` rows
    just before it; ``state`` (series_id, cusum_plus, cusum_minus, idx) the
    last row before it (no row: the series starts here).  CUSUM continues
    from the stored sums: with ``C`` the running sum of the increments since
    the start, ``S_i = C_i - min(-S_0, min_j C_j)``.  Adds ``idx``, the row's
    position in its series.
    """
    cur = rows.withColumn("residual", F.col("y_true") - F.col("yhat")) \
              .withColumn("__halo", F.lit(False))
    old = halo.select("series_id", "ts", "residual", F.lit(True).alias("__halo"))
    both = cur.unionByName(old, allowMissingColumns=True)
    z = residual_zscore_of(both, window, min_periods, threshold).where(~F.col("__halo"))
    z = z.join(state.select("series_id", F.col("cusum_plus").alias("__s0p"),
                            F.col("cusum_minus").alias("__s0m"), F.col("idx").alias("__i0")),
               "series_id", "left")
    w = series_order()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    r = F.row_number().over(w)
    first = F.col("__i0").isNull() & (r == 1)
    x = F.coalesce(F.col("z"), F.lit(0.0))
    z = (z.withColumn("__yp", F.when(first, 0.0).otherwise(x - k))
          .withColumn("__ym", F.when(first, 0.0).otherwise(-x - k))
          .withColumn("idx", F.coalesce(F.col("__i0"), F.lit(-1)) + r))
    z = z.withColumn("__cp", F.sum("__yp").over(run)).withColumn("__cm", F.sum("__ym").over(run))

    def lindley(c: str, s0: str) -> Column:
        start = -F.coalesce(F.col(s0), F.lit(0.0))
        return F.greatest(F.col(c) - F.least(F.min(c).over(run), start), F.lit(0.0))

    z = z.withColumn("cusum_plus", lindley("__cp", "__s0p")) \
         .withColumn("cusum_minus", lindley("__cm", "__s0m"))
    z = (z.withColumn("cusum_max", F.greatest("cusum_plus", "cusum_minus"))
          .withColumn("flag_cusum",
                      flag((F.col("cusum_plus") > h) | (F.col("cusum_minus") > h))))
    return z.drop("__halo", "__s0p", "__s0m", "__i0", "__yp", "__ym", "__cp", "__cm")


def drift_suffix(rows: DataFrame, halo: DataFrame, state: DataFrame, window: int = 336,
                 alpha: float = 0.1, q: float = 0.95, pwin: int = 720) -> DataFrame:
    """The online z-score, EWMA drift test and refit reason for the served
    rows of a series from some hour on, given what came before: equal to
    ``ewma_drift(online_zscore(..))`` with ``refit_triggers`` on those rows.

    ``rows`` (series_id, ts, y_true, yhat) are the served forecasts from the
    start hour on; ``halo`` (series_id, ts, residual, abs_z) holds at least
    the last ``window`` residual rows and the last ``pwin - 1`` rows with a z
    before it; ``state`` (series_id, ewma, i, j) the last values before it:
    EWMA and index ``i`` of the last row with a z, index ``j`` of the last
    residual row.  The EWMA continues from the stored value, the percentile
    window and the z window reach into the halo.  A row with a z has
    ``window`` served rows before it, so it is never a series' first served
    hour and its reason is 'scheduled' at 00:00, 'drift' on drift, else NULL.
    """
    cur = (rows.withColumn("residual", F.col("y_true") - F.col("yhat"))
           .where(F.col("residual").isNotNull()).withColumn("__halo", F.lit(False)))
    old = halo.select("series_id", "ts", "residual", F.col("abs_z").alias("__hz"),
                      F.lit(True).alias("__halo"))
    both = trailing_moments(cur.unionByName(old, allowMissingColumns=True), "residual", window,
                            prefix="prev", exclude_current=True, sample=False)
    z = F.when(F.col("prev_n") >= window,
               (F.col("residual") - F.col("prev_mean")) / (F.col("prev_std") + F.lit(1e-8)))
    suf = (both.where(~F.col("__halo")).withColumn("z", z)
           .drop("prev_n", "prev_mean", "prev_std", "__hz", "__halo"))
    suf = suf.join(state.select("series_id", F.col("ewma").alias("__e0"), F.col("i").alias("__i0"),
                                F.col("j").alias("__j0"), F.col("ts").alias("__t0")),
                   "series_id", "left")
    w = series_order()
    suf = suf.withColumn("j", F.coalesce(F.col("__j0"), F.lit(-1)) + F.row_number().over(w))

    zr = suf.where(F.col("z").isNotNull()).withColumn("abs_z", F.abs(F.col("z")))
    zr = zr.withColumn("i", F.coalesce(F.col("__i0"), F.lit(-1)) + F.row_number().over(w))
    # the stored EWMA enters as a first pseudo-row: m_0 = x_0 = the stored value
    seed = state.where(F.col("ewma").isNotNull()).select(
        "series_id", "ts", F.col("ewma").alias("abs_z"), F.lit(True).alias("__seed"))
    zr = ewma(zr.withColumn("__seed", F.lit(False)).unionByName(seed, allowMissingColumns=True),
              "abs_z", alpha).where(~F.col("__seed"))
    past = halo.where(F.col("abs_z").isNotNull()).select(
        "series_id", "ts", "abs_z", F.lit(True).alias("__past"))
    pq = rolling_quantile(
        zr.select("series_id", "ts", "abs_z", F.lit(False).alias("__past")).unionByName(past),
        "abs_z", q, pwin, "__thr")
    zr = zr.join(pq.where(~F.col("__past")).select("series_id", "ts", "__thr"),
                 ["series_id", "ts"], "left")
    zr = zr.withColumn("threshold", F.when(F.col("i") >= pwin - 1, F.col("__thr")))
    zr = zr.withColumn("drift", F.coalesce(F.col("ewma") > F.col("threshold"), F.lit(False)))
    midnight = (F.hour("ts") == 0) & (F.minute("ts") == 0) & (F.second("ts") == 0)
    zr = zr.withColumn("reason", F.when(midnight, "scheduled").when(F.col("drift"), "drift"))
    keep = ["abs_z", "ewma", "threshold", "drift", "reason", "i"]
    out = suf.join(zr.select("series_id", "ts", *keep), ["series_id", "ts"], "left")
    return out.select("series_id", "ts", "residual", "z", *keep, "j")
