"""The online adaptation job: drift test, refit decisions, 90-day refits,
forecast log and update log for every served series in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators import anomaly as A
from panelwatch.operators import cleaning as C
from panelwatch.operators import metrics as M
from panelwatch.operators import online as O
from panelwatch.operators import sarima
from panelwatch.plans import inputs as I
from panelwatch.operators import splits as S
from panelwatch.session import materialize, run_dir

FITS, FORECASTS, UPDATES = "refits", "online_forecasts", "online_updates"


def triggers_of(clean: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Refit reasons per served hour, from the drift test on the logged
    online forecasts."""
    online = A.newest_forecasts(forecast_log, "online")
    drift = A.ewma_drift(A.online_zscore(A.attach_actuals(online, clean)))
    hours = A.served_hours(C.with_load(clean), online)
    return A.refit_triggers(hours, drift)


def refit_triggers_of(spark: SparkSession, base: str) -> DataFrame:
    return triggers_of(I.clean(spark, base), I.forecast_log(spark, base))


def run_online_adaptation(spark: SparkSession, base: str, out: str, window: int = 2160, H: int = 24,
                          clean: DataFrame | None = None) -> dict[str, str]:
    """Run the whole job and write its three tables under ``out``: the refit
    results, the forecast log and the update log.  Returns their paths.  ``clean`` is
    the stored clean table, if the caller has it.

    The clean table and the triggers are stored once (several stages read
    them); the refits are written and read back, so the solver runs once and
    the two logs derive from a stored table rather than a long lineage.
    """
    paths = {name: os.path.join(out, name) for name in (FITS, FORECASTS, UPDATES)}
    clean = clean or materialize(I.clean(spark, base).select("series_id", "ts", "load"))
    triggers = materialize(triggers_of(clean, I.forecast_log(spark, base)))
    sarima.refits(C.with_load(clean), triggers, window, H).write.mode("overwrite").parquet(paths[FITS])
    fits = spark.read.parquet(paths[FITS])

    log = O.forecast_log(fits)
    log.write.mode("overwrite").parquet(paths[FORECASTS])
    log = spark.read.parquet(paths[FORECASTS])

    served = A.attach_actuals(O.served_forecasts(log), clean)
    served = served.where(F.col("y_true").isNotNull() & F.col("yhat").isNotNull())
    rows = O.before_service(S.split_positions(C.with_load(clean)), triggers)
    scores = M.rolling_week_scores(served, M.train_scale(rows))
    O.update_log(fits, scores).write.mode("overwrite").parquet(paths[UPDATES])
    return paths


def online_adaptation(spark: SparkSession, base: str) -> DataFrame:
    """The update log of a full online run (one row per refit)."""
    paths = run_online_adaptation(spark, base, run_dir(spark, "online-adaptation"))
    return spark.read.parquet(paths[UPDATES])


def online_forecast_log(spark: SparkSession, base: str) -> DataFrame:
    """The 24-hour forecasts logged by a full online run (one row per step)."""
    paths = run_online_adaptation(spark, base, run_dir(spark, "online-forecasts"))
    return spark.read.parquet(paths[FORECASTS])


def online_replay_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rolling seven-day scores of the replayed online forecasts at every
    served hour, beside those of the logged online model."""
    clean = materialize(I.clean(spark, base).select("series_id", "ts", "load"))
    paths = run_online_adaptation(spark, base, run_dir(spark, "online-scores"), clean=clean)
    logged = A.newest_forecasts(I.forecast_log(spark, base), "online")
    scale = M.train_scale(S.split_positions(C.with_load(clean)))

    def weekly(forecasts: DataFrame, prefix: str = "") -> DataFrame:
        rows = A.attach_actuals(forecasts, clean).where("y_true IS NOT NULL AND yhat IS NOT NULL")
        return M.rolling_week_scores(rows, scale).select(
            "series_id", "ts", *[F.col(c).alias(prefix + c) for c in ("mase_7d", "coverage_7d")])

    replayed = O.served_forecasts(spark.read.parquet(paths[FORECASTS]))
    key = ["series_id", "ts"]
    return A.served_hours(C.with_load(clean), logged).join(weekly(replayed), key, "left") \
        .join(weekly(logged, "logged_"), key, "left")
