"""Anomaly detection queries against DuckDB and brute-force loops."""

import numpy as np
import pandas as pd
from tests.conftest import to_pandas


def _cusum_loop(z, k=0.5):
    sp = np.zeros(len(z)); sm = np.zeros(len(z))
    for i in range(1, len(z)):
        sp[i] = max(0.0, sp[i - 1] + z[i] - k)
        sm[i] = max(0.0, sm[i - 1] - z[i] - k)
    return sp, sm


def test_anomaly_suffix_continues_the_full_chain(spark, sf01):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelwatch.operators import anomaly as A
    from panelwatch.plans import inputs as I
    from tests.conftest import assert_frames_match
    rows = I.forecast_rows(spark, sf01, "backtest").select("series_id", "ts", "y_true", "yhat",
                                                            "lo", "hi")
    full = A.anomaly_rows(rows).withColumn(
        "idx", F.row_number().over(Window.partitionBy("series_id").orderBy("ts")) - 1)
    cut = full.where(F.col("idx") == 500).select("series_id", F.col("ts").alias("t0"))
    before = full.join(cut, "series_id").where(F.col("ts") < F.col("t0"))
    back = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("ts").desc()))
    before = before.withColumn("__b", back)
    halo = before.where(F.col("__b") <= 335).select("series_id", "ts", "residual")
    state = before.where(F.col("__b") == 1).select("series_id", "cusum_plus", "cusum_minus", "idx")
    suffix = rows.join(cut, "series_id").where(F.col("ts") >= F.col("t0")).drop("t0")
    got = A.anomaly_suffix(suffix, halo, state)
    cols = ["series_id", "ts", "residual", "z", "flag_z", "cusum_plus", "cusum_minus",
            "flag_cusum", "idx"]
    want = full.join(cut, "series_id").where(F.col("ts") >= F.col("t0")).select(*cols)
    assert_frames_match(to_pandas(got.select(*cols)), to_pandas(want), ["series_id", "ts"],
                        rel=1e-9, abs_tol=1e-7)
    # a start before any row is the whole chain
    whole = A.anomaly_suffix(rows, halo.limit(0), state.limit(0)).select(*cols)
    assert_frames_match(to_pandas(whole), to_pandas(full.select(*cols)), ["series_id", "ts"],
                        rel=1e-9, abs_tol=1e-7)


def test_drift_suffix_continues_the_batch_drift_test(spark, sf01):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelwatch.operators import anomaly as A
    from panelwatch.plans import inputs as I
    from tests.conftest import assert_frames_match
    rows = I.forecast_rows(spark, sf01, "online").select("series_id", "ts", "y_true", "yhat")
    w = Window.partitionBy("series_id").orderBy("ts")
    z = A.online_zscore(rows).withColumn("j", F.row_number().over(w) - 1)
    d = A.ewma_drift(z).withColumn("i", F.row_number().over(w) - 1)
    full = z.join(d.select("series_id", "ts", "abs_z", "ewma", "threshold", "drift", "i"),
                  ["series_id", "ts"], "left")
    cut = full.where(F.col("j") == 900).select("series_id", F.col("ts").alias("t0"))
    before = full.join(cut, "series_id").where(F.col("ts") < F.col("t0"))
    desc = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    before = (before.withColumn("back", F.row_number().over(desc))
              .withColumn("back_z", F.when(F.col("z").isNotNull(), F.row_number().over(
                  Window.partitionBy("series_id", F.col("z").isNull()).orderBy(F.col("ts").desc())))))
    halo = before.where((F.col("back") <= 336) | (F.col("back_z") <= 719)).select(
        "series_id", "ts", "residual", "abs_z")
    last_z = before.where(F.col("back_z") == 1).select("series_id", "ts", "ewma", "i")
    state = last_z.join(before.where(F.col("back") == 1).select("series_id", "j"), "series_id")
    suffix = rows.join(cut, "series_id").where(F.col("ts") >= F.col("t0")).drop("t0")
    got = A.drift_suffix(suffix, halo, state).where(F.col("z").isNotNull())
    reasons = A.refit_triggers(A.served_hours(I.clean_load(spark, sf01),
                                              A.newest_forecasts(I.forecast_log(spark, sf01),
                                                                 "online")), d)
    want = (full.join(cut, "series_id").where((F.col("ts") >= F.col("t0")) & F.col("z").isNotNull())
            .join(reasons, ["series_id", "ts"], "left"))
    cols = ["series_id", "ts", "z", "abs_z", "ewma", "threshold", "drift", "reason", "i", "j"]
    assert got.count() > 0
    assert_frames_match(to_pandas(got.select(*cols)), to_pandas(want.select(*cols)),
                        ["series_id", "ts"], rel=1e-9, abs_tol=1e-7)


def test_trailing_moments_forget_a_spike(spark):
    """A made-up series whose residuals are constant after one huge value, and missing values."""
    from panelwatch.operators.rolling import trailing_moments
    x = [1.0, None, 1e8, 2.0, None, None, None, None, 3.0] + [5.0] * 9 + [6.0, None, 7.5]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(x)], "series_id long, ts int, x double")
    values = pd.Series(x, dtype=float)
    for late in (0, 1):
        got = trailing_moments(df, "x", 4, exclude_current=bool(late)).orderBy("ts").toPandas()
        for i in range(len(x)):
            w = values[max(0, i - 3 - late):i + 1 - late].dropna()
            assert got.m_n[i] == len(w)
            for found, want in ((got.m_mean[i], w.mean()), (got.m_std[i], w.std())):
                assert np.isclose(found, want, rtol=1e-12, atol=1e-12, equal_nan=True)
