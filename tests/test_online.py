"""Online adaptation replay: refits equal a direct fit on the
last 2160 rows, logs line up with the refit reasons, and the as-of lookup
takes the latest earlier fact."""

import numpy as np
from pyspark.sql import functions as F

from panelwatch.operators import online as O
from panelwatch.operators import sarima as A
from panelwatch.plans import inputs as I
from panelwatch.plans import online as P
from panelwatch.sources import read_table
from tests.conftest import assert_frames_match, to_pandas


def test_asof_takes_latest_fact_at_or_before(spark):
    facts = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", 1.0), (1, "2024-01-01 02:00:00", 2.0),
         (2, "2024-01-01 05:00:00", 9.0)], "series_id long, ts string, v double"
    ).withColumn("ts", F.to_timestamp("ts"))
    points = spark.createDataFrame(
        [(1, "2024-01-01 02:00:00"), (1, "2024-01-01 01:00:00"), (2, "2024-01-01 04:00:00")],
        "series_id long, ts string").withColumn("ts", F.to_timestamp("ts"))
    got = {(r.series_id, r.ts.hour): r.v for r in O.asof(points, facts, ["v"]).collect()}
    assert got == {(1, 2): 2.0, (1, 1): 1.0, (2, 4): None}
    shifted = {(r.series_id, r.ts.hour): r.x_v
               for r in O.asof(points, facts, ["v"], 1, "x_").collect()}
    assert shifted == {(1, 2): 2.0, (1, 1): 2.0, (2, 4): 9.0}


def test_online_run_matches_direct_refit(spark, sf01, tmp_path):
    paths = P.run_online_adaptation(spark, sf01, str(tmp_path / "online"))
    updates = to_pandas(spark.read.parquet(paths[P.UPDATES]))
    log = to_pandas(spark.read.parquet(paths[P.FORECASTS]))
    trig = to_pandas(P.refit_triggers_of(spark, sf01))
    assert len(updates) > 0 and set(updates.reason) <= {"scheduled", "drift", "initial"}
    assert len(updates) <= len(trig)
    assert not updates.duplicated(["series_id", "ts"]).any()
    # forecasts only after scheduled or initial refits, on the next 24 clock hours
    ok = updates[updates.reason.isin(["scheduled", "initial"]) & (updates.status == "ok")]
    assert len(log) == 24 * len(ok)
    assert ((log.ts - log.train_end).dt.total_seconds() == (log.horizon - 1) * 3600).all()

    one = ok.sort_values(["series_id", "ts"]).iloc[len(ok) // 2]
    loads = to_pandas(I.clean_load(spark, sf01).where(F.col("series_id") == int(one.series_id))).sort_values("ts")
    window = loads[loads.ts <= one.ts].iloc[-2160:]
    hours = window.ts.to_numpy("datetime64[h]").astype(int)
    y = A.filled(A.clock_places(hours), window.load.to_numpy())
    d = A.regular_differences(y)
    fit = A.best_fit(A.Differenced(A.difference(y, d, 1)), A.REFIT_GRID, A.ROUGHLY)
    got = log[(log.series_id == one.series_id) & (log.train_end == one.ts + np.timedelta64(1, "h"))].sort_values("horizon")
    for c, path in zip(("yhat", "lo", "hi"), A.forecast(fit, y, d, 1, 24)):
        assert np.allclose(got[c], path, rtol=1e-9)
    assert one.n_window == len(window) and tuple(one[A.ORDER_COLS]) == fit.order


def test_online_forecasts_ignore_later_loads(spark, sf01, tmp_path):
    readings = read_table(spark, sf01, "meter_readings")
    log = read_table(spark, sf01, "forecast_log")
    middle = log.where("model = 'online'").agg(F.percentile_approx(F.col("ts").cast("long"), 0.5)).first()[0]
    later = F.col("ts").cast("long") > middle
    forecasts = []
    for name, load in (("as-is", F.col("load")), ("changed", F.when(later, 2 * F.col("load") + 5).otherwise(F.col("load")))):
        base = tmp_path / name
        readings.withColumn("load", load).write.parquet(str(base / "meter_readings.parquet"))
        log.write.parquet(str(base / "forecast_log.parquet"))
        paths = P.run_online_adaptation(spark, str(base), str(base / "out"))
        made = spark.read.parquet(paths[P.FORECASTS]).where(F.col("train_end").cast("long") <= middle)
        forecasts.append(to_pandas(made).sort_values(["series_id", "ts", "train_end"]).reset_index(drop=True))
    assert len(forecasts[0]) > 0
    assert_frames_match(*forecasts, ["series_id", "train_end", "horizon"])
