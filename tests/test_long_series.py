"""Sequences worked on in blocks, against the same statistics over the whole sequence."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelwatch.operators import anomaly as A
from panelwatch.operators import cleaning as C
from panelwatch.operators import feed
from tests.conftest import assert_frames_match, to_pandas


def made_up_readings(spark, n: int):
    """One source with nearly all readings, a small one, and a few repeated rows."""
    rng = np.random.default_rng(4)
    hours = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(n) // 3, unit="h")
    late = rng.exponential(2.0, n) + 200.0 * (rng.random(n) < 0.01)
    rows = pd.DataFrame({
        "reading_id": np.arange(n), "series_id": np.arange(n) % 3, "ts": hours,
        "received_at": (hours + pd.to_timedelta(1 + late, unit="h")).round("min"),
        "source": np.where(np.arange(n) % 50 == 0, " SCADA ", "amr"), "load": 100 + 10 * rng.standard_normal(n)})
    return spark.createDataFrame(pd.concat([rows, rows[:40]]))


def test_delays_in_blocks_equal_one_sequence(spark):
    readings = made_up_readings(spark, 6000)
    got = to_pandas(feed.delay_scores(readings, rows=500).drop("position"))
    rows = (readings.dropDuplicates(["reading_id"]).withColumn("series_id", F.trim(F.lower("source")))
            .withColumn("residual", (F.unix_micros("received_at") - F.unix_micros("ts")) / 3.6e9 - 1))
    # one order column for the operators over whole sequences
    order = F.row_number().over(A.series_order("received_at", "reading_id"))
    whole = A.cusum_flags(A.residual_zscore_of(rows.withColumn("ts", order)))
    whole = A.ewma(whole, "residual", 0.1)
    want = to_pandas(whole.select(F.col("series_id").alias("source"), "received_at", "reading_id", F.col("residual").alias("delay"),
                                  "z", "flag_z", "ewma", "cusum_max", "flag_cusum"))
    assert got.source.value_counts()["amr"] > 5000
    assert_frames_match(got, want, ["reading_id"])
    hours = to_pandas(feed.delays_by_hour(feed.delay_scores(readings, rows=500)))
    assert hours.n_readings.sum() == 6000 and not hours.duplicated(["source", "arrival_hour"]).any()


def test_yearly_drift_threshold_is_the_quantile_of_the_window(spark):
    n = 3000
    rng = np.random.default_rng(5)
    load = 100 + 10 * rng.standard_normal(n) + np.where(np.arange(n) % 1000 > 900, 40 * rng.standard_normal(n), 0)
    ts = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(n), unit="h")
    long, short = pd.DataFrame({"series_id": 1, "ts": ts, "load": load}), pd.DataFrame({"series_id": 2, "ts": ts[:743], "load": load[:743]})
    rows = spark.createDataFrame(pd.concat([long, short, pd.DataFrame({"series_id": [3], "ts": ts[:1], "load": [1.0]})]))
    got = to_pandas(A.daily_change_drift(rows, window=900, rows=1000)).sort_values(["series_id", "ts"])
    change = long.load.diff(24).abs().dropna().reset_index(drop=True)
    one = got[got.series_id == 1].reset_index(drop=True)
    assert np.allclose(one.change, change)
    assert np.allclose(one.threshold, change.rolling(900, min_periods=720).quantile(0.95), equal_nan=True)
    assert np.allclose(one.ewma, change.ewm(alpha=0.1, adjust=False).mean())
    assert (one.drift == (one.ewma > one.threshold)).all() and one.drift.any()
    assert len(got[got.series_id == 2]) == 743 - 24 and not got[got.series_id == 2].drift.any()
    assert not len(got[got.series_id == 3])


def test_empty_tables(spark):
    none = made_up_readings(spark, 60).where("false")
    assert feed.delays_by_hour(feed.delay_scores(none)).count() == 0
    assert A.daily_change_drift(C.with_load(none)).count() == 0
