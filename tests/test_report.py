"""Interval recalibration against direct counting, forecast scores and the report job."""

import numpy as np
import pytest

from panelwatch.operators import cleaning as C
from panelwatch.operators import metrics as M
from panelwatch.plans import diagnose, direct, metrics, online, report
from panelwatch.plans.inputs import anomaly_rows
from tests.conftest import to_pandas


def test_interval_margin_is_the_least_that_covers(spark):
    rng = np.random.default_rng(3)  # made-up forecasts
    rows = [(s, "m", float(y), -1.0, 1.0) for s, n in ((1, 1), (2, 5), (3, 35), (4, 101)) for y in rng.normal(0, s, n).round(2)]
    dev = spark.createDataFrame(rows, "series_id long, model string, y_true double, lo double, hi double")
    for r in M.interval_margins(dev).collect():
        y = np.array([x[2] for x in rows if x[0] == r.series_id])
        held = lambda m: 5 * np.sum(np.abs(y) <= 1 + m + 1e-9) >= 4 * len(y)
        assert r.n_dev == len(y) and held(r.margin) and not held(r.margin - 0.005)


def test_recalibrated_intervals(spark, sf01):
    got = to_pandas(metrics.interval_recalibration(spark, sf01))
    assert len(got) and not got.duplicated(["series_id", "model"]).any()
    grown = got[got.margin > 0].dropna()
    assert (grown.coverage_after >= grown.coverage_before).all() and (grown.width_after > grown.width_before).all()


def test_direct_model_beats_the_last_day(spark, sf01):
    got = to_pandas(direct.direct_forecast_scores(spark, sf01))
    assert (got.direct_n == got.n_steps).all() and (got.sarima_n <= got.n_steps).all()
    assert got.direct_mase.median() < got.naive_mase.median()
    assert got.sarima_mase.median() < got.naive_mase.median()


def test_replay_scores_stand_beside_the_logged_ones(spark, sf01):
    got = to_pandas(online.online_replay_scores(spark, sf01))
    logged = to_pandas(metrics.rolling_week_scores(spark, sf01))
    both = got.merge(logged, on=["series_id", "ts"], suffixes=("", "_log"))
    assert not got.duplicated(["series_id", "ts"]).any() and got.mase_7d.notna().any() and len(both)
    assert np.allclose(both.logged_mase_7d, both.mase_7d_log, equal_nan=True)


def test_report_has_a_row_per_catalogued_series(spark, odd):
    rows = report.series_report(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/series_catalog.parquet").count()
    advice = {r.series_id: (r.d, r.sd) for r in diagnose.differencing_advice(spark, odd).collect()}
    z = to_pandas(anomaly_rows(spark, odd).select("series_id", "ts", "z")).dropna()
    for r in rows:
        assert (r.d, r.sd) == advice.get(r.series_id, (None, None))
        want = z[z.series_id == r.series_id].z.abs().nlargest(10)
        assert np.allclose([abs(a.z) for a in r.top_anomalies], want)


@pytest.mark.parametrize("job", [report.series_report, online.online_replay_scores, direct.direct_forecast_scores])
def test_feed_is_cleaned_once(spark, sf001, monkeypatch, job):
    calls, dedupe = [], C.dedupe_readings
    monkeypatch.setattr(C, "dedupe_readings", lambda *a: calls.append(1) or dedupe(*a))
    job(spark, sf001)
    assert len(calls) == 1
