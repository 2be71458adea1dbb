"""Day-ahead backtests with calendar regressors and the choice of a forecaster per series."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwatch.operators import sarima as A
from panelwatch.plans import champion as P
from panelwatch.plans import forecast as PF
from panelwatch.sources import read_table
from tests.conftest import assert_frames_match, to_pandas
from tests.test_forecast import made_up_loads


def test_calendar_regressors_find_the_weekend():
    hours = np.arange(3000)
    y = made_up_loads(3000) - 8.0 * np.isin(hours // 24 % 7, [2, 3])
    x = A.calendar(hours)
    fit, path = A._with_calendar(y, x, 2904, (1, 0, 0, 1), None, 0, 24, 24)
    assert len(fit.beta) == 2 + 6  # hours of the day vanish in the seasonal difference
    assert np.allclose(fit.beta[2:], [0, -8, -8, 0, 0, 0], atol=1.5)
    plain = A.forecast(A.Differenced(A.difference(y[:2904], 0, 1)).fit((1, 0, 0, 1)), y[:2904], 0, 1, 24)[0]
    assert np.abs(path[0] - y[2904:2928]).mean() < np.abs(plain - y[2904:2928]).mean()


def changed_later(spark, base, out):
    """Tables in which every load of the last tenth of a series' hours differs."""
    readings = read_table(spark, base, "meter_readings")
    end = readings.where("load IS NOT NULL AND NOT isnan(load)").groupBy("series_id").agg(F.percentile_approx("ts", 0.97).alias("end"))
    new = F.when(F.col("ts") > F.col("end"), 3 * F.col("load") + 7).otherwise(F.col("load"))
    readings.join(end, "series_id", "left").withColumn("load", new).drop("end").write.parquet(f"{out}/meter_readings.parquet")


@pytest.fixture(scope="module")
def changed(spark, sf01, tmp_path_factory):
    out = tmp_path_factory.mktemp("changed")
    changed_later(spark, sf01, out)
    return str(out)


def test_calendar_backtest(spark, sf01, changed, tmp_path):
    got = to_pandas(PF.calendar_backtest_job(spark, sf01, str(tmp_path / "a")))
    assert (got.n_steps == 24 * got.n_origins).all() and (got.n_forecasts <= got.n_steps).all()
    assert got.mase.median() < got.naive_mase.median() and got.coverage_80.between(0, 100).all()
    PF.calendar_backtest_job(spark, changed, str(tmp_path / "b"))
    steps = [to_pandas(spark.read.parquet(str(tmp_path / k / "steps")).where("split = 'dev'")) for k in "ab"]
    assert_frames_match(*steps, ["series_id", "train_end", "horizon"])


def test_champion(spark, sf01, changed):
    got = to_pandas(P.champion_forecast(spark, sf01))
    dev = got[[f"{m}_dev_mase" for m in P.MODELS]]
    assert not got.series_id.duplicated().any() and dev.notna().any(axis=1).all()
    assert [P.MODELS[i] for i in np.nanargmin(dev.to_numpy(), axis=1)] == got.champion.tolist()
    assert got.champion_test_mase.mean() < got.naive_test_mase.mean()
    assert all(len(f) == 24 and np.isfinite(f).all() for f in got.forecast)
    other = to_pandas(P.champion_forecast(spark, changed))
    assert_frames_match(other[["series_id", "champion", *dev]], got[["series_id", "champion", *dev]], ["series_id"])
