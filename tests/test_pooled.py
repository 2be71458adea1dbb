"""The panel's common forecaster on made-up series."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelwatch.operators import pooled
from tests.conftest import to_pandas


def made_up_panel(n=1500):
    rng = np.random.default_rng(7)
    t = np.arange(n)
    ts = pd.Timestamp("2024-01-01") + pd.to_timedelta(t, unit="h")
    week = np.where(t // 24 % 7 < 5, 1.0, 0.7)
    parts = [pd.DataFrame({"series_id": i, "ts": ts, "load": size * (week * (2 + np.sin(t * np.pi / 12 + i)) + 0.05 * rng.standard_normal(n))})
             for i, size in enumerate((1, 50, 3000))]
    parts[1] = parts[1].drop(index=range(700, 730))
    parts += [pd.DataFrame({"series_id": 8, "ts": ts[:300], "load": 5.0}), pd.DataFrame({"series_id": 9, "ts": ts[:167], "load": 5.0})]
    return pd.concat(parts)


def test_pooled_model(spark):
    rows = made_up_panel()
    steps = pooled.pooled_steps(spark.createDataFrame(rows)).cache()
    got = to_pandas(pooled.pooled_scores(steps)).set_index("series_id").sort_index()
    assert set(got.index) == {0, 1, 2, 8} and (got.forecast.map(len) == 24).all()
    varied = got.loc[:2]
    assert (varied.mase < varied.naive_mase).all() and (varied.n_origins >= 5).all()
    assert got.n_origins[8] == 0 and np.isnan(got.mase[8]) and np.allclose(got.forecast[8], 5.0)

    # later loads change no forecast made before them
    before = to_pandas(steps).query("series_id == 0")
    cut = sorted(before.origin.unique())[2]
    changed = rows.assign(load=np.where(rows.ts >= cut, 1e4, rows.load))
    after = to_pandas(pooled.pooled_steps(spark.createDataFrame(changed))).query("series_id == 0")
    early = lambda df: df[df.origin <= cut].sort_values("ts").yhat.to_numpy()
    assert np.allclose(early(before), early(after))


def test_empty_panel(spark):
    none = spark.createDataFrame(made_up_panel()).where("false")
    assert pooled.pooled_scores(pooled.pooled_steps(none)).count() == 0
