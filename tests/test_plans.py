"""Physical plans: the anomaly window chain shares one exchange on series_id,
filters reach the parquet scan, and built-in queries run no Python."""

import re

from panelwatch.plans import inputs


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_anomaly_chain_has_one_series_exchange_and_pushed_filters(spark, sf01):
    p = _plan(inputs.anomaly_rows(spark, sf01))
    by_series = re.findall(r"hashpartitioning\(series_id#\d+L, \d+\)", p)
    assert len(by_series) == 1, by_series
    assert "EqualTo(model,backtest)" in p
