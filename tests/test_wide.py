"""Wide-export queries: column discovery rules, tidy table, retention."""

import pandas as pd
import pytest

from panelwatch.operators import wide as W
from panelwatch.plans import wide as P
from tests.conftest import duck, to_pandas


def test_measure_map_rules_on_real_header(spark, sf01):
    got = {(r.series_id, r.measure): (r.source_column, r.fallback)
           for r in P.measure_column_map(spark, sf01).collect()}
    assert got[("bal", "load")] == ("bal_load_actual_entsoe_transparency", False)
    assert got[("bal", "wind")] == ("bal_wind_generation_actual", False)
    assert got[("dor", "wind")] == ("dor_wind_onshore_generation_actual", True)
    assert got[("fen", "load")] == ("fen_load_actual_tso", True)
    assert got[("fen", "solar")] == (None, False)
    assert got[("gim", "load")] == ("gim_load_actual_entsoe_transparency", False)
    assert got[("gim", "wind")] == (None, False)
    assert len(got) == 12


def test_zone_without_load_is_an_error():
    with pytest.raises(ValueError):
        W.discover(["utc_timestamp", "xx_wind_generation_actual"], "xx")
    cols = [" aa_load_actual_tso ", "aa_wind_offshore_generation_actual"]
    found = {m.measure: m.source_column for m in W.measure_map(cols)}
    assert found == {"load": "aa_load_actual_tso", "wind": None, "solar": None}


def test_wide_to_tidy(spark, odd):
    got = to_pandas(P.wide_to_tidy(spark, odd))
    cand = duck(odd).execute(P.TIDY_CANDIDATES_SQL).df()
    cand["ts"] = pd.to_datetime(cand.ts)
    assert got.notna().all().all()
    assert not got.duplicated(["series_id", "ts"]).any()
    keys = cand[["series_id", "ts"]].drop_duplicates()
    assert len(got) == len(keys)
    merged = got.merge(cand, on=["series_id", "ts"], suffixes=("", "_c"))
    match = ((merged.load - merged.load_c).abs() < 1e-9) & \
            ((merged.wind - merged.wind_c).abs() < 1e-6) & ((merged.solar - merged.solar_c).abs() < 1e-6)
    assert match.groupby([merged.series_id, merged.ts]).any().all()


def test_retention(spark, sf01):
    got = to_pandas(P.retention_cut(spark, sf01))
    want = duck(sf01).execute(P.RETENTION_CUT_SQL).df()
    assert len(got) == len(want)
    assert sorted(got.utc_timestamp) == sorted(want.utc_timestamp)
    rep = P.retention_report(spark, sf01).collect()[0]
    n = duck(sf01).execute("SELECT count(*) FROM grid_wide").fetchone()[0]
    assert rep.kept + rep.removed == n and rep.kept == len(want)
