"""Split, origin and pool queries against DuckDB formulations and laws."""

import numpy as np
from pyspark.sql import functions as F

from panelwatch.operators import splits as S
from panelwatch.plans import splits as P
from tests.conftest import assert_frames_match, check_against_sql, to_pandas

KEY_TS = ["series_id", "ts"]


def test_chrono_split_and_report(spark, odd):
    check_against_sql(P.chrono_split(spark, odd), odd, P.CHRONO_SPLIT_SQL, KEY_TS)
    check_against_sql(P.split_report(spark, odd), odd, P.SPLIT_REPORT_SQL, ["series_id", "split"])


def test_split_sizes_small_series(spark):
    for n, want in [(10, (8, 1, 1)), (9, (7, 1, 1)), (1, (0, 0, 1)), (11, (8, 1, 2))]:
        df = spark.range(n).select(F.lit(1).cast("long").alias("series_id"),
                                   F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
                                   F.col("id").cast("double").alias("load"))
        got = {r.split: r.c for r in S.split_positions(df).groupBy("split")
               .agg(F.count(F.lit(1)).alias("c")).collect()}
        assert (got.get("train", 0), got.get("dev", 0), got.get("test", 0)) == want


def test_origins_and_horizon_expansion(spark, sf01):
    check_against_sql(P.forecast_origins(spark, sf01), sf01, P.FORECAST_ORIGINS_SQL,
                      ["series_id", "split", "origin_pos"])
    check_against_sql(P.horizon_expansion(spark, sf01), sf01, P.HORIZON_EXPANSION_SQL,
                      ["series_id", "split", "train_end", "horizon"])


def test_overlapping_horizons(spark):
    df = spark.range(400).select(F.lit(7).cast("long").alias("series_id"),
                                 F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
                                 F.col("id").cast("double").alias("load"))
    rows = S.split_positions(df, 0.5, 0.25)
    steps = S.horizon_steps(rows, {"dev": (48, 24), "test": (24, 24)}, warmup=0)
    pdf = steps.select("split", "q0", "q", "horizon").toPandas()
    dev = pdf[pdf.split == "dev"]
    # 100 dev rows: origins 0, 24, 48 fit a 48-step horizon
    assert sorted(dev.q0.unique()) == [0, 24, 48]
    assert len(dev) == 3 * 48
    assert (dev.horizon == dev.q - dev.q0 + 1).all()


def test_expanding_pool_moments(spark, sf01):
    check_against_sql(P.expanding_pool_moments(spark, sf01), sf01, P.EXPANDING_POOL_MOMENTS_SQL,
                      ["series_id", "split", "train_end"], rel=1e-9)


def test_pool_moments_forget_an_extreme_reading(spark):
    load = np.random.default_rng(0).normal(100, 10, 5000)
    load[50] = 1e9
    rows = [(1, i, float(v)) for i, v in enumerate(load)]
    at = lambda df: df.withColumn("ts", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    updates = at(spark.createDataFrame([(7, 1, 4500)], "update_id long, series_id long, h long"))
    got = S.rolling_pool_moments(updates, at(spark.createDataFrame(rows, "series_id long, h long, load double"))).first()
    want = load[4501 - 2160:4501]
    assert got.n_window == 2160 and np.isclose(got.sd_load, want.std(ddof=1)) and np.isclose(got.mean_load, want.mean())


def test_rolling_pool_moments(spark, odd):
    check_against_sql(P.rolling_pool_moments(spark, odd), odd, P.ROLLING_POOL_MOMENTS_SQL,
                      ["update_id"], rel=1e-9)


def test_retrain_schedule(spark, sf01):
    check_against_sql(P.retrain_schedule(spark, sf01), sf01, P.RETRAIN_SCHEDULE_SQL,
                      ["series_id", "origin_pos"])


def test_minmax_scaling_round_trip(spark, odd):
    got = P.minmax_scaling(spark, odd)
    check_against_sql(got, odd, P.MINMAX_SCALING_SQL, KEY_TS)
    pdf = to_pandas(got)
    scaled = pdf.dropna(subset=["lo"])
    back = np.where(scaled.hi == scaled.lo, scaled.scaled,
                    scaled.scaled * (scaled.hi - scaled.lo) + scaled.lo)
    assert np.allclose(back, scaled.load)


def test_sliding_sequences_brute_force(spark, sf001):
    got = to_pandas(P.sliding_sequences(spark, sf001))
    tr = to_pandas(P.chrono_split(spark, sf001))
    tr = tr[tr.split == "train"].sort_values(KEY_TS)
    want = 0
    for sid, g in tr.groupby("series_id"):
        v = g.load.to_numpy()
        n = len(v)
        k = n - 192 + 1 if n >= 192 else 0
        want += k
        mine = got[got.series_id == sid].sort_values("start_ts")
        assert len(mine) == k
        for i, row in enumerate(mine.itertuples()):
            assert np.allclose(row.x, v[i:i + 168]) and np.allclose(row.y, v[i + 168:i + 192])
    assert len(got) == want


def test_seasonal_naive_forecast(spark, odd):
    check_against_sql(P.seasonal_naive_forecast(spark, odd), odd,
                      P.SEASONAL_NAIVE_FORECAST_SQL, KEY_TS)


def test_seasonal_naive_steps_repeat_last_day(spark, sf01):
    steps = to_pandas(P.seasonal_naive_steps(spark, sf01))
    rows = to_pandas(P.split_rows(spark, sf01).select("series_id", "ts", "load", "split", "pos",
                                                      "n_tr", "n_trdev"))
    for (sid, split), g in steps.groupby(["series_id", "split"]):
        r = rows[rows.series_id == sid].sort_values("ts")
        pool_train = r[r.split == "train"].load.to_numpy()
        part = r[r.split == split]
        for te, o in g.groupby("train_end"):
            q0 = int((part.ts < te).sum())
            v = np.concatenate([pool_train, part.load.to_numpy()[:q0]])
            o = o.sort_values("horizon")
            want = v[len(v) - 24 + ((o.horizon.to_numpy() - 1) % 24)]
            assert np.allclose(o.yhat.to_numpy(), want)


def test_minmax_round_trip_and_split_loading(spark):
    # made-up series: one varying, one constant, one with a single train row
    rows = [(1, h, float((h * 7) % 13)) for h in range(30)] + \
           [(2, h, 4.0) for h in range(30)] + [(3, 0, 9.0), (3, 1, 5.0)]
    df = spark.createDataFrame(rows, "series_id long, h long, load double").select(
        "series_id", F.timestamp_seconds(F.col("h") * 3600).alias("ts"), "load")
    split = S.split_positions(df)
    back = S.inverse_minmax(S.minmax_scaling(split)).toPandas()
    assert np.allclose(back.restored, back.load, rtol=0, atol=1e-12)
    scaled = back[back.series_id == 1]
    tr = scaled[scaled.split == "train"]
    assert tr.scaled.min() == 0.0 and tr.scaled.max() == 1.0
    assert (back[back.series_id == 2].scaled == 4.0).all()
    got = S.load_split(split, "dev").groupBy("split").count().collect()
    assert {r.split for r in got} == {"train", "dev"}


def test_horizons_stand_at_the_origins_alone(spark, sf01):
    split = P.split_rows(spark, sf01)
    marked = S.with_horizons(split)
    assert "Join" not in marked._jdf.queryExecution().optimizedPlan().toString()
    got = to_pandas(marked.where("H IS NOT NULL").select("series_id", "split", F.col("ts").alias("train_end"), F.col("H").alias("horizon_len")))
    want = to_pandas(S.forecast_origins(split).select("series_id", "split", "train_end", "horizon_len"))
    assert marked.count() == split.count()
    assert_frames_match(got, want, ["series_id", "split", "train_end"])
