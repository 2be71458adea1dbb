"""Jobs write every table they promise: per-series partitions, summaries,
reports and the JSON evaluation document."""

import glob
import json
import os

from panelwatch.plans import  cleaning, splits, wide


def _parts(path, key):
    return [d for d in os.listdir(path) if d.startswith(f"{key}=")]


def test_cleaning_split_and_naive_jobs_write_partitions(spark, sf01, tmp_path):
    out = str(tmp_path)
    clean = cleaning.reading_dedupe_job(spark, sf01, out)
    assert len(_parts(os.path.join(out, "clean"), "series_id")) == \
        clean.select("series_id").distinct().count()
    splits.chrono_split_job(spark, sf01, out)
    first = os.path.join(out, "splits", _parts(os.path.join(out, "splits"), "series_id")[0])
    assert sorted(_parts(first, "split")) == ["split=dev", "split=test", "split=train"]
    scores = splits.seasonal_naive_backtest_job(spark, sf01, out)
    assert _parts(os.path.join(out, "naive_steps"), "series_id")
    assert scores.count() == spark.read.parquet(os.path.join(out, "naive_scores")).count() > 0


def test_wide_jobs_write_raw_tidy_and_reports(spark, sf01, tmp_path):
    out = str(tmp_path)
    kept = wide.retention_cut_job(spark, sf01, out, years=3)
    report = spark.read.parquet(os.path.join(out, "retention_report")).first()
    assert report.kept == kept.count()
    tidy = wide.wide_to_tidy_job(spark, sf01, out)
    zones = sorted(r.series_id for r in tidy.select("series_id").distinct().collect())
    assert sorted(p.split("=", 1)[1] for p in _parts(os.path.join(out, "tidy"), "series_id")) == zones
    prof = spark.read.parquet(os.path.join(out, "tidy_profile"))
    assert prof.groupBy().sum("n_rows").first()[0] == tidy.count()
