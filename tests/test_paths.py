"""Folder checks through Hadoop's FileSystem agree with the local disk, and
the per-series writer makes one folder per series."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelwatch.session import shared_dir
from panelwatch.sources import paths
from panelwatch.sources.sinks import read_back, write_by_series


def test_exists_is_dir_names_remove(spark, tmp_path):
    d = tmp_path / "made"
    (d / "batch_id=0").mkdir(parents=True)
    (d / "batch_id=0" / "part.txt").write_text("x")
    assert paths.exists(spark, str(d)) and paths.is_dir(spark, str(d))
    assert not paths.is_dir(spark, str(d / "batch_id=0" / "part.txt"))
    assert paths.names(spark, str(d)) == ["batch_id=0"]
    assert paths.names(spark, str(tmp_path / "absent")) == []
    paths.remove(spark, str(d))
    assert not os.path.exists(d)


def test_write_by_series_round_trip(spark, tmp_path):
    df = spark.range(30).select((F.col("id") % 3).alias("series_id"),
                                F.col("id").cast("double").alias("load"))
    path = str(tmp_path / "t")
    write_by_series(df, path)
    folders = sorted(n for n in os.listdir(path) if n.startswith("series_id="))
    assert folders == ["series_id=0", "series_id=1", "series_id=2"]
    back = read_back(spark, df, path)
    assert back.columns == df.columns and back.count() == 30
    assert back.groupBy().sum("load").first()[0] == sum(range(30))


def test_one_file_per_series(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 5).alias("series_id"), F.col("id").alias("hour"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_by_series(df.repartition(16, "series_id", "hour"), str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(list((tmp_path / "t").glob("series_id=*/*.parquet"))) == 5


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getConf=dict, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
