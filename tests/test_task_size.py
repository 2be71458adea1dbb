"""Tasks of the jobs that sort whole tables stay small however large the tables are."""

import pytest
from pyspark.sql import functions as F

from panelwatch import session
from panelwatch.operators import feed, long_series
from panelwatch.operators import splits as S
from panelwatch.plans import splits as P

SERIES, HOURS = 60, 100


@pytest.fixture
def feed_folder(spark, tmp_path, monkeypatch):
    """A made-up feed of 6000 readings, with tasks meant for 300 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 300)
    n = F.col("id")
    hour = F.timestamp_seconds(n % HOURS * 3600)
    spark.range(SERIES * HOURS).select(
        n.alias("reading_id"), F.floor(n / HOURS).alias("series_id"), F.lit("z").alias("zone_code"), hour.alias("ts"),
        (hour + F.expr("INTERVAL 2 HOURS")).alias("received_at"), (n % 17).cast("double").alias("load"), F.lit(None).cast("double").alias("wind"),
        F.lit(None).cast("double").alias("solar"), F.lit(0).alias("revision"), F.lit("amr").alias("source"),
    ).write.parquet(str(tmp_path / "meter_readings.parquet"))
    return str(tmp_path)


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_split_rows(spark, feed_folder):
    rows = P.split_rows(spark, feed_folder)
    assert rows.count() == SERIES * HOURS and largest_task(rows) < 1500


def test_rolling_pools(spark, feed_folder):
    rows = P.I.whole_series(spark, feed_folder)
    updates = rows.select((F.col("series_id") * HOURS + F.hour("ts")).alias("update_id"), "series_id", "ts")
    got = S.rolling_pool_moments(updates, rows, rows=SERIES * HOURS)
    assert got.count() == SERIES * HOURS and largest_task(got) < 1500


def test_blocks_of_a_long_series(spark, feed_folder):
    rows = P.I.clean_load(spark, feed_folder).withColumn("series_id", F.lit(1))
    cut = long_series.in_blocks(rows.select("series_id", "ts", "zone_code", F.monotonically_increasing_id().alias("i")), ("ts", "i"), 10, 100)
    assert cut.where("NOT repeated").count() == SERIES * HOURS and largest_task(cut) < 1500


def test_delays_of_one_source(spark, feed_folder):
    scores = feed.delay_scores(P.I.readings(spark, feed_folder), window=20, min_periods=5, rows=400)
    assert scores.toPandas().reading_id.nunique() == SERIES * HOURS
    assert largest_task(scores) < 3000
