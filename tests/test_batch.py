"""The staged batch chain writes every stage and its scores equal the
backtest scored directly from the tables."""

import os

from panelwatch.plans import batch as B
from panelwatch.plans import forecast as PF
from tests.conftest import assert_frames_match, to_pandas


def test_chain_writes_stages_and_scores(spark, sf01, tmp_path):
    paths = B.run_batch_chain(spark, sf01, str(tmp_path / "chain"))
    assert list(paths) == list(B.STAGES)
    for p in paths.values():
        assert os.path.isdir(p)
    tidy = spark.read.parquet(paths["tidy"])
    assert tidy.select("series_id", "ts").distinct().count() == tidy.count()
    got = to_pandas(spark.read.parquet(paths["scores"]))
    want = to_pandas(PF.backtest_scores(spark, sf01))
    assert_frames_match(got, want, ["series_id", "split"], rel=1e-6)
