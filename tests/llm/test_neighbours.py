"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np

from panelwatch.llm import neighbours


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").write.parquet(f"{folder}/embeddings.parquet")


def brute(ids, x, k=20):
    x, out = np.float32(x).astype(float), {}
    for i in np.flatnonzero(ids % 20 == 0):
        s = (x * x[i]).sum(1)
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -s)) if j != i][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    ids, x = np.arange(3000), rng.normal(size=(3000, 16))
    x[1000:2000] = x[5]
    write(spark, tmp_path, [(int(i), v.tolist(), "x") for i, v in zip(ids, x)])
    got, want = found(neighbours.embedding_neighbours(spark, str(tmp_path))), brute(ids, x)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) > 0.9
    assert got[1000] == want[1000] == [5, *range(1001, 1020)]


def test_odd_rows(spark, tmp_path):
    rows = [(0, [1.0, 0.0], "a"), (0, [1.0, 0.0], "b"), (1, [2.0, 0.0], "a"), (2, None, "a"), (3, [0.0, 0.0], "a"),
            (4, [float("nan"), 1.0], "a"), (5, [None, 1.0], "a"), (20, [0.0, 1.0], None), (None, [1.0, 1.0], "a"), (40, [float("inf"), 0.0], "a")]
    write(spark, tmp_path, rows)
    got = neighbours.embedding_neighbours(spark, str(tmp_path))
    assert found(got) == {0: [1, 20], 20: [0, 1]}
    write(spark, tmp_path / "none", [])
    assert neighbours.embedding_neighbours(spark, str(tmp_path / "none")).count() == 0
