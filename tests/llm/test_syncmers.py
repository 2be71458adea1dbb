"""Syncmer anchors against a plain selection, and the successor of every row."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from panelwatch.llm import syncmers


def test_anchors_match_plain_selection(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 60, 1200)]
    n_hash = dict(spark.createDataFrame([(w,) for w in set(words)], "w string").select("w", F.xxhash64("w")).collect())
    h, k = [n_hash[w] for w in words], syncmers.RUN_WORDS
    want = [i for i in range(len(h) - k + 1) if min(h[i:i + k]) in (h[i], h[i + k - 1])]
    got = spark.createDataFrame([(" \n".join(words),)], "t string").select(syncmers.anchors(F.col("t"))).first()[0]
    runs = spark.createDataFrame([(n, h[i:i + k]) for n, i in enumerate(want)], "n int, h array<long>")
    assert got == [r[0] for r in runs.orderBy("n").select(F.hash(*[F.col("h")[j] for j in range(k)])).collect()]
    assert len(got) > len(h) / k


def alike(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    near = syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b")))
    return [r.near for r in rows.select("i", near.alias("near")).orderBy("i").collect()]


def test_passages_match_wherever_they_stand(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    story, other = text("s", 2000), text("o", 600)
    moved, quoted, swapped, repeated = alike(spark, [
        (story, f"{other} {story}"), (text("q", 300), f"{other} {text('q', 300)}"),
        (f"{story} {other}", f"{other} {story}"), (f"{other} " * 3, f"{other} " * 3)])
    assert 0.8 < moved < 0.95 and 0.4 < quoted < 0.65 and swapped > 0.98 and repeated == 1


def test_unbroken_texts_match_wherever_they_stand(spark):
    text = "".join(np.random.default_rng(5).choice(list("abcdefgh"), 3000))
    pushed, quoted = alike(spark, [(text, f"x{text}"), (text, f"before it {text}")])
    assert pushed > 0.98 and quoted > 0.98


def test_short_texts_have_anchors(spark):
    texts = [" ".join(f"t{i}x{j}" for j in range(n)) for n in range(1, 15) for i in range(20)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(syncmers.anchors(F.col("t")).alias("own"))
    assert min(len(r.own) for r in rows.collect()) == 1
    assert set(alike(spark, zip(texts, texts[1:]))) == {0.0}


def test_matches_line_up(spark):
    cases = [([1, 2, 3, 4], [9, 1, 2, 8, 3, 4], 4), ([1, 2, 3, 4], [4, 3, 2, 1], 1), ([1, 2, 3, 4], [3, 4, 1, 2], 4),
             ([-5, 7, -5], [6, -5, 7], 2), ([5], [6, 5], 1), ([1], [2], 0), ([], [1], 0), ([], [], 0)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a array<int>, b array<int>")
    got = rows.select("i", syncmers.in_line(syncmers.matches(F.col("a"), F.col("b"))).alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == [n for _, _, n in cases]


def test_successors_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "BUCKET_ROWS", 7)
    ids = [int(i) for i in np.random.default_rng(1).permutation(500)[:200]]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: int(r.next.text) for r in syncmers.with_next(rows, "doc_id", ["text"], ["text"]).collect()}
    order = sorted(ids)
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_query_on_odd_rows(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(20000))
    texts = {1: None, 2: "", 3: "short one", 4: long, 5: long, 9: "é😀" * 300}
    rows = [*texts.items(), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in syncmers.document_fingerprints(spark, str(tmp_path)).collect()}
    order = [None, 1, 2, 3, 4, 5, 9]
    texts[None] = "no id"
    for a, b in zip(order, order[1:] + order[:1]):
        t, o = texts[a] or "", texts[b] or ""
        q = len(t) // 4
        assert got[a].edited_sha256 == hashlib.sha256((t[:len(t) - q] + o[:q]).encode()).hexdigest()
        assert got[a].n_chars == len(t)
    assert got[4].fingerprint == got[5].fingerprint and got[4].near_next == 1 and got[3].near_next == 0
    assert 0.7 < got[4].near_edited < 0.8 < got[5].near_edited < 0.9 and got[1].fingerprint == "" and got[1].near_next == 1
    one = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    one.write.parquet(str(tmp_path / "one/documents.parquet"))
    assert syncmers.document_fingerprints(spark, str(tmp_path / "one")).first().near_next == 1
    one.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert syncmers.document_fingerprints(spark, str(tmp_path / "none")).count() == 0
