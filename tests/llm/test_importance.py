"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from hypothesis import given, settings, strategies as st

from panelwatch.llm import importance


def plain_features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words, [crc32(b" ".join(words[i:i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    s, t = (Counter(f for x in texts for f in plain_features(x)[1]) for texts in ([d[1] for d in docs], target))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for doc_id, text in docs:
        words, features = plain_features(text)
        weight = sum(map(gain, features))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= 20])
    enough = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(enough[:5 * len(enough) // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=700), st.lists(st.tuples(st.integers(0, 699), st.integers(1, 700))))
def test_checksums(data, spans):
    spans = [(a % len(data), min(n, len(data) - a % len(data))) for a, n in spans]
    start, length = np.array(spans, np.int64).reshape(-1, 2).T
    got = importance.checksums(np.frombuffer(data, np.uint8), start, length)
    assert got.tolist() == [crc32(data[a:a + n]) for a, n in spans]


def test_draw(spark, monkeypatch):
    monkeypatch.setattr(importance, "PART_BYTES", 3000)
    monkeypatch.setattr(importance, "LOOKED_UP", 5000)
    rng = np.random.default_rng(1)
    vocabulary = np.array("the Cat sat ON a mat; naïve Straße 日本語 x1 don't 42".split() + ["w" * 300])
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(700)]
    docs = [*enumerate(texts), (700, None), (701, ""), (702, "?!"), (703, "long " * 4000 + "y" * 9000), (704, texts[0]), (705, texts[0])]
    target = [" ".join(rng.choice(vocabulary[:4], 50)) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, RANK string")
    got = importance.resampled(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in got.collect()} == plain_draw(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(none, none).count() == 0
    same = spark.createDataFrame([(7, "word " * 30)] * 40 + [(None, "word " * 30)], "doc_id long, text string")
    got = importance.resampled(same, none).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
