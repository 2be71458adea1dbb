"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings, strategies as st

from panelwatch.llm import codes


def plain_codes(rows):
    """Codes of (vec_id, vector, label) rows in Python integers."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // 16
    parts = {i: [[math.floor(256 * x) for x in v[p * width:(p + 1) * width]] for p in range(16)] for i, v, _ in kept}
    books = [[parts[i][p] for i, _, _ in kept[:64]] for p in range(16)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda part, book: min((away(part, e), n) for n, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            at = {}
            for i in parts:
                at.setdefault(pick(parts[i][p], book)[1], []).append(parts[i][p])
            for n, members in at.items():
                book[n] = [sum(x) // len(members) for x in zip(*members)]
    out, by_label = {}, {}
    for i, _, label in kept:
        found = [pick(parts[i][p], books[p]) for p in range(16)]
        out[i] = ("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), label)
        by_label[label] = by_label.get(label, 0) + out[i][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, c, e, by_label[label], digest) for i, (c, e, label) in out.items()}


def check(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    got = [tuple(r) for r in codes.embedding_codes(spark, str(path)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_codes(rows)


def test_codes(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.15, (400, 32)), 2).astype(np.float32).tolist()
    rows = [(1000 - 2 * n, v, None if n % 7 == 0 else n % 3) for n, v in enumerate(vectors)]
    rows += [(n, vectors[5], 1) for n in range(1, 200, 2)]  # a group of copies
    rows += [(-1, None, 1), (-2, [None] + vectors[0][1:], 1), (-3, [float("nan")] + vectors[0][1:], 1), (-4, [float("-inf")] + vectors[0][1:], 0),
             (2001, [0.0] * 32, None), (2003, [900.0] * 32, 2)]
    check(spark, tmp_path, rows)


def test_fewer_rows_than_entries(spark, tmp_path):
    check(spark, tmp_path, [(3, [0.5] * 16, 1), (1, [0.25] * 16, None), (2, [0.5] * 16, None)])


def test_no_usable_rows(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.embedding_codes(spark, str(tmp_path)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(-9, 9), min_size=2, max_size=2), min_size=1, max_size=40),
       st.lists(st.lists(st.integers(-9, 9), min_size=2, max_size=2), min_size=1, max_size=12))
def test_nearest_entry(x, book):
    x, book = np.array(x), np.array(book)
    pivots = codes.pivots_of(book[::-1].copy())
    every = ((x[:, None] - book[None]) ** 2).sum(2)
    at, best = codes.nearest(x, codes.distances(x, pivots), book, pivots)
    assert at.tolist() == every.argmin(1).tolist() and best.tolist() == every.min(1).tolist()
