"""SimHash classes against all-pairs comparison of the same fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from panelwatch.llm import simhash
from panelwatch.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_definition():
    for text in [None, "", " \n", "One", "Two words", "Ärger im A B C\tD", "a b c a b c a b c d"]:
        got = simhash.fingerprint(None if text is None else text.encode())
        assert got & (2 ** 64 - 1) == plain_fingerprint(text)


def union_find(n, pairs):
    root = list(range(n))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("max_bits,paired", [(2, 64), (2, 3), (1, 3), (0, 64)])
def test_links_join_what_all_pairs_join(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(simhash, "PAIRED_BLOCK", paired)
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 2 ** 63, 12)] + [0, 2 ** 64 - 1]
    values = set(base)
    for b in base:
        for _ in range(12):
            for i in rng.integers(0, 64, rng.integers(1, 4)):
                b ^= 1 << int(i)
            values.add(b)
    values = sorted(values)
    signed = [int(np.array(v, np.uint64).view(np.int64)) for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits)
    at = {v: i for i, v in enumerate(signed)}
    got = union_find(len(values), [(at[a], at[b]) for a, b in links.collect()])
    want = union_find(len(values), [(i, j) for i in range(len(values)) for j in range(i)
                                    if bin(values[i] ^ values[j]).count("1") <= max_bits])
    assert got == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (9, "one two three four", "x"), (9, "one two three four", "x"),
            (4, "ONE two\tthree  four", None), (None, "alone here now", "x"), (8, "w " * 50000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_classes(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    ids = sorted((r.doc_id or -1, r.component_id or -1) for r in got.collect())
    assert ids == [(-1, -1), (3, 3), (4, 4), (5, 3), (8, 8), (9, 4), (9, 4)]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 8]
    assert simhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_text_of_each_component_stays(spark):
    rows = [(1, "one two three four", "x"), (1, "something else stands here", "x"), (1, "one two three four", "x"),
            (2, "one two three four", "x"), (None, "one two three four", "x"),
            (None, "only without an id", "x"), (None, "only without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "only without an id"), (1, "one two three four"), (1, "something else stands here")]
