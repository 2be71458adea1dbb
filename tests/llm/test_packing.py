"""Packed pieces against the tokenizer itself and the laws of a packing."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from panelwatch.llm import packing


def test_pieces_rebuild_every_document(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", "a", "  two  spaces \n\n  x", "<|endoftext|> é😀", "word " * 5000, "9" * 3000]
    texts += [" ".join(map(str, rng.integers(0, 10 ** 6, n))) for n in rng.integers(1, 900, 150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, "a", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(docs, keep_ids=True)
    packed = got.toPandas()
    book = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    book.encode_special_tokens = True
    for i, t in enumerate(texts):
        parts = packed[packed.doc_id == i].drop_duplicates("piece").sort_values("piece")
        want = book.encode(t or "", add_special_tokens=False).ids + [2]
        assert np.concatenate(parts.ids.tolist()).tolist() == want
        assert parts.start.tolist() == [0, *np.cumsum(parts.length)[:-1]]
        assert (parts.length[1:] == 1024).all() and len(parts) == -(-len(want) // 1024)
    assert (packed.ids_crc32 == [zlib.crc32(np.array(x, "<u4")) for x in packed.ids]).all()
    assert len(packed[packed.doc_id == 2]) == 2 and packed.doc_id.isna().sum() == 1
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 1024
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 1024 + 2
    whole = {r.sequence_id: r.ids for r in packing.sequences(got).collect()}
    assert sum(map(len, whole.values())) == packed.length.sum()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_fullest_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4, 10)] == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 6), (3, 0)]
