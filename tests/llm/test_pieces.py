"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from hypothesis import given, settings, strategies as st

from panelwatch.llm import pieces
from pyspark.sql import functions as F

LIBRARY = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
VOCABULARY = pieces.PieceVocabulary(pieces.read_model())


def check(texts):
    for text, (ids, n, decoded) in zip(texts, pieces.encode_batch(texts, VOCABULARY), strict=True):
        want = LIBRARY.encode(text)
        assert ids == ",".join(map(str, want)) and n == len(want), text[:80]
        assert decoded == LIBRARY.decode(want), text[:80]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab theinr \n\t▁<0x>"), st.characters(exclude_categories=["Cs"])))))
def test_any_text(texts):
    check(texts)


def test_long_and_plain_texts():
    rng = np.random.default_rng(0)
    letters = np.array(list("etaoinshr  "))
    check(["".join(rng.choice(letters, n)) for n in (10, 1000, 30000)] + ["x" * 5000, "   " * 400, "the" * 400, " lead", "trail ", ""])


def test_unbroken_texts():
    rng = np.random.default_rng(1)
    syllables = np.array("the ing and er es ab ba aa tion st on in at".split())
    check(["".join(rng.choice(syllables, n)) for n in (50, 500, 8000)] + ["".join(rng.choice(list("abc"), 2000)) for _ in range(20)])


def test_column(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "Grüße\n aus  Köln"), (3, "Grüße\n aus  Köln")], "doc_id long, text string")
    got = rows.select("text", pieces.encoded(F.col("text")).alias("e")).collect()
    assert [(r.e.ids, r.e.decoded) for r in got] == [(LIBRARY.encode(r.text or ""), r.text or "") for r in got]
    assert rows.limit(0).select(pieces.encoded_digests(F.col("text"))).count() == 0
