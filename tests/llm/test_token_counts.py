"""Token counts against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwatch.llm import token_counts

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
COUNTER = token_counts.TokenCounter(token_counts.read_vocabulary())


def expected(texts):
    return [len(e) for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab theinr'sl \n\t  12,.<|>"), st.characters(exclude_categories=["Cs"])))))
def test_any_text(texts):
    assert list(map(COUNTER.count, texts)) == expected(texts)


def test_every_character_between_words():
    texts = [f"a {chr(c)}b{chr(c)} {chr(c)}{chr(c)}1" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    wrong = [t for t, got, want in zip(texts, map(COUNTER.count, texts), expected(texts)) if got != want]
    assert not wrong, (len(wrong), wrong[:5])


def test_long_texts(monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 50)
    texts = ["the cat's  12 hats,\n\n" * 300, "x" * 5000, "ab" * 3000, " " * 700, "é日本" * 900, "<|endoftext|>" * 3 + " a <|endoftext|> b", ""]
    assert list(map(COUNTER.count, texts)) == expected(texts)


def test_column(spark, tmp_path):
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "Grüße aus Köln", 0), (3, "Grüße aus Köln", 0), (None, "a b " * 600, 0)],
                                 "doc_id long, text string, N_TOKENS int")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in token_counts.document_tokens(spark, str(tmp_path)).collect()}
    assert got == {(1, 0, 0, False), (2, 0, 0, False), (3, 17, *expected(["Grüße aus Köln"]), False), (None, 2400, *expected(["a b " * 600]), True)}
    assert rows.limit(0).select(token_counts.token_count(F.col("text"))).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.TokenCounter(f.read())
