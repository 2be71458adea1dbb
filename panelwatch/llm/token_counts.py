"""Counting the tokens of a byte-level byte-pair vocabulary without making them.

A word starts as its bytes, held in a linked list.  A heap yields the adjacent
pair of lowest merge rank, the leftmost among equals, until no pair can merge.
Every merge takes one symbol away, so a word's count is its bytes less its merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table

#: Tokens that fit a training sequence.
LIMIT = 1024
#: How the vocabulary splits text before merging bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: No word reaches over the start of a space that follows a visible character.
GAP = re.compile(r"(?<=[!-~]) ")
#: Characters of a long text split into words at a time, and words whose counts a task keeps.
PART_CHARS, KEPT_WORDS = 1 << 20, 400_000


def read_vocabulary(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class TokenCounter(dict):
    """Word -> number of its tokens, worked out when first asked for."""

    def __init__(self, vocabulary: str):
        super().__init__()
        settings = json.loads(vocabulary)
        model, split, added = settings["model"], settings["pre_tokenizer"] or {}, settings["added_tokens"]
        plain = {"normalizer": None, "type": "ByteLevel", "add_prefix_space": False, "use_regex": True, "unk_token": None,
                 "continuing_subword_prefix": None, "end_of_word_suffix": None, "ignore_merges": False}
        found = {"normalizer": settings["normalizer"]} | split | model
        if any(found.get(k) != v for k, v in plain.items() if k != "type") or split.get("type") != "ByteLevel" \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level vocabularies can be counted")
        # bytes are written as characters: visible ones as themselves, the others from 256 on
        seen = [b for b in range(256) if chr(b).isprintable() and b != 32]
        byte_of = {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(seen)))}
        as_bytes = lambda token: bytes(map(byte_of.__getitem__, token))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(as_bytes(a), as_bytes(b)): r for r, (a, b) in enumerate(pairs)}
        marks = sorted((t["content"] for t in added), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, marks)) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        n = self[word] = self.merged(word.encode())
        return n

    def merged(self, word: bytes) -> int:
        """Symbols left of ``word`` when no adjacent pair can merge any more."""
        size, rank = len(word), self.rank
        symbols: list[bytes | None] = [word[i:i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(rank[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rank]
        heapify(queue)
        left = size
        while queue:
            r, i = heappop(queue)
            j = after[i]
            if symbols[i] is None or j == size or rank.get((symbols[i], symbols[j])) != r:
                continue  # one of the two has merged with another since
            symbols[i] += symbols[j]
            symbols[j], after[i] = None, after[j]
            left -= 1
            if after[j] < size:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (new := rank.get((symbols[a], symbols[b]))) is not None:
                    heappush(queue, (new, a))
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token inside it counts as one."""
        parts = self.marks.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(p))) for part in parts for p in stretches(part))


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length that no word reaches across."""
    start = 0
    while len(text) - start > PART_CHARS and (gap := GAP.search(text, start + PART_CHARS)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


def token_count(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Number of tokens of a text column; NULL counts as the empty text, which has none."""
    vocabulary = read_vocabulary(tokenizer_dir)

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")
    return of.asNondeterministic()(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one
    training sequence.  NULL and empty texts have 0 of both; repeated rows stay;
    an empty table gives no rows."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
