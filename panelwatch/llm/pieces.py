"""Encoding text into the pieces of a byte-pair vocabulary, and back.

All different words of a batch are encoded at once.  Their symbols lie in one
flat array; every round merges, in each word, the pairs of best rank from the left on,
then closes the gaps and sets finished words aside, until no pair remains.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table

SPACE = "▁"
#: Characters of the words (or one longer word) that are merged together.
FLAT_CHARS = 1 << 18
#: Encoded words kept by a task before it starts afresh.
KEPT_WORDS = 300_000
NO_PAIR = np.iinfo(np.int64).max


def read_model(folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceVocabulary(dict):
    """Word -> (ids as text, number of ids, decoded text), filled by ``learn``."""

    def __init__(self, model: bytes):
        super().__init__()
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = m.get_piece_size()
        plain = [i for i in range(n) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("a piece reaches over a word's end; words can't be encoded on their own")
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.bytes_of.update({i: bytes([b]) for b, i in enumerate(self.byte_ids)})
        # characters that only occur inside pieces take part in merges, too
        self.symbol = dict(self.ids)
        for c in {c for p in self.ids for c in p} - self.ids.keys():
            self.symbol[c] = n + len(self.symbol)
        self.char_of = {i: c for c, i in self.symbol.items() if len(c) == 1}
        scores = {p: m.get_score(i) for p, i in self.ids.items()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted((self.symbol[p[:k]] << 32 | self.symbol[p[k:]], order[scores[p]], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.symbol and p[k:] in self.symbol)
        self.pair, self.rank, self.merged = (np.array(x, np.int64) for x in zip(*pairs))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the table of pairs, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where((self.pair[at] == pair) & (left >= 0) & (right >= 0), at, -1)

    def together(self, sym: np.ndarray, word: np.ndarray, pair: np.ndarray, hit: np.ndarray) -> np.ndarray:
        """Those of the places ``hit``, where pairs of their word's best rank start, that can merge in one round.

        Of overlapping pairs every other one merges.  A word's merges end with the
        first that makes a new pair of as good a rank, which has to come before the others."""
        if not len(hit):
            return hit
        fresh = np.flatnonzero(np.append(True, np.diff(hit) != 1))
        hit = hit[(np.arange(len(hit)) - np.repeat(fresh, np.diff(np.append(fresh, len(hit))))) % 2 == 0]
        merged, rank = self.merged[pair[hit]], self.rank[pair[hit]]
        after, before = np.minimum(hit + 2, len(sym) - 1), np.maximum(hit - 1, 0)
        right = np.where((after == hit + 2) & (word[after] == word[hit]), sym[after], -1)
        left = np.where((before < hit) & (word[before] == word[hit]), sym[before], -1)
        next_to = np.flatnonzero((np.diff(hit) == 2) & (word[hit[1:]] == word[hit[:-1]])) + 1
        left[next_to] = merged[next_to - 1]
        urgent = np.zeros(len(hit), bool)
        for made in (self.look_up(left, merged), self.look_up(merged, right)):
            urgent |= (made >= 0) & (self.rank[made] <= rank)
        if not urgent.any():
            return hit
        earlier = np.cumsum(urgent) - urgent
        start = np.flatnonzero(np.append(True, np.diff(word[hit]) != 0))
        return hit[earlier == np.repeat(earlier[start], np.diff(np.append(start, len(hit))))]

    def merge_flat(self, words: list[str]) -> list[list[int]]:
        """Symbols of every word after all merges; a character that no piece
        has is the negative of its code point."""
        out: list[list[int]] = [[]] * len(words)
        text = "".join(words)
        code, at = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        sym = np.array([self.symbol.get(chr(c), -int(c)) for c in code], np.int64)[at]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.append(word[1:] != word[:-1], True)
        pair = np.where(last, -1, self.look_up(sym, np.append(sym[1:], -1)))
        while len(sym):
            key = np.where(pair < 0, NO_PAIR, self.rank[pair] * len(sym) + np.arange(len(sym)))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(key, first)
            done = best == NO_PAIR
            size = np.diff(np.append(first, len(sym)))
            hit = self.together(sym, word, pair, np.flatnonzero((pair >= 0) & (key // len(sym) == np.repeat(best // len(sym), size))))
            sym[hit] = self.merged[pair[hit]]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            if done.any():
                over = np.repeat(done, size)
                ended, ends = sym[over].tolist(), np.cumsum(size[done]).tolist()
                for w, a, b in zip(word[first[done]].tolist(), [0, *ends], ends):
                    out[w] = ended[a:b]
                keep &= ~over
            place = np.cumsum(keep) - 1
            sym, word, pair = sym[keep], word[keep], pair[keep]
            now = place[hit]
            for i in (now, now[now > 0] - 1):  # pairs that start at or end with a merged symbol
                if len(i):
                    j = np.minimum(i + 1, len(sym) - 1)
                    pair[i] = np.where((word[i] == word[j]) & (i < j), self.look_up(sym[i], sym[j]), -1)
        return out

    def finish(self, symbols: list[int]) -> list[int]:
        """Ids, with characters that are no piece written as their bytes."""
        out = []
        for s in symbols:
            if s in self.bytes_of:
                out.append(s)
            else:
                char = chr(-s) if s <= 0 else self.char_of[s]
                out += [self.byte_ids[b] for b in char.encode()]
        return out

    def decode_word(self, ids: list[int]) -> str:
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = list(words)
        part, size = [], 0
        for n, word in enumerate(new, 1):
            part.append(word)
            size += len(word)
            if size >= FLAT_CHARS or n == len(new):
                for w, s in zip(part, self.merge_flat(part)):
                    self.keep(w, s)
                part, size = [], 0

    def keep(self, word: str, symbols: list[int]) -> None:
        ids = self.finish(symbols)
        self[word] = (",".join(map(str, ids)), len(ids), self.decode_word(ids))


WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


def split_words(text: str) -> list[str]:
    """Parts that no piece reaches across: spaces and what follows them."""
    return WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode_batch(texts: list[str], vocabulary: PieceVocabulary) -> Iterator[tuple[str, int, str]]:
    """(comma-joined ids, number of ids, decoded text) of every text."""
    part: list[list[str]] = []
    size = 0
    for text in texts:
        part.append(split_words(text))
        size += len(part[-1])
        if size > KEPT_WORDS // 2:
            yield from _encode(part, vocabulary)
            part, size = [], 0
    yield from _encode(part, vocabulary)


def _encode(texts: list[list[str]], vocabulary: PieceVocabulary) -> Iterator[tuple[str, int, str]]:
    vocabulary.learn(set().union(*texts))
    for words in texts:
        if not words:
            yield "", 0, ""
            continue
        ids, sizes, decoded = zip(*map(vocabulary.__getitem__, words))
        yield ",".join(ids), sum(sizes), "".join(decoded)[1:]


def encoded(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Struct of ``ids`` (array) and ``decoded`` text of a text column; NULL counts as empty."""
    model = read_model(tokenizer_dir)

    @F.pandas_udf("ids array<int>, decoded string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = PieceVocabulary(model)
        for texts in batches:
            rows = encode_batch([t or "" for t in texts], vocabulary)
            yield pd.DataFrame([([int(i) for i in ids.split(",") if i], decoded) for ids, _, decoded in rows], columns=["ids", "decoded"])
    return of(text)


def encoded_digests(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Struct of the number of ids, the SHA-256 of the comma-joined ids and that of the decoded text."""
    model = read_model(tokenizer_dir)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = PieceVocabulary(model)
        for texts in batches:
            rows = encode_batch([t or "" for t in texts], vocabulary)
            yield pd.DataFrame([(n, digest(ids), digest(decoded)) for ids, n, decoded in rows],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return of(text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the piece ids of every document and of the text decoded from them."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", encoded_digests(F.col("text")).alias("e")).select("doc_id", "e.*")
