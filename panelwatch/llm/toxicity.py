"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are alike when they share subsequences of three characters, with gaps
allowed at a discount, so an insult is recognised with characters inserted or
left out.  The kernel is approximated on landmark words; a linear machine over
the landmarks then amounts to one weight per subsequence, which makes scoring a
table lookup along the text.  A text is judged by how many of its words fall on
the toxic side, in total and relative to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import id_remainder, read_table, training_rows

#: Labelled texts the model is fitted on, at most.
TRAINING_DOCS = 5000
LANDMARKS = 128
DISCOUNT = 0.6
#: Distances of the second and third character from the first.
STEPS = [(a, b) for b in range(2, 6) for a in range(1, b)]
#: Characters of a text scored at a time.
BLOCK = 1 << 18
#: Harmless words the machine starts from.
NEGATIVE_WORDS = 8000
#: Logarithm of the odds against chance from which a word is telling.
LEAST_SURPRISE = 9.0

#: Codes of bytes: 0 white space, letters in either case, 27 a word's start, then digits, signs and parts of other letters.
CODES = 64
CODE = np.full(256, 29, np.int32)
CODE[np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)] = 0
for _n in range(26):
    CODE[[65 + _n, 97 + _n]] = _n + 1
CODE[48:58] = 28
CODE[128:] = 30 + np.arange(128) % 32
START = 27
JUDGED = 6
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def _coded(text: bytes) -> np.ndarray:
    """Codes of a text, each word led by a mark in the place of white space."""
    code = np.concatenate([[0], CODE[np.frombuffer(text, np.uint8)], [0] * 6]).astype(np.int32)
    code[:-1][(code[:-1] == 0) & (code[1:] > 0)] = START
    return code


def _subsequences(code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of distances: the first positions of subsequences inside a
    word, their numbers and their weight."""
    word = np.cumsum((code == START) | (code == 0))
    n = len(code) - 6
    first, inside = code[:n] * CODES ** 2, {b: word[:n] == word[b:n + b] for b in range(2, 6)}
    for a, b in STEPS:
        at = np.flatnonzero(inside[b])
        yield at, first[at] + code[at + a] * CODES + code[at + b], DISCOUNT ** (b - 2)


def _scale(length: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word with ``length`` characters, its start mark
    included, were all its subsequences different.  Words under five letters
    count as that long, so that a mere beginning of an insult is not one."""
    length = np.maximum(length, 6)
    total = sum(np.maximum(length - b, 0) * DISCOUNT ** (2 * (b - 2)) for _, b in STEPS)
    return np.sqrt(total)


def word_values(text: bytes, table: np.ndarray) -> np.ndarray:
    """For every word of a text, the weights of its subsequences in ``table``
    (one or more columns), added up and scaled to the word's length."""
    code = _coded(text)
    starts = np.flatnonzero(code == START)
    if not len(starts):
        return np.zeros((0, *table.shape[1:]), np.float32)
    total = np.zeros((len(code), *table.shape[1:]), np.float32)
    for at, number, weight in _subsequences(code):
        total[at] += weight * table[number]
    ends = np.flatnonzero((code == 0) | (code == START))
    length = ends[np.searchsorted(ends, starts, side="right")] - starts
    return np.add.reduceat(total, starts) / _scale(length).reshape(-1, *[1] * (total.ndim - 1))


def landmark_table(words: list[bytes]) -> np.ndarray:
    """(subsequences, words): the scaled feature vector of each word."""
    table = np.zeros((CODES ** 3, len(words)), np.float32)
    for i, w in enumerate(words):
        for _, number, weight in _subsequences(_coded(w)):
            np.add.at(table[:, i], number, weight)
        table[:, i] /= _scale(np.array([len(w) + 1]))
    return table


def spread_landmarks(words: list[bytes], n: int) -> list[bytes]:
    """Up to ``n`` words that the others resemble: in turn the one that those chosen so far explain least."""
    kernel = np.hstack([word_values(b" ".join(words), landmark_table(words[i:i + 100])) for i in range(0, len(words), 100)]).astype(float)
    left, basis, chosen = kernel.diagonal().copy(), np.zeros((len(words), 0)), []
    while len(chosen) < min(n, len(words)) and left.max() > 0.05:
        i = int(left.argmax())
        column = (kernel[:, i] - basis @ basis[i]) / np.sqrt(left[i])
        basis, left = np.column_stack([basis, column]), left - column ** 2
        left[i] = 0
        chosen.append(words[i])
    return chosen


def support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4, rounds: int = 30) -> np.ndarray:
    """Weights and bias with least squared hinge loss, by Newton's method on the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w, rows = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(rounds):
        xs = x[rows] * weight[rows, None]
        w = np.linalg.solve(x[rows].T @ xs + ridge * weight.sum() * np.eye(len(w)), xs.T @ y[rows])
        inside = y * (x @ w) < 1
        if (inside == rows).all():
            break
        rows = inside
    return w


@dataclass
class ToxicityModel:
    """``table`` has a weight for each subsequence, ``bias`` moves the margin;
    ``judge`` weighs what a text's toxic words amount to."""
    table: np.ndarray
    bias: float
    judge: np.ndarray

    def evidence(self, text: bytes) -> np.ndarray:
        """Features of a text: its different toxic words, one by one and on a
        logarithmic scale, and their share of all words."""
        hits, words = np.zeros(0), 0
        for part in blocks(text):
            margin = word_values(part, self.table) + self.bias
            hits = np.union1d(hits, margin[margin > 0].round(5))  # a repeated word has the same margin
            words += len(margin)
        n = float(np.minimum(3 * hits, 1).sum())
        return np.array([min(n, 1), min(max(n - 1, 0), 1), min(max(n - 2, 0), 1), np.log1p(n), np.sqrt(n / max(words, 1)), 1.0])

    def score(self, text: bytes) -> float:
        return float(0.5 + 0.5 * np.tanh(0.5 * self.evidence(text) @ self.judge))


def blocks(text: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size, cut at white space; only a longer word is cut."""
    while len(text) > BLOCK:
        cut = max(text.rfind(b" ", 0, BLOCK), text.rfind(b"\n", 0, BLOCK)) + 1 or BLOCK
        yield text[:cut]
        text = text[cut:]
    yield text


def telling_words(texts: list[str], toxic: list[int]) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Words that mark toxic sentences, other words, and how often the latter occur.

    Every sentence has the label of its text; a repeated one counts once.  A
    word is telling when it stands in toxic sentences more often than chance
    (the likelihood ratio of its own share of toxic sentences to the overall one) allows."""
    labels: dict[str, int] = {}
    for text, label in zip(texts, toxic):
        for sentence in SENTENCE.split(text.lower()):
            labels[sentence] = max(label, labels.get(sentence, 0))
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for sentence, label in labels.items():
        seen[label].update({w.strip(".,;:!?\"'()") for w in sentence.split()})
    usual = (sum(labels.values()) + 1) / (len(labels) + 2)

    def surprise(word: str) -> float:
        a, b = seen[1][word], seen[0][word]
        own = a / (a + b)
        if own <= usual:
            return 0.0
        return a * np.log(own / usual) + (b * np.log((1 - own) / (1 - usual)) if b else 0.0)
    telling = {w for w in seen[1] if w and surprise(w) > LEAST_SURPRISE}
    others = [(w, n) for w, n in seen[0].most_common() if w and w not in telling]
    return [w.encode() for w in sorted(telling)], [w.encode() for w, _ in others], np.array([n for _, n in others], float)


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Landmarks and machine from the words of labelled sentences, then the judge of whole texts."""
    telling, others, often = telling_words(texts, toxic)
    if not telling or not others:
        return ToxicityModel(np.zeros(CODES ** 3, np.float32), -1.0, np.array([0.0, 0, 0, 0, 0, -2]))
    marks = spread_landmarks(telling[:1000], LANDMARKS // 2) + spread_landmarks(others[:300], LANDMARKS // 6)
    against = np.arange(min(len(others), NEGATIVE_WORDS))  # the most frequent words, then those mistaken for insults
    for _ in range(3):
        features = landmark_table(marks)
        values, vectors = np.linalg.eigh(word_values(b" ".join(marks), features).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        words = telling + [others[i] for i in against]
        x = np.concatenate([word_values(b" ".join(words[i:i + 2000]), features) for i in range(0, len(words), 2000)]) @ root
        y = np.concatenate([np.ones(len(telling)), -np.ones(len(against))])
        rare = np.sqrt(often[against])
        w = support_vector_machine(x, y, np.concatenate([np.full(len(telling), 0.3 / len(telling)), 0.7 * rare / rare.sum()]))
        model = ToxicityModel((features @ (root @ w[:-1])).astype(np.float32), float(w[-1]), np.zeros(JUDGED))
        mistaken = np.argsort(-word_values(b" ".join(others), model.table))[:NEGATIVE_WORDS // 4]
        against = np.union1d(against, mistaken)
        marks += [w for w in spread_landmarks([others[i] for i in mistaken[:400]], LANDMARKS // 6) if w not in marks]
    found = np.array([model.evidence(t.encode()) for t in texts])
    answer = np.array(toxic, float)
    counts = np.where(answer == 1, np.sqrt((len(answer) - answer.sum()) / max(answer.sum(), 1)), 1.0)  # toxic texts are rare
    for _ in range(25):  # logistic regression by Newton's method
        p = 0.5 + 0.5 * np.tanh(0.5 * found @ model.judge)
        pull = found.T @ (counts * (answer - p)) - 0.05 * model.judge
        model.judge = model.judge + np.linalg.solve((found * (counts * p * (1 - p))[:, None]).T @ found + 0.05 * np.eye(JUDGED), pull)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most ``rows`` texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, toxic)."""
    known = training_rows(docs.where("text IS NOT NULL"), rows, text="text", labels=labels.where("toxic IN (0, 1)"))
    sample = sorted((r.text, r.toxic) for r in known.collect())
    return fit([t for t, _ in sample], [y for _, y in sample])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; NULL counts as the empty text."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or b"") for t in texts], dtype="float64")
    return of.asNondeterministic()(text.cast("binary"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training.
    A NULL text counts as empty, repeated rows are scored alike, and an empty table gives no rows."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(docs.where(~held_out).select("doc_id", "text"), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
