"""Text quality by ordinal regression on graded ratings.

One weight per hashed text feature gives a document's score; ordered
thresholds cut the scores into grades.  The model yields the expected grade and
the probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import free_name, read_table, training_rows

#: Rated documents the model is fitted on, at most.
TRAINING_DOCS = 4000
WORD_BUCKETS = 1 << 16
#: Kinds of bytes; runs of three kinds describe a text's look.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t",
         ".", ",;:", "!?", "'\"`", "()[]{}", "|", "#*~", "$%&@", "<>/\\=+-_^")
KIND = np.full(256, len(KINDS))
for _n, _chars in enumerate(KINDS):
    KIND[np.frombuffer(_chars.encode(), np.uint8)] = _n
REPEATS = WORD_BUCKETS + 16 ** 3
FEATURES = REPEATS + 1


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: its different words, hashed;
    how often each run of three kinds of bytes occurs; and the share of words
    that repeat the one before.  An empty text has none."""
    words = text.lower().split()
    hashed = np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS)
    kind = KIND[np.frombuffer(text, np.uint8)]
    looks = np.bincount(kind[:-2] * 256 + kind[1:-1] * 16 + kind[2:], minlength=16 ** 3) if len(kind) > 2 else np.zeros(0)
    seen = np.flatnonzero(looks)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    return (np.concatenate([hashed, WORD_BUCKETS + seen, [REPEATS]]),
            np.concatenate([np.full(len(hashed), max(1, len(hashed)) ** -0.5), np.sqrt(looks[seen] / max(1, len(kind) - 2)), [repeats]]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class OrdinalModel:
    """``grades`` in ascending order; a text reaches grade k + 1 when its score
    passes ``thresholds[k]``, up to logistic noise."""
    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, texts: list[bytes]) -> np.ndarray:
        """(texts, grades - 1): probability of each grade above the lowest, or a better one."""
        scores = [float(self.weights[i] @ x) for i, x in map(features, texts)]
        return _sigmoid(np.array(scores)[:, None] - self.thresholds[None])


def fit(texts: list[bytes], ratings: list[float], steps: int = 150, rate: float = 0.1, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by Adam; the thresholds stay ordered because only
    their distances are free."""
    grades = sorted(set(ratings))
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(FEATURES), np.zeros(0))
    y = np.searchsorted(grades, ratings)
    index, value = zip(*map(features, texts))
    row = np.repeat(np.arange(len(texts)), [len(i) for i in index])
    index, value = np.concatenate(index), np.concatenate(value)
    w, cuts = np.zeros(FEATURES), np.zeros(len(grades) - 1)  # first threshold, then logarithms of the distances
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (w, cuts)]
    place = lambda: np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
    each = np.arange(len(texts))
    for step in range(1, steps + 1):
        score = np.bincount(row, w[index] * value, len(texts))
        upto = _sigmoid(place()[None] - score[:, None])
        upto = np.hstack([np.zeros((len(texts), 1)), upto, np.ones((len(texts), 1))])
        slope = upto * (1 - upto)
        p = np.maximum(upto[each, y + 1] - upto[each, y], 1e-9)
        d_score = (slope[each, y + 1] - slope[each, y]) / p / len(texts)
        d_cut = np.zeros_like(upto)
        d_cut[each, y + 1] -= slope[each, y + 1] / p / len(texts)
        d_cut[each, y] += slope[each, y] / p / len(texts)
        after = np.cumsum(d_cut.sum(0)[1:-1][::-1])[::-1]
        grads = (np.bincount(index, d_score[row] * value, FEATURES) + decay * w,
                 after * np.concatenate([[1.0], np.exp(cuts[1:])]))
        for q, g, (m, v) in zip((w, cuts), grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(grades, w, place())


def train(rated: DataFrame) -> OrdinalModel:
    """Fit on all rows of ``rated`` (text, grade), a bounded sample as ``rated_documents`` gives it."""
    sample = sorted((r.text, float(r.grade)) for r in rated.collect())
    return fit([t.encode() for t, _ in sample], [g for _, g in sample])


def graded(text: Column, model: OrdinalModel, least: float) -> Column:
    """Struct of the expected grade of a text and the probability that it
    reaches grade ``least``.  NULL counts as the empty text."""
    steps, passed = np.diff(model.grades), int(np.searchsorted(model.grades, least))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            p = model.reached([t or b"" for t in texts])
            tail = p[:, passed - 1] if 0 < passed <= len(steps) else np.full(len(texts), float(passed == 0))
            yield pd.DataFrame({"expected_grade": (model.grades[0] if model.grades else np.nan) + p @ steps, "tail_probability": tail})
    return of.asNondeterministic()(text.cast("binary"))


def rated_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> DataFrame:
    """At most ``rows`` documents with a grade from their labels: 0 poor, 1 well made but
    toxic, 2 well made and clean.  Ids with contradicting labels get the lowest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2))
    grades = labels.select("doc_id", grade.alias("grade")).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    return training_rows(docs.where("text IS NOT NULL").select("doc_id", "text"), rows, text="text", labels=grades.where("grade IS NOT NULL"))


def keep_good(docs: DataFrame, model: OrdinalModel, grade: float = 1, least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that reach ``grade`` with a probability of ``least`` or more."""
    g = free_name(docs, "graded")
    return docs.withColumn(g, graded(F.col("text"), model, grade)).where(F.col(g)["tail_probability"] >= least).drop(g)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the probability that it is well made, and
    whether it is selected for that.  A NULL text counts as empty, repeated rows
    are scored alike, and an empty table gives no rows."""
    docs = read_table(spark, folder, "documents")
    model = train(rated_documents(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", graded(F.col("text"), model, 1).alias("g")) \
        .select("doc_id", "g.*", (F.col("g.tail_probability") >= 0.5).alias("selected"))
