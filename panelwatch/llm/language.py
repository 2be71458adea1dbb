"""Language identification by a recurrent network over bytes.

Two gated recurrent layers read a window of bytes forwards and backwards; every
position is labelled from both states, and a document's language is the one
with the highest mean probability over all its positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import free_name, id_remainder, read_table, training_rows

UNKNOWN = "und"
WINDOW = 64
HIDDEN = 8
#: Bounds of the training sample: documents, and windows of each.
TRAINING_DOCS, DOC_WINDOWS = 2500, 2
#: Windows labelled at a time.
BLOCK = 2048
LETTER = re.compile(r"[^\W\d_]")


def windows(text: bytes, size: int = WINDOW) -> np.ndarray:
    """The bytes of a text in rows of ``size``; the last row is filled up with 0."""
    row = np.frombuffer(text.lower(), np.uint8)
    return np.append(row, np.zeros(-len(row) % size, np.uint8)).reshape(-1, size)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteLanguageModel:
    """Weights of both directions; arrays keep the windows on the last axis.

    ``inputs`` (2, 3h, 256) is what a byte adds to the reset gate, the update
    gate and the new state, ``state`` (2, 3h, h) what the last state adds,
    ``out`` (classes, 2h + 1) turns both states into labels."""
    languages: list[str]
    inputs: np.ndarray
    state: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> ByteLanguageModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(languages, draw(2, 3 * hidden, 256, scale=0.3), draw(2, 3 * hidden, hidden, scale=0.3),
                   draw(len(languages), 2 * hidden + 1, scale=0.1))

    def states(self, columns: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (positions, 2, h, windows) after every byte; the second
        direction comes from the end.  ``columns`` is (positions, windows)."""
        steps, n = columns.shape
        h = self.state.shape[2]
        s = np.zeros((2, h, n), np.float32)
        found = np.empty((steps, 2, h, n), np.float32)
        x = np.empty((2, 3 * h, n), np.float32)
        for t in range(steps):
            for way, column in enumerate((columns[t], columns[-1 - t])):
                np.take(self.inputs[way], column, axis=1, out=x[way], mode="clip")
            u = np.matmul(self.state, s)
            gates = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
            new = np.tanh(x[:, 2 * h:] + gates[:, :h] * u[:, 2 * h:])
            if keep is not None:
                keep.append((s, gates, new, u[:, 2 * h:]))
            s = new + gates[:, h:] * (s - new)
            found[t, 0], found[-1 - t, 1] = s
        return found

    def position_probabilities(self, states: np.ndarray) -> np.ndarray:
        """(positions, classes, windows)."""
        steps, _, h, n = states.shape
        z = np.matmul(self.out[:, :-1], states.reshape(steps, 2 * h, n)) + self.out[:, -1:]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross entropy over all positions, and its gradients back through time."""
        columns = np.ascontiguousarray(rows.T, np.intp)
        (steps, n), h, trail = columns.shape, self.state.shape[2], []
        states = self.states(columns, trail)
        p = self.position_probabilities(states)
        real = (columns > 0).astype(np.float32) / max(1, np.count_nonzero(columns))
        right = p[:, labels, np.arange(n)]
        loss = float(-(np.log(right + 1e-9) * real).sum())
        p[:, labels, np.arange(n)] -= 1
        dz = p * real[:, None]
        flat = states.reshape(steps, 2 * h, n)
        d_out = np.concatenate([np.matmul(dz, flat.transpose(0, 2, 1)).sum(0), dz.sum((0, 2))[:, None]], 1)
        d_states = np.matmul(self.out[:, :-1].T, dz).reshape(states.shape)
        d_state = np.zeros_like(self.state)
        dx = np.empty((2, 3 * h, steps, n), np.float32)
        ds = np.zeros((2, h, n), np.float32)
        for t in reversed(range(steps)):
            s, gates, new, u = trail[t]
            r, z = gates[:, :h], gates[:, h:]
            ds = ds + np.stack([d_states[t, 0], d_states[-1 - t, 1]])
            d_new = ds * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([d_new * u, ds * (s - new)], 1) * gates * (1 - gates)
            du = np.concatenate([d_gates, d_new * r], 1)
            d_state += np.matmul(du, s.transpose(0, 2, 1))
            dx[0, :, t] = np.concatenate([d_gates[0], d_new[0]])
            dx[1, :, -1 - t] = np.concatenate([d_gates[1], d_new[1]])
            ds = ds * z + np.matmul(self.state.transpose(0, 2, 1), du)
        at = columns.ravel()
        d_inputs = np.array([[np.bincount(at, gate.ravel(), 256) for gate in way] for way in dx], np.float32)
        return loss, [d_inputs, d_state, d_out]

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of every text."""
        total = np.zeros((len(texts), len(self.languages)))
        part, owner, size = [], [], 0
        for i, text in enumerate(texts):
            rows = windows(text)
            for a in range(0, len(rows), BLOCK):
                part.append(rows[a:a + BLOCK])
                owner.append(np.full(len(part[-1]), i))
                size += len(part[-1])
                if size >= BLOCK:
                    self._add(part, owner, total)
                    part, owner, size = [], [], 0
        if size:
            self._add(part, owner, total)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)

    def _add(self, part: list, owner: list, total: np.ndarray) -> None:
        columns = np.ascontiguousarray(np.concatenate(part).T, np.intp)
        p = np.einsum("tcn,tn->nc", self.position_probabilities(self.states(columns)), (columns > 0).astype(np.float32))
        owner = np.concatenate(owner)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        total[owner[first]] += np.add.reduceat(p, first)


def fit(texts: list[bytes], labels: list[str], epochs: int = 8, batch: int = 128, rate: float = 0.02,
        seed: int = 0) -> ByteLanguageModel:
    """A model of the languages in ``labels``, trained on windows of the texts by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = ByteLanguageModel.fresh(languages, seed=seed)
    rows, answers = [np.zeros((0, WINDOW), np.uint8)], []
    for text, label in zip(texts, labels):
        all_rows = windows(text)
        chosen = rng.permutation(len(all_rows))[:DOC_WINDOWS]
        rows.append(all_rows[chosen])
        answers += [languages.index(label)] * len(chosen)
    rows, answers = np.concatenate(rows), np.array(answers, int)
    weights = [model.inputs, model.state, model.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step, steps = 0, max(1, epochs * -(-len(rows) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            _, grads = model.gradients(rows[at], answers[at])
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                pace = rate * (1 - 0.9 * step / steps)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, rows: int = TRAINING_DOCS) -> ByteLanguageModel:
    """Fit on at most ``rows`` documents that have a text and a language."""
    named = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sample = sorted((r.lang, r.text) for r in training_rows(named, rows, text="text").collect())
    return fit([t.encode() for _, t in sample], [lang for lang, _ in sample])


def predicted(text: Column, model: ByteLanguageModel) -> Column:
    """Struct of the most likely language of a text and its probability.  A text
    without letters (or NULL) is ``und`` with probability 0."""
    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spoken = [bool(t) and LETTER.search(t) is not None for t in texts]
            if not model.languages:
                spoken = [False] * len(texts)
            p = model.document_probabilities([t.encode() if s else b"" for t, s in zip(texts, spoken)])
            best = p.argmax(1) if model.languages else np.zeros(len(texts), int)
            yield pd.DataFrame({"lang": [model.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)],
                                "score": [min(1.0, float(p[i, b])) if s else 0.0 for i, (b, s) in enumerate(zip(best, spoken))]})
    return of.asNondeterministic()(text)


def keep_known_languages(docs: DataFrame, model: ByteLanguageModel, least: float = 0.4) -> DataFrame:
    """Rows of ``docs`` whose text is in a language of the model with a
    probability of ``least`` or more."""
    guess = free_name(docs, "guess")
    return docs.withColumn(guess, predicted(F.col("text"), model)).where(F.col(guess)["score"] >= least).drop(guess)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
