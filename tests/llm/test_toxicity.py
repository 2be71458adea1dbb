"""Toxicity on made-up sentences: held-out accuracy, and insults with characters inserted or doubled."""

from __future__ import annotations

import numpy as np

from panelwatch.llm import toxicity

INSULTS = ["blockhead", "numbskull", "dimwit", "nitwit"]
SOUNDS = ["ka", "lo", "mi", "ten", "ru", "sal", "ver", "di", "on", "pa"]


def made_up_texts(n, seed):
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(SOUNDS, rng.integers(1, 4)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.integers(8, 60))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(int(rng.integers(0, len(words))), str(rng.choice(INSULTS)))
        texts.append(" ".join(words) + ".")
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_held_out_texts_and_altered_insults(spark, tmp_path):
    texts, labels = made_up_texts(600, 1)
    rows = [(i, t) for i, t in enumerate(texts)] + [(9001, None), (9002, ""), (9003, "kalo " * 100000), (None, "kalo")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(i, y, "x") for i, y in enumerate(labels)] + [(0, None, "x"), (None, 1, "x"), (9001, 1, "x")]
    spark.createDataFrame(marks, "doc_id long, toxic int, score string").write.parquet(str(tmp_path / "labels.parquet"))
    got = toxicity.document_toxicity(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    held = got[got.held_out & (got.doc_id < 9000)]
    assert (held.predicted == [labels[int(i)] for i in held.doc_id]).mean() > 0.97
    assert got[got.doc_id >= 9000].predicted.sum() == 0

    model = toxicity.fit(texts, labels)
    margin = lambda w: float(toxicity.word_values(w.encode(), model.table)[0]) + model.bias
    assert all(margin(w) > 0 for w in ("blockhead", "block.head", "numbbskull", "Dimmwit"))
    assert all(margin(w) < 0 for w in ("kalomi", "verdi", "tensal", "on"))


def test_nothing_to_learn(spark):
    assert toxicity.fit([], []).score(b"anything") < 0.5
    assert toxicity.fit(["all fine"], [0]).score(b"") < 0.5
