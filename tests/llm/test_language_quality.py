"""Language and quality models on made-up texts, and their odd rows."""

from __future__ import annotations

import numpy as np

from panelwatch.llm import language, quality, tables

SOUNDS = {"aa": ["ba", "lo", "mu"], "bb": ["sch", "krz", "ung"], "cc": ["éa", "ñi", "où"]}


def made_up_text(rng, name):
    return " ".join("".join(rng.choice(SOUNDS[name], rng.integers(1, 5))) for _ in range(rng.integers(5, 60)))


def test_gradients_match_differences():
    model = language.ByteLanguageModel.fresh(["a", "b"], hidden=3, seed=1)
    for w in ("inputs", "state", "out"):
        setattr(model, w, getattr(model, w).astype(np.float64))
    rng = np.random.default_rng(0)
    rows, labels = rng.integers(97, 100, (4, 7)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, grads = model.gradients(rows, labels)
    for w, g in zip((model.inputs, model.state, model.out), grads):
        for i in [np.unravel_index(k, w.shape) for k in np.argsort(-np.abs(g).ravel())[:4]]:
            w[i] += 1e-2
            up = model.gradients(rows, labels)[0]
            w[i] -= 2e-2
            down = model.gradients(rows, labels)[0]
            w[i] += 1e-2
            assert abs((up - down) / 2e-2 - g[i]) < 1e-3 + 0.02 * abs(g[i])


def test_languages(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [(i, made_up_text(rng, n), n) for i, n in enumerate(rng.choice(list(SOUNDS), 400).tolist())]
    odd = [(9000, None, "aa"), (9001, "", "aa"), (9002, "12 % 34", "aa"), (9003, "balo " * 50000, None), (None, "krz ung", "bb")]
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = language.document_languages(spark, str(tmp_path)).toPandas()
    truth = {i: n for i, _, n in rows}
    held = got[got.held_out & (got.doc_id < 9000)]
    assert len(held) and (held.lang_pred == held.doc_id.map(truth)).mean() > 0.98
    assert got.score.between(0, 1).all() and len(got) == len(rows) + len(odd)
    assert got.set_index("doc_id").lang_pred.reindex([9000, 9001, 9002, 9003]).tolist() == ["und", "und", "und", "aa"]
    model = language.fit([], [])
    docs = spark.createDataFrame(odd, "doc_id long, text string, guess string")
    assert language.keep_known_languages(docs, model).count() == 0


def test_ordered_grades(spark):
    rng = np.random.default_rng(0)
    texts, grades = [], []
    for g in rng.integers(0, 4, 900).tolist():  # the better the grade, the fewer words end in signs
        words = [w + "#%" * (rng.random() > g / 3) for w in made_up_text(rng, "aa").split()]
        texts.append(" ".join(words))
        grades.append(float(g))
    model = quality.fit([t.encode() for t in texts[:700]], grades[:700])
    assert (np.diff(model.thresholds) > 0).all() and model.grades == [0, 1, 2, 3]
    expected = model.reached([t.encode() for t in texts[700:]]).sum(1)
    assert np.abs(expected - grades[700:]).mean() < 0.5
    docs = spark.createDataFrame([(1, texts[grades.index(3)], "x"), (1, texts[grades.index(0)], "x"), (2, None, "x"), (3, "", "x"),
                                  (None, "balo " * 50000, None)], "doc_id long, text string, graded string")
    assert quality.keep_good(docs, model, 2).columns == docs.columns
    assert texts[grades.index(0)] not in [r.text for r in quality.keep_good(docs, model, 2).collect()]
    assert quality.keep_good(docs, quality.fit([], []), 0).count() == docs.count()


def test_likelihood_gradient_leads_to_its_maximum():
    """Fitted thresholds of texts without features are the logits of the grades' shares."""
    grades = [0.0] * 20 + [1.0] * 50 + [2.0] * 30
    model = quality.fit([b""] * 100, grades, steps=3000, rate=0.02, decay=0)
    reached = model.reached([b""])[0]
    assert np.allclose(reached, [0.8, 0.3], atol=0.01)


def test_training_ids_are_chosen_without_texts(spark, monkeypatch):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat(string(id), 20) AS text")
    labels = spark.range(0, 5000, 2).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    monkeypatch.setattr(tables, "TRAINING_BYTES", 3000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sample = quality.rated_documents(docs, labels, 200)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        rows = sample.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not shuffled
    assert 10 < len(rows) and sum(len(r.text) for r in rows) <= 3000 and all(r.doc_id % 2 == 0 for r in rows)


def test_ratings_from_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0, 1), (1, 1, 1), (2, 1, 0), (3, None, 0), (4, 1, 0), (4, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = quality.rated_documents(docs, labels)
    assert sorted((r.doc_id, r.grade) for r in got.collect()) == [(0, 0), (1, 1), (2, 2), (4, 0)]
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert quality.document_quality(spark, str(tmp_path)).count() == 0
