"""Main text of pages whose layout the model has not seen.  All pages are made up for the tests."""

from __future__ import annotations

from itertools import product
from time import perf_counter

import numpy as np

from panelwatch.llm import pages

LONG = "A longer passage of the story, with commas, and with enough words to look like running text."


def test_blocks():
    html = """<!doctype html><title>no</title><style>p{}</style><body><p>One &amp; two<br>three <b>four</b>
      <p>five<script>var t="</p>no";</script> six<ul><li>a<li>b</ul><!-- no --><div>7 &lt; 8"""
    assert [b.text for b in pages.page_blocks(html)] == ["One & two three four", "five six", "a", "b", "7 < 8"]
    assert pages.page_blocks(None) == pages.page_blocks("") == []


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>no</title><script>no</script><noscript><p>no</p></noscript><link href=x>"
    for start in ("<body>", "</head><body>", "", "<body class=x><header></header>"):
        assert [b.text for b in pages.page_blocks(f"{head}{start}<p>One<p>two")] == ["One", "two"], start
    assert [b.text for b in pages.page_blocks(f"{head} Plain <b>text</b>")] == ["Plain text"]


def test_formulas_are_text():
    html = """<p>So <math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mfrac><mi>a</mi><mi>b</mi></mfrac></mrow>
      <annotation encoding="application/x-tex">x^2</annotation></semantics></math> holds.</p>"""
    assert [b.text for b in pages.page_blocks(html)] == ["So x2=ab holds."]


def test_unseen_layout():
    model = pages.fit(pages.examples([]))
    html = f"""<html><body><div class="header-wrap"><nav><ul><li><a href=/>Home</a></li><li><a href=/x>News</a></li></ul></nav></div>
      <div class="cookie-bar"><p>We use cookies. {LONG}</p></div>
      <main><article class="post"><h1>The headline</h1><p>{LONG}</p><p>Short.</p><p>{LONG} Caf&eacute;</p></article>
      <section class="comments"><div class="comment"><p>{LONG}</p></div></section></main>
      <aside class="sidebar"><p>{LONG}</p></aside><footer><p>&copy; 2020 Someone</p></footer></body></html>"""
    assert model.main_text(html) == f"The headline\n{LONG}\nShort.\n{LONG} Café"


def test_best_labels_match_all_labellings():
    rng = np.random.default_rng(0)
    blocks = pages.page_blocks("<nav><a>x y</a></nav>" + "<p>some words here.</p><div>© z</div>" * 3)
    names = [pages.describe(b, i == 0, i == len(blocks) - 1) for i, b in enumerate(blocks)]
    for _ in range(20):
        model = pages.BlockModel({f: float(rng.normal()) for fs in names for f in fs}, rng.normal(size=(2, 2)))
        def total(labels):
            return sum(sum(model.weights[f] for f in fs) for fs, y in zip(names, labels) if y) + \
                sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))
        assert model.is_main(blocks) == [bool(y) for y in max(product((0, 1), repeat=len(blocks)), key=total)]


def test_deep_nesting_takes_linear_time():
    model = pages.fit(pages.examples([]))
    started = perf_counter()
    html = "".join(f"<div class=n{chr(97 + i % 26) * (i // 26 + 1)}>{i}</span>" for i in range(20000))
    assert len(pages.page_blocks(html)) == 20000 and isinstance(model.main_text(html), str)
    assert perf_counter() - started < 20


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert pages.page_texts(spark, str(tmp_path)).count() == 0


def test_query_on_odd_rows(spark, tmp_path):
    page = f"<nav><a>Home</a></nav><article><h1>Head</h1><p>{LONG}</p></article><footer>© x</footer>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", None), (None, "u", page * 300, "x"), (4, "u", "<<<>>&#;</", "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    got = pages.page_texts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert [r.text for r in got if r.page_id == 1] == [f"Head\n{LONG}"] * 2
    assert [r.text for r in got if r.page_id in (2, 3)] == ["", ""]
