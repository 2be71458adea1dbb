"""Main text of web pages by a conditional random field over their blocks.

A page becomes the sequence of its leaf blocks: runs of text between block
elements.  Each block is described by the elements around it, their class and
id words, and the look of its text; a linear-chain model labels the sequence as
main text or not, and the best labelling is found by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table, training_rows

#: Pages the model is trained on, at most.
TRAINING_PAGES = 300
#: Elements inside a block; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp "
                   "s samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover "
                   "mmultiscripts mprescripts none mtable mtr mlabeledtr mtd mstyle mpadded mphantom merror menclose mfenced "
                   "maction".split())
#: Inline elements that set their surroundings apart.
SPACING = frozenset("br mspace mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page; they don't end a block either.
SILENT = frozenset("script style head title template noscript iframe object svg select textarea button "
                   "annotation annotation-xml".split())
#: Elements that can stand in a head; any other ends it, where the end tag is left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements that a new one of the same group closes, where the end tag is left out.
CLOSES = {t: frozenset(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6".split())
NAME_WORD = re.compile(r"[a-z]+")
#: Elements that mark an article in a page's own markup, and those that are never part of it.
ARTICLE, ASIDE = (frozenset(f"under {t}" for t in g.split()) for g in ("article main", "nav header footer aside form dialog menu"))
#: Stands for the attribute that labels main text for training.
MARK = "data-main"
NOT_MAIN = re.compile(r"comment|share|related|newsletter|advert|promo|cookie|sidebar|\bads?\b|notice|footer|menu")


@dataclass(eq=False)
class Place:
    """An open element.  ``signs`` are the features it adds to those of the
    elements around it, so that blocks share what they have in common."""
    tag: str
    around: Place | None
    inner: str  # the innermost element that is not inline
    words: list[str]
    signs: list[str]


@dataclass
class Block:
    text: str
    place: Place | None
    linked: int
    marked: bool  # inside an element labelled for training

    def signs(self) -> set[str]:
        """What the elements around the block are and are called."""
        place, out = self.place, set()
        while place:
            out.update(place.signs)
            place = place.around
        return out


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Place] = []
        self.tags: Counter[str] = Counter()  # how often each element, and each of their names, is open
        self.names: Counter[str] = Counter()
        self.silent = self.linked = 0
        self.parts: list[str] = []
        self.found: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.open[-1] if self.open else None, self.linked, self.names[MARK] > 0))
        self.parts, self.linked = [], 0

    def close_to(self, at: int) -> None:
        for place in self.open[at:]:
            self.silent -= place.tag in SILENT
            self.tags[place.tag] -= 1
            self.names.subtract(place.words)
        del self.open[at:]

    def end_head(self) -> None:
        """Close a head that is the innermost open element."""
        if self.open and self.open[-1].tag == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            if self.tags["head"]:
                self.close_to(next(i for i, p in enumerate(self.open) if p.tag == "head"))
        elif tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE | SILENT:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                above = self.open[i].tag
                if above in PARAGRAPH or above in CLOSES.get(tag, ()):
                    self.close_to(i)
                    break
                if above not in INLINE:
                    break
        if tag in SPACING:
            self.parts.append(" ")
        if tag not in VOID:
            words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
            names = sorted(set(NAME_WORD.findall(words))) + [MARK] * (("data-main", None) in attrs)
            around = self.open[-1] if self.open else None
            signs = [f"named {n}" for n in names if not self.names[n] and n != MARK]
            if tag not in INLINE and not self.tags[tag]:
                signs.append(f"under {tag}")
            inner = (around.inner if around else "") if tag in INLINE else tag
            self.open.append(Place(tag, around, inner, names, signs))
            self.tags[tag] += 1
            self.names.update(names)
            self.silent += tag in SILENT

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE | SILENT:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.tags[tag] else ():
            if self.open[i].tag == tag:
                self.close_to(i)
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break

    def handle_data(self, data):
        if self.silent and data.strip():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.tags["a"] > 0)


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, each with its white space made single."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def look(block: Block, first: bool, last: bool) -> list[str]:
    """Names of the features that a block has in itself."""
    text = block.text
    out = ["any", f"in {block.place.inner if block.place else ''}", f"length {min(len(text).bit_length(), 10)}",
           f"linked {round(3 * min(block.linked, len(text)) / len(text))}", f"sentence {text[-1] in '.!?…'}"]
    out += [f"sign {c}" for c in "©|»›@" if c in text]
    return out + ["first"] * first + ["last"] * last


def describe(block: Block, first: bool, last: bool) -> list[str]:
    """Names of all features of a block, those of its surroundings included."""
    return look(block, first, last) + sorted(block.signs())


@dataclass
class BlockModel:
    """Weights in favour of main text, and ``steps[a, b]`` for label b after label a."""
    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def is_main(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        if not blocks:
            return []
        get, n = self.weights.get, len(blocks)
        known: dict[Place | None, float] = {None: 0.0}

        def surroundings(place: Place | None) -> float:
            """What the elements up from ``place`` add; each is summed up once a page."""
            new = []
            while place not in known:
                new.append(place)
                place = place.around
            total = known[place]
            for p in reversed(new):
                total = known[p] = total + sum(get(f, 0.0) for f in p.signs)
            return total
        favour = [surroundings(b.place) + sum(get(f, 0.0) for f in look(b, i == 0, i == n - 1)) for i, b in enumerate(blocks)]
        (aa, ab), (ba, bb) = self.steps.tolist()
        no, yes, back = 0.0, favour[0], []
        for f in favour[1:]:
            back.append((ba + yes > aa + no, bb + yes > ab + no))
            no, yes = max(aa + no, ba + yes), max(ab + no, bb + yes) + f
        labels = [yes > no]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n".join(b.text for b, m in zip(blocks, self.is_main(blocks)) if m)


def fit(pages: list[tuple[list[list[str]], list[bool]]], steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> BlockModel:
    """Maximum likelihood over whole label sequences, by forward and backward
    sums and Adam.  A page is the features and the label of each of its blocks."""
    pages = sorted((p for p in pages if p[0]), key=lambda p: -len(p[0]))
    if not pages:
        return BlockModel()
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
    longest, n = len(pages[0][0]), len(pages)
    size = np.array([len(b) for b, _ in pages])
    truth = np.zeros((longest, n), int)
    cell, feature = [], []
    for j, (blocks, labels) in enumerate(pages):
        truth[:len(labels), j] = labels
        for i, b in enumerate(blocks):
            feature += [names[f] for f in b]
            cell += [i * n + j] * len(b)
    cell, feature = np.array(cell), np.array(feature)
    real = np.arange(longest)[:, None] < size[None]
    both = real[1:]
    seen_steps = np.array([[(both & (truth[:-1] == a) & (truth[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (w, t)]
    for step in range(1, steps + 1):
        favour = np.zeros((longest, n, 2))
        favour[..., 1] = np.bincount(cell, w[feature], longest * n).reshape(longest, n)
        ahead, behind = favour.copy(), np.zeros_like(favour)
        for i in range(1, longest):
            on = np.logaddexp(ahead[i - 1, :, :1] + t[0], ahead[i - 1, :, 1:] + t[1]) + favour[i]
            ahead[i] = np.where(real[i][:, None], on, ahead[i - 1])
        for i in range(longest - 2, -1, -1):
            later = behind[i + 1] + favour[i + 1]
            on = np.logaddexp(later[:, :1] + t[:, 0], later[:, 1:] + t[:, 1])
            behind[i] = np.where(real[i + 1][:, None], on, 0.0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        p = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        pair = ahead[:-1, :, :, None] + t + (behind[1:] + favour[1:])[:, :, None, :] - total[None, :, None, None]
        grads = (np.bincount(feature, (p - truth).ravel()[cell], len(names)) / n + decay * w,
                 ((np.exp(np.minimum(pair, 0)) * both[..., None, None]).sum((0, 1)) - seen_steps) / n + decay * t)
        for q, g, (m, v) in zip((w, t), grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return BlockModel({f: float(w[i]) for f, i in names.items()}, t)


#: Page layouts labelled by hand: ``data-main`` marks the main text, T stands for a passage and S for a few words.
LAYOUTS = (
    "<header class=site-header><a>S</a><nav><a>S</a> <a>S</a></nav></header><div class=cookie-notice><p>T</p></div><main><article data-main><h1>S</h1><p>T</p><p>T</p><ul><li>S</li><li>S</li></ul><p>S</p></article></main><aside class=sidebar><h3>S</h3><p>T</p></aside><footer><p>T</p></footer>",
    "<div id=menu><ul><li><a>S</a></li><li><a>S</a></li></ul></div><div class=content><div class=post-body data-main><h2>S</h2><p>T</p><blockquote>T</blockquote><p>T</p></div><div class=comments><h3>S</h3><div class=comment><p>T</p></div><div class=comment><p>T</p></div></div></div><div id=footer>S</div>",
    "<div class=top-bar>S</div><div class='ad advert'>T</div><article><div data-main><h1>S</h1><p>T</p><p>T</p></div><div class='ad'><p>T</p></div><div data-main><p>S</p><p>T</p></div><section id=comments class=comment-list><p>T</p><p>S</p></section></article><form class=newsletter><p>T</p><label>S</label></form><footer>© S</footer>",
    "<table><tr><td class=nav><a>S</a><br><a>S</a></td><td class=story data-main><p>T<p>T<p>S<p>T</td><td class=promo>T</td></tr></table><div class=copyright>© S</div>",
    "<nav><a>S</a></nav><div role=main class=entry-content data-main><h1>S</h1><p>T</p><pre>T</pre><table><tr><td>S</td><td>S</td></tr></table><p>S</p></div><div class=related-posts><h4>S</h4><ul><li><a>S</a></li><li><a>T</a></li></ul></div><div class=share-buttons><a>S</a></div><div class=banner-notice>T</div>",
    "<header><h1>S</h1><p>S</p></header><section class=article-text data-main><p>T</p><h2>S</h2><p>T</p><p>T</p></section><aside><p>T</p></aside><div class=modal-consent><p>T</p><p>S</p></div><section class=reviews-comments><p>T</p></section><footer class=site-footer><p>S</p><p>T</p></footer>",
)


def examples(html: list[str], seed: int = 0) -> list[tuple[list[list[str]], list[bool]]]:
    """Labelled pages: those given whose own markup names the article, and the
    hand-labelled layouts filled with their texts.  Pages also appear without
    the telling elements, so that the model learns the other signs."""
    rng = np.random.default_rng(seed)
    labelled, passages = [], ["A few plain words that stand for a sentence of some length, and one more."]
    for page in html:
        blocks = page_blocks(page)
        passages += [b.text for b in blocks if len(b.text) > 40]
        signs = [b.signs() for b in blocks]
        if any(ARTICLE & s for s in signs):
            main = lambda s: bool(ARTICLE & s) and not ASIDE & s and not NOT_MAIN.search(" ".join(x for x in s if x.startswith("named ")))
            labelled.append((blocks, [main(s) for s in signs]))
    for layout in LAYOUTS * 12:
        def text(mark: re.Match) -> str:
            passage = passages[rng.integers(len(passages))]
            return escape(passage if mark[0] == "T" else " ".join(passage.split()[:rng.integers(1, 7)]))
        blocks = page_blocks(re.sub(r"\b[TS]\b(?=[^>]*(?:<|$))", text, layout))
        labelled.append((blocks, [b.marked for b in blocks]))
    out = []
    for blocks, labels in labelled:
        features = [describe(b, i == 0, i == len(blocks) - 1) for i, b in enumerate(blocks)]
        out.append((features, labels))
        plain = [[f for f in fs if f not in ("under article", "under main", "in article", "in main")] for fs in features]
        out.append((plain, labels))
    return out


def train(pages: DataFrame, rows: int = TRAINING_PAGES) -> BlockModel:
    """Fit on the hand-labelled layouts and at most ``rows`` of the pages."""
    sample = training_rows(pages.where("html IS NOT NULL").select("page_id", "html"), rows, "page_id", "html").collect()
    return fit(examples(sorted(r.html for r in sample)))


def main_text(html: Column, model: BlockModel) -> Column:
    """Main text of a page, blocks joined by line breaks; empty for NULL and for pages without one."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([model.main_text(h) for h in pages], dtype=object)
    return of.asNondeterministic()(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page.  A page without html has an empty one,
    repeated rows are read alike, and an empty table gives no rows."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(F.col("html"), train(pages)).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
