"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element and every block of text is a node with a hidden state: main text or not. A node's own
evidence is log-linear in its tag, class and id words and, for text, its length, links and punctuation.
Potentials between parent and child say how states pass down. Because the graph is a tree, one pass of
sum-product messages up and one down gives each node's exact probability; the same passes give the
gradient that trains the model on labelled pages.

So a two-word paragraph of an article is kept because of what surrounds it, and a long advert is not. Every row
is read by itself: repeated pages give repeated rows, and a table without pages gives none.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.common import read_table
from ludica.llm.page_regions import example_pages

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1[^>]*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
LABEL = re.compile(r'data-main="([01])"')
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes these elements if one of them is open.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",), "body": ("head",),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
}
SCOPES = frozenset("ul ol dl table select html".split())


@dataclass
class Page:
    """Nodes in page order, parents first. `texts` holds the text of text nodes, None for elements."""

    parents: list[int] = field(default_factory=lambda: [-1])
    features: list[list[str]] = field(default_factory=lambda: [["tag page"]])
    texts: list[str | None] = field(default_factory=lambda: [None])
    labels: list[int] = field(default_factory=lambda: [0])  # only of pages marked with data-main


def _text_features(text: str, linked: int) -> list[str]:
    size = len(text)
    return [
        "text",
        f"size {min(size, 2000).bit_length()}",
        f"linked {round(4 * min(1, linked / size))}",
        f"stops {min(3, sum(map(text.count, '.!?,')))}",
    ]


@lru_cache(maxsize=10_000)
def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(NAMES.findall(attributes)) if "=" in attributes else ""
    words = re.findall(r"[A-Z]?[a-z]+", names)
    return (f"tag {tag}", *sorted({f"name {w.lower()}" for w in words}))


def parse(html: str | None) -> Page:
    """The tree of a page. Unclosed, stray and badly nested tags are tolerated; all text is kept."""
    page = Page()
    html = html or ""
    stack: list[tuple[str, int]] = [("", 0)]
    run: list[str] = []
    open_tags: Counter = Counter()
    linked, in_link, at = 0, False, 0
    last = html.rfind(">") + 1  # no tag ends after it, so none is looked for

    def add(features, text: str | None, label: int) -> int:
        page.parents.append(stack[-1][1])
        page.features.append(features)
        page.texts.append(text)
        page.labels.append(label)
        return len(page.parents) - 1

    def flush() -> None:
        nonlocal linked
        if run and (text := " ".join(unescape("".join(run)).split())):
            add(_text_features(text, linked), text, page.labels[stack[-1][1]])
        run.clear()
        linked = 0

    def close(tags, scopes=frozenset()) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                flush()
                open_tags.subtract(tag for tag, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in scopes:
                return

    for m in MARKUP.finditer(html, 0, last):
        if m.start() > at:
            run.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        if not (tag := m[3]):
            if at == last and (m[1] and not re.search(rf"</{m[1]}[^>]*>$", m[0], re.I) or m[0].startswith("<!--") and not m[0].endswith("-->")):
                at = len(html)  # a comment or script that never ends
            continue
        tag = tag.lower()
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
        elif tag == "br":
            run.append(" ")
        elif tag in VOID:
            if tag == "hr":
                flush()
        elif m[2]:
            close((tag,))
        else:
            flush()
            close(("p",), SCOPES)
            if tag in CLOSES:
                close(CLOSES[tag], SCOPES)
            mark = LABEL.search(m[4]) if "data-main" in m[4] else None
            label = int(mark[1]) if mark else page.labels[stack[-1][1]]
            stack.append((tag, add(_element_features(tag, m[4]), None, label)))
            open_tags[tag] += 1
            in_link = False
    run.append(html[at:].partition("<!--")[0])
    flush()
    return page


def _soft(x: float) -> float:
    """log(1 + e^x)"""
    return x + log(1 + exp(-x)) if x > 0 else log(1 + exp(x))


@dataclass
class TreeModel:
    """weights: evidence for main text by feature; pairs[p][c]: potential of parent state p with child state c."""

    weights: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def messages(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each node given the page; and, to and from its parent, what each edge carries."""
        (p00, p01), (p10, p11) = self.pairs
        get = self.weights.get
        odds = [sum([get(f, 0.0) for f in features]) for features in page.features]
        parents = page.parents
        below, up = odds[:], [0.0] * len(odds)
        for i in range(len(odds) - 1, 0, -1):
            b = below[i]
            up[i] = p10 - p00 + _soft(b + p11 - p10) - _soft(b + p01 - p00)
            below[parents[i]] += up[i]
        full, rest = below[:], [0.0] * len(odds)
        for i in range(1, len(odds)):
            a = rest[i] = full[parents[i]] - up[i]
            full[i] += p01 - p00 + _soft(a + p11 - p01) - _soft(a + p10 - p00)
        return full, below, rest

    def main_text(self, html: str | None) -> str:
        """Blocks of main text in page order, two line ends between them; empty if there are none."""
        page = parse(html)
        odds, _, _ = self.messages(page)
        return "\n\n".join(t for t, o in zip(page.texts, odds) if t is not None and o >= 0)


def train(labelled: list[str], steps: int = 60, rate: float = 0.5, ridge: float = 0.002) -> TreeModel:
    """Gradient ascent on the likelihood of the labels of pages marked with data-main (see page_regions)."""
    pages = [parse(h) for h in labelled]
    model = TreeModel()
    squares: dict = defaultdict(lambda: 1e-6)
    for _ in range(steps):
        slope: dict = defaultdict(float)
        for page in pages:
            full, below, rest = model.messages(page)
            for i, (odds, y) in enumerate(zip(full, page.labels)):
                miss = y - 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
                for f in page.features[i]:
                    slope[f] += miss
                if i:
                    joint = {(p, c): model.pairs[p][c] + p * rest[i] + c * below[i] for p in (0, 1) for c in (0, 1)}
                    top = max(joint.values())
                    total = sum(exp(v - top) for v in joint.values())
                    for edge, v in joint.items():
                        slope[edge] -= exp(v - top) / total
                    slope[page.labels[page.parents[i]], y] += 1
        for f, g in slope.items():
            old = model.pairs[f[0]][f[1]] if isinstance(f, tuple) else model.weights[f]
            g = g / len(pages) - ridge * old
            squares[f] += g * g
            new = old + rate * g / squares[f] ** 0.5
            if isinstance(f, tuple):
                model.pairs[f[0]][f[1]] = new
            else:
                model.weights[f] = new
    model.weights = dict(model.weights)
    return model


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; a null or empty page has an empty text."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(h) for h in html], dtype=object)

    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, by a model trained on the example pages."""
    return extract_main_text(read_table(spark, source_dir, "pages"), train(example_pages()))
