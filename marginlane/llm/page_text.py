"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is a node that is either content or not. A node has a
potential from its features and each parent-child pair one from both states;
sums and products of messages, passed from the leaves to the root and back, give
the exact probability of each node. The tables behind the potentials are counted
on labelled pages: a set of layouts marked by hand, and any pages the caller adds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.llm.corpus import set_aside
from marginlane.llm.page_layouts import marked_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template svg iframe object head title textarea select button".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose start ends an open one: a paragraph ends before any block but a line break.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
FENCES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
NAME_PART = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("tag", "names", "parent", "children", "parts")

    def __init__(self, tag: str, names: tuple[str, ...], parent: Node | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.children: list[Node] = []
        self.parts: list[str | Node] = []


class Tree(HTMLParser):
    """Elements in page order (``nodes``), each before its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", (), None)]
        self.open = [self.nodes[0]]
        self.feed(html)
        self.close()

    def end(self, tags: tuple[str, ...], fences: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in fences:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":  # the root stands for it
            return
        if tag in BLOCKS:
            self.end(("p",), tuple(BLOCKS - {"p"}))
        if tag in ENDS:
            self.end(ENDS[tag], FENCES[tag])
        told = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "aria-label", "data-label")).lower()
        node = Node(tag, tuple(NAME_PART.findall(told)), self.open[-1])
        self.open[-1].children.append(node)
        self.open[-1].parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.end((tag,), ())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def blocks_of(nodes: list[Node]) -> tuple[list[int], list[list[str]], list[tuple[int, str]]]:
    """The graph of a page: parent and features of each block element, and the texts of blocks in page order.

    Inline elements belong to the block around them, hidden ones to none.
    """
    parent, names, size, linked, texts = [-1], [nodes[0]], [0], [0], []
    words: list[str] = []
    todo: list[tuple] = [(nodes[0], 0, False, iter(nodes[0].parts))]

    def flush(owner: int) -> None:
        if text := " ".join("".join(words).split()):
            texts.append((owner, text))
        words.clear()

    while todo:
        node, owner, link, parts = todo[-1]
        part = next(parts, None)
        if part is None:
            todo.pop()
            if names[owner] is node:
                flush(owner)
        elif isinstance(part, str):
            words.append(part)
            size[owner] += len(part.strip())
            linked[owner] += len(part.strip()) if link else 0
        elif part.tag == "br":
            words.append(" ")
        elif part.tag in HIDDEN:
            continue
        elif part.tag in BLOCKS:
            flush(owner)
            parent.append(owner)
            names.append(part)
            size.append(0)
            linked.append(0)
            todo.append((part, len(names) - 1, link or part.tag == "a", iter(part.parts)))
        else:
            todo.append((part, owner, link or part.tag == "a", iter(part.parts)))

    for i in range(len(parent) - 1, 0, -1):
        size[parent[i]] += size[i]
        linked[parent[i]] += linked[i]
    features = [
        [f"tag {n.tag}", f"links {4 * linked[i] // (size[i] + 1)}", *(f"name {x}" for x in dict.fromkeys(n.names))]
        for i, n in enumerate(names)
    ]
    return parent, features, texts


class PageModel:
    """Potentials of nodes and parent-child pairs, from counts per (feature or pair, state of the node).

    A pair's potential depends on the element's tag: a paragraph is nearly always
    what its parent is, while a ``div`` may begin or end the main text.
    """

    def __init__(self, counts: dict[tuple[str, int], int], smooth: float = 0.2, smooth_names: float = 0.02):
        count = lambda what, state: counts.get((what, state), 0) + (smooth_names if what.startswith("name") else smooth)
        share = lambda what: tuple(count(what, s) / (count(what, 0) + count(what, 1)) for s in (0, 1))
        total = [count("nodes", s) for s in (0, 1)]
        self.odds = {w: math.log(count(w, 1) / total[1]) - math.log(count(w, 0) / total[0]) for w, _ in counts if w.startswith(("name", "links"))}
        tags = {w.split()[-1] for w, _ in counts if w.startswith("below")}
        self.pairs = {t: (share(f"below 0 {t}"), share(f"below 1 {t}")) for t in tags}

    def marginals(self, parent: list[int], features: list[list[str]]) -> list[float]:
        """The probability that each node is content, by sum-product messages up and down the tree."""
        own = [(1.0, math.exp(max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in fs))))) for fs in features]
        below, up = [list(o) for o in own], [(1.0, 1.0)] * len(own)
        pairs = [self.pairs.get(fs[0][4:], self.pairs["any"]) for fs in features]
        for i in range(len(own) - 1, 0, -1):  # children stand after their parents
            t, (b0, b1) = pairs[i], below[i]
            m0, m1 = t[0][0] * b0 + t[0][1] * b1, t[1][0] * b0 + t[1][1] * b1
            up[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
            p = below[parent[i]]
            p[0] *= up[i][0]
            p[1] *= up[i][1]
            scale = p[0] + p[1]
            p[0], p[1] = p[0] / scale, p[1] / scale
        belief = [(0.0, 0.0)] * len(own)
        belief[0] = (1.0, 0.0)  # the document itself is no text
        for i in range(1, len(own)):
            t, (q0, q1) = pairs[i], belief[parent[i]]
            d0, d1 = q0 / max(up[i][0], 1e-300), q1 / max(up[i][1], 1e-300)
            b0, b1 = below[i][0] * (t[0][0] * d0 + t[1][0] * d1), below[i][1] * (t[0][1] * d0 + t[1][1] * d1)
            belief[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
        return [b[1] for b in belief]

    def text(self, html: str) -> str:
        parent, features, texts = blocks_of(Tree(html).nodes)
        content = self.marginals(parent, features)
        return "\n\n".join(t for owner, t in texts if content[owner] > 0.5)


def marked_counts(html: str) -> dict[tuple[str, int], int]:
    """Counts of one labelled page; see ``page_layouts`` for the marks."""
    counts: dict[tuple[str, int], int] = {}
    marked = re.sub(r"\s(keep|drop)\b(?=[^<>]*>)", r" data-label='mark\1'", html)
    parent, features, _ = blocks_of(Tree(marked).nodes)
    state: list[int] = []
    for i, fs in enumerate(features):
        above = state[parent[i]] if i else 0
        state.append(1 if "name markkeep" in fs else 0 if "name markdrop" in fs else above)
        if i:
            tag = fs[0][4:]
            for what in ("nodes", f"below {above} {tag}", f"below {above} any", *(f for f in fs[1:] if not f.startswith("name mark"))):
                counts[what, state[-1]] = counts.get((what, state[-1]), 0) + 1
    return counts


def train_page_model(labelled: DataFrame, html_col: str = "html", least: int = 1) -> PageModel:
    """Count labelled pages. The driver receives one count per feature found ``least`` times or more."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for html in frame[html_col]:
                yield pd.DataFrame([(w, s, n) for (w, s), n in marked_counts(html or "").items()], columns=["what", "state", "n"])

    rows = labelled.select(html_col).mapInPandas(count, "what string, state int, n bigint").groupBy("what", "state").agg(F.sum("n").alias("n"))
    return PageModel({(r["what"], r["state"]): r["n"] for r in rows.filter(F.col("n") >= least).collect()})


def layout_pages(spark: SparkSession) -> DataFrame:
    """The hand-marked layouts as a table of pages."""
    return spark.createDataFrame([(x,) for x in marked_pages()], "html string")


def extract_page_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and its length ``n_chars``.

    Blocks are joined by an empty line, white space within one becomes a blank.
    Null and empty pages, and pages without main text, give an empty text; broken
    markup is read as far as it goes. Without a ``model``, one is trained on the
    hand-marked layouts. Input columns of the new names are renamed
    ``_input_<n>_<name>``.
    """
    pages, moved = set_aside(pages, ["text", "n_chars"])
    html_col = moved.get(html_col, html_col)
    known = model or train_page_model(layout_pages(pages.sparkSession))

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return pd.Series([known.text(h) if h else "" for h in html], dtype=object)

    return pages.withColumn("text", main_text(html_col)).withColumn("n_chars", F.length("text").cast("bigint"))
