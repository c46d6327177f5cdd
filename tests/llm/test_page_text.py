"""Page extraction on pages made up for the tests, and on layouts held out from training."""

import re
from collections import Counter
from math import prod
from itertools import product

import pytest

from marginlane.llm.page_layouts import LAYOUTS, marked_pages
from marginlane.llm.page_text import PageModel, Tree, blocks_of, extract_page_text, marked_counts


def labelled_blocks(html):
    """(text, wanted) of the blocks of a marked page."""
    marked = re.sub(r"\s(keep|drop)\b(?=[^<>]*>)", r" data-label='mark\1'", html)
    parent, features, texts = blocks_of(Tree(marked).nodes)
    state = []
    for p, fs in zip(parent, features):
        state.append("name markkeep" in fs or bool(state and state[p] and "name markdrop" not in fs))
    return [(t, state[owner]) for owner, t in texts]


def test_held_out_layouts():
    """Layouts held out in turn; the pages that teach single names of furniture stay."""
    pages = marked_pages()
    right = total = 0
    for held in range(5):
        counts = Counter()
        for i, page in enumerate(pages):
            if i >= len(LAYOUTS) or i % 5 != held:
                counts.update(marked_counts(page))
        model = PageModel(counts)
        for page in pages[: len(LAYOUTS)][held::5]:
            got = Counter(model.text(re.sub(r"\s(keep|drop)\b(?=[^<>]*>)", "", page)).split("\n\n"))
            want = Counter(t for t, keep in labelled_blocks(page) if keep)
            right += (got & want).total()
            total += max(got.total(), want.total())
    assert right / total > 0.8


def test_marginals_are_exact():
    model = PageModel(sum((Counter(marked_counts(p)) for p in marked_pages()), Counter()))
    parent, features, _ = blocks_of(Tree("<body><div class='ad'><p>x</p></div><article><h1>t</h1><ul><li><a>l</a></li></ul></article></body>").nodes)
    odds = [2.718281828459045 ** sum(model.odds.get(f, 0) for f in fs) for fs in features]
    pair = [model.pairs.get(fs[0][4:], model.pairs["any"]) for fs in features]
    weight = {s: prod(pair[i][s[parent[i]]][s[i]] * (odds[i] if s[i] else 1) for i in range(1, len(s))) for s in product((0, 1), repeat=len(parent)) if s[0] == 0}
    total = sum(weight.values())
    want = [sum(w for s, w in weight.items() if s[i]) / total for i in range(len(parent))]
    assert model.marginals(parent, features) == pytest.approx(want)


def test_pages(spark):
    page = (
        "<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- no --><div class='ad'>Buy. Now.</div>"
        "<article><h1>A &amp; B&nbsp;\n c</h1><p><b>One.<br><p>Two <i>th</i>ree &lt;4&gt;<script>var t='</p>';</script></p><p></p><p>Short.</p>"
        "<section class='comments'><p>I agree with every word of it.</p></section></article><footer>&copy; us</footer>"
    )
    want = "A & B c\n\nOne.\n\nTwo three <4>\n\nShort."
    rows = [(1, page, "clash"), (2, None, ""), (3, "", ""), (4, "<nav><a>x</a></nav>", ""), (5, page[: page.index("<section")], ""), (1, page, ""), (6, "<article>" + "<p>word</p>" * 20_000, "")]
    rows += [(7, "<div>" * 3000 + "<article><p>deep</p></article>", ""), (8, "</p></div><article><p>x</div></b>y", "")]
    got = extract_page_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    by_id = {x.page_id: x.text for x in got}
    assert len(got) == len(rows) and all(x.n_chars == len(x.text) for x in got)
    assert by_id[1] == by_id[5] == want and by_id[2] == by_id[3] == by_id[4] == ""
    assert by_id[6] == "\n\n".join(["word"] * 20_000) and "deep" in by_id[7] and by_id[8] == "xy"
    assert extract_page_text(spark.createDataFrame([], "html string")).count() == 0
