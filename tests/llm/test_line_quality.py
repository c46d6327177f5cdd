"""Quality measures and template lines on texts made up for the tests."""

import random
import re

from marginlane.llm.line_quality import judge_quality, keep_good_text

SCHEMA = "doc_id bigint, source string, text string, kept string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed


def test_measures_match_plain_python(spark):
    r = random.Random(1)
    texts = [" ".join(r.choice(["a", "b$", "cé<>", "d\n", "e\t\n", " f", "😀"]) for _ in range(r.choice([0, 1, 2, 3, 60, 200]))) for _ in range(60)]
    texts += [None, "", " \n ", "a a a a", "x\n" * 80, "word " * 3000]
    rows = [(i, None if i % 9 == 0 else "h", t, "clash") for i, t in enumerate(texts)]
    own = spark.createDataFrame(rows, SCHEMA).drop("kept")
    got = {x.doc_id: tuple(x[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for x in judge_quality(own).collect()}
    assert got == {i: measures(t) for i, _, t, _ in rows}


def test_template_lines_go_and_depleted_documents_too(spark):
    r = random.Random(2)
    prose = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    menu, footer = "Home  About 12 " + prose(25), "Contact us"
    rows = [(i, "h", f"{menu}\n{prose(60)}\n{footer}", "clash") for i in range(30)]
    rows += [(100 + i, "h", f"{menu.upper()}\n{prose(10)}\n" + "\n".join([menu.replace("12", str(i))] * 2), "clash") for i in range(5)]
    one = "\n".join(prose(20) for _ in range(5))
    rows += [(200 + i, "h", one, "clash") for i in range(60)]  # copies of one page are one document
    rows += [(300, "other", f"{menu}\n{prose(60)}", None), (None, None, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_good_text(docs)
    assert kept.columns == docs.columns
    text = {x.doc_id: x.text for x in kept.collect()}
    assert set(text) == {*range(30), *range(200, 260), 300}
    assert text[0] == rows[0][2].split("\n")[1] and text[200] == one and text[300] == rows[-4][2]
    assert kept.filter("doc_id = 0").count() == 3


def prose(r, n):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    r = random.Random(3)
    menu, saying = prose(r, 50), prose(r, 3)
    rows = [
        (1000 * size + i, f"host of {size}", "\n".join([prose(r, 40)] + [menu] * (i % 5 == 0) + [saying] * (i % 20 == 1)), "")
        for size in (40, 400) for i in range(size)
    ]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA).drop("kept"), min_words=1).collect()
    assert {(x.doc_id % 1000 % 20, x.n_template_words, x.kept) for x in got} == {(i, 50 * (i % 5 == 0), i % 5 > 0) for i in range(20)}


def test_a_long_notice_is_a_template_line(spark):
    r = random.Random(4)
    notice = prose(r, 150)
    rows = [(i, "short pages", f"{prose(r, 20)}\n{notice}", "") for i in range(30)]
    rows += [(100 + i, "long pages", f"{prose(r, 200)}\n{notice}", "") for i in range(30)]
    kept = {x.doc_id: x.text for x in keep_good_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text.split("\n")[0] for i, _, text, _ in rows[30:]}


def test_near_copies_of_a_page_keep_their_lines(spark):
    r = random.Random(5)
    page = [prose(r, 25).split() for _ in range(8)]

    def changed():
        lines = [list(line) for line in page]
        lines[r.randrange(8)][r.randrange(25)] = prose(r, 1)
        return "\n".join(map(" ".join, lines))

    rows = [(i, "h", changed() if i < 40 else prose(r, 60), "") for i in range(100)]
    kept = {x.doc_id: x.text for x in keep_good_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text for i, _, text, _ in rows}


def test_empty_table(spark):
    assert keep_good_text(spark.createDataFrame([], SCHEMA)).count() == 0
