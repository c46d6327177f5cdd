"""Near duplicates against all pairs of texts made up for the tests."""

import random
from itertools import combinations

from marginlane.llm.near_duplicates import bands_for, groups_to_compare, keep_one_of_each, near_duplicates

SCHEMA = "doc_id bigint, text string, _key string, root int"


def made_up_rows():
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    rows = []
    for size in (1, 1, 2, 3, 5, 40):
        base = [word() for _ in range(r.randint(80, 200))]
        for _ in range(size):
            near = list(base)
            for i in r.sample(range(len(near)), r.randint(0, 3)):
                near[i] = word()
            rows.append(" ".join(near))
    rows += [rows[3], rows[3], None, "", "  ", "two words", "two  words", "other words"]
    r.shuffle(rows)
    table = [(i * 7 % 997, t, "clash", 1) for i, t in enumerate(rows)]
    return [*table, table[0], table[0], (None, rows[1], None, None)]


def brute_force(rows):
    grams = []
    for _, t, *_ in rows:
        w = (t or "").split()
        grams.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], ids[g], n) for r, g, n in zip(rows, group, links)], len(set(group))


def test_links_and_classes_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    want, classes = brute_force(rows)
    for block in (512, 8):  # whole cells, and cells cut into blocks
        got = [(r.doc_id, r.class_id, r.n_links) for r in near_duplicates(docs, block=block).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == classes
    assert {r.doc_id for r in kept.collect()} == {c for _, c, _ in want}


def test_bands_reach_the_recall():
    b = bands_for(0.8, 0.999, 4)
    assert 1 - (1 - 0.8**4) ** b >= 0.999 > 1 - (1 - 0.8**4) ** (b - 1)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == keep_one_of_each(none).count() == 0


def chain(length):
    """Texts made up so that each is near the next one only."""
    r = random.Random(9)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(100 + 10 * length)]
    return [" ".join(words[10 * i : 10 * i + 100]) for i in range(length)]


def test_chains_are_followed_link_by_link(spark):
    rows = [(i, t, None, None) for i, t in enumerate(chain(60))] + [(99, "x " * 400_000, None, None)]
    want, _ = brute_force(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), block=8)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == sorted(want)


def test_work_on_a_chain_grows_with_its_length(spark):
    def pairs(length):
        cells = spark.range(length).selectExpr("id AS node", "0L AS root", "9L AS grams")
        banded = spark.range(1, length).selectExpr("explode(array(id - 1, id)) AS node", "0 AS band", "id AS hash")
        groups = groups_to_compare(cells, banded, 8).groupBy("cell").count()
        return groups.selectExpr("sum(count * count)").first()[0]

    assert pairs(1000) == 999 * 4 and pairs(2000) == 1999 * 4
    assert pairs(8) == 64
