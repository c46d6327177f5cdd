"""Term distances between sources against a plain computation with whole numbers of any size."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from marginlane.llm.term_divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, rank int"


def plain(rows, most_terms=200):
    """(lang, source, part, item, value, rank) over rows of (text, lang, source)."""
    terms = lambda text: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = terms(text)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= 3]
        own = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        every = {t: sum(c[t] for c in own.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()}
        p, q = {s: share(c) for s, c in own.items()}, share(every)
        for s in own:
            pair = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in own if o != s]
            term = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pair), ("term", term)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(found, 1) if part == "pair" or i <= most_terms]
    return sorted(out)


def result(df):
    return sorted((r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_computation(spark, data_root, folder):
    path = os.path.join(data_root, folder, "documents.parquet")
    rows = duckdb.sql(f"select text, lang, source from read_parquet('{path}')").fetchall()
    docs = spark.read.parquet(path)
    expected = plain(rows)
    assert result(source_divergence(docs, block_terms=1_000)) == expected
    assert result(source_divergence(docs)) == expected


def test_odd_rows(spark):
    rows = [
        (1, "One two, TWOé three", "en", "a"), (1, "one one two", "en", "a"), (2, "one Two", "en", None),
        (3, None, "en", "b"), (4, "12 ++ _", None, "b"), (5, "", None, None), (6, "one", "en", "c"), (None, "Über one", "de", "c"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = result(source_divergence(docs))
    assert found == plain([r[1:] for r in rows])
    # a language without kept terms still relates its sources
    assert ("", "b", "pair", "", 0, 1) in found
    assert source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_for_very_large_counts(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from marginlane.llm.term_divergence import share, shares

    count, total, terms = 49_999_999_999_999, 89_999_999_999_000, 777
    exact = 1 + 10**9 * (count + 1) // (total + terms)
    assert shares(np.array([count]), total + terms)[0] == exact
    assert spark.range(1).select(share(F.lit(count), F.lit(total), F.lit(terms))).first()[0] == exact
