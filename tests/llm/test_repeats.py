"""Repeated bytes and passages against brute force on texts made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marginlane.llm.repeated_bytes import remove_repeated_bytes
from marginlane.llm.fingerprints import word_symbols
from marginlane.llm.repeated_passages import Block, one_key, remove_repeated_passages
from marginlane.llm.repeats import Repeats

SCHEMA = "doc_id bigint, text string, kept string"


def made_up_texts(seed: int) -> list[tuple]:
    """Texts that share passages of many lengths, with copies, odd rows and repeated rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abé") for _ in range(r.randint(1, 4)))
    shared = [" ".join(word() for _ in range(r.randint(5, 60))) for _ in range(8)]
    texts = [" ".join(r.choice([word(), word(), word(), r.choice(shared)]) for _ in range(r.randint(0, 40))) for _ in range(60)]
    texts += [texts[5], texts[5], None, "", "ab " * 300, "ab " * 200, "\n \t", texts[7] + " x", "x " + texts[7]]
    rows = [(i * 3 % 101, t, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[9], None), (None, texts[9], None)]


def spans_left(n, window, repeated):
    gone = [False] * n
    for i in repeated:
        gone[i : i + window] = [True] * window
    return gone


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr("marginlane.llm.repeats.ROWS_PER_TASK", 500)  # many ranges
    rows, window = made_up_texts(seed), 40
    places = defaultdict(int)
    raw = [(t or "").encode() for _, t, _ in rows]
    for b in raw:
        for i in range(len(b) - window + 1):
            places[b[i : i + window]] += 1
    want = []
    for (doc_id, _, _), b in zip(rows, raw):
        gone = spans_left(len(b), window, [i for i in range(len(b) - window + 1) if places[b[i : i + window]] > 1])
        n_spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc_id, len(b), sum(gone), n_spans, bytes(c for c, g in zip(b, gone) if not g)))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert 0 < sum(w[2] for w in want) < sum(w[1] for w in want)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    rows, window = made_up_texts(seed), 12
    first = {}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    for (doc_id, _, _), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            k = tuple(w[i : i + window])
            first[k] = min(first.get(k, float("inf")), order(doc_id))
    want = []
    for (doc_id, _, _), w in zip(rows, words):
        gone = spans_left(len(w), window, [i for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < order(doc_id)])
        want.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    # many blocks, each needed by several tasks
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window, block_words=60, task_words=300)
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_factors_are_greedy_and_meet_at_their_ends():
    how = Repeats(word_symbols, 4, span=2, gram=1, earlier=True)
    block = Block(how, [b"a b c d e f g", b"e f g h i j", b"c d e f g h"], [1, 2, 9])
    symbols = word_symbols(b"x a b c d e f g h i j y c d e f")
    t1, t2 = how.windows(symbols, np.arange(len(symbols) - 3))[:2]
    assert block.factors(symbols, one_key(t1, t2), 5) == [(1, 4), (5, 7), (12, 12)]
    assert block.factors(symbols, one_key(t1, t2), 1) == []


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == 0


def test_long_texts_are_taken_in_pieces(spark, monkeypatch):
    from marginlane.llm import fingerprints, repeats
    import numpy as np

    r = random.Random(3)
    text = bytes(r.choice(b"ab ") for _ in range(5000))
    how = repeats.Repeats(fingerprints.byte_symbols, 40, 20, 8)
    whole = how.anchored(how.symbols(text)) + how.windows(how.symbols(text), np.arange(0, 4900, 7))
    words = fingerprints.word_symbols(text)
    monkeypatch.setattr(repeats, "PIECE", 333)
    monkeypatch.setattr(fingerprints, "PIECE", 97)
    pieces = how.anchored(how.symbols(text)) + how.windows(how.symbols(text), np.arange(0, 4900, 7))
    assert all((a == b).all() for a, b in zip(whole, pieces))
    assert (fingerprints.word_symbols(text) == words).all()
