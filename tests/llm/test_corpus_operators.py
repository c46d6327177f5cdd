"""Benchmark removal, source mixing and token records on rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marginlane.llm.decontaminate import find_benchmark_text, judge, remove_benchmark_text
from marginlane.llm.source_mix import mix_sources, round_bucket, take_mix
from marginlane.llm.token_records import INDEX, Encoder, frame, read_token_index, slices, unframe, write_token_records

NORMAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return NORMAL_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_hits(text, items):
    words, hit, ids = normal(text), set(), set()
    for item, t in items:
        w = normal(t)
        size = min(13, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                ids |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("megabyte", [1 << 20, 100])
def test_benchmark_hits_match_brute_force(spark, monkeypatch, megabyte):
    monkeypatch.setattr("marginlane.llm.decontaminate.MEGABYTE", megabyte)  # a small one makes several blocks
    r = random.Random(4)
    prose = lambda n: " ".join(r.choice(["Ab", "é,", "c3", "d-e", "F", "ß"]) + r.choice("xyz") for _ in range(n))
    items = [(i, prose(r.choice([1, 2, 5, 12, 13, 14, 40]))) for i in range(25)] + [(30, None), (31, "!?"), (None, prose(20)), (3, prose(30))]
    texts = [" ".join(r.choice([prose(r.randint(1, 30)), (r.choice(items)[1] or "")[: r.randint(20, 400)].upper()]) for _ in range(8)) for _ in range(40)]
    texts += [None, "", "...", items[4][1]]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, n_hit int, hit_items string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = judge(find_benchmark_text(docs, benchmark)).collect()
    assert len(found) == len(rows) + 1
    for x in found:
        n, hit, ids = brute_hits(x.text, items)
        assert (x.n_words, x.n_hit, sorted(x.hit_items), x.contaminated) == (n, hit, ids, hit > 0 and 20 * hit >= n)
    kept = remove_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {x.doc_id for x in found if not x.contaminated}
    cut = remove_benchmark_text(docs, benchmark, cut="spans").collect()
    left = {x.doc_id: x.n_words - x.n_hit for x in found}
    assert all(len(normal(x.text)) == left[x.doc_id] for x in cut)


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    rows = [(i, r.choice(["a", "b", "b", "b", "c", "d", None]), "w " * r.choice([1, 5, 50, 400]), 1) for i in range(3000)]
    rows += [(5000, "a", None, 1), (5001, "e", "", 1), (None, "b", "w w", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, _copies int")
    got = mix_sources(docs, bucket_rows=100, fan_in=4).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for x in got:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        target[x.source] = x.target
        assert 0 <= x.taken <= 3 * x.size
    # the same targets by handing out the excess again and again
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free = dict.fromkeys(order, 0.0), set(order)
    left = sum(sizes.values())
    while left > 1e-6:
        total = sum(weight[s] for s in free)
        for s in free:
            want[s] += left * weight[s] / total
        left = sum(max(0, want[s] - 3 * sizes[s]) for s in order)
        for s in order:
            if want[s] >= 3 * sizes[s]:
                want[s] = 3 * sizes[s]
                free.discard(s)
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 2 * 400 + 1
    again = mix_sources(docs.repartition(7), bucket_rows=100, fan_in=4).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    mixed = take_mix(docs, bucket_rows=100, fan_in=4)
    assert mixed.columns == docs.columns and mixed.count() == sum(x.copies for x in got)


def test_passing_mass_keeps_each_chance():
    taken, chance = Counter(), {i: (i % 9 + 1) / 10 for i in range(40)}
    rows = [{"source": "a", "bucket": 0, "doc_id": i, "no_id": False, "size": 1 + i % 5, "units": 1, "fraction": p, "extra": None} for i, p in chance.items()]
    words = sum(x["size"] * x["fraction"] for x in rows)
    for seed in range(2000):
        out = round_bucket(pd.DataFrame(rows), seed, last=True)
        assert len(out) == len(rows) and abs((out["size"] * out["extra"]).sum() - words) <= 5
        taken.update(out["doc_id"][out["extra"] == 1])
    assert all(abs(taken[i] / 2000 - p) < 0.05 for i, p in chance.items())


def test_words_encode_as_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read(), 2)
    r = random.Random(8)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "\x00", "a", "it's", "B2b", "é!", "...", "$$,", "<|endoftext|>", "😀", "\r\n", "'re", "ſ"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(3000)] + ["plain words, here\nand there it's", "", " a", "a "]
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_records_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i * 37 % 101, f"text\n{i} " * (i % 7), "clash") for i in range(100)] + [(None, None, ""), (500, "long " * 50_000, "")]
    rows += [rows[3], rows[3]]
    folder = str(tmp_path / "records")
    write_token_records(spark.createDataFrame(rows, "doc_id bigint, text string, part string"), folder, path, 2)
    got = sorted(read_token_index(spark, folder).collect(), key=lambda x: x.start)
    rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    start = 0
    for x, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (x.doc_id, x.start, x.n_tokens, x.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        data = open(f"{folder}/records/{x.part}", "rb").read()
        assert next(unframe(memoryview(data[x.offset : x.offset + x.length])))[3].tolist() == ids.tolist()
        start += len(ids)
    damaged = bytearray(frame(1, b"\x01\x00\x02\x00", 2))
    damaged[-7] ^= 1
    with pytest.raises(ValueError):
        list(unframe(memoryview(bytes(damaged))))


def test_files_are_read_in_order_of_their_numbers(spark, tmp_path):
    rows = [("part-99999-x.txt", 0, 1, 0, 9, 0, 4, 0), ("part-100000-x.txt", 0, 2, 0, 9, 0, 5, 0), ("part-100000-x.txt", 1, 3, 9, 9, 5, 6, 0)]
    spark.createDataFrame(rows, INDEX).write.parquet(f"{tmp_path}/index")
    assert sorted((r.doc_id, r.start) for r in read_token_index(spark, str(tmp_path)).collect()) == [(1, 0), (2, 4), (3, 9)]


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read(), 2)
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("abcé,'7", k=6)) for _ in range(300)) for _ in range(10)]
    given, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda some: given.extend(some) or encode(some))
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]
    assert len(given) < 100  # 3,000 different words


def test_punctuation_after_a_word_makes_no_new_word():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read(), 2)
    ends = [",", ".", ";", "!?", "...", "***", "'s", "'s,", "'re.", "-", "'", "''t", "_"]
    texts = [" ".join(f"{w}{e}" for w in ("plain", "café", "naïveté", "B2", "2027", "日本", "ſ")) + f"\n{e} x{e}y" for e in ends]
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)
    assert [w for w in encoder.memo if w.startswith(("plain", "B2", "2027"))] == ["B2", "2027"] and "\0plain" in encoder.memo


def test_slices_hold_all_rows_and_little_text():
    texts = ["a" * 6, None, "", "b" * 6, "c" * 50, "d", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts, pa.string())], ["id", "text"])
    parts = [p.column(1).to_pylist() for p in slices(batch, 1, 10)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert all(sum(len(t or "") for t in p[1:]) < 10 for p in parts)
    assert list(slices(batch.slice(0, 0), 1)) == []


def test_few_remembered_words_give_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(1)
    batches = [[" ".join("".join(r.choices("abcé", k=4)) for _ in range(40)) for _ in range(5)] for _ in range(20)]
    few, many = (Encoder(open(path, encoding="utf-8").read(), 2, n) for n in (50, 100_000))
    assert [few(b) for b in batches] == [many(b) for b in batches]
    assert len(few.memo) + len(few.older) < 600


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert remove_benchmark_text(docs, items).count() == take_mix(docs).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_records(docs, str(tmp_path / "none"), path, 2)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0
