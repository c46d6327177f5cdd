"""Find and remove benchmark passages in training documents.

The benchmark is cut into windows of consecutive normalised words. The windows
are broadcast as a hash set, in blocks of bounded size, and every document is
scanned against each block; a probe that hits is verified on the whole window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import bring_back, set_aside
from marginlane.session import write_and_reread

# Upper case becomes lower case and every other ASCII character that is no
# digit or letter becomes a blank; bytes of longer UTF-8 characters stay.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
RAW_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

MEGABYTE = 1 << 20

FOUND = {
    "n_words": "bigint",
    "hit_spans": "array<struct<first:int,last:int>>",
    "hit_items": "array<string>",
}


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, empty for null."""
    for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()):
        yield value.as_py() or b""


def benchmark_windows(benchmark: DataFrame, words: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows of all items: ``window``, its length ``size`` and the ids of its ``items``.

    An item shorter than a window is one window; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                w = text.translate(NORMAL).split()
                size = min(words, len(w))
                if size:
                    rows += [(b" ".join(w[i : i + size]), size, item) for i in range(len(w) - size + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.binary(), pa.int32(), pa.string()))],
                ["window", "size", "item"],
            )

    cut_items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    return (
        cut_items.mapInArrow(cut, "window binary, size int, item string")
        .groupBy("window", "size")
        .agg(F.collect_set("item").alias("items"))
    )


class WindowSet:
    """One block of windows with probes: runs of about half a window, one of which every occurrence must hold."""

    def __init__(self, rows: list[tuple[bytes, int, list[str]]]):
        self.windows: dict[int, dict[bytes, list[str]]] = {}
        self.probes: dict[int, set[bytes]] = {}
        for window, size, items in rows:
            window = bytes(window)
            self.windows.setdefault(size, {})[window] = items
            w, run = window.split(b" "), (size + 1) // 2
            self.probes.setdefault(size, set()).update(b" ".join(w[i : i + run]) for i in range(size - run + 1))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans (first, last) inside any window, and the items hit."""
        spans, items = [], set()
        for size, windows in self.windows.items():
            run, probes = (size + 1) // 2, self.probes[size]
            step, done = size - run + 1, 0
            for at in range(0, len(words) - run + 1, step):
                if b" ".join(words[at : at + run]) in probes:
                    for i in range(max(done, at + run - size), min(at, len(words) - size) + 1):
                        if (found := windows.get(b" ".join(words[i : i + size]))) is not None:
                            spans.append((i, i + size - 1))
                            items.update(found)
                    done = at + 1
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 13,
    item_col: str = "item_id",
    text_col: str = "text",
    block_mb: int = 64,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word positions) and ``hit_items`` to every document.

    Columns of these names are replaced; all others pass through. Null and
    empty texts have no words and no hits. Repeated documents are each
    reported; repeated items count once by id, and an item without an id marks
    words but is not listed. A benchmark whose windows exceed ``block_mb`` is
    broadcast in several blocks, one scan each.
    """
    spark = docs.sparkSession
    windows = write_and_reread(benchmark_windows(benchmark, words, item_col, text_col), "benchmark-windows")
    size = windows.agg(F.sum(F.length("window") + 100)).first()[0] or 0
    blocks = int(size // (block_mb * MEGABYTE)) + 1

    carried = [c for c in docs.columns if c not in FOUND]
    out = docs.select(*carried, *(F.lit(None).cast(t).alias(c) for c, t in FOUND.items()))
    schema = out.schema
    where = carried.index(text_col)
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = WindowSet(shared.value)
            for batch in batches:
                n_words, all_spans, all_items = [], [], []
                before = zip(*(c.to_pylist() for c in batch.columns[-2:]))
                for text, (spans, items) in zip(as_bytes(batch.column(where)), before):
                    w = text.translate(NORMAL).split()
                    new_spans, new_items = known.scan(w)
                    n_words.append(len(w))
                    all_spans.append([{"first": a, "last": b} for a, b in merged(new_spans + [tuple(s.values()) for s in spans or ()])])
                    all_items.append(sorted(new_items | set(items or ())))
                new = [pa.array(v, f.type) for v, f in zip((n_words, all_spans, all_items), list(batch.schema)[-3:])]
                yield pa.RecordBatch.from_arrays(batch.columns[:-3] + new, schema=batch.schema)

        out = out.mapInArrow(scan, schema)
        if block < blocks - 1:
            out = write_and_reread(out, "benchmark-scan")
    return out


def judge(found: DataFrame, min_percent: int = 5) -> DataFrame:
    """Add ``n_hit``, ``n_items`` and ``contaminated``: at least ``min_percent`` of the words are benchmark text."""
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("n_items", F.size("hit_items").cast("bigint"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, cut: str = "documents", **options) -> DataFrame:
    """Documents without benchmark text, in their own columns.

    ``cut="documents"`` drops contaminated documents whole; ``cut="spans"``
    keeps every document and takes the words found, with what stands between
    them, out of its text.
    """
    text_col = options.get("text_col", "text")
    own, moved = set_aside(docs, [*FOUND, "n_hit", "n_items", "contaminated"])
    found = judge(find_benchmark_text(own, benchmark, **options))
    if cut == "documents":
        return bring_back(found.filter(~F.col("contaminated")), docs.columns, moved)

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s) if t is not None and len(s) else t for t, s in zip(texts, spans)], dtype=object)

    return bring_back(found.withColumn(text_col, without(text_col, "hit_spans")), docs.columns, moved)


def cut_words(text: str, spans: list[dict]) -> str:
    """The text without the words of the given spans."""
    raw = text.encode()
    at = [m.span() for m in RAW_WORD.finditer(raw)]
    out, done = [], 0
    for s in spans:
        out.append(raw[done : at[s["first"]][0]])
        done = at[s["last"]][1]
    return b"".join([*out, raw[done:]]).decode()
