"""Find the windows of all texts that also stand elsewhere in the corpus.

Comparing the suffixes that start at every symbol would shuffle many times the
corpus. Every window instead has an anchor: the place in its first ``span``
symbols whose short run has the least fingerprint. Equal windows have equal
anchors, so it is enough to sort the suffixes that start at anchors:

* the *core* of an anchor is what all of its windows hold. If no other suffix
  begins with the core, none of its windows is repeated;
* its *hull* holds all of its windows. If the hull stands elsewhere, all are;
* in between, at the ends of repeated passages, the windows are sorted one by
  one.

Suffixes are sequences of two 64-bit tokens. Sampled splitters deal them by
their leading tokens, and by document where tokens are equal, so that a passage
of any number of copies spreads over many tasks. Each task sorts its range and
compares neighbours; what meets at the ends of ranges is compared last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlane.llm.fingerprints import PIECE, Runs, least_of, mix
from marginlane.session import write_and_reread

SUFFIX = "t1 bigint, t2 bigint, rank bigint, doc bigint, at int, first int, last int"
FOUND = SUFFIX + ", repeated boolean, near boolean, edge boolean"
ORDER = ("t1", "t2", "rank", "doc", "at")
TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
ALL = (1 << 31) - 1  # as the last start of a range: all windows of the text
ROWS_PER_TASK = 1_000_000
SAMPLE_PER_TASK, LARGEST_SAMPLE = 1000, 1_000_000  # suffixes from which the splitters are chosen


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(c.split()[0], TYPES[c.split()[1]]) for c in ddl.split(", ")])


@dataclass(frozen=True)
class Repeats:
    """Which windows count: ``window`` symbols long; ``earlier``: only those that a lower rank has too."""

    symbols: Callable[[bytes], np.ndarray]
    window: int
    span: int
    gram: int
    earlier: bool = False

    def anchored(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Per anchor: core, hull, place, first and last start of its windows."""
        parts, n = [], len(symbols)
        reach = self.span - self.gram
        for start in range(0, n - self.window + 1, PIECE):
            low, stop = max(0, start - reach), min(start + PIECE, n - self.window + 1)
            part = symbols[low : stop + self.window + self.span]
            runs, m = Runs(part), len(part)
            grams = np.arange(start - low, stop - low + reach)
            place = (runs(grams, grams + self.gram) & ~np.uint64(0xFFFFFF)) | grams.astype(np.uint64)
            anchor = (least_of(place, reach + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
            head = np.flatnonzero(np.diff(anchor, prepend=-1))
            at = anchor[head]
            left, right = np.minimum(at + low, reach), np.minimum(m - at, self.window)
            core = runs(at, at + self.window - reach)
            hull = mix(runs(at - left, at + right) + (left << 32 | right).astype(np.uint64))
            parts.append((core, hull, at + low, head + start, np.append(head[1:], len(anchor)) - 1 + start))
        if not parts:
            return [np.zeros(0, np.int64)] * 5
        core, hull, at, first, last = map(np.concatenate, zip(*parts))
        new = np.diff(at, prepend=-1) != 0  # an anchor may go on in the next piece
        return [core[new].view(np.int64), hull[new].view(np.int64), at[new], first[new], last[np.append(np.flatnonzero(new)[1:], len(at)) - 1]]

    def windows(self, symbols: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Two tokens and the place of each window that starts at ``starts``."""
        half, parts = self.window // 2, []
        for low in range(0, len(symbols), PIECE):
            own = starts[(starts >= low) & (starts < low + PIECE)] - low
            if len(own):
                runs = Runs(symbols[low : low + PIECE + self.window])
                parts.append((runs(own, own + half), runs(own + half, own + self.window), own + low))
        t1, t2, at = map(np.concatenate, zip(*parts))
        return [t1.view(np.int64), t2.view(np.int64), at, at, at]


def suffixes(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], schema=arrow_schema(SUFFIX))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of the rows by the first key; only rows that tie go on to the next."""
    order = np.argsort(keys[0], kind="quicksort")
    if len(keys) > 1 and len(order) > 1:
        new = np.diff(keys[0][order]) != 0
        tied = np.zeros(len(order), bool)
        tied[1:] |= ~new
        tied[:-1] |= ~new
        places = np.flatnonzero(tied)
        if len(places):
            group = np.concatenate([[0], np.cumsum(new)])[places]
            rows = order[places]
            inner = multikey_order([k[rows] for k in keys[1:]])
            order[places] = rows[inner[np.argsort(group[inner], kind="stable")]]
    return order


def compare_neighbours(batches: Iterator[pa.RecordBatch], earlier: bool) -> Iterator[pa.RecordBatch]:
    """Sort one range of suffixes; return those that are repeated, near a repeat, or at the edges."""
    table = pa.Table.from_batches(list(batches), arrow_schema(SUFFIX))
    if not table.num_rows:
        return
    cols = [c.to_numpy() for c in table.columns]
    cols = [c[multikey_order(cols[:5])] for c in cols]
    t1, t2, rank, doc, at = cols[:5]
    n = len(t1)
    same_core = np.diff(t1) == 0
    head = np.concatenate([[True], ~(same_core & (np.diff(t2) == 0))])
    run = np.cumsum(head) - 1
    start = np.flatnonzero(head)
    end = np.append(start[1:], n) - 1
    if earlier:
        repeated = rank > rank[start][run]
    else:  # the same place can come twice if its row does
        repeated = ((doc[start] != doc[end]) | (at[start] != at[end]))[run]
    beside = np.zeros(len(start), bool)  # runs next to another run with the same core
    beside[1:] |= same_core[start[1:] - 1]
    beside[:-1] |= same_core[start[1:] - 1]
    beside[[0, -1]] = True
    edge = np.zeros(n, bool)
    edge[[0, -1, start[-1]]] = True
    edge |= ~repeated & (run == 0)
    if earlier:
        near = beside[run] & ~repeated
    else:  # of equal hulls one is enough
        near = beside[run] & head
    keep = np.flatnonzero(repeated | near | edge)
    for i in range(0, len(keep), 100_000):
        k = keep[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(c[k]) for c in (*cols, repeated, near, edge)], schema=arrow_schema(FOUND))


def range_of(keys: list[np.ndarray], splitters: list[np.ndarray]) -> np.ndarray:
    """Number of splitters below each row."""
    low, high = (np.searchsorted(splitters[0], keys[0], side) for side in ("left", "right"))
    tied = np.flatnonzero(low != high)  # these share their leading token with a splitter
    if len(tied):
        order = multikey_order([np.concatenate([k[tied], s]) for k, s in zip(keys, splitters)])
        low[tied[order[order < len(tied)]]] = np.cumsum(order >= len(tied))[order < len(tied)]
    return low


def look_up(docs: DataFrame, sampled: Callable, suffixes_of: Callable, rows: int, earlier: bool, name: str) -> DataFrame:
    """Deal the suffixes of ``docs`` by sampled splitters, sort each range and settle what meets at the edges of ranges.

    ``sampled`` gives a share of the documents; the sample decides only how evenly ranges are filled.
    """
    tasks = rows // ROWS_PER_TASK + 1
    splitters = [np.zeros(0, np.int64)] * 5
    if tasks > 1:
        share = min(1.0, min(SAMPLE_PER_TASK * tasks, LARGEST_SAMPLE) / rows)
        sample = sampled(share).mapInArrow(suffixes_of, SUFFIX).select(*ORDER).toArrow()
        if sample.num_rows:
            keys = [c.to_numpy() for c in sample.columns]
            picked = multikey_order(keys)[np.linspace(0, sample.num_rows, tasks + 1)[1:-1].astype(int)]
            splitters = [k[picked] for k in keys]
    shared = docs.sparkSession.sparkContext.broadcast(splitters)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in suffixes_of(batches):
            part = range_of([batch.column(c).to_numpy() for c in ORDER], shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    dealt = docs.mapInArrow(deal, f"{SUFFIX}, part int").repartitionById(tasks, F.col("part")).drop("part")
    found = write_and_reread(dealt.mapInArrow(lambda b: compare_neighbours(b, earlier), FOUND), name)
    run = Window.partitionBy("t1", "t2")  # a few rows for each range
    place = F.struct("doc", "at")
    across = F.min("rank").over(run) < F.col("rank") if earlier else F.min(place).over(run) != F.max(place).over(run)
    edges = found.filter("edge").withColumn("repeated", F.col("repeated") | across)
    return found.filter("not edge").unionByName(edges)


def repeated_windows(docs: DataFrame, how: Repeats) -> DataFrame:
    """``doc`` and ``spans``: the ranges of window starts that are repeated.

    ``docs`` has ``doc`` (a key for each different row), ``rank`` and ``text``.
    """

    def each(batches: Iterator[pa.RecordBatch], rows_of: Callable) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            for doc, rank, text, *more in zip(*batch.columns):
                t1, t2, at, first, last = rows_of(how.symbols(text.as_py() or b""), *more)
                if len(t1):
                    key = [np.full(len(t1), k.as_py(), np.int64) for k in (rank, doc)]
                    parts.append((t1, t2, *key, *(x.astype(np.int32) for x in (at, first, last))))
                    n += len(t1)
                if n >= 100_000:
                    yield suffixes(parts)
                    parts, n = [], 0
        if parts:
            yield suffixes(parts)

    def dense(symbols: np.ndarray, ranges: pa.Scalar) -> list[np.ndarray]:
        starts = [np.arange(r["first"], r["last"] + 1) for r in ranges.as_py()]
        return how.windows(symbols, np.unique(np.concatenate(starts)))

    texts = docs.select("doc", "rank", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    some = lambda share: texts.sample(share, seed=1)
    found = look_up(texts, some, lambda b: each(b, how.anchored), 2 * size // (how.span - how.gram), how.earlier, "anchored-suffixes")

    spans = F.collect_list(F.struct("first", "last"))
    open_ranges = found.filter("near and not repeated" if how.earlier else "near").groupBy("doc").agg(
        spans.alias("ranges"), F.sum(F.col("last") - F.col("first") + 1).alias("n")
    )
    open_ranges = write_and_reread(open_ranges, "open-ranges")
    n_open = open_ranges.agg(F.sum("n")).first()[0] or 0
    with_ranges = lambda part: part.join(open_ranges.drop("n"), "doc")
    single = look_up(with_ranges(texts), lambda share: with_ranges(some(share)), lambda b: each(b, dense), n_open, how.earlier, "single-windows")

    every = found.filter("repeated").select("doc", "first", "last").unionByName(single.filter("repeated").select("doc", "first", "last"))
    if not how.earlier:  # rows alike in id and text share a key, and each repeats the other
        alike = docs.groupBy("doc").count().filter("count > 1")
        every = every.unionByName(alike.select("doc", F.lit(0).alias("first"), F.lit(ALL).alias("last")))
    return every.groupBy("doc").agg(spans.alias("spans"))


def covered(first: np.ndarray | None, last: np.ndarray | None, window: int, n: int) -> np.ndarray:
    """(start, end) of each maximal run that windows starting at first..last cover in a text of ``n`` symbols."""
    if first is None or not len(first):
        return np.zeros((0, 2), np.int64)
    ends = np.minimum(np.asarray(last, np.int64) + window, n)
    inside = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:-1] > 0
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
