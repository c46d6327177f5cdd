"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

Documents are parsed against blocks of reference text: the longest match at a
place becomes a factor, and the next one is looked for where the factor ends,
windows across its end included. The earlier text as a whole fits no task, so
anchors tell which blocks a document needs:

* Every window of words has an anchor, chosen by content, and the *core* of an
  anchor is what all of its windows hold. The first document with a core is the
  reference for it; reference documents form blocks of bounded size.
* A document goes to the blocks that hold a reference for one of its cores, and
  is factored there. Large numbers of documents for one block are dealt over
  tasks, each with a copy of the block.
* A reference may share a core but not the words around it, which a later, still
  earlier document has. Such windows, at the ends of factors, are few; they are
  compared with each other by fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import WORD, row_key, set_aside
from marginlane.llm.fingerprints import mix, word_symbols
from marginlane.llm.repeats import Repeats, arrow_schema, covered
from marginlane.session import write_and_reread

CUT = "n_words bigint, n_removed bigint, kept string"
WORDS = re.compile(WORD)
ANCHORS = "core bigint, doc bigint, rank bigint, size bigint, first int, last int"
FACTORS = "doc bigint, rank bigint, first int, last int, t1 bigint, t2 bigint, factor boolean"


def anchors_of(how: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors of all texts, with the first and last start of their windows."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, rank, text in zip(*batch.columns):
                symbols = how.symbols(text.as_py() or b"")
                core, _, _, first, last = how.anchored(symbols)
                same = [np.full(len(core), x, np.int64) for x in (doc.as_py(), rank.as_py(), len(symbols))]
                parts.append((core, *same, first.astype(np.int32), last.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], schema=arrow_schema(ANCHORS))

    return each


def one_key(t1: np.ndarray, t2: np.ndarray) -> np.ndarray:
    """The two tokens of each window as one."""
    return mix(t1.view(np.uint64) + mix(t2.view(np.uint64))).view(np.int64)


class Block:
    """Reference texts and, for each of their windows, its place in the text of least rank."""

    def __init__(self, how: Repeats, texts: list[bytes], ranks: list[int]):
        self.how, self.texts = how, [how.symbols(t) for t in texts]
        parts = [(*how.windows(s, np.arange(len(s) - how.window + 1))[:3], np.full(len(s) - how.window + 1, i)) for i, s in enumerate(self.texts)]
        t1, t2, at, text = map(np.concatenate, zip(*parts))
        rank, key = np.array(ranks, np.int64)[text], one_key(t1, t2)
        order = np.lexsort((rank, key))
        kept = order[np.concatenate([[True], np.diff(key[order]) != 0])]
        self.key, self.at, self.text, self.rank = key[kept], at[kept], text[kept], rank[kept]

    def common(self, symbols: np.ndarray, at: int, text: int, place: int) -> int:
        """Length of the longest match of ``symbols`` from ``at`` with a text from ``place``."""
        other, length, step = self.texts[text], 0, 2 * self.how.window
        while True:
            a, b = symbols[at + length : at + length + step], other[place + length : place + length + step]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            if len(differ):
                return length + int(differ[0])
            length += n
            if n < step:
                return length
            step *= 2

    def factors(self, symbols: np.ndarray, keys: np.ndarray, rank: int) -> list[tuple[int, int]]:
        """First and last window start of the greedy factors that earlier texts have."""
        place = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        starts = np.flatnonzero((self.key[place] == keys) & (self.rank[place] < rank))
        found, i = [], 0
        while i < len(starts):
            at = int(starts[i])
            length = self.common(symbols, at, self.text[place[at]], self.at[place[at]])
            last = at + length - self.how.window
            if last >= at:
                found.append((at, last))
            # the next factor may begin within this one, with a window across its end
            i = int(np.searchsorted(starts, max(last, at) + 1))
        return found


def parse(how: Repeats) -> Callable[[pa.Table], pa.Table]:
    """Factor the documents of a task against its block.

    Returns factors, and the windows near them that share a core with the block
    but are in no factor.
    """

    def of_task(rows: pa.Table) -> pa.Table:
        is_reference = rows["ranges"].is_null()
        references, queries = rows.filter(is_reference), rows.filter(pc.invert(is_reference))
        block = Block(how, references["text"].to_pylist(), references["rank"].to_pylist())
        parts = []
        for doc, rank, text, ranges in zip(*(queries[c] for c in ("doc", "rank", "text", "ranges"))):
            symbols = how.symbols(text.as_py())
            t1, t2, at = how.windows(symbols, np.arange(len(symbols) - how.window + 1))[:3]
            inside = np.zeros(len(t1) + 1, np.int64)
            found = block.factors(symbols, one_key(t1, t2), rank.as_py())
            for starts in ranges.as_py():
                inside[starts["first"] : starts["last"] + 1] = 1
            for first, last in found:
                inside[first : last + 1] = 0
            rest = np.flatnonzero(inside)
            first, last = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
            n, none = len(found), np.zeros(len(found), np.int64)
            parts.append(
                (
                    np.full(n + len(rest), doc.as_py(), np.int64),
                    np.full(n + len(rest), rank.as_py(), np.int64),
                    np.concatenate([first, rest]).astype(np.int32),
                    np.concatenate([last, rest]).astype(np.int32),
                    np.concatenate([none, t1[rest]]),
                    np.concatenate([none, t2[rest]]),
                    np.arange(n + len(rest)) < n,
                )
            )
        schema = arrow_schema(FACTORS)
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*parts)], schema=schema) if parts else schema.empty_table()

    return of_task


def earlier_passages(texts: DataFrame, how: Repeats, block_words: int, task_words: int) -> DataFrame:
    """``doc`` and ``spans``: ranges of starts of windows that a text of lower rank has too.

    ``texts`` has ``doc`` (a key for each different row), ``rank`` and ``text``.
    """
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    anchors = write_and_reread(texts.mapInArrow(anchors_of(how), ANCHORS), "passage-anchors")
    by_rank = F.struct("rank", "doc", "size")
    cores = anchors.groupBy("core").agg(F.min(by_rank).alias("from"), F.max("rank").alias("most")).where("from.rank < most").select("core", "from")
    cores = write_and_reread(cores, "shared-cores")  # as a table of its own, so that Spark can split a core that very many documents have
    shared = anchors.join(cores, "core").where(F.col("from.rank") < F.col("rank")).select("doc", "size", "first", "last", "from")

    words = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("from.doc"), F.lit(words // (6 * block_words) + 1)).alias("block")
    needs = shared.groupBy("doc", "size", block).agg(F.collect_list(F.struct("first", "last")).alias("ranges"), F.collect_set("from.doc").alias("references"))
    needs = write_and_reread(needs, "passage-blocks")
    # a block that many documents need is copied to several tasks
    parts = needs.groupBy("block").agg(F.ceil(F.sum("size") / task_words).alias("parts"))
    asked = needs.join(parts, "block").select("doc", "block", F.pmod(F.xxhash64("doc"), F.col("parts")).alias("part"), "ranges")
    given = needs.select("block", F.explode("references").alias("doc")).distinct().join(parts, "block")
    given = given.select("doc", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.lit(None).cast("array<struct<first: int, last: int>>").alias("ranges"))
    sent = texts.join(asked.unionByName(given), "doc").select("block", "part", "doc", "rank", "text", "ranges")
    found = write_and_reread(sent.groupBy("block", "part").applyInArrow(parse(how), FACTORS), "passage-factors")

    window = ["t1", "t2"]
    rest = found.where("not factor")
    repeated = rest.groupBy(*window).agg(F.min("rank").alias("least"), F.max("rank").alias("most")).where("least < most")
    late = rest.join(repeated, window).where("rank > least").select("doc", "first", "last")
    spans = F.collect_list(F.struct("first", "last")).alias("spans")
    return found.where("factor").select("doc", "first", "last").unionByName(late).groupBy("doc").agg(spans)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_words: int = 2_000_000, task_words: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by blanks, to every row.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller id; the first document keeps its text. Runs never
    cross documents and are judged on the input. Null texts have no words. A
    row without an id comes after all others; rows with the same id don't count
    as earlier than each other. Input columns of the new names are renamed
    ``_input_<n>_<name>``. ``block_words`` and ``task_words`` bound the
    reference text and the documents that a task holds, on average.
    """
    docs, _ = set_aside(docs, ["n_words", "n_removed", "kept", "_key", "doc", "spans"])
    docs = docs.withColumn("_key", row_key(docs, id_col, text_col))
    how = Repeats(word_symbols, window, span=window * 3 // 5, gram=min(3, window // 4), earlier=True)
    rank = F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1))
    texts = docs.select(F.col("_key").alias("doc"), rank.alias("rank"), F.col(text_col).alias("text"))

    @F.pandas_udf(CUT)
    def cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, z in zip(text, first, last):
            words = WORDS.findall(t or "")
            kept, done = [], 0
            for start, end in covered(a, z, window, len(words)):
                kept += words[done:start]
                done = end
            kept += words[done:]
            rows.append((len(words), len(words) - len(kept), " ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = docs.join(earlier_passages(texts, how, block_words, task_words), F.col("_key") == F.col("doc"), "left")
    parts = cut(F.col(text_col), F.col("spans")["first"], F.col("spans")["last"])
    return found.withColumn("_cut", parts).select(*(F.col(f"`{c}`") for c in docs.columns if c != "_key"), "_cut.*")
