"""Audit how far the term frequencies of sources lie apart within each language.

Every source of a language is a group with a sparse array of term counts, cut
into blocks of bounded length and sorted by term number. For each unordered pair
of groups, the arrays of one block meet in one task: the terms of the shorter
array are looked up in the longer one, and terms that both, one or none of the
groups have are priced apart, in both directions at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlane.session import write_and_reread

COUNTED = "lang string, source string, term binary, n bigint, docs bigint"
PRICED = "lang string, low string, high string, low_value bigint, high_value bigint, terms bigint"
PARTS = 1_000_000_000  # shares are counted in parts of this size

# Terms are runs of letters A-Z in either case and of all characters beyond ASCII.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PIECE = 1 << 22


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece of it at a time."""
    text, at = text.translate(LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def count_terms(batches: Iterator[pa.RecordBatch], at_once: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Partial sums per group and term: occurrences, and documents that hold the term."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            names = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            values = [pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, *values], ["lang", "source", "term", "n", "docs"])
        found.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            n, docs = found.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            seen: set[bytes] = set()
            for words in terms_of(text):
                n.update(words)
                seen.update(words)
            docs.update(seen)
            held += len(n)
            if held > at_once:
                yield from rows()
                held = 0
    yield from rows()


def whole(a: Column, b: Column) -> Column:
    """Whole part of a quotient of integers."""
    return F.call_function("div", a, b)


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(PARTS * (count + 1) / (total + terms))``, in two steps that stay within 64 bits."""
    size, first = total + terms, (count + 1) * 10_000
    return 1 + whole(first, size) * (PARTS // 10_000) + whole((first % size) * (PARTS // 10_000), size)


def shares(count: np.ndarray, size: int) -> np.ndarray:
    """``share`` of an array of counts; ``size`` is total and terms together."""
    first = (count + 1) * 10_000
    return 1 + first // size * (PARTS // 10_000) + first % size * (PARTS // 10_000) // size


def distance(p, q):
    return (p - q) * (p - q) // q


def merge_pair(low: pa.Table, high: pa.Table) -> pa.Table:
    """What the terms of one block add to the distances between two groups, both ways."""
    given = (low if low.num_rows else high).to_pylist()[0]
    ids, counts = zip(*((t["ids"][0].values.to_numpy(), t["counts"][0].values.to_numpy()) if t.num_rows else (np.zeros(0, np.int64),) * 2 for t in (low, high)))
    p, q = (shares(c, given[size]) for c, size in zip(counts, ("low_size", "high_size")))
    p0, q0 = (shares(np.zeros(1, np.int64), given[size]) for size in ("low_size", "high_size"))
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    place = np.searchsorted(ids[long], ids[short])
    hit = np.zeros(len(place), bool)
    inside = place < len(ids[long])
    hit[inside] = ids[long][place[inside]] == ids[short][inside]
    both = [np.flatnonzero(hit), place[hit]]
    both = both if short == 0 else both[::-1]
    one = [np.delete(x, b) for x, b in zip((p, q), both)]
    forth = distance(p[both[0]], q[both[1]]).sum() + distance(one[0], q0).sum() + distance(p0, one[1]).sum()
    back = distance(q[both[1]], p[both[0]]).sum() + distance(q0, one[0]).sum() + distance(one[1], p0).sum()
    n = len(p) + len(q) - len(both[0])
    return pa.table({"lang": [given["lang"]], "low": [given["low"]], "high": [given["high"]], "low_value": [int(forth)], "high_value": [int(back)], "terms": [n]})


def source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    most_terms: int = 200,
    block_terms: int = 250_000,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Distances of every source of a language from the others, and the terms it overuses.

    Returns ``lang, source, part, item, value, rank``. A language keeps the terms
    that at least ``min_documents`` of its documents hold. The share ``p`` of a
    kept term in a group is smoothed, so that no share is 0, and the distance of
    shares is ``floor((p - q)**2 / q)``. In part ``pair``, ``item`` is another
    source of the language and ``value`` the sum over all kept terms; in part
    ``term``, ``item`` is one of the ``most_terms`` terms that lie furthest above
    their share in the language. Integers throughout: exact for up to 9e13 terms.

    Null texts, languages and sources are empty ones; repeated rows each count.
    A group without terms has distances like any other, and 0 in a language
    without kept terms. An empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    partial = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, COUNTED)
    # dealt once by language and term; both sums then stay where the rows are
    summed = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = write_and_reread(kept.filter(F.col("docs") >= min_documents).withColumn("id", F.monotonically_increasing_id()).drop("docs"), "kept-terms")

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    held = kept.select("lang", "term", "id", "lang_n", F.explode("held").alias("h")).select("lang", "term", "id", "lang_n", "h.*")
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = write_and_reread(groups, "term-groups")
    blocks = (groups.agg(F.max("terms")).first()[0] or 0) // block_terms + 1
    held = held.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))

    # one row per ordered pair of groups, as many as the result has
    every = groups.groupBy("lang").agg(F.collect_list(F.struct(F.col("source").alias("other"), F.col("total").alias("other_total"))).alias("others"))
    pairs = groups.join(every, "lang").withColumn("o", F.explode("others")).select("lang", "source", "total", "terms", "o.*").filter("source <> other")
    cells = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = held.groupBy("lang", "source", "block").agg(cells.alias("cells")).select("lang", "source", "block", F.col("cells.id").alias("ids"), F.col("cells.n").alias("counts"))
    arrays = write_and_reread(arrays, "term-arrays")

    def side(name: str, other: str) -> DataFrame:
        sizes = (F.col("total") + F.col("terms")).alias(f"{name}_size"), (F.col("other_total") + F.col("terms")).alias(f"{other}_size")
        own = pairs.filter("source < other" if name == "low" else "source > other")
        own = own.select("lang", "source", F.col("source").alias(name), F.col("other").alias(other), *sizes)
        columns = "lang", "low", "high", "low_size", "high_size", "block", "ids", "counts"
        rows = arrays.join(own, ["lang", "source"]).select(*(F.col(c).alias(c) for c in columns))  # both sides read the same table
        return rows.groupBy("lang", "low", "high", "block")

    priced = side("low", "high").cogroup(side("high", "low")).applyInArrow(merge_pair, PRICED)
    priced = priced.groupBy("lang", "low", "high").agg(*(F.sum(c).alias(c) for c in ("low_value", "high_value", "terms")))
    priced = priced.select("lang", F.explode(F.array(*(F.struct(F.col(a).alias("source"), F.col(b).alias("other"), F.col(f"{a}_value").alias("value"), F.col("terms").alias("met")) for a, b in (("low", "high"), ("high", "low"))))).alias("p")).select("lang", "p.*")
    none = F.lit(0).cast("bigint")
    p, q = share(none, F.col("total"), F.col("terms")), share(none, F.col("other_total"), F.col("terms"))
    absent = (F.col("terms") - F.coalesce("met", none)) * whole((p - q) * (p - q), q)
    pair = pairs.join(priced, ["lang", "source", "other"], "left").withColumn("value", F.when(F.col("terms") > 0, F.coalesce("value", none) + absent).otherwise(none))
    pair = pair.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    over = held.join(groups, ["lang", "source"]).withColumn("p", p).withColumn("q", q).filter("p > q")
    over = over.select("lang", "source", "block", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    by_value = F.desc("value"), F.asc("item")
    for group in (["lang", "source", "block"], ["lang", "source"]):  # a block at a time first, so that no task gets all terms of a group
        over = over.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*by_value))).filter(F.col("rank") <= most_terms)
    ranked = pair.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))
    return ranked.unionByName(over.drop("block"))
