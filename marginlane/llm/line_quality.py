"""Quality rules: per-document limits, and template lines that many documents of a host share.

Menus, notices and footers repeat across the documents of a host. Lines are
normalised and hashed, the different documents that hold each are counted per
host, and lines that a share of them holds are removed. A document that loses too many of
its words is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import BLANKS, WORD, bring_back, set_aside
from marginlane.session import write_and_reread

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
SYMBOLS = "#*$%&|<>"
PLACES = 48  # of a signature; a multiple of 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, run: int = 3) -> Column:
    """Number of words that stand in a run of words found twice or more."""

    def of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - run)
        return let(F.transform(starts, lambda i: F.xxhash64(*(w[i + k] for k in range(run)))), repeated)

    def repeated(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.named_struct(F.lit("h"), h, F.lit("i"), i))
        # most texts repeat nothing, and needn't be sorted
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(placed), covered)).otherwise(0)

    def covered(runs: Column) -> Column:
        beside = F.zip_with(runs, F.slice(runs, 2, F.size(runs)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        places = F.flatten(F.filter(beside, lambda p: p.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(*(i + k for k in range(run)))))))

    return F.when(F.size(words) >= run, of(words)).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the per-document measures and ``base_failed``; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = let(
        F.array_remove(F.split(text, BLANKS), ""),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )
    too_much = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    return docs.withColumn("_m", measures).select("*", "_m.*").drop("_m").withColumn("base_failed", (F.col("n_words") < min_words) | too_much)


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, white space and digits."""
    return F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), BLANKS, " ")), "[0-9]+", "0"))


def likeness(text: Column) -> Column:
    """Two signatures of a text, ``all`` and ``even``: like texts agree in most places of both.

    They are least hashes over word 5-grams within lines. In ``even`` a line has
    at most eight of them, so that a long notice doesn't make short pages alike;
    in ``all`` a long text outweighs many menu lines.
    """
    plain = F.regexp_replace(F.lower(text), "[0-9]+", "0")

    def grams(line: Column) -> Column:
        words = F.array_remove(F.split(line, BLANKS), "")
        return let(words, lambda w: F.sort_array(F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(-1, 4)))))))

    def least(values: Column) -> Column:
        turns = F.array(*map(F.lit, range(PLACES)))
        sample = F.slice(F.sort_array(F.array_distinct(values)), 1, PLACES)
        return let(sample, lambda v: F.transform(turns, lambda turn: F.array_min(F.transform(v, lambda g: F.hash(g, turn)))))

    lines = F.transform(F.filter(F.split(plain, "\n"), lambda line: line.rlike(WORD)), grams)
    of_each = lambda x, n: F.flatten(F.transform(x, lambda g: F.slice(g, 1, n)))
    return let(lines, lambda x: F.struct(least(of_each(x, PLACES)).alias("all"), least(of_each(x, 8)).alias("even")))


def copied_pages(pages: DataFrame, min_alike_percent: int = 75) -> DataFrame:
    """``page`` and ``first`` of the texts (``page``, ``text``) that are near copies of another, ``first``."""
    signed = write_and_reread(pages.filter(F.col("text").rlike(WORD)).select("page", likeness(F.col("text")).alias("like")).dropDuplicates(["page"]), "page-likeness")
    bands = F.array(*(F.xxhash64(F.lit(i), F.slice("like.all", i + 1, 4)) for i in range(0, PLACES, 4)))
    banded = signed.select("page", F.explode(bands).alias("band"))
    met = banded.groupBy("band").agg(F.min("page").alias("first"), F.max("page").alias("last")).filter("first < last")
    pairs = banded.join(met, "band").filter("page > first").select("page", "first").distinct()
    both = pairs.join(signed, "page").join(signed.select(F.col("page").alias("first"), F.col("like").alias("other")), "first")
    alike = lambda part: 100 * F.size(F.filter(F.zip_with(f"like.{part}", f"other.{part}", lambda a, b: a == b), lambda same: same)) >= min_alike_percent * PLACES
    return both.filter(alike("all") & alike("even")).groupBy("page").agg(F.min("first").alias("first"))


def template_lines(docs: DataFrame, host_col: str, text_col: str, min_documents: int, min_percent: int) -> DataFrame:
    """Per document (``_key``): words in template lines, and the keys of these lines.

    Copies and near copies of a page count as one document, both where a line's
    documents are counted and where the host's are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pages = docs.select("_key", F.coalesce(F.xxhash64(host_col), F.lit(0)).alias("host"), F.xxhash64(text).alias("page"), text.alias("text"))
    copied = write_and_reread(copied_pages(pages), "copied-pages")
    different = F.count_distinct(F.coalesce("first", "page"))
    sizes = pages.filter(F.col("text").rlike(WORD)).select("host", "page").distinct().join(copied, "page", "left").groupBy("host").agg(different.alias("size"))
    rows = pages.select("_key", "host", "page", F.explode(F.split("text", "\n")).alias("text"))
    rows = rows.select("_key", "host", "page", line_key(F.col("text")).alias("line"), F.regexp_count("text", F.lit(WORD)).alias("words")).filter("words > 0")
    rows = write_and_reread(rows, "line-keys")  # texts are cut into lines once
    # few lines stand in enough texts, and only theirs are looked up among the copies
    held = rows.select("host", "line", "page").distinct()
    often = held.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).drop("n")
    counted = held.join(often, ["host", "line"]).join(copied, "page", "left").groupBy("host", "line").agg(different.alias("n"))
    shared = counted.join(sizes, "host").filter((F.col("n") >= min_documents) & (100 * F.col("n") >= min_percent * F.col("size"))).select("host", "line")
    return rows.join(shared, ["host", "line"]).groupBy("_key").agg(F.sum("words").alias("_lost"), F.collect_set("line").alias("_lines"))


def judge_quality(
    docs: DataFrame,
    min_documents: int = 5,
    min_percent: int = 10,
    min_left_percent: int = 50,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    **base,
) -> DataFrame:
    """Add the measures, ``kept``, ``n_template_words`` and the private columns ``_key`` and ``_lines``.

    A template line, of any length, stands in at least ``min_percent`` percent
    of a host's different documents, and in ``min_documents`` of them; null
    hosts are one host. A document is kept if it meets the base limits and
    at least ``min_left_percent`` of its words stand outside template lines.
    Repeated rows are each judged, alike.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_col, host_col, text_col))
    found = template_lines(keyed, host_col, text_col, min_documents, min_percent)
    # repeated rows share a key, and each of them added its words
    same = keyed.groupBy("_key").agg(F.count("*").alias("_rows")).filter("_rows > 1")
    found = found.join(same, "_key", "left").withColumn("_lost", F.col("_lost") / F.coalesce("_rows", F.lit(1))).drop("_rows")
    judged = measure(keyed, text_col, **base).join(found, "_key", "left").withColumn("n_template_words", F.coalesce("_lost", F.lit(0)).cast("bigint")).drop("_lost")
    left = F.col("n_words") - F.col("n_template_words")
    return judged.withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("n_words")))


def keep_good_text(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The documents kept, without their template lines, in their own columns."""
    own, moved = set_aside(docs, [*MEASURES, "kept", "n_template_words", "_key", "_lines", "_m", "_lost"])
    # stored, so that a filter on the verdict doesn't measure every text again
    verdicts = write_and_reread(judge_quality(own, id_col=id_col, host_col=host_col, text_col=text_col, **options).select("_key", "kept", "_lines"), "quality-verdicts")
    own = own.withColumn("_key", F.xxhash64(id_col, host_col, text_col))
    judged = own.join(verdicts.filter("kept").dropDuplicates(["_key"]), "_key")
    rest = F.array_join(F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains("_lines", line_key(line))), "\n")
    return bring_back(judged.withColumn(text_col, F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(rest)), docs.columns, moved)
