"""Join near-duplicate documents on the Jaccard similarity of their word n-grams.

MinHash bands bring similar texts together: the number of bands follows from
the recall wanted at the threshold. Texts that share a band hash are linked to
the least of them, and connected texts form a cell of candidates. A cell is
compared on full n-gram sets as a whole or, where its texts hang together only as
a chain, band by band. Large groups are compared in blocks, so that neither a
pair table nor a whole group ever stands in one task. Copies are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import bring_back, set_aside
from marginlane.llm.fingerprints import Runs, mix, word_symbols
from marginlane.session import write_and_reread

SKETCH = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("node", pa.int64()), ("grams", pa.int64()), ("bands", pa.list_(pa.int64()))])
VERIFIED = "node bigint, root bigint, links bigint"
# n-grams that the texts of a block may have in all: 8 bytes each, and several arrays of them.
BLOCK_GRAMS = 4_000_000


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Least number of bands of ``rows`` hashes that finds a pair of this similarity with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def n_grams(text: bytes, n: int) -> np.ndarray:
    """Fingerprints of the different n-grams; a shorter text is one n-gram, none has no words."""
    words = word_symbols(text)
    n = min(n, len(words))
    first = np.arange(len(words) - n + 1) if n else np.zeros(0, np.int64)
    return np.unique(Runs(words)(first, first + n))


def sketch(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band over the least hashes of its rows."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None] | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        np.minimum(least, mix_light(grams[None, i : i + 2048], factors).min(axis=1), out=least)
    order = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return mix((mix(least).reshape(bands, rows) * order).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def mix_light(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    product = values * factors
    return product ^ (product >> np.uint64(32))


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node connected with it, from edges ``a``, ``b``.

    Alternates the large-star and small-star steps until every node hangs on its
    root; each step is stored, and only counts come to the driver.
    """

    def star(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return pairs.join(least, "a")

    edges, before = write_and_reread(edges.filter("a <> b").distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        small = small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = write_and_reread(small.filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def compare(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets reach the similarity, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    column = np.cumsum(times > 1)[gram[shared]] - 1
    owner = owner[shared]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((times > 1).sum()), 4096):
        a, z = np.searchsorted(column, (low, low + 4096))
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[a:z], column[a:z] - low] = 1
        common += block @ block.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-3


def met_before(bands: np.ndarray, band: int) -> np.ndarray:
    """Which pairs of texts share one of the bands before this one, as a matrix."""
    met = np.zeros((len(bands), len(bands)), bool)
    for hashes in bands[:, :band].T:
        met |= hashes[:, None] == hashes
    return met


def groups_to_compare(cells: DataFrame, banded: DataFrame, block: int) -> DataFrame:
    """Groups of texts that hold every candidate pair: ``node``, ``grams``, ``cell`` and ``band``.

    ``cells`` has ``node``, ``root``, ``grams``; ``banded`` has ``node`` and the
    hashes (``hash``) of its bands (``band``) that other texts share. A cell is one
    group (``band`` is null) up to ``block`` texts, and beyond that if comparing
    it whole takes no more pairs than comparing band by band. So a long chain of
    texts takes work in proportion to its length.
    """
    sizes = cells.groupBy("root").agg(F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > block)
    inside = banded.join(cells, "node").join(large, "root", "left_semi")
    by_band = inside.groupBy("root", "hash").agg(F.count("*").alias("m")).groupBy("root").agg(F.sum(F.col("m") * F.col("m")).alias("pairs"))
    chains = large.join(by_band, "root").filter(F.col("pairs") < F.col("n") * F.col("n")).select("root")
    whole = cells.join(chains, "root", "left_anti").select("node", "grams", F.col("root").alias("cell"), F.lit(None).cast("int").alias("band"))
    return whole.unionByName(inside.join(chains, "root", "left_semi").select("node", "grams", F.col("hash").alias("cell"), "band"))


def link_texts(docs: DataFrame, n: int, similarity: float, recall: float, rows: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Sketches of all rows of ``key, doc_id, text``, and ``node, root, links`` of all texts with links."""
    bands = bands_for(similarity, recall, rows)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, hashes = [], [], []
            for text in batch.column(2):
                grams = n_grams(text.as_py() or b"", n)
                nodes.append(int(mix(mix(grams).sum(keepdims=True)).view(np.int64)[0]) if len(grams) else None)
                sizes.append(len(grams))
                hashes.append(sketch(grams, bands, rows).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(hashes, SKETCH.field(4).type)], schema=SKETCH)

    texts = docs.select("key", "doc_id", F.col("text").cast("binary").alias("text"))
    every = write_and_reread(texts.mapInArrow(sketches, "key bigint, doc_id bigint, node bigint, grams bigint, bands array<bigint>"), "sketches")

    nodes = every.filter("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.min("grams").alias("grams"), F.min_by("bands", "key").alias("bands"))
    nodes = write_and_reread(nodes, "texts")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    met = banded.groupBy("hash").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    banded = write_and_reread(banded.join(met, "hash").select("node", "band", "hash", "least"), "shared-bands")
    roots = connect(banded.select(F.col("node").alias("a"), F.col("least").alias("b")))
    cells = write_and_reread(roots.join(nodes.select("node", "grams"), "node"), "cells")
    groups = write_and_reread(groups_to_compare(cells, banded, block), "groups")

    # Small groups share tasks; a large one is cut into blocks, and each pair of blocks meets once.
    parts = F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int")
    sizes = groups.groupBy("cell").agg(parts.alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (
        groups.join(sizes, "cell").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "cell", "band", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    texts_in, grams_in = groups.agg(F.count("*"), F.coalesce(F.sum("grams"), F.lit(0))).first()
    tasks = max(texts_in // block, grams_in // BLOCK_GRAMS) + 1
    task = F.when((F.col("low") == 0) & (F.col("high") == 0), F.pmod(F.xxhash64("cell"), F.lit(tasks))).otherwise(F.xxhash64("cell", "low", "high"))
    at = dealt.groupBy("node").agg(F.collect_list(F.struct("cell", "band", "own", "low", "high", task.alias("task"))).alias("at"))
    found = texts.join(nodes.join(at, "node").select("node", "key", "copies", "bands", "at"), "key")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, cell in group.drop_duplicates(["cell", "low", "high", "node"]).groupby(["cell", "low", "high"], sort=False):
            node, copies, own = (cell[c].to_numpy() for c in ("node", "copies", "own"))
            linked = compare([n_grams(t, n) for t in cell["text"]], similarity)
            np.fill_diagonal(linked, False)
            if not pd.isna(band := cell["band"].iloc[0]):  # a pair counts in the first band that it shares
                linked &= ~met_before(np.stack(cell["bands"]), int(band))
            if (cell["low"] != cell["high"]).iloc[0]:
                linked &= own[:, None] != own
            root, before = node, None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            links = linked @ copies
            out.append(pd.DataFrame({"node": node, "root": root, "links": links})[links > 0])
        return pd.concat(out)

    rows_of = found.select("node", "copies", "text", "bands", F.explode("at").alias("at"))
    # Only groups that are one band need the sketches.
    rows_of = rows_of.select("node", "copies", "text", F.when(F.col("at.band").isNotNull(), F.col("bands")).alias("bands"), "at.*")
    verified = write_and_reread(rows_of.groupBy("task").applyInPandas(verify, VERIFIED), "verified-links")
    roots = connect(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return every, nodes.select("node", "copies").join(verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")


def near_duplicates(
    docs: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    rows: int = 4,
    block: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``key``.

    Two documents are linked if the sets of their word n-grams have at least
    this Jaccard similarity; texts of fewer words are one n-gram. ``n_links``
    counts linked documents, copies included. ``class_id`` is the least id that
    links lead to. Texts without words (null too) have no links. Repeated rows
    are copies of each other. ``key`` is a hash of id and text.
    """
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    every, linked = link_texts(keyed, n, similarity, recall, rows, block)
    ids = every.join(linked.select("node", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "node", "left")
    classes = ids.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return ids.join(classes, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "key", "root"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each class the one with the least id stays, in its own columns.

    Of repeated rows one stays.
    """
    own, moved = set_aside(docs, ["_key", "_id"])
    found = near_duplicates(own, id_col=id_col, text_col=text_col, **options)
    first = found.groupBy(F.coalesce("root", "key").alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    first = first.select(F.col("first.key").alias("_key"), F.col("first.doc_id").alias("_id"))
    own = own.withColumn("_key", F.xxhash64(id_col, text_col)).withColumn("_id", F.col(id_col).cast("bigint"))
    same = (own["_key"] == first["_key"]) & own["_id"].eqNullSafe(first["_id"])
    return bring_back(own.join(first, same, "left_semi").dropDuplicates(["_key", "_id"]), docs.columns, moved)
