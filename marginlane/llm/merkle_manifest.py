"""A manifest of digests that proves which rows a dataset holds.

Rows are the leaves of one hash tree per group, and the groups' roots are the
leaves of a tree above them. On every level each node is joined with its
siblings, whose places follow from its own, and the first node of each run emits
the parent. The siblings on the way from a leaf to the root are its proof: with
them, one row can be checked against the root without the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlane.operators.ranking import number_in_order
from marginlane.session import write_and_reread

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES_PER_TASK = 50_000
DIGEST = 32  # bytes


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes before it, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def hexed(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def sibling(place: Column, turn: int, fan_out: int) -> Column:
    """Place of the ``turn``-th next node of the same run, round the run's end."""
    if fan_out == 2:
        return place.bitwiseXOR(F.lit(1))
    return place - place % fan_out + (place % fan_out + turn) % fan_out


def grow(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels of the trees, leaves first: ``tree, place, count, digest, siblings``.

    ``count`` is the number of nodes that the tree has on the level. A tree
    leaves off at the level where it has one.
    """
    levels = []
    size = nodes.filter("place = 0").agg(F.max("count"), F.sum("count")).first()
    most, rows = size[0] or 1, size[1] or 0
    while True:
        level = nodes.alias("n")
        others = []
        for turn in range(1, fan_out):
            beside = nodes.select(F.col("tree").alias(f"_t{turn}"), F.col("place").alias(f"_p{turn}"), F.col("digest").alias(f"_d{turn}"))
            level = level.join(beside, (F.col("tree") == F.col(f"_t{turn}")) & (sibling(F.col("n.place"), turn, fan_out) == F.col(f"_p{turn}")), "left")
            others.append(F.struct(F.col(f"_p{turn}").alias("p"), F.col(f"_d{turn}").alias("d")))
        found = F.array_sort(F.filter(F.array(*others), lambda o: o["p"].isNotNull()))
        siblings = F.aggregate(found, F.lit(b""), lambda all_, o: F.concat(all_, o["d"]))
        level = level.select("n.*", siblings.alias("siblings")).coalesce(rows // NODES_PER_TASK + 1)
        levels.append(write_and_reread(level, "manifest-level"))
        if most == 1:
            return levels
        parent = F.unhex(F.sha2(hexed(F.concat("digest", "siblings")), 256))
        first = levels[-1].filter((F.col("place") % fan_out == 0) & (F.col("count") > 1))
        nodes = first.select("tree", (F.col("place") / fan_out).cast("bigint").alias("place"), F.ceil(F.col("count") / fan_out).alias("count"), parent.alias("digest"))
        most, rows = -(-most // fan_out), -(-rows // fan_out)


def proofs(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """``tree, place, top, path`` of the leaves: root of the tree and siblings on the way to it."""
    above = None
    for height, level in reversed(list(enumerate(levels))):
        own = level.filter("count = 1").select("tree", "place", F.col("digest").alias("top"), F.lit(b"").alias("path"))
        if above is not None:
            up = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "top", F.col("path").alias("_path"))
            on = (F.col("tree") == F.col("_tree")) & ((F.col("place") / fan_out).cast("bigint") == F.col("_place"))
            below = level.filter("count > 1").join(up, on).select("tree", "place", "top", F.concat("siblings", "_path").alias("path"))
            own = own.unionByName(below)
        # stored now and then, so that no plan holds the joins of all levels
        above = write_and_reread(own, "manifest-paths") if height and height % 4 == 0 else own
    return above


def fold(digest: Column, place: Column, count: Column, path: Column, fan_out: int) -> Column:
    """The root that a leaf's digest (hex) and the siblings on its way give."""

    def climb(s: Column, _: Column) -> Column:
        slot = s["place"] % fan_out
        others = F.least(F.lit(fan_out), s["count"] - s["place"] + slot) - 1
        left = F.substring(path, s["at"], (slot * DIGEST).cast("int"))
        right = F.substring(path, s["at"] + (slot * DIGEST).cast("int"), ((others - slot) * DIGEST).cast("int"))
        above = F.struct(
            F.sha2(F.concat(hexed(left), s["digest"], hexed(right)), 256).alias("digest"),
            F.floor(s["place"] / fan_out).alias("place"),
            F.ceil(s["count"] / fan_out).alias("count"),
            (s["at"] + (others * DIGEST).cast("int")).alias("at"),
        )
        return F.when(s["count"] > 1, above).otherwise(s)

    start = F.struct(digest.alias("digest"), place.alias("place"), count.alias("count"), F.lit(1).alias("at"))
    most = F.length(F.bin(count))  # levels, if runs were as short as can be
    return F.aggregate(F.sequence(F.lit(1), most), start, climb)["digest"]


def dataset_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    received: Mapping[str, str] | None = None,
    fan_out: int = 2,
    id_col: str = "doc_id",
    group_col: str = "lang",
) -> DataFrame:
    """One row per input row: ``<id_col>, leaf, subroot, root, proof``, and the check of what was received.

    ``leaf`` is the digest of the fields. The leaves of a group, in ascending
    order of id, form a tree of runs of ``fan_out`` with root ``subroot``; the
    subroots in ascending order of group form one with root ``root``. A last run
    may be shorter. ``proof`` holds the siblings from the leaf up to the root,
    32 bytes each.

    ``received`` names columns with values that arrived for some fields. Then
    ``folded_root`` is the root that the received row and its proof give, and
    ``verified`` says whether it is the root.

    Null ids and groups come first, and a null group is a group. Rows with equal
    ids stand in order of their digests. A tree of one leaf is that leaf. An
    empty table gives no rows.
    """
    received = received or {}
    leaf = row_digest([F.col(f) for f in fields])
    same = F.lit(True)
    for name, other in received.items():
        same = same & F.col(name).eqNullSafe(F.col(other))
    arrived = F.when(same, F.col("leaf")).otherwise(row_digest([F.col(received.get(f, f)) for f in fields])) if received else F.col("leaf")
    columns = docs.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_of_group"), leaf.alias("leaf"), *(F.col(c) for c in {*fields, *received.values()}))
    leaves = write_and_reread(columns.select("_id", "_of_group", "leaf", arrived.alias("arrived")), "manifest-leaves")
    leaves = number_in_order(leaves, "_of_group", [F.asc_nulls_first("_id"), F.asc("leaf")], "manifest-order")
    groups = leaves.filter("place = 0").select("_of_group", F.lit(0).alias("all"))
    groups = write_and_reread(number_in_order(groups, "all", [F.asc_nulls_first("_of_group")], "manifest-groups").select(F.col("_of_group").alias("_g"), F.col("place").alias("tree"), F.col("count").alias("trees")), "manifest-trees")
    leaves = leaves.join(groups, F.col("_of_group").eqNullSafe(F.col("_g"))).drop("_g", "_of_group")

    trees = proofs(grow(leaves.select("tree", "place", "count", F.unhex("leaf").alias("digest")), fan_out), fan_out)
    tops = groups.join(trees.filter("place = 0").select("tree", "top"), "tree")
    tops = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("count"), F.col("top").alias("digest"))
    over = proofs(grow(tops, fan_out), fan_out).select(F.col("place").alias("tree"), F.col("top").alias("root"), F.col("path").alias("_over"))
    found = leaves.join(trees, ["tree", "place"]).join(over, "tree")
    rows = found.select(F.col("_id").alias(id_col), "leaf", hexed(F.col("top")).alias("subroot"), hexed(F.col("root")).alias("root"), F.concat("path", "_over").alias("proof"), "arrived", "path", "_over", "tree", "trees", "place", "count")
    if received:
        subroot = fold(F.col("arrived"), F.col("place"), F.col("count"), F.col("path"), fan_out)
        rows = rows.withColumn("_sub", subroot)
        rows = rows.withColumn("folded_root", fold(F.col("_sub"), F.col("tree"), F.col("trees"), F.col("_over"), fan_out)).withColumn("verified", F.col("folded_root") == F.col("root"))
    return rows.drop("arrived", "path", "_over", "tree", "trees", "place", "count", "_sub")
