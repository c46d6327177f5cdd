"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document of a source with target
``t`` and size ``s`` is to be taken ``t / s`` times on average: its whole part
for certain, the rest with that probability. The fractions of a source are
rounded together: two documents at a time pass word mass between them at random
until one fraction is 0 or 1, which keeps the words taken in total. Documents
meet in buckets of bounded size; the one fraction that each bucket leaves goes
up a tree of further buckets until one document per source remains.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlane.llm.corpus import bring_back, count_words, set_aside
from marginlane.session import write_and_reread

PAIRED = "source string, bucket bigint, doc_id bigint, no_id boolean, size bigint, units bigint, fraction double, extra int"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source.

    Sources in code-point order, null last, take the weights in turn. Targets
    share the size of all sources by weight, but none exceeds ``most`` times its
    source's size; what a source can't take goes to the others by weight. So
    every target is the lesser of its limit and one common level times its
    weight, and the level follows from running sums in the order in which
    sources reach their limits. The table has one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    every = Window.partitionBy(F.lit(1))
    by_limit = every.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    limit = most * F.col("source_size")
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("level", level)
        # the first source that stays below its limit sets the level for all after it
        .withColumn("common", F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct("place", "level"))).over(every)["level"])
        .withColumn("target", F.coalesce(F.least(limit, F.col("common") * F.col("weight")), limit))
        .select("source", "source_size", "target")
    )


def pass_mass(a: dict, b: dict, draw: random.Random) -> tuple[dict, dict]:
    """Move words between two fractions until one is whole; the mean of each stays. Returns (whole, other)."""
    wa, wb = a["size"] * a["units"], b["size"] * b["units"]
    up = min(wa * (1 - a["fraction"]), wb * b["fraction"])
    down = min(wa * a["fraction"], wb * (1 - b["fraction"]))
    move = up if draw.random() * (up + down) < down else -down
    a["fraction"] += move / wa
    b["fraction"] -= move / wb
    for x, other in ((a, b), (b, a)):
        if min(x["fraction"], 1 - x["fraction"]) < 1e-9:
            x["extra"] = round(x["fraction"])
            return x, other
    raise ArithmeticError("no fraction became whole")


def round_bucket(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round all fractions of a bucket but one; at the top of the tree that one too."""
    rows_in = list(rows.columns)
    rows = rows.drop(columns="extra").sort_values(["no_id", "doc_id", "size"]).to_dict("records")
    draw = random.Random(f"{seed}/{rows[0]['source']}/{rows[0]['doc_id']}/{len(rows)}")
    draw.shuffle(rows)
    out, open_one = [], None
    for row in rows:
        if open_one is None:
            open_one = row
            continue
        whole, other = pass_mass(open_one, row, draw)
        out.append(whole)
        open_one = other if min(other["fraction"], 1 - other["fraction"]) >= 1e-9 else None
        if open_one is None:
            out.append(other | {"extra": round(other["fraction"])})
    if open_one is not None:
        out.append(open_one | ({"extra": int(draw.random() < open_one["fraction"])} if last else {}))
    return pd.DataFrame(out).reindex(columns=rows_in).astype({"extra": "Int32"})


def rounder(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: round_bucket(rows, seed, last)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
    bucket_rows: int = 2_000,
    fan_in: int = 64,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies, taken``.

    Sizes count words. A null source is a source of its own, a null or empty
    text has size 0 and is taken 0 words. Rows that agree in id, source and size
    are rounded as one. The same table gives the same result however its rows
    are stored.
    """
    measured = write_and_reread(
        docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            count_words(text_col).alias("size"),
        ),
        "document-sizes",
    )
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sizes.drop("source_rows"), weights, most)
    plan = write_and_reread(
        targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "source_rows"), "source-targets"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        measured.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select("d.*", "source_size", "target", "source_rows")
        .withColumn("sure", F.floor(rate + 1e-12).cast("int"))
        .withColumn("fraction", F.greatest(rate - F.col("sure"), F.lit(0.0)))
    )

    buckets = F.ceil(F.col("source_rows") / bucket_rows)
    level = (
        planned.filter((F.col("size") > 0) & (F.col("fraction") > 1e-9))
        .withColumn("no_id", F.col("doc_id").isNull())
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
        .groupBy("source", "doc_id", "no_id", "size", "fraction", F.pmod(F.xxhash64("doc_id"), buckets).alias("bucket"))
        .agg(F.count("*").alias("units"))
        .withColumn("extra", F.lit(None).cast("int"))
        .select(*(c.split()[0] for c in PAIRED.split(", ")))
    )
    width = -(-(plan.agg(F.max("source_rows")).first()[0] or 1) // bucket_rows)
    rounded = None
    while True:
        last = width <= 1
        level = write_and_reread(level.groupBy("source", "bucket").applyInPandas(rounder(seed, last), PAIRED), "rounded-fractions")
        done = level.filter(F.col("extra").isNotNull())
        rounded = done if rounded is None else rounded.unionByName(done)
        if last:
            break
        width = -(-width // fan_in)
        level = level.filter(F.col("extra").isNull()).withColumn("bucket", F.floor(F.col("bucket") / fan_in))

    rounded = rounded.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id")))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "source", "size")]
    copies = F.col("sure") + F.coalesce("extra", F.lit(0))
    return (
        planned.alias("p").join(rounded.alias("r"), same, "left")
        .select("p.doc_id", "p.source", "p.size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, in their own columns."""
    own, moved = set_aside(docs, ["_size", "_copies"])
    mix = mix_sources(docs, id_col=id_col, source_col=source_col, text_col=text_col, **options)
    mix = mix.filter("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("_copies"))
    own = own.withColumn("_size", count_words(text_col))
    same = [
        F.col(f"d.`{c}`").cast(t).eqNullSafe(F.col(f"m.{m}"))
        for c, t, m in ((id_col, "bigint", "doc_id"), (source_col, "string", "source"), ("_size", "bigint", "size"))
    ]
    taken = own.alias("d").join(mix.alias("m"), same).select("d.*", "_copies")
    return bring_back(taken.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))), docs.columns, moved)
