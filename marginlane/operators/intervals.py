"""Effective-dated lookups without fan-out.

Governed sheets (aliases, case packs) hold rows valid over inclusive date
windows, and windows of one key may overlap. Joining such a sheet straight to
a fact table can multiply fact rows, which then need a per-row shuffle to pick
one. Instead the sheet is cut once into non-overlapping segments per key, each
carrying the value the pick rule chooses over it; the fact table then joins
each segment at most once (equi-join on the key, date range as a residual),
so the large side is never multiplied or regrouped.

The work here runs on the sheet only and is partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_lookup(
    sheet: DataFrame,
    key: str,
    value: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    pick: str = "min",
) -> DataFrame:
    """Cut ``sheet`` into segments ``(key, seg_from, seg_to, value)``.

    Within each segment the set of covering rows is constant; ``value`` is
    the smallest (``pick='min'``) or largest (``pick='max'``) value of those
    rows, or the sorted array of all their values (``pick='all'``). ``seg_to`` is inclusive and null for an open end. Days covered by
    no row have no segment. Rows with a null ``valid_from`` are ignored.
    """
    s = sheet.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(value).alias("_v"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
    )
    bounds = (
        s.select("_k", F.col("_vf").alias("_b"))
        .unionByName(
            s.where(F.col("_vt").isNotNull()).select(
                "_k", F.date_add("_vt", 1).alias("_b")
            )
        )
        .distinct()
    )
    w = Window.partitionBy("_k").orderBy("_b")
    segs = bounds.select(
        "_k",
        F.col("_b").alias("seg_from"),
        F.date_sub(F.lead("_b").over(w), 1).alias("seg_to"),
    )
    agg = {"min": F.min, "max": F.max, "all": lambda v: F.array_sort(F.collect_set(v))}[pick]
    covered = (
        segs.join(s, "_k")
        .where(
            (F.col("_vf") <= F.col("seg_from"))
            & (F.col("_vt").isNull() | (F.col("_vt") >= F.col("seg_from")))
        )
        .groupBy("_k", "seg_from", "seg_to")
        .agg(agg("_v").alias("_v"))
    )
    return covered.select(
        F.col("_k").alias(key), "seg_from", "seg_to", F.col("_v").alias(value)
    )
