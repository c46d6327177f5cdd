"""Trailing baselines: compare each item with the mean of the items just before it.

A literal window ``partitionBy(key).orderBy(t).rowsBetween(-k, -1)`` sends
every item of a key to one task; a key (an account, a field) can hold a large
share of all items. Here the order is cut into time buckets and the window is
partitioned by (key, bucket). The first items of a bucket need the last ``k``
items of earlier buckets: those ("halo" rows) are taken from the per-bucket
tails, a table of at most ``k`` rows per (key, bucket), and added to the
bucket before the window runs. Results equal the unbucketed window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(
    df: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
    k: int,
    bucket: Column,
) -> DataFrame:
    """Add ``baseline_<v>`` = mean of ``v`` over up to ``k`` preceding items of the same key.

    ``order`` sorts items ascending with nulls first; ``bucket`` must be
    non-decreasing along that order (e.g. the month of the first order column,
    with a constant smallest value for nulls). The first item of a key gets null.
    """
    d = df.withColumn("_bucket", bucket).withColumn("_real", F.lit(True))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    tail_w = Window.partitionBy(*key, "_bucket").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    tails = d.withColumn("_tail_pos", F.row_number().over(tail_w)).where(F.col("_tail_pos") <= k)
    buckets = d.select(*key, F.col("_bucket").alias("_target")).distinct()
    halo_all = tails.join(buckets, key).where(F.col("_bucket") < F.col("_target"))
    halo_w = Window.partitionBy(*key, "_target").orderBy(
        F.col("_bucket").desc(), *[F.col(c).desc_nulls_last() for c in order]
    )
    halo = (
        halo_all.withColumn("_hpos", F.row_number().over(halo_w))
        .where(F.col("_hpos") <= k)
        .select(*key, *order, *values, F.col("_target").alias("_bucket"), F.lit(False).alias("_real"))
    )
    current = d.select(*key, *order, *values, "_bucket", "_real")
    both = current.unionByName(halo)
    # Halo rows carry earlier order values than every real row of the bucket.
    w = Window.partitionBy(*key, "_bucket").orderBy(*ordering).rowsBetween(-k, -1)
    out = both.withColumns({f"baseline_{v}": F.avg(v).over(w) for v in values}).where("_real")
    extra = [c for c in df.columns if c not in set(key) | set(order) | set(values)]
    if extra:
        out = out.join(df.select(*key, *order, *extra), key + order, "left")
    return out.drop("_bucket", "_real")
