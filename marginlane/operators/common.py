"""Small plan-building helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction),
    so broadcasting it is bounded regardless of data volume. The join is an
    equi-join on a constant key, which plans as a broadcast hash join; no
    window without partition keys is ever used for grand totals.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def explode_values(df: DataFrame, name: str, values, dtype: str = "double") -> DataFrame:
    """One copy of each row per parameter value (a short literal list), as column ``name``."""
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return df.withColumn(name, F.explode(arr))


def smallest_k_joined(
    df: DataFrame, keys: list[str], value: str, k: int, sep: str = "|", salts: int = 64
) -> DataFrame:
    """Per group of ``keys``: the ``k`` smallest distinct non-null ``value``s, ascending, joined by ``sep``.

    Built in two ranking steps so no task ever holds a whole group: distinct
    values are first ranked within (group, hash bucket of the value) and only
    each bucket's ``k`` smallest survive; the final ranking per group then
    sees at most ``k * salts`` rows. A group holding a third of all rows is
    therefore spread over ``salts`` tasks.
    """
    from pyspark.sql import Window

    v = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    v = v.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(value)
    v = v.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(value)
    v = v.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return v.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(value)
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns, pairing them as a balanced tree.

    Each union re-checks the plans under it while the plan is built, so a
    left-deep chain of many deep plans costs quadratic build time; pairing
    keeps it to a logarithmic number of levels. The executed plan is the
    same flat union either way.
    """
    level = list(frames)
    while len(level) > 1:
        nxt = [a.unionByName(b) for a, b in zip(level[0::2], level[1::2])]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
