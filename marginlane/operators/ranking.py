"""Number the rows of groups in a given order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlane.session import write_and_reread


def number_in_order(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``place``, from 0 in each group, and ``count``, the rows of the group.

    Rows are sorted over ranges, equal values included, and stored with their
    range. Each range then learns how many rows of its groups lie before it, so
    that neither a group nor rows that tie ever stand in one task. Groups come
    in ascending order, a null group first.
    """
    by = [F.asc_nulls_first(group), *order]
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # row number within the task
    ranges = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_range", F.spark_partition_id()).withColumn("_at", at)
    stored = write_and_reread(ranges, name)
    runs = stored.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    of_group = Window.partitionBy("_group")
    before = F.sum("_n").over(of_group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_before", F.coalesce(before, F.lit(0))).withColumn("count", F.sum("_n").over(of_group))
    placed = stored.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return placed.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).select(*df.columns, "place", "count")
