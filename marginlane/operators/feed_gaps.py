"""Hours of an API feed that never arrived in usable form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlane.operators.payloads import parsed


def feed_backfill_list(payloads: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """Unbroken runs of hours without a usable payload, per account and endpoint.

    Every pair owes a payload for each hour from ``span_start`` to ``span_end``
    (exclusive, both full hours). Payloads are counted per hour first; a gap is
    then what lies between two delivered hours that follow each other, so the
    missing hours themselves are never listed. A pair has at most one row per
    hour of the span at that point, however many payloads it sent.
    """
    pair = ["account_id", "endpoint"]
    start, end = (F.lit(t).cast("timestamp") for t in (span_start, span_end))
    inside = (F.col("window_start") >= start) & (F.col("window_start") < end)
    hour = F.unix_timestamp(F.date_trunc("hour", "window_start"))
    hours = parsed(payloads).where(inside).groupBy(*pair, hour.alias("hour")).agg(F.bool_or("is_object").alias("delivered"), F.count(F.lit(1)).alias("payloads"))
    edges = payloads.select(*pair).distinct().select(
        *pair, F.explode(F.array(F.unix_timestamp(start) - 3600, F.unix_timestamp(end))).alias("hour"), F.lit(True).alias("delivered"), F.lit(0).cast("bigint").alias("payloads")
    )
    in_order = Window.partitionBy(*pair).orderBy("hour")
    unusable = F.sum(F.when(F.col("delivered"), 0).otherwise(F.col("payloads"))).over(in_order)
    delivered = hours.unionByName(edges).withColumn("unusable", unusable).where("delivered")
    gaps = delivered.withColumn("next", F.lead("hour").over(in_order)).withColumn("unusable_payloads", F.lead("unusable").over(in_order) - F.col("unusable"))
    return gaps.where(F.col("next") > F.col("hour") + 3600).select(
        *pair,
        F.timestamp_seconds(F.col("hour") + 3600).alias("gap_start"),
        F.timestamp_seconds("next").alias("gap_end"),
        F.expr("(next - hour) div 3600 - 1").alias("missing_hours"),
        "unusable_payloads",
    )
