"""How well the finance feeds meet their service targets, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, month_of, ratio
from marginlane.operators.common import union_all
from marginlane.operators.identity import net_sales_col

# Least share that has to pass in a month.
TARGETS = {"feeds_passed": 0.95, "sales_identified": 0.995, "ledger_tied": 1.0}


def service_scorecard(run_log: DataFrame, resolved: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loads without a flag, sales with product and brand, and ledger lines tied out, each against its target.

    Loads and ledger lines are counted, sales are sums of absolute amounts. A
    month without anything to measure has no share and misses its target.
    """

    def measure(df: DataFrame, name: str, month: F.Column, passed: F.Column, size: F.Column) -> DataFrame:
        return df.groupBy(month.alias("month"), F.lit(name).alias("measure")).agg(
            F.sum(F.when(passed, size).otherwise(0)).cast("double").alias("passed"), F.sum(size).cast("double").alias("total")
        )

    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES))
    identified = F.col("canonical_sku").isNotNull() & F.col("brand").isNotNull()
    rows = union_all(
        [
            measure(run_log, "feeds_passed", month_of("started_at"), ~F.col("needs_attention"), F.lit(1)),
            measure(sold, "sales_identified", month_of("posted_date"), identified, F.abs(net_sales_col())),
            measure(ledger, "ledger_tied", F.col("month"), F.col("status") == "MATCH", F.lit(1)),
        ]
    )
    target = F.create_map(*(F.lit(x) for pair in TARGETS.items() for x in pair))[F.col("measure")]
    scored = rows.withColumn("share", ratio("passed", "total")).withColumn("target", target)
    return scored.withColumn("status", F.when(F.col("share") >= F.col("target"), "MET").otherwise("MISSED"))
