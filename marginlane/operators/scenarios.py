"""Scenario tables over period totals: spend guardrail, cost sensitivity, shared-cost load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import ratio
from marginlane.operators.common import attach_one_row, explode_values
from marginlane.operators.margin import overhead_amounts, run_totals


def _period_frame(tx: DataFrame, overhead: DataFrame) -> DataFrame:
    """One row: run totals plus positive pool magnitudes."""
    t = attach_one_row(run_totals(tx), overhead_amounts(overhead))
    return t.withColumns(
        {
            "advertising": -F.col("advertising_signed"),
            "storage": -F.col("storage_signed"),
            "subscription": -F.col("subscription_signed"),
        }
    )


def spend_guardrail(tx: DataFrame, overhead: DataFrame, targets=(0.0, 0.01, 0.05, 0.08)) -> DataFrame:
    """Largest advertising spend that still meets each target post-platform margin."""
    t = explode_values(_period_frame(tx, overhead), "target_margin", targets)
    max_ad = (
        F.col("contribution_margin")
        - F.col("storage")
        - F.col("subscription")
        - F.col("target_margin") * F.col("net_sales")
    )
    return t.select(
        "target_margin",
        max_ad.alias("max_advertising"),
        F.col("advertising").alias("actual_advertising"),
        (max_ad - F.col("advertising")).alias("change_from_actual"),
    )


def cost_sensitivity(sku: DataFrame, shocks=(-0.25, 0.25)) -> DataFrame:
    """Shock imputed unit costs by each percentage; effect on margin and margin sign."""
    imputed = sku.where(F.col("cost_imputed") & F.col("applied_unit_cost").isNotNull())
    s = explode_values(imputed, "shock", shocks)
    s = s.withColumns(
        {
            "shocked_cogs": F.col("landed_cogs") * (1 + F.col("shock")),
            "cm_change": -F.col("landed_cogs") * F.col("shock"),
        }
    ).withColumn("shocked_cm", F.col("contribution_margin") + F.col("cm_change"))
    totals = s.groupBy("shock").agg(F.sum("cm_change").alias("total_cm_change"))
    s = s.join(F.broadcast(totals), "shock")
    return s.select(
        "shock",
        "brand",
        "canonical_sku",
        "net_sales",
        "landed_cogs",
        "shocked_cogs",
        "cm_change",
        "shocked_cm",
        (F.signum("shocked_cm") != F.signum("contribution_margin")).alias("sign_flips"),
        "total_cm_change",
    )


def shared_cost_load(tx: DataFrame, overhead: DataFrame) -> DataFrame:
    """How heavily the shared pools weigh on sales and margin for the period."""
    t = _period_frame(tx, overhead)
    pools = F.col("advertising") + F.col("storage") + F.col("subscription")
    return t.select(
        pools.alias("pools"),
        "advertising",
        "net_sales",
        "contribution_margin",
        ratio(pools, "net_sales").alias("pools_pct_of_net_sales"),
        ratio("advertising", "contribution_margin").alias("advertising_pct_of_cm"),
        ratio("contribution_margin", "net_sales").alias("cm_pct_before_advertising"),
    )
