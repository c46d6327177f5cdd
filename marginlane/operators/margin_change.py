"""Explain what moved contribution margin between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Amounts of less than half a cent are given as 0. Sums carry floating-point noise, so the sixth decimal decides.
HALF_CENT = 0.005


def margin_change_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per brand and SKU, the change of margin by volume, price, fees, landed cost and assortment.

    Both inputs are SKU profitability tables. They are stacked and added up by
    key, so a SKU that only one period sold needs no outer join. Where a period
    has no positive net units there is no value per unit to compare, and the
    whole change counts as assortment.
    """
    amounts = {
        "units": F.col("net_units"),
        "sales": F.col("net_sales"),
        "fees": F.col("referral_fees") + F.col("fba_fees"),
        "cogs": F.col("landed_cogs"),
        "margin": F.col("contribution_margin"),
    }
    both = before.withColumn("_at", F.lit(0)).unionByName(after.withColumn("_at", F.lit(1)))
    g = both.groupBy("brand", "canonical_sku").agg(
        *(F.coalesce(F.sum(F.when(F.col("_at") == i, v)), F.lit(0)).cast("double").alias(f"{n}_{i}") for n, v in amounts.items() for i in (0, 1))
    )
    comparable = (F.col("units_0") > 0) & (F.col("units_1") > 0)
    change = F.col("margin_1") - F.col("margin_0")

    def at_new_volume(name: str) -> Column:
        return F.col(f"{name}_1") - F.try_divide(F.col("units_1") * F.col(f"{name}_0"), F.col("units_0"))

    effects = {
        "margin_change": change,
        "volume_effect": F.when(comparable, F.try_divide((F.col("units_1") - F.col("units_0")) * F.col("margin_0"), F.col("units_0"))),
        "price_effect": F.when(comparable, at_new_volume("sales")),
        "fee_effect": F.when(comparable, -at_new_volume("fees")),
        "cost_effect": F.when(comparable, -at_new_volume("cogs")),
        "assortment_effect": F.when(~comparable, change),
    }
    return g.select("brand", "canonical_sku", *(F.when(F.round(F.abs(v), 6) >= HALF_CENT, v).otherwise(0.0).alias(n) for n, v in effects.items()))
