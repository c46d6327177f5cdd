"""Cost of goods sold when the oldest purchases are used up first.

Each purchase is a layer of units between two running totals. How much of a
layer is used follows from where the running total of units sold falls, so no
unit is ever listed by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES


def purchase_layers(po_clean: DataFrame, until: str) -> DataFrame:
    """``canonical_sku, start, units, unit_cost`` of each purchase up to ``until``, oldest first.

    ``start`` counts the units of earlier layers: within a month by a window,
    before it from monthly totals, so that the purchases of one SKU spread.
    """
    layers = po_clean.where(
        F.col("canonical_sku").isNotNull() & (F.col("po_date") <= F.lit(until).cast("date")) & (F.col("sellable_units") > 0) & F.col("total_cost").isNotNull()
    ).withColumn("_month", F.trunc("po_date", "month"))
    months = layers.groupBy("canonical_sku", "_month").agg(F.sum("sellable_units").alias("_units"))
    earlier = Window.partitionBy("canonical_sku").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("canonical_sku", "_month", F.coalesce(F.sum("_units").over(earlier), F.lit(0)).alias("_before"))
    above = Window.partitionBy("canonical_sku", "_month").orderBy("po_date", "_source_file", "source_row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("sellable_units").over(above), F.lit(0))
    placed = layers.withColumn("_start", start).join(months, ["canonical_sku", "_month"])
    units = F.col("sellable_units").cast("double")
    return placed.select("canonical_sku", (F.col("_start") + F.col("_before")).cast("double").alias("start"), units.alias("units"), (F.col("total_cost") / units).alias("unit_cost"))


def fifo_landed_cogs(resolved: DataFrame, po_clean: DataFrame, sku: DataFrame, start: str, end: str) -> DataFrame:
    """Per SKU sold in the period: its cost by purchase layers next to the one at average cost.

    Units sold count from the first line on record, returns given back; stock
    before the first purchase is taken as none. Units sold beyond all layers
    are short and cost nothing.
    """
    day = F.col("posted_date")
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")

    def sold(up_to: Column) -> Column:
        return F.greatest(F.coalesce(F.sum(F.when(up_to, units)), F.lit(0)), F.lit(0)).cast("double")

    sales = (
        resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & F.col("canonical_sku").isNotNull() & (day <= last))
        .groupBy("canonical_sku")
        .agg(sold(day < first).alias("_sold_before"), sold(F.lit(True)).alias("_sold"))
    )
    wanted = sku.groupBy("canonical_sku").agg(F.sum("landed_cogs").alias("average_cogs")).join(sales, "canonical_sku", "left")

    def used(total: str) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.col("units"), F.col(total) - F.col("start")))

    layers = purchase_layers(po_clean, end).join(wanted.select("canonical_sku", "_sold_before", "_sold"), "canonical_sku")
    costs = layers.groupBy("canonical_sku").agg(
        F.sum(F.col("unit_cost") * (used("_sold") - used("_sold_before"))).alias("fifo_cogs"),
        F.sum("units").alias("_bought"),
        F.sum(F.col("units") - used("_sold")).alias("remaining_units"),
        F.sum(F.col("unit_cost") * (F.col("units") - used("_sold"))).alias("remaining_value"),
    )
    zero = F.lit(0.0)
    return wanted.join(costs, "canonical_sku", "left").select(
        "canonical_sku",
        "fifo_cogs",
        "average_cogs",
        F.greatest(zero, F.coalesce("_sold", zero) - F.coalesce("_bought", zero)).alias("short_units"),
        F.coalesce("remaining_units", zero).alias("remaining_units"),
        F.coalesce("remaining_value", zero).alias("remaining_value"),
    )
