"""Landed unit cost from purchase orders, and brand medians used for imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.operators.as_of import totals_as_of


def landed_unit_cost(po_clean: DataFrame, products: DataFrame, cutoff: str) -> DataFrame:
    """Weighted-average landed unit cost per canonical SKU from POs dated up to ``cutoff``.

    One grouped aggregate (partial + final, so a SKU with many lines never
    lands on one task un-combined); the catalog brand is attached afterwards
    to the one-row-per-SKU result.
    """
    po = po_clean.where(
        F.col("po_date").isNotNull()
        & (F.col("po_date") <= F.lit(cutoff).cast("date"))
        & F.col("qty").isNotNull()
        & F.col("total_cost").isNotNull()
    )
    agg = po.groupBy("canonical_sku").agg(
        F.count(F.lit(1)).alias("po_lines"),
        F.min("po_date").alias("first_po_date"),
        F.max("po_date").alias("last_po_date"),
        F.sum("sellable_units").alias("_units"),
        F.sum(F.col("qty") * F.col("unit_cost")).alias("_product_cost"),
        F.sum(F.coalesce(F.col("freight_duty_alloc"), F.lit(0))).alias("_freight"),
        F.sum("total_cost").alias("_landed"),
        F.max(F.abs("check_delta")).alias("_max_delta"),
        F.max("case_pack").alias("case_pack"),
    )
    brands = products.select(F.col("sku").alias("canonical_sku"), "brand")
    return agg.join(brands, "canonical_sku", "left").select(
        "canonical_sku",
        "po_lines",
        "first_po_date",
        "last_po_date",
        F.col("_units").cast("double").alias("purchased_units"),
        F.col("_product_cost").cast("double").alias("product_cost"),
        F.col("_freight").cast("double").alias("freight_duty"),
        F.col("_landed").cast("double").alias("landed_cost_total"),
        F.when(F.col("_units") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_landed").cast("double") / F.col("_units").cast("double"))
        .alias("unit_landed_cost"),
        F.col("_max_delta").cast("double").alias("max_line_check_delta"),
        F.col("case_pack").cast("int").alias("case_pack"),
        "brand",
    )


def brand_median_cost(costs: DataFrame) -> DataFrame:
    """Exact median of SKU unit costs per brand, one vote per costed SKU.

    Input is the per-SKU cost table, so each group holds at most one value per
    SKU of the brand; the median interpolates between the two middle values.
    """
    return (
        costs.where(F.col("brand").isNotNull() & F.col("unit_landed_cost").isNotNull())
        .groupBy("brand")
        .agg(
            F.median("unit_landed_cost").alias("median_unit_cost"),
            F.count(F.lit(1)).alias("costed_skus"),
        )
    )


def unit_costs_as_of(po_clean: DataFrame, dates: DataFrame) -> DataFrame:
    """``as_of, canonical_sku, unit_landed_cost``: the landed cost known on each date of ``dates``."""
    po = po_clean.where(F.col("canonical_sku").isNotNull() & F.col("qty").isNotNull() & F.col("total_cost").isNotNull())
    totals = totals_as_of(po, "canonical_sku", "po_date", dates, ["total_cost", "sellable_units"])
    cost = F.when(F.col("sellable_units") != 0, F.col("total_cost").cast("double") / F.col("sellable_units").cast("double"))
    return totals.select("as_of", "canonical_sku", cost.alias("unit_landed_cost")).where("unit_landed_cost IS NOT NULL")


def median_costs_as_of(unit_costs: DataFrame, products: DataFrame) -> DataFrame:
    """``as_of, brand, median_unit_cost``: brand medians over the SKUs costed by each date."""
    brands = products.select(F.col("sku").alias("canonical_sku"), "brand").where("brand IS NOT NULL")
    return unit_costs.join(brands, "canonical_sku").groupBy("as_of", "brand").agg(F.median("unit_landed_cost").alias("median_unit_cost"))


def approx_sales_weighted_median_cost(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate brand median of unit landed cost with one vote per sold line.

    Uses the mergeable quantile sketch behind ``percentile_approx``: partial
    sketches are built per task and merged, so hot brands never gather their
    lines in one place. Rank error is at most ``1 / accuracy`` of the votes.
    """
    landed = tx.where(F.col("cost_method") == "LANDED")
    return landed.groupBy("brand").agg(
        F.percentile_approx("applied_unit_cost", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("lines"),
    )
