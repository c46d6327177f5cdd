"""What approving a pending SKU alias would change in reported sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, month_of, norm_key, zero_if_null


def alias_approval_impact(resolved: DataFrame, aliases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per pending alias with the sold lines that its approval alone would move to another SKU.

    Lines of a catalog SKU never move, and of several aliases in force the least
    canonical SKU wins. Lines are added up per SKU and day before they meet the
    sheet, so a SKU that sells a large share of all lines stays a few rows.
    Aliases that change nothing have zeros.
    """
    key = ["alias_sku", "canonical_sku", "valid_from", "valid_to"]
    pending = aliases.where("approved_by IS NULL").select(norm_key("alias_sku").alias("alias_sku"), norm_key("canonical_sku").alias("canonical_sku"), "valid_from", "valid_to").distinct()
    brands = products.select(F.col("sku").alias("canonical_sku"), F.col("brand").alias("_new_brand"))

    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & (F.col("match_method") != "SKU_EXACT"))
    net = zero_if_null("product_sales").cast("decimal(28,6)") + zero_if_null("promotional_rebates").cast("decimal(28,6)")
    days = sold.groupBy("raw_sku", "posted_date", F.col("canonical_sku").alias("_sku"), F.col("brand").alias("_brand")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(net).alias("_net")
    )
    moves = (
        (F.col("raw_sku") == F.col("alias_sku"))
        & (F.col("posted_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("posted_date") <= F.col("valid_to")))
        & (F.col("_sku").isNull() | (F.col("canonical_sku") < F.col("_sku")))
    )
    met = pending.join(brands, "canonical_sku", "left").join(days, moves, "left")
    rebranded = ~F.col("_brand").eqNullSafe(F.col("_new_brand"))
    nothing = F.lit(0)
    return met.groupBy(*key).agg(
        F.coalesce(F.sum("_lines"), nothing).cast("bigint").alias("changed_lines"),
        F.coalesce(F.sum(F.when(F.col("_sku").isNull(), F.col("_lines"))), nothing).cast("bigint").alias("newly_resolved_lines"),
        F.coalesce(F.sum("_net"), nothing).cast("double").alias("changed_net_sales"),
        F.coalesce(F.sum(F.when(rebranded, F.col("_net"))), nothing).cast("double").alias("rebranded_net_sales"),
        month_of(F.min("posted_date")).alias("first_month"),
        month_of(F.max("posted_date")).alias("last_month"),
    )
