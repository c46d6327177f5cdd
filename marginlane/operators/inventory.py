"""Inventory health: days of cover, unfulfillable rate, value at cost and action.

``inventory_health`` scores one snapshot date against one reporting period.
The other operators cover every snapshot date in one plan, from running totals
as they stood on each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, ratio
from marginlane.operators.as_of import calendar_of, first_on_or_after, totals_as_of
from marginlane.operators.common import attach_one_row, union_all
from marginlane.operators.costing import median_costs_as_of, unit_costs_as_of

HEALTH_COLUMNS = [
    "snapshot_date",
    "canonical_sku",
    "brand",
    "fulfillable",
    "reserved",
    "unfulfillable",
    "inbound",
    "net_units",
    "daily_net_units",
    "fulfillable_days_cover",
    "incl_inbound_days_cover",
    "unfulfillable_rate",
    "fulfillable_inventory_value",
    "inbound_inventory_value",
    "inventory_action",
]


def _score(rows: DataFrame) -> DataFrame:
    """Rows carrying inventory counts, ``net_units``, ``applied_unit_cost`` and
    ``period_days`` → the health columns and the action (first rule that matches)."""
    daily = F.col("net_units").cast("double") / F.col("period_days")
    demand = F.when(daily > 0, daily)
    cover = F.col("fulfillable") / demand
    rate = ratio("unfulfillable", F.col("fulfillable") + F.col("reserved") + F.col("unfulfillable"))
    out = rows.withColumns(
        {
            "daily_net_units": daily,
            "fulfillable_days_cover": cover,
            "incl_inbound_days_cover": (F.col("fulfillable") + F.col("inbound")) / demand,
            "unfulfillable_rate": rate,
            "fulfillable_inventory_value": F.col("fulfillable") * F.col("applied_unit_cost"),
            "inbound_inventory_value": F.col("inbound") * F.col("applied_unit_cost"),
        }
    )
    action = (
        F.when(F.col("fulfillable_days_cover") < 60, "EXPEDITE / REORDER")
        .when(F.col("fulfillable_days_cover") > 365, "SLOW-MOVER REVIEW")
        .when(F.col("unfulfillable_rate") > 0.05, "QUALITY REVIEW")
        .otherwise("MONITOR")
    )
    return out.withColumn("inventory_action", action).select(*HEALTH_COLUMNS)


def latest_snapshot(inv_clean: DataFrame) -> DataFrame:
    """Rows of the latest snapshot date (a one-row max attached by broadcast)."""
    latest = inv_clean.agg(F.max("snapshot_date").alias("_latest"))
    return attach_one_row(inv_clean, latest).where(F.col("snapshot_date") == F.col("_latest")).drop(
        "_latest"
    )


def inventory_health(
    inv_clean: DataFrame,
    products: DataFrame,
    sku: DataFrame,
    period_days: int,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Health of every SKU on one snapshot date against the period's SKU profitability."""
    inv = (
        inv_clean.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
        if snapshot_date
        else latest_snapshot(inv_clean)
    )
    brands = products.select(F.col("sku").alias("canonical_sku"), "brand")
    demand = sku.select("canonical_sku", "net_units", "applied_unit_cost")
    rows = (
        inv.join(brands, "canonical_sku", "left")
        .join(demand, "canonical_sku", "left")
        .withColumn("net_units", F.coalesce("net_units", F.lit(0)).cast("bigint"))
        .withColumn("period_days", F.lit(period_days))
    )
    return _score(rows)


def inventory_health_all_dates(
    inv_clean: DataFrame, products: DataFrame, resolved: DataFrame, po_clean: DataFrame
) -> DataFrame:
    """Health for every snapshot date, each against its quarter-to-date period.

    Period of snapshot ``sd``: first day of its calendar quarter through
    ``sd``. Landed cost uses purchase orders dated up to ``sd``; SKUs without
    it take the brand median of that cut-off.
    """
    snaps = calendar_of(inv_clean, "snapshot_date")
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & F.col("canonical_sku").isNotNull())
    sold = sold.withColumn("net_units", F.coalesce("quantity", F.lit(0)).cast("bigint"))
    demand = totals_as_of(sold, "canonical_sku", "posted_date", snaps, ["net_units"], restart="quarter")
    demand = demand.withColumnRenamed("as_of", "snapshot_date").withColumn("_sold", F.lit(True))
    costs = unit_costs_as_of(po_clean, snaps)
    medians = median_costs_as_of(costs, products).withColumnRenamed("as_of", "snapshot_date")
    brands = products.select(F.col("sku").alias("canonical_sku"), "brand")
    rows = (
        inv_clean.join(brands, "canonical_sku", "left")
        .join(demand, ["snapshot_date", "canonical_sku"], "left")
        .join(costs.withColumnRenamed("as_of", "snapshot_date"), ["snapshot_date", "canonical_sku"], "left")
        .join(medians, ["snapshot_date", "brand"], "left")
        .withColumns(
            {
                "net_units": F.coalesce("net_units", F.lit(0)).cast("bigint"),
                # like the SKU profitability table: a cost only for SKUs sold in the period
                "applied_unit_cost": F.when(F.col("_sold"), F.coalesce("unit_landed_cost", "median_unit_cost")),
                "period_days": F.datediff("snapshot_date", F.trunc("snapshot_date", "quarter")) + 1,
            }
        )
    )
    return _score(rows)


def inventory_rollforward(inv_clean: DataFrame, resolved: DataFrame, po_clean: DataFrame) -> DataFrame:
    """Each SKU's stock from one snapshot to the next: opening, purchases, sales, closing, and what they leave open.

    A purchase or sale belongs to the first snapshot on or after its day, and a
    snapshot's stock is both its closing and the next one's opening stock. All
    of them are rows of one table, added up per snapshot and SKU.
    """
    dates = calendar_of(inv_clean, "snapshot_date")
    known = F.col("canonical_sku").isNotNull()
    zero = F.lit(0).cast("decimal(18,4)")

    def moves(df: DataFrame, at: F.Column, **amounts: F.Column) -> DataFrame:
        columns = ("opening_units", "purchased_units", "net_sold_units", "closing_units")
        rows = attach_one_row(df.where(known), dates).select(at.alias("snapshot_date"), "canonical_sku", *(amounts.get(c, zero).cast("decimal(18,4)").alias(c) for c in columns))
        return rows.groupBy("snapshot_date", "canonical_sku").agg(*(F.sum(F.coalesce(c, zero)).alias(c) for c in columns))

    stock = sum((F.col(c) for c in ("reserved", "unfulfillable", "inbound")), F.col("fulfillable"))
    following = F.get(F.filter("_dates", lambda d: d > F.col("snapshot_date")), F.lit(0))
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & F.col("posted_date").isNotNull())
    parts = [
        moves(inv_clean, F.col("snapshot_date"), closing_units=stock),
        moves(inv_clean, following, opening_units=stock),
        moves(po_clean.where("po_date IS NOT NULL"), first_on_or_after("po_date"), purchased_units=F.col("sellable_units")),
        moves(sold, first_on_or_after("posted_date"), net_sold_units=F.col("quantity")),
    ]
    sums = ("opening_units", "purchased_units", "net_sold_units", "closing_units")
    rolled = union_all(parts).groupBy("snapshot_date", "canonical_sku").agg(*(F.sum(c).alias(c) for c in sums))
    # the first snapshot has nothing to roll from; null: after the last one
    rolled = attach_one_row(rolled, dates).where(F.col("snapshot_date") > F.col("_dates")[0])
    costs = unit_costs_as_of(po_clean, dates).withColumnRenamed("as_of", "snapshot_date")
    open_units = (F.col("closing_units") - F.col("opening_units") - F.col("purchased_units") + F.col("net_sold_units")).cast("double")
    return rolled.join(costs, ["snapshot_date", "canonical_sku"], "left").select(
        "snapshot_date",
        "canonical_sku",
        F.col("opening_units").cast("bigint").alias("opening_units"),
        F.col("purchased_units").cast("double").alias("purchased_units"),
        F.col("net_sold_units").cast("bigint").alias("net_sold_units"),
        F.col("closing_units").cast("bigint").alias("closing_units"),
        open_units.alias("unexplained_units"),
        (open_units * F.col("unit_landed_cost")).alias("unexplained_value"),
    )


def inventory_value_by_brand(inv_clean: DataFrame, products: DataFrame, po_clean: DataFrame) -> DataFrame:
    """Stock of every snapshot valued at the landed cost known on that date, per brand.

    SKUs without a cost take the brand's median; without that they add no value
    and count as uncosted.
    """
    costs = unit_costs_as_of(po_clean, calendar_of(inv_clean, "snapshot_date"))
    medians = median_costs_as_of(costs, products).withColumnRenamed("as_of", "snapshot_date")
    brands = products.select(F.col("sku").alias("canonical_sku"), "brand")
    rows = (
        inv_clean.join(brands, "canonical_sku", "left")
        .join(costs.withColumnRenamed("as_of", "snapshot_date"), ["snapshot_date", "canonical_sku"], "left")
        .join(medians, ["snapshot_date", "brand"], "left")
    )
    cost = F.coalesce("unit_landed_cost", "median_unit_cost")
    units = F.col("fulfillable") + F.col("inbound")

    def value(of: F.Column) -> F.Column:
        return F.coalesce(F.sum(of), F.lit(0.0))

    return rows.groupBy("snapshot_date", "brand").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("fulfillable").alias("fulfillable_units"),
        F.sum("inbound").alias("inbound_units"),
        value(F.col("fulfillable") * cost).alias("fulfillable_inventory_value"),
        value(F.col("inbound") * cost).alias("inbound_inventory_value"),
        value(F.when(F.col("unit_landed_cost").isNull(), units * F.col("median_unit_cost"))).alias("imputed_value"),
        F.coalesce(F.sum(F.when(cost.isNull(), units)), F.lit(0)).alias("uncosted_units"),
    )


def inventory_action_mix(health_all: DataFrame) -> DataFrame:
    return health_all.groupBy("snapshot_date", "brand", "inventory_action").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("fulfillable").cast("bigint").alias("fulfillable_units"),
        F.sum("fulfillable_inventory_value").alias("fulfillable_inventory_value"),
    )


def attribute_agreement(inv_clean: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs whose inventory-feed ASIN disagrees with the catalog ASIN."""
    holders = (
        products.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count_distinct("sku").alias("_holders"))
    )
    cat = products.select(F.col("sku").alias("canonical_sku"), F.col("asin").alias("catalog_asin")).join(
        holders.withColumnRenamed("asin", "catalog_asin"), "catalog_asin", "left"
    )
    j = inv_clean.join(cat, "canonical_sku")
    return j.where(
        F.col("asin").isNotNull()
        & F.col("catalog_asin").isNotNull()
        & (F.upper(F.trim("asin")) != F.upper(F.trim("catalog_asin")))
    ).select(
        "snapshot_date",
        "canonical_sku",
        F.col("asin").alias("inventory_asin"),
        "catalog_asin",
        (F.coalesce("_holders", F.lit(0)) > 1).alias("catalog_asin_shared"),
    )
