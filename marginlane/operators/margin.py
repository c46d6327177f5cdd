"""Contribution margin at transaction grain and its roll-ups.

Sign convention: settlement debits are negative. Deductions are shown as
positive amounts (``promo_deduction = -promotional_rebates`` and so on);
refund lines keep their signs so they reverse sales, fees, units and cost.

    contribution_margin = net_sales + selling_fees + fba_fees - quantity * unit_cost

Every roll-up is a grouped aggregate over the transaction fact; ratios are
always recomputed from summed figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, month_of, ratio, zero_if_null
from marginlane.operators.as_of import calendar_of
from marginlane.operators.common import attach_one_row, union_all
from marginlane.operators.costing import median_costs_as_of, unit_costs_as_of

TX_COLUMNS = [
    "settlement_id",
    "source_row",
    "transaction_type",
    "posted_date",
    "month",
    "canonical_sku",
    "brand",
    "quantity",
    "gross_sales",
    "promo_deduction",
    "net_sales",
    "referral_fees",
    "fba_fees",
    "applied_unit_cost",
    "cost_method",
    "cost_imputed",
    "landed_cogs",
    "contribution_margin",
]


def in_period(d: str, start: str, end: str) -> F.Column:
    return F.col(d).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def tx_contribution_margin(
    resolved: DataFrame, costs: DataFrame, medians: DataFrame, start: str, end: str
) -> DataFrame:
    """One row per in-scope Order/Refund line with a canonical SKU.

    Also keeps ``marketplace``, ``account_id`` and ``_loaded_at`` for the
    daily and snapshot tables that need them.
    """
    r = resolved.where(
        F.col("transaction_type").isin(*SOLD_TYPES)
        & in_period("posted_date", start, end)
        & F.col("canonical_sku").isNotNull()
    )
    c = costs.where(F.col("unit_landed_cost").isNotNull()).select(
        F.col("canonical_sku").alias("_csku"), F.col("unit_landed_cost").alias("_landed")
    )
    m = medians.select(F.col("brand").alias("_mbrand"), F.col("median_unit_cost").alias("_median"))
    j = r.join(c, r["canonical_sku"] == c["_csku"], "left").join(
        m, r["brand"] == m["_mbrand"], "left"
    )
    cost = F.coalesce("_landed", "_median")
    method = (
        F.when(F.col("_landed").isNotNull(), "LANDED")
        .when(F.col("_median").isNotNull(), "BRAND_MEDIAN")
        .otherwise("MISSING")
    )
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    ps = zero_if_null("product_sales")
    pr = zero_if_null("promotional_rebates")
    sf = zero_if_null("selling_fees")
    fb = zero_if_null("fba_fees")
    cogs = qty.cast("double") * F.coalesce(cost, F.lit(0.0))
    return j.select(
        "settlement_id",
        "source_row",
        "transaction_type",
        "posted_date",
        month_of("posted_date").alias("month"),
        "canonical_sku",
        "brand",
        qty.cast("int").alias("quantity"),
        ps.alias("gross_sales"),
        (-pr).alias("promo_deduction"),
        (ps + pr).alias("net_sales"),
        (-sf).alias("referral_fees"),
        (-fb).alias("fba_fees"),
        cost.alias("applied_unit_cost"),
        method.alias("cost_method"),
        F.col("_landed").isNull().alias("cost_imputed"),
        cogs.alias("landed_cogs"),
        (ps + pr + sf + fb - cogs).alias("contribution_margin"),
        "marketplace",
        "account_id",
        "_loaded_at",
    )


def sku_profitability(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Profitability per (brand, canonical SKU); a null brand is its own group."""
    g = tx.groupBy("brand", "canonical_sku").agg(
        F.sum("gross_sales").alias("gross_sales"),
        F.sum("promo_deduction").alias("promo_deduction"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("referral_fees").alias("referral_fees"),
        F.sum("fba_fees").alias("fba_fees"),
        F.sum("quantity").cast("bigint").alias("net_units"),
        F.max("applied_unit_cost").alias("applied_unit_cost"),
        F.max("cost_imputed").alias("cost_imputed"),
        F.max("cost_method").alias("cost_method"),
        F.sum("landed_cogs").alias("landed_cogs"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )
    names = products.select(F.col("sku").alias("canonical_sku"), "product_name")
    g = g.join(names, "canonical_sku", "left")
    return g.select(
        "brand",
        "canonical_sku",
        "product_name",
        "gross_sales",
        "promo_deduction",
        "net_sales",
        "referral_fees",
        "fba_fees",
        "net_units",
        "applied_unit_cost",
        "cost_imputed",
        "cost_method",
        "landed_cogs",
        "contribution_margin",
        ratio("contribution_margin", "net_sales").alias("contribution_margin_pct"),
        F.when(F.col("applied_unit_cost").isNull(), "MISSING")
        .when(F.col("cost_imputed"), "IMPUTED")
        .otherwise("ACTUAL")
        .alias("cost_status"),
    )


def monthly_closes(resolved: DataFrame, po_clean: DataFrame, products: DataFrame) -> DataFrame:
    """SKU profitability of every month, each on the costs known at its end.

    Lines are added up per month, brand and SKU before costs are attached, and
    all months are closed in one pass.
    """
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & F.col("posted_date").isNotNull() & F.col("canonical_sku").isNotNull())

    def total(*columns: str) -> F.Column:
        return sum((F.sum(F.coalesce(F.col(c), F.lit(0))) for c in columns[1:]), F.sum(F.coalesce(F.col(columns[0]), F.lit(0))))

    months = sold.groupBy(F.last_day("posted_date").alias("as_of"), "brand", "canonical_sku").agg(
        total("product_sales", "promotional_rebates").cast("double").alias("net_sales"),
        (-total("selling_fees")).cast("double").alias("referral_fees"),
        (-total("fba_fees")).cast("double").alias("fba_fees"),
        total("quantity").cast("bigint").alias("net_units"),
    )
    costs = unit_costs_as_of(po_clean, calendar_of(sold, F.last_day("posted_date")))
    medians = median_costs_as_of(costs, products)
    costed = months.join(costs, ["as_of", "canonical_sku"], "left").join(medians, ["as_of", "brand"], "left")
    cost = F.coalesce("unit_landed_cost", "median_unit_cost")
    method = F.when(F.col("unit_landed_cost").isNotNull(), "LANDED").when(F.col("median_unit_cost").isNotNull(), "BRAND_MEDIAN").otherwise("MISSING")
    cogs = F.col("net_units") * F.coalesce(cost, F.lit(0.0))
    return costed.select(
        month_of("as_of").alias("month"),
        "brand",
        "canonical_sku",
        "net_sales",
        "referral_fees",
        "fba_fees",
        "net_units",
        cost.alias("applied_unit_cost"),
        method.alias("cost_method"),
        cogs.alias("landed_cogs"),
        (F.col("net_sales") - F.col("referral_fees") - F.col("fba_fees") - cogs).alias("contribution_margin"),
    )


BRAND_SUMS = [
    "gross_sales",
    "promo_deduction",
    "net_sales",
    "referral_fees",
    "fba_fees",
    "net_units",
    "landed_cogs",
    "contribution_margin",
]


def brand_profitability(sku: DataFrame) -> DataFrame:
    """Brand roll-up of the SKU table with SKU counts and margin percentage."""
    g = sku.groupBy("brand").agg(
        F.count(F.lit(1)).alias("skus"),
        *[F.sum(c).alias(c) for c in BRAND_SUMS],
        F.count_if(F.col("cost_imputed")).alias("imputed_skus"),
    )
    return g.select(
        "brand",
        "skus",
        *[F.col(c).cast("bigint").alias(c) if c == "net_units" else F.col(c) for c in BRAND_SUMS],
        "imputed_skus",
        ratio("contribution_margin", "net_sales").alias("contribution_margin_pct"),
    )


def monthly_brand_profitability(tx: DataFrame) -> DataFrame:
    g = tx.groupBy("month", "brand").agg(
        F.sum("net_sales").alias("net_sales"),
        F.sum("landed_cogs").alias("landed_cogs"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )
    return g.withColumn("contribution_margin_pct", ratio("contribution_margin", "net_sales"))


def daily_sku_profitability(tx: DataFrame, *more: Column) -> DataFrame:
    """Profitability per day, SKU and marketplace; ``more`` names further aggregates to add."""
    return tx.groupBy("posted_date", "canonical_sku", "marketplace").agg(
        *more,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("transaction_type") == "Order").alias("order_lines"),
        F.count_if(F.col("transaction_type") == "Refund").alias("refund_lines"),
        F.sum("quantity").cast("bigint").alias("net_units"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("landed_cogs").alias("landed_cogs"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )


def profitability_rollup(tx: DataFrame) -> DataFrame:
    """SKU, brand subtotal and grand total rows, each labelled by level.

    Brands and the total are summed from the SKU rows. The total is a global
    aggregate, so it is there for an empty period too.
    """
    sums = ("net_sales", "net_units", "landed_cogs", "contribution_margin")
    add = [F.sum(c).alias(c) for c in sums]
    sku = tx.withColumnRenamed("quantity", "net_units").groupBy("brand", "canonical_sku").agg(*add)
    none = F.lit(None).cast("string")
    g = union_all(
        [
            sku.withColumn("level", F.lit("SKU")),
            sku.groupBy("brand").agg(*add).select("brand", none.alias("canonical_sku"), *sums, F.lit("BRAND").alias("level")),
            sku.agg(*add).select(none.alias("brand"), none.alias("canonical_sku"), *sums, F.lit("TOTAL").alias("level")),
        ]
    )
    return g.select(
        "level",
        "brand",
        "canonical_sku",
        F.coalesce("net_sales", F.lit(0.0)).alias("net_sales"),
        F.coalesce("net_units", F.lit(0)).cast("bigint").alias("net_units"),
        F.coalesce("landed_cogs", F.lit(0.0)).alias("landed_cogs"),
        F.coalesce("contribution_margin", F.lit(0.0)).alias("contribution_margin"),
        ratio("contribution_margin", "net_sales").alias("contribution_margin_pct"),
    )


def platform_overhead(silver: DataFrame, start: str, end: str) -> DataFrame:
    """Signed totals of non-sold lines in the period, per transaction type."""
    o = silver.where(
        in_period("posted_date", start, end)
        & (~F.col("transaction_type").isin(*SOLD_TYPES) | F.col("transaction_type").isNull())
    )
    g = o.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(zero_if_null("total")).alias("signed_amount"),
    )
    return g.withColumn(
        "classification",
        F.when(F.col("transaction_type") == "Adjustment", "below_cm_other_income").otherwise(
            "below_cm_platform_overhead"
        ),
    )


def overhead_amounts(overhead: DataFrame) -> DataFrame:
    """One row of signed overhead amounts by type (0 when a type is absent)."""
    def amt(t: str) -> F.Column:
        return F.coalesce(
            F.sum(F.when(F.col("transaction_type") == t, F.col("signed_amount"))), F.lit(0.0)
        )

    return overhead.agg(
        amt("Advertising Cost").alias("advertising_signed"),
        amt("FBA Storage Fee").alias("storage_signed"),
        amt("Subscription Fee").alias("subscription_signed"),
        amt("Adjustment").alias("adjustment_signed"),
        F.coalesce(
            F.sum(
                F.when(
                    F.col("classification") == "below_cm_platform_overhead", F.col("signed_amount")
                )
            ),
            F.lit(0.0),
        ).alias("platform_costs"),
    )


def run_totals(tx: DataFrame) -> DataFrame:
    """One row of period sums over the transaction fact (0 on empty input)."""
    def s(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)

    return tx.agg(
        s("gross_sales"),
        s("promo_deduction"),
        s("net_sales"),
        s("referral_fees"),
        s("fba_fees"),
        s("landed_cogs"),
        s("contribution_margin"),
        F.count(F.lit(1)).alias("in_scope_rows"),
        F.count_distinct("canonical_sku").alias("skus"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct(F.when(F.col("cost_imputed"), F.col("canonical_sku"))).alias("imputed_skus"),
        F.coalesce(F.sum(F.when(F.col("cost_imputed"), F.col("landed_cogs"))), F.lit(0.0)).alias(
            "imputed_cogs"
        ),
    )


BRIDGE_LINES = [
    # line_order, line_item: the twelve lines of the profit waterfall, in order.
    (1, "Gross product sales"),
    (2, "Promotional deductions"),
    (3, "Net sales after promotions"),
    (4, "Referral fees"),
    (5, "FBA fulfillment fees"),
    (6, "Landed COGS"),
    (7, "Contribution margin"),
    (8, "Advertising cost"),
    (9, "FBA storage fee"),
    (10, "Subscription fee"),
    (11, "Adjustments / other income"),
    (12, "Result after platform costs"),
]


def profit_bridge(tx: DataFrame, overhead: DataFrame) -> DataFrame:
    """Twelve-line waterfall from gross sales to the result after platform costs.

    Both inputs collapse to one row each; the lines are then unpivoted with
    ``inline`` so every line exists even on empty input.
    """
    t = attach_one_row(run_totals(tx), overhead_amounts(overhead))
    result = (
        F.col("contribution_margin")
        + F.col("advertising_signed")
        + F.col("storage_signed")
        + F.col("subscription_signed")
        + F.col("adjustment_signed")
    )
    amounts = [
        F.col("gross_sales"),
        -F.col("promo_deduction"),
        F.col("net_sales"),
        -F.col("referral_fees"),
        -F.col("fba_fees"),
        -F.col("landed_cogs"),
        F.col("contribution_margin"),
        F.col("advertising_signed"),
        F.col("storage_signed"),
        F.col("subscription_signed"),
        F.col("adjustment_signed"),
        result,
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(o).cast("int").alias("line_order"),
                F.lit(label).alias("line_item"),
                a.cast("double").alias("signed_amount"),
            )
            for (o, label), a in zip(BRIDGE_LINES, amounts)
        ]
    )
    return t.select(F.inline(rows))


def run_summary(silver: DataFrame, tx: DataFrame, overhead: DataFrame) -> DataFrame:
    """One-row summary of a profitability run."""
    read = silver.agg(F.count(F.lit(1)).alias("settlement_rows_read"))
    t = run_totals(tx)
    o = overhead_amounts(overhead)
    j = attach_one_row(attach_one_row(read, t), o)
    result = (
        F.col("contribution_margin")
        + F.col("advertising_signed")
        + F.col("storage_signed")
        + F.col("subscription_signed")
        + F.col("adjustment_signed")
    )
    return j.select(
        F.col("settlement_rows_read").cast("bigint").alias("settlement_rows_read"),
        F.col("in_scope_rows").cast("bigint").alias("in_scope_rows"),
        F.col("skus").cast("bigint").alias("skus"),
        F.col("brands").cast("bigint").alias("brands"),
        "net_sales",
        "landed_cogs",
        "contribution_margin",
        ratio("contribution_margin", "net_sales").alias("contribution_margin_pct"),
        F.col("imputed_skus").cast("bigint").alias("imputed_skus"),
        "imputed_cogs",
        "platform_costs",
        result.alias("result_after_platform_costs"),
    )


def excluded_rows(resolved: DataFrame, start: str, end: str) -> DataFrame:
    """Every settlement line with one reason, so included + excluded foot to the silver count."""
    sold = F.col("transaction_type").isin(*SOLD_TYPES)
    reason = (
        F.when(F.col("posted_date").isNull(), "NULL_POSTED_DATE")
        .when(~in_period("posted_date", start, end), "OUTSIDE_PERIOD")
        .when(sold & F.col("raw_sku").isNull(), "NULL_SKU")
        .when(sold & F.col("canonical_sku").isNull(), "UNRESOLVED_SKU")
        .otherwise("INCLUDED")
    )
    return (
        resolved.withColumn("reason", reason)
        .groupBy("reason", "transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(zero_if_null("total")).alias("amount"))
    )
