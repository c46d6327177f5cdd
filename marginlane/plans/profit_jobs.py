"""Profitability jobs: silver tables, dimensions, cost, margin and scenario tables.

Every job takes a Spark session and the folder holding the feed tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it.
Parameters default to ``RunParams()`` (reporting period 2026-04-01..06-30).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.operators import (
    allocation,
    catalog,
    cost_layers,
    costing,
    inventory,
    margin,
    margin_change,
    refunds,
    scenarios,
)
from marginlane.operators.identity import IDENTITY_COLUMNS
from marginlane.params import RunParams
from marginlane.plans.pipeline import ProfitRun


def _run(spark: SparkSession, data_dir: str, params: RunParams | None) -> ProfitRun:
    return ProfitRun(spark, data_dir, params)


# ---- silver ---------------------------------------------------------------
def settlement_clean(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Typed, replay-free settlement lines, one per (settlement_id, source_row)."""
    return _run(spark, data_dir, params).settlement_clean


def purchase_order_clean(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Typed purchase-order lines with canonical SKU, case pack and sellable units."""
    return _run(spark, data_dir, params).po_clean


def inventory_clean(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Snapshot lines resolved to canonical SKUs, one row per date and SKU."""
    return _run(spark, data_dir, params).inventory_clean


# ---- dimensions -------------------------------------------------------------
def dim_product(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Current catalog row per SKU with canonical brand spelling."""
    return _run(spark, data_dir, params).dim_product


def dim_brand(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per brand key, however the catalog spells it."""
    return _run(spark, data_dir, params).dim_brand


def identifier_bridge(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Every identifier value that can name a product, with method, scores and approval."""
    return _run(spark, data_dir, params).identifier_bridge


def identity_resolved(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Settlement lines resolved to canonical SKU and brand by the confidence ladder."""
    return _run(spark, data_dir, params).resolved.select(*IDENTITY_COLUMNS)


def alias_sheet_validation(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Alias-sheet rows with a problem (inverted window, overlap, unapproved, shadowing, unknown target)."""
    r = _run(spark, data_dir, params)
    return catalog.alias_sheet_validation(r.feeds.sku_aliases, r.feeds.product_map, r.feeds.brand_prefixes)


# ---- cost -------------------------------------------------------------------
def landed_unit_cost(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Weighted-average landed unit cost per canonical SKU up to the cost cutoff."""
    return _run(spark, data_dir, params).landed_unit_cost


def brand_median_cost(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Exact per-brand median of SKU landed costs, used for imputation."""
    return _run(spark, data_dir, params).brand_median_cost


def approx_sales_weighted_median_cost(
    spark: SparkSession, data_dir: str, params: RunParams | None = None
) -> DataFrame:
    """Approximate brand median of landed cost with one vote per sold line."""
    return costing.approx_sales_weighted_median_cost(_run(spark, data_dir, params).tx)


# ---- margin -----------------------------------------------------------------
def tx_contribution_margin(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Contribution margin of each in-scope order or refund line."""
    return _run(spark, data_dir, params).tx_columns


def sku_profitability(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Profitability per brand and canonical SKU over the period."""
    return _run(spark, data_dir, params).sku_profitability


def brand_profitability(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """SKU profitability rolled up to brand."""
    return _run(spark, data_dir, params).brand_profitability


def monthly_brand_profitability(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Net sales, landed COGS and margin per month and brand."""
    return margin.monthly_brand_profitability(_run(spark, data_dir, params).tx)


def daily_sku_profitability(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Daily profitability per SKU and marketplace."""
    return margin.daily_sku_profitability(_run(spark, data_dir, params).tx)


def profitability_rollup(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """SKU, brand and total rows in one table, labelled by level."""
    return margin.profitability_rollup(_run(spark, data_dir, params).tx)


def platform_overhead(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Signed totals of non-sold lines per transaction type, classified."""
    return _run(spark, data_dir, params).platform_overhead


def profit_bridge(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Twelve-line waterfall from gross sales to the result after platform costs."""
    r = _run(spark, data_dir, params)
    return margin.profit_bridge(r.tx, r.platform_overhead)


def run_summary(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One-row summary of the profitability run."""
    r = _run(spark, data_dir, params)
    return margin.run_summary(r.settlement_silver, r.tx, r.platform_overhead)


def excluded_rows(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Every settlement line accounted for by reason, so totals foot."""
    r = _run(spark, data_dir, params)
    return margin.excluded_rows(r.resolved, r.params.period_start, r.params.period_end)


def monthly_close_history(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """SKU profitability of every month on record, each on the costs known at its end."""
    r = _run(spark, data_dir, params)
    return margin.monthly_closes(r.resolved, r.po_clean, r.dim_product)


def fifo_landed_cogs(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Cost of goods sold per SKU with the oldest purchases used up first, next to average cost."""
    r = _run(spark, data_dir, params)
    return cost_layers.fifo_landed_cogs(r.resolved, r.po_clean, r.sku_profitability, r.params.period_start, r.params.period_end)


# ---- refunds and unit economics ---------------------------------------------
def refund_by_sku(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Order, refund and net figures per SKU with refund rates."""
    return refunds.refund_by_sku(_run(spark, data_dir, params).tx)


def refund_by_brand(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Refund roll-up per brand, rates from summed figures."""
    return refunds.refund_by_brand(refunds.refund_by_sku(_run(spark, data_dir, params).tx))


def refund_top_sku_per_brand(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Highest refund-risk SKU per brand by the chosen metric."""
    r = _run(spark, data_dir, params)
    return refunds.refund_top_sku_per_brand(refunds.refund_by_sku(r.tx), r.params.refund_metric)


def refund_cohorts(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Refund rates per brand by the month of the original order."""
    return refunds.refund_cohorts(_run(spark, data_dir, params).resolved)


def unit_economics(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Selling price, fulfilment fee, landed cost and margin per unit, per SKU."""
    return refunds.unit_economics(_run(spark, data_dir, params).tx)


# ---- scenarios ----------------------------------------------------------------
def spend_guardrail(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Maximum advertising spend per target post-platform margin."""
    r = _run(spark, data_dir, params)
    return scenarios.spend_guardrail(r.tx, r.platform_overhead, r.params.spend_targets)


def cost_sensitivity(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Effect of shocking imputed unit costs on margin and margin sign."""
    r = _run(spark, data_dir, params)
    return scenarios.cost_sensitivity(r.sku_profitability, r.params.cost_shocks)


def shared_cost_load(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """How heavily the shared platform pools weigh on sales and margin."""
    r = _run(spark, data_dir, params)
    return scenarios.shared_cost_load(r.tx, r.platform_overhead)


# ---- inventory ----------------------------------------------------------------
def inventory_health(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Days of cover, unfulfillable rate, value and action per SKU on the latest snapshot."""
    r = _run(spark, data_dir, params)
    return inventory.inventory_health(
        r.inventory_clean, r.dim_product, r.sku_profitability, r.params.period_days
    )


def inventory_action_mix(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """SKUs and inventory value per action and brand on every snapshot date."""
    r = _run(spark, data_dir, params)
    health = inventory.inventory_health_all_dates(r.inventory_clean, r.dim_product, r.resolved, r.po_clean)
    return inventory.inventory_action_mix(health)


def inventory_rollforward(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Each SKU's stock from one snapshot to the next, with the units that purchases and sales leave open."""
    r = _run(spark, data_dir, params)
    return inventory.inventory_rollforward(r.inventory_clean, r.resolved, r.po_clean)


def inventory_value_by_brand(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Stock at landed cost per brand and snapshot date."""
    r = _run(spark, data_dir, params)
    return inventory.inventory_value_by_brand(r.inventory_clean, r.dim_product, r.po_clean)


def dq_attribute_agreement(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """SKUs whose inventory-feed ASIN disagrees with the catalog ASIN."""
    r = _run(spark, data_dir, params)
    return inventory.attribute_agreement(r.inventory_clean, r.dim_product)


# ---- allocation ---------------------------------------------------------------
def allocation_by_sku(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Shared pools allocated to SKUs by net-sales share."""
    r = _run(spark, data_dir, params)
    return allocation.allocation_by_sku(r.sku_profitability, r.platform_overhead)


def allocation_by_brand(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Brand roll-up of the allocation scenario."""
    return allocation.allocation_by_brand(allocation_by_sku(spark, data_dir, params))


def allocation_rounded(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Allocations rounded to cents so each pool still sums to its rounded total."""
    return allocation.allocation_rounded(allocation_by_sku(spark, data_dir, params))


def allocation_reconciliation(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Allocated and rounded amounts tie back to each pool within a cent."""
    r = _run(spark, data_dir, params)
    alloc = allocation.allocation_by_sku(r.sku_profitability, r.platform_overhead)
    return allocation.allocation_reconciliation(allocation.allocation_rounded(alloc), r.platform_overhead)


def allocation_precondition(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Whether the pools are present and the net-sales driver is positive."""
    r = _run(spark, data_dir, params)
    return allocation.allocation_precondition(r.sku_profitability, r.platform_overhead)


def product_history(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Type-2 history of catalog rows (valid_from, valid_to, is_current)."""
    r = _run(spark, data_dir, params)
    return catalog.product_history(r.feeds.product_map, r.feeds.brand_prefixes)


def margin_change_bridge(
    spark: SparkSession, data_dir: str, params: RunParams | None = None, earlier: tuple[str, str] = ("2026-01-01", "2026-03-31")
) -> DataFrame:
    """Why margin changed between an earlier period and the run's, per SKU; each period has the costs known at its end."""
    after = _run(spark, data_dir, params)
    before = after.with_params(period_start=earlier[0], period_end=earlier[1], cost_cutoff=None)
    before.resolved = after.resolved  # identity doesn't depend on the period
    return margin_change.margin_change_bridge(before.sku_profitability, after.sku_profitability)
