"""The profitability run as a graph of lazy DataFrames.

``ProfitRun`` wires the operators together for one data folder and one set
of parameters. Each property builds its DataFrame once (plan only, nothing
executes) and hands the same object to every consumer, so a job that needs
several tables shares their common sub-plans and Spark can reuse exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marginlane.operators import catalog, costing, identity, margin, staging
from marginlane.params import RunParams
from marginlane.session import checkpoint_dir
from marginlane.sources.tables import Feeds


class ProfitRun:
    def __init__(self, spark: SparkSession, data_dir: str, params: RunParams | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or RunParams()
        self.feeds = Feeds(spark, data_dir)

    # ---- silver -------------------------------------------------------
    @cached_property
    def settlement_silver(self) -> DataFrame:
        return staging.settlement_silver(self.feeds.settlement_rows)

    @cached_property
    def settlement_clean(self) -> DataFrame:
        return self.settlement_silver.select(*staging.SETTLEMENT_CLEAN_COLUMNS)

    @cached_property
    def alias_segments(self) -> DataFrame:
        return staging.approved_alias_segments(self.feeds.sku_aliases)

    @cached_property
    def po_silver(self) -> DataFrame:
        return staging.purchase_order_silver(
            self.feeds.purchase_orders, self.feeds.sku_aliases, self.feeds.case_packs
        )

    @cached_property
    def po_clean(self) -> DataFrame:
        return self.po_silver.select(*staging.PO_CLEAN_COLUMNS)

    @cached_property
    def inventory_clean(self) -> DataFrame:
        return staging.inventory_clean(self.feeds.inventory_snapshots, self.feeds.sku_aliases)

    # ---- dimensions ---------------------------------------------------
    @cached_property
    def dim_product(self) -> DataFrame:
        return catalog.dim_product(self.feeds.product_map, self.feeds.brand_prefixes)

    @cached_property
    def dim_brand(self) -> DataFrame:
        return catalog.dim_brand(self.feeds.product_map, self.feeds.brand_prefixes)

    @cached_property
    def identifier_bridge(self) -> DataFrame:
        return catalog.identifier_bridge(
            self.feeds.product_map, self.feeds.sku_aliases, self.feeds.brand_prefixes
        )

    # ---- identity -----------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        return identity.resolve_identity(
            self.settlement_silver, self.dim_product, self.alias_segments, self.feeds.brand_prefixes
        )

    # ---- cost ---------------------------------------------------------
    @cached_property
    def landed_unit_cost(self) -> DataFrame:
        return costing.landed_unit_cost(self.po_clean, self.dim_product, self.params.cutoff)

    @cached_property
    def brand_median_cost(self) -> DataFrame:
        return costing.brand_median_cost(self.landed_unit_cost)

    # ---- margin -------------------------------------------------------
    @cached_property
    def tx(self) -> DataFrame:
        p = self.params
        return margin.tx_contribution_margin(
            self.resolved,
            self.landed_unit_cost,
            self.brand_median_cost,
            p.period_start,
            p.period_end,
        )

    @cached_property
    def sku_profitability(self) -> DataFrame:
        return margin.sku_profitability(self.tx, self.dim_product)

    @cached_property
    def brand_profitability(self) -> DataFrame:
        return margin.brand_profitability(self.sku_profitability)

    @cached_property
    def platform_overhead(self) -> DataFrame:
        p = self.params
        return margin.platform_overhead(self.settlement_silver, p.period_start, p.period_end)

    @cached_property
    def identity_gate(self) -> DataFrame:
        p = self.params
        return identity.identity_gate(self.resolved, p.period_start, p.period_end)

    @cached_property
    def tx_columns(self) -> DataFrame:
        return self.tx.select(*margin.TX_COLUMNS)

    def cut_lineage(self, *names: str) -> "ProfitRun":
        """Materialise the named sub-plans once, as reliable checkpoints, for jobs that read them many times.

        The files go to the shared folder the session names in
        ``spark.checkpoint.dir``; lost executors then re-read them instead of
        recomputing the joins behind them. Without that setting the plans are
        left as they are.
        """
        folder = checkpoint_dir(self.spark)
        if folder is None:
            return self
        sc = self.spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        for n in names:
            setattr(self, n, getattr(self, n).checkpoint(eager=True))
        return self

    def with_params(self, **changes) -> "ProfitRun":
        """A run over the same feeds with some parameters changed."""
        from dataclasses import replace

        return ProfitRun(self.spark, self.data_dir, replace(self.params, **changes))
