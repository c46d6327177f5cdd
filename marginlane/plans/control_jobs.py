"""Control jobs: identity quality, data-quality rules, reconciliations, replay and drift.

Same calling convention as the profitability jobs: ``job(spark, data_dir,
params=None) -> DataFrame``, lazily planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.operators import (
    alerts,
    alias_impact,
    drift,
    feed_gaps,
    identity,
    inventory,
    ledger_breaks,
    margin,
    payloads,
    quality,
    reconcile,
    replay,
    service,
    table_schema,
)
from marginlane.params import RunParams
from marginlane.plans.pipeline import ProfitRun


def _run(spark: SparkSession, data_dir: str, params: RunParams | None) -> ProfitRun:
    return ProfitRun(spark, data_dir, params)


# ---- identity controls ----------------------------------------------------------
def identity_coverage(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Share of sold lines and net sales per identity method, product/brand/ASIN."""
    r = _run(spark, data_dir, params)
    return identity.identity_coverage(r.resolved, r.params.period_start, r.params.period_end)


def identity_quality(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sold lines and sales per method, grade, review flag, marketplace and month."""
    return identity.identity_quality(_run(spark, data_dir, params).resolved)


def identity_exceptions(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sold lines whose identity is not publishable, with the first exception."""
    return identity.identity_exceptions(_run(spark, data_dir, params).resolved).drop("canonical_asin")


def identity_exception_rollup(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Exceptions per type and identifier with affected SKUs, brands, rows and sales."""
    return identity.identity_exception_rollup(identity.identity_exceptions(_run(spark, data_dir, params).resolved))


def identity_gate(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One-row publication gate on identity resolution."""
    r = _run(spark, data_dir, params)
    return identity.identity_gate(r.resolved, r.params.period_start, r.params.period_end)


# ---- data-quality rules -----------------------------------------------------------
def dq_settlement_tieout(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Settlement lines whose components do not add to the total, or lack one."""
    return quality.dq_settlement_tieout(_run(spark, data_dir, params).settlement_silver)


def dq_po_tieout(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Purchase-order lines whose arithmetic misses the total cost."""
    return quality.dq_po_tieout(_run(spark, data_dir, params).po_clean)


def dq_single_canonical(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sold raw SKUs that do not resolve to exactly one canonical SKU."""
    return quality.dq_single_canonical(_run(spark, data_dir, params).resolved)


def dq_f_grade(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sold lines with an F-grade product or brand identity."""
    return quality.dq_f_grade(_run(spark, data_dir, params).resolved)


def dq_multi_candidate(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Lines with several approved candidate products at the best priority."""
    r = _run(spark, data_dir, params)
    return quality.dq_multi_candidate(r.settlement_silver, r.identifier_bridge)


def dq_imputed_cost(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sold SKUs on imputed or missing cost, with the sales exposed."""
    return quality.dq_imputed_cost(_run(spark, data_dir, params).sku_profitability)


def dq_identifier_collision(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """ASINs held by more than one catalog SKU."""
    return quality.dq_identifier_collision(_run(spark, data_dir, params).dim_product)


def dq_prefix_only(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Prefix-only lines per raw SKU, flagging any that were given a product."""
    return quality.dq_prefix_only(_run(spark, data_dir, params).resolved)


def dq_provisional_share(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Share of absolute net sales on provisional (grade B or C) identity."""
    r = _run(spark, data_dir, params)
    return quality.dq_provisional_share(r.resolved, r.params.period_start, r.params.period_end)


def dq_scope_counts(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One-row count bundle of scope and hygiene facts."""
    r = _run(spark, data_dir, params)
    return quality.dq_scope_counts(
        r.resolved, r.po_clean, r.params.period_start, r.params.period_end, r.alias_segments
    )


def dq_date_parse_failures(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Unparseable dates per feed and file with examples."""
    r = _run(spark, data_dir, params)
    return quality.dq_date_parse_failures(r.settlement_silver, r.po_silver)


def dq_register(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per data-quality rule with violations, exposure and status.

    The rules on identity and on cost read the resolved lines, so these are checkpointed once.
    """
    return dq_register_for_run(_run(spark, data_dir, params).cut_lineage("resolved"))


def dq_register_for_run(r: ProfitRun) -> DataFrame:
    """The rule register over the sub-plans of an existing run (shared, not rebuilt)."""
    p = r.params
    return quality.dq_register(
        quality.identity_rule_rows(r.resolved, p.period_start, p.period_end),
        quality.dq_settlement_tieout(r.settlement_silver),
        quality.dq_po_tieout(r.po_clean),
        quality.dq_multi_candidate(r.settlement_silver, r.identifier_bridge),
        quality.dq_imputed_cost(r.sku_profitability),
        quality.dq_identifier_collision(r.dim_product),
        inventory.attribute_agreement(r.inventory_clean, r.dim_product),
    )


# ---- reconciliations ------------------------------------------------------------
def ledger_reconciliation(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Settlement totals vs ledger postings per account, month and category."""
    r = _run(spark, data_dir, params)
    return reconcile.ledger_reconciliation(r.settlement_silver, r.feeds.ledger_entries)


def gold_silver_reconciliation(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Published brand totals vs the silver lines they came from."""
    r = _run(spark, data_dir, params)
    return reconcile.gold_silver_reconciliation(
        r.resolved, r.brand_profitability, r.params.period_start, r.params.period_end
    )


def _span_run(spark, data_dir, params, end: str | None = None) -> ProfitRun:
    """A run over all lines posted up to ``end``, or over all lines with a date."""
    p = params or RunParams()
    return ProfitRun(spark, data_dir, p).with_params(
        period_start="0001-01-01", period_end=end or "9999-12-31", cost_cutoff=p.cutoff
    )


def closed_period_changes(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Closed-month figures that changed between two load cut-offs (lines loaded late)."""
    r = _span_run(spark, data_dir, params)
    p = params or RunParams()
    return reconcile.closed_period_changes(r.tx, p.as_of_1, p.as_of_2, p.materiality)


def period_snapshot(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Month-end copy of monthly brand figures over lines posted up to the snapshot date."""
    p = params or RunParams()
    r = _span_run(spark, data_dir, params, end=p.snapshot_date)
    return reconcile.period_snapshot(margin.monthly_brand_profitability(r.tx), p.snapshot_date)


def volume_vs_baseline(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Reports whose line count or amount departs from the account's recent reports."""
    return reconcile.volume_vs_baseline(_run(spark, data_dir, params).settlement_silver)


def quarantine_po_dates(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Purchase-order lines whose date is present but can't be read, with the cost exposed."""
    unread = F.col("po_date").isNull() & (F.trim("po_date_raw") != "")
    return _run(spark, data_dir, params).po_silver.where(unread).select(
        "_source_file",
        "source_row",
        "po_number",
        F.col("po_date_raw").alias("raw_po_date"),
        "sku",
        F.abs(F.col("total_cost").cast("double")).alias("exposure"),
    )


# ---- replay and dedup ---------------------------------------------------------------
def business_duplicates(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Identical settlement content under different source record keys."""
    return replay.business_duplicates(_run(spark, data_dir, params).feeds.settlement_rows)


def replay_load(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Lines a replay after the cut-off would append (keys not yet loaded)."""
    r = _run(spark, data_dir, params)
    return replay.replay_load(r.feeds.settlement_rows, r.params.replay_cutoff)


def dedup_audit(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """What deduplication removed and kept per settlement file."""
    return replay.dedup_audit(_run(spark, data_dir, params).feeds.settlement_rows)


def run_log(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Run-level control view of ingestion runs."""
    return replay.run_log(_run(spark, data_dir, params).feeds.load_runs)


def quarantine(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Settlement lines that cannot be published, with rule, owner and exposure."""
    return replay.quarantine(_run(spark, data_dir, params).resolved)


# ---- schema drift -----------------------------------------------------------------
def header_audit(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Each received CSV header against the contract in force."""
    f = _run(spark, data_dir, params).feeds
    return drift.header_audit(f.file_headers, f.schema_contracts)


def schema_snapshot(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Observed schema per file with order-sensitive and order-insensitive hashes."""
    return drift.schema_snapshot(_run(spark, data_dir, params).feeds.file_headers)


def schema_drift(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Fields added or removed per file against the contract in force."""
    f = _run(spark, data_dir, params).feeds
    return drift.schema_drift(f.file_headers, f.schema_contracts)


def drift_gate(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Whether blocking drift events forbid publishing, per source object."""
    f = _run(spark, data_dir, params).feeds
    return drift.drift_gate(f.file_headers, drift.schema_drift(f.file_headers, f.schema_contracts))


def rename_candidates(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Files with one removed and one added column: possible renames."""
    f = _run(spark, data_dir, params).feeds
    return drift.rename_candidates(f.file_headers, f.schema_contracts)


def contract_in_force(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Approved contract version per source object for each day of the data span."""
    p = params or RunParams()
    f = _run(spark, data_dir, params).feeds
    return drift.contract_in_force(f.schema_contracts, *p.data_span)


# ---- payload feed -------------------------------------------------------------------
def payload_bronze_landing(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Every payload with its hash, JSON validity and load date."""
    return payloads.payload_bronze_landing(_run(spark, data_dir, params).feeds.feed_payloads)


def tolerant_extract(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Typed settlement events from payloads, tolerant of renamed keys and numeric text."""
    return payloads.tolerant_extract(_run(spark, data_dir, params).feeds.feed_payloads)


def json_key_profile(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Key paths and value types seen in payloads per month."""
    return payloads.json_key_profile(_run(spark, data_dir, params).feeds.feed_payloads)


def null_rate_profile(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Null rate of each extracted payload field per run."""
    return payloads.null_rate_profile(_run(spark, data_dir, params).feeds.feed_payloads)


def null_rate_vs_baseline(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Runs whose null rate for a field jumps above its trailing baseline."""
    return payloads.null_rate_vs_baseline(
        payloads.null_rate_profile(_run(spark, data_dir, params).feeds.feed_payloads)
    )


def feed_freshness(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Late payloads and worst lag per account and day against a two-hour service level."""
    return payloads.feed_freshness(_run(spark, data_dir, params).feeds.feed_payloads)


def payload_schema_drift(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Payload key paths added, removed or type-shifted against the API contract."""
    f = _run(spark, data_dir, params).feeds
    return payloads.payload_schema_drift(f.feed_payloads, f.schema_contracts)


def payload_quarantine(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Payloads that do not parse as a JSON object."""
    return payloads.payload_quarantine(_run(spark, data_dir, params).feeds.feed_payloads)


def table_schema_drift(
    spark: SparkSession, data_dir: str, params: RunParams | None = None, as_of: str = "2026-06-30 00:00:00", contracts: DataFrame | None = None
) -> DataFrame:
    """Differences between the stored silver tables and the contracts in force; ``contracts`` may come from JSON files."""
    r = ProfitRun(spark, data_dir, params)
    fields = table_schema.table_schema_fields(spark, {"settlements": r.settlement_clean, "purchase_orders": r.po_clean})
    return table_schema.table_schema_drift(fields, contracts if contracts is not None else r.feeds.schema_contracts, as_of)


def service_scorecard(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Monthly share of loads passed, sales identified and ledger lines tied out, against their targets."""
    r = _run(spark, data_dir, params)
    ledger = reconcile.ledger_reconciliation(r.settlement_silver, r.feeds.ledger_entries)
    return service.service_scorecard(replay.run_log(r.feeds.load_runs), r.resolved, ledger)


def ledger_break_causes(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Every difference between settlements and the ledger, split by its causes."""
    r = _run(spark, data_dir, params)
    return ledger_breaks.ledger_break_causes(r.settlement_silver, r.feeds.ledger_entries)


def alias_approval_impact(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """What approving each pending alias would change in sales already reported."""
    r = _run(spark, data_dir, params)
    return alias_impact.alias_approval_impact(r.resolved, r.feeds.sku_aliases, r.dim_product)


def feed_backfill_list(
    spark: SparkSession, data_dir: str, span_start: str = "2025-01-01 00:00:00", span_end: str = "2026-07-01 00:00:00"
) -> DataFrame:
    """Ranges of hours to request again, because no usable payload arrived for them."""
    return feed_gaps.feed_backfill_list(_run(spark, data_dir, None).feeds.feed_payloads, span_start, span_end)


def feed_alerts(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """All breached feed checks in one list, with their first sighting and exposure."""
    r = _run(spark, data_dir, params)
    return alerts.feed_alerts(r.feeds.feed_payloads, r.feeds.schema_contracts, r.settlement_silver)
