"""End-to-end monthly close: raw feeds → silver → gold, gated by controls.

``month_close_summary`` plans every table of the run and returns one row per
table with its row count and whether it is published; all counts come out
of one job (one aggregate per table, unioned). ``run_month_close`` performs
the same run with side effects: tables written and published as a whole, gold
tables only when the gates pass, and a run-log row appended.

``publish_gate`` decides, per downstream model, whether to publish, warn or
block, from the gate results and a model dependency map.
"""

from __future__ import annotations

import uuid
from calendar import monthrange
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.operators import drift, inventory, margin, refunds, staging
from marginlane.operators.common import attach_one_row, union_all
from marginlane.operators.identity import RULE_VERSION
from marginlane.operators.table_schema import contract_at
from marginlane.params import RunParams
from marginlane.plans import control_jobs, profit_jobs, publishing
from marginlane.plans.pipeline import ProfitRun
from marginlane.plans.publishing import write_counted

SILVER = ("settlement_clean", "purchase_order_clean", "dim_product", "landed_unit_cost", "tx_contribution_margin")
GOLD = (
    "sku_profitability",
    "brand_profitability",
    "monthly_brand_profitability",
    "platform_overhead",
    "profit_bridge",
    "refund_by_sku",
    "inventory_health",
)
RUN_LOG = (
    "run_id string, period_start string, period_end string, started_at timestamp, status string, error_message string, gold_published boolean, "
    "rows_written bigint, code_version string, rule_version string, contract_versions string"
)
CONTROL = ("dq_register", "identity_gate", "run_summary")


def month_close_tables(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> dict[str, DataFrame]:
    """Every table of the close, planned over one shared run."""
    return _tables(ProfitRun(spark, data_dir, params))


def _tables(r: ProfitRun) -> dict[str, DataFrame]:
    p = r.params
    return {
        "settlement_clean": r.settlement_silver.select(
            *staging.SETTLEMENT_CLEAN_COLUMNS, "_source_record_key", "_row_hash"
        ),
        "purchase_order_clean": r.po_clean,
        "dim_product": r.dim_product,
        "landed_unit_cost": r.landed_unit_cost,
        "tx_contribution_margin": r.tx_columns.withColumn("_rule_version", F.lit(RULE_VERSION)),
        "sku_profitability": r.sku_profitability,
        "brand_profitability": r.brand_profitability,
        "monthly_brand_profitability": margin.monthly_brand_profitability(r.tx),
        "platform_overhead": r.platform_overhead,
        "profit_bridge": margin.profit_bridge(r.tx, r.platform_overhead),
        "refund_by_sku": refunds.refund_by_sku(r.tx),
        "inventory_health": inventory.inventory_health(
            r.inventory_clean, r.dim_product, r.sku_profitability, p.period_days
        ),
        "dq_register": control_jobs.dq_register_for_run(r),
        "identity_gate": r.identity_gate,
        "run_summary": margin.run_summary(r.settlement_silver, r.tx, r.platform_overhead),
    }


def gates(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row: identity gate status and whether drift blocks the settlement feed."""
    return _gates(ProfitRun(spark, data_dir, params))


def _gates(r: ProfitRun) -> DataFrame:
    ig = r.identity_gate.select(F.col("status").alias("identity_status"))
    dg = drift.drift_gate(
        r.feeds.file_headers, drift.schema_drift(r.feeds.file_headers, r.feeds.schema_contracts)
    )
    settle_block = dg.agg(
        F.coalesce(
            F.max((F.col("source_object") == "settlements") & (F.col("status") == "BLOCK")), F.lit(False)
        ).alias("settlements_blocked")
    )
    return attach_one_row(ig, settle_block)


def month_close_summary(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per table of the close: row count and whether it is published.

    The tables, the gates and the rule register are all planned over one
    shared run, so each sub-plan (silver, identity, cost, margin) is built
    once and Spark can reuse its exchanges across the unioned counts. The
    resolved identity, read by most tables and controls, is checkpointed once.
    """
    return _summary(ProfitRun(spark, data_dir, params).cut_lineage("resolved"))


def _summary(r: ProfitRun) -> DataFrame:
    counts = union_all(
        [
            df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"))
            for name, df in _tables(r).items()
        ]
    )
    g = _gates(r)
    blocked = (F.col("identity_status") == "FAIL") | F.col("settlements_blocked")
    return attach_one_row(counts, g).select(
        "table_name",
        "rows",
        (~(F.col("table_name").isin(*GOLD) & blocked)).alias("published"),
    )


def run_month_close(
    spark: SparkSession, data_dir: str, out_dir: str, params: RunParams | None = None, code_version: str | None = None
) -> DataFrame:
    """Write all tables of a period, publish them as a whole, and log the run.

    Readers see the tables through ``publishing.read_published``. Gold tables
    are written but not published if a gate blocks them; those published for
    the period before stay. Closing a period again replaces only that period,
    start and end taken together. Each table is computed once and counted while
    it is written. A run that fails is logged with its error and publishes
    nothing.
    """
    p = params or RunParams()
    run = {"run_id": uuid.uuid4().hex, "period_start": p.period_start, "period_end": p.period_end, "code_version": code_version, "rule_version": RULE_VERSION}
    run["started_at"] = datetime.now(timezone.utc)
    try:
        r = ProfitRun(spark, data_dir, p).cut_lineage("resolved", "tx")
        run["contract_versions"] = contract_versions_at(r.feeds.schema_contracts, p.period_end)
        g = _gates(r).first()
        run["gold_published"] = g["identity_status"] != "FAIL" and not g["settlements_blocked"]
        tables = _tables(r)
        set_aside = {"quarantine": control_jobs.quarantine(spark, data_dir, p), "quarantine_po_dates": control_jobs.quarantine_po_dates(spark, data_dir, p)}
        written = {}
        for name, df in (tables | set_aside).items():
            folder = f"_runs/{run['run_id']}/{name}"
            written[name] = folder, write_counted(df, f"{out_dir}/{folder}")
        visible = [name for name in written if run["gold_published"] or name not in GOLD]
        publishing.publish(spark, out_dir, run["run_id"], [(p.period_start, p.period_end, name, *written[name]) for name in visible])
    except Exception as failure:
        _log_run(spark, out_dir, run | {"status": "FAILED", "error_message": f"{type(failure).__name__}: {failure}"[:2000]})
        raise
    rows = [(name, written[name][1], name in visible) for name in tables]
    _log_run(spark, out_dir, run | {"status": "SUCCEEDED", "rows_written": sum(n for _, n, shown in rows if shown)})
    return spark.createDataFrame(rows, "table_name string, rows bigint, published boolean")


def close_months(
    spark: SparkSession, data_dir: str, out_dir: str, months: Sequence[str] | None = None, code_version: str | None = None
) -> None:
    """Close months (``yyyy-MM``; all on record by default) side by side as ``monthly_close_history``.

    Only the months closed now are replaced for readers, and each of them gets
    a row in the run log, also one that has no lines any more.
    """
    run = {"run_id": uuid.uuid4().hex, "started_at": datetime.now(timezone.utc), "code_version": code_version, "rule_version": RULE_VERSION, "status": "SUCCEEDED"}
    closes = profit_jobs.monthly_close_history(spark, data_dir)
    if months is not None:
        closes = closes.where(F.col("month").isin(*months))
    folder = f"_runs/{run['run_id']}/monthly_close_history"
    closes.withColumn("close_month", F.col("month")).write.partitionBy("close_month").parquet(f"{out_dir}/{folder}")
    stored = spark.read.schema(closes.schema).parquet(f"{out_dir}/{folder}")
    rows = {r["month"]: r["count"] for r in stored.groupBy("month").count().collect()}  # bounded by the calendar
    entries = []
    for month in months or sorted(rows):
        year, number = map(int, month.split("-"))
        last = f"{month}-{monthrange(year, number)[1]}"
        entries.append((f"{month}-01", last, "monthly_close_history", f"{folder}/close_month={month}" if month in rows else None, rows.get(month, 0)))
    if entries:
        publishing.publish(spark, out_dir, run["run_id"], entries)
        _log_run(spark, out_dir, *(run | {"period_start": start, "period_end": end, "gold_published": True, "rows_written": n} for start, end, _, _, n in entries))


def _log_run(spark: SparkSession, out_dir: str, *runs: dict) -> None:
    log = spark.createDataFrame(runs, RUN_LOG).withColumn("completed_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{out_dir}/_run_log")


def contract_versions_at(contracts: DataFrame, day: str) -> str:
    """The contract versions in force, as ``object:version`` with commas between them."""
    names = F.collect_set(F.concat_ws(":", "source_object", "contract_version"))
    return contract_at(contracts, day).agg(F.array_join(F.array_sort(names), ",")).first()[0]


# Which gates each downstream model depends on: model, source objects whose
# drift events it depends on, whether the identity gate applies.
MODEL_DEPENDENCIES = [
    ("settlement_clean", ("settlements",), False),
    ("purchase_order_clean", ("purchase_orders",), False),
    ("dim_product", ("sku_asin_brand_mapping",), False),
    ("landed_unit_cost", ("purchase_orders", "sku_asin_brand_mapping"), False),
    ("tx_contribution_margin", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    ("sku_profitability", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    ("brand_profitability", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    ("monthly_brand_profitability", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    ("refund_by_sku", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    ("allocation_by_sku", ("settlements", "purchase_orders", "sku_asin_brand_mapping"), True),
    (
        "inventory_health",
        ("inventory_snapshot", "settlements", "purchase_orders", "sku_asin_brand_mapping"),
        True,
    ),
]


def publish_gate(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Per model: PUBLISH, WARN or BLOCK, with the reasons.

    BLOCK when an upstream feed has blocking drift or no header was received
    for it, so that nothing is known of its schema, or when the identity gate fails
    for a model that needs it; WARN when an upstream feed has warning drift
    events; otherwise PUBLISH.
    """
    r = ProfitRun(spark, data_dir, params)
    deps = spark.createDataFrame(
        [(m, list(srcs), ident) for m, srcs, ident in MODEL_DEPENDENCIES],
        "model string, sources array<string>, needs_identity boolean",
    )
    dg = drift.drift_gate(
        r.feeds.file_headers, drift.schema_drift(r.feeds.file_headers, r.feeds.schema_contracts)
    )
    per_src = deps.select("model", "needs_identity", F.explode("sources").alias("source_object")).join(
        dg, "source_object", "left"
    )
    by_model = per_src.groupBy("model", "needs_identity").agg(
        F.array_sort(F.collect_set(F.when(F.coalesce("status", F.lit("BLOCK")) == "BLOCK", F.col("source_object")))).alias(
            "blocking_sources"
        ),
        F.array_sort(
            F.collect_set(F.when(F.col("warning_events") > 0, F.col("source_object")))
        ).alias("warning_sources"),
    )
    ig = r.identity_gate.select(F.col("status").alias("identity_status"))
    j = attach_one_row(by_model, ig)
    identity_blocks = F.col("needs_identity") & (F.col("identity_status") == "FAIL")
    decision = (
        F.when((F.size("blocking_sources") > 0) | identity_blocks, "BLOCK")
        .when(F.size("warning_sources") > 0, "WARN")
        .otherwise("PUBLISH")
    )
    return j.select(
        "model",
        decision.alias("decision"),
        F.array_join("blocking_sources", "|").alias("blocking_sources"),
        F.array_join("warning_sources", "|").alias("warning_sources"),
        F.when(F.col("needs_identity"), F.col("identity_status")).alias("identity_gate"),
    )
