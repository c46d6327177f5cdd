"""Reconciliations: ledger vs marketplace, gold vs silver, and closed-period drift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, month_of, zero_if_null
from marginlane.operators.baselines import trailing_mean
from marginlane.operators.common import attach_one_row
from marginlane.operators.margin import in_period

# Ledger line categories: category, settlement column, transaction type it is
# restricted to (None = every line), general-ledger account.
LEDGER_CATEGORIES = [
    ("sales", "product_sales", None, "4000"),
    ("shipping", "shipping_credits", None, "4010"),
    ("promotions", "promotional_rebates", None, "4900"),
    ("referral", "selling_fees", None, "5100"),
    ("fulfilment", "fba_fees", None, "5110"),
    ("other_fees", "other_transaction_fees", None, "5120"),
    ("advertising", "other", "Advertising Cost", "6100"),
    ("storage", "other", "FBA Storage Fee", "6110"),
    ("subscription", "other", "Subscription Fee", "6120"),
    ("other_income", "other", "Adjustment", "7900"),
]


# Totals are summed and compared as decimals: a difference of exactly one cent is within tolerance.
MONEY = "decimal(28,6)"
CENT = Decimal("0.01")


def ledger_reconciliation(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Settlement totals vs general-ledger postings per account, month and category.

    Both sides are aggregated first (each a single grouped aggregate) and only
    the small aggregates are joined, full outer.
    """
    s = silver.where(F.col("posted_date").isNotNull())
    structs = []
    for cat, col, ttype, _gl in LEDGER_CATEGORIES:
        amt = zero_if_null(col).cast(MONEY)
        if ttype is not None:
            amt = F.when(F.col("transaction_type") == ttype, amt).otherwise(F.lit(0).cast(MONEY))
        structs.append(F.struct(F.lit(cat).alias("category"), amt.alias("amount")))
    settle = (
        s.select("account_id", month_of("posted_date").alias("month"), F.inline(F.array(*structs)))
        .groupBy("account_id", "month", "category")
        .agg(F.sum("amount").alias("settlement_amount"))
    )
    gl_map = F.create_map(*[x for cat, _c, _t, gl in LEDGER_CATEGORIES for x in (F.lit(gl), F.lit(cat))])
    led = (
        ledger.withColumn("category", gl_map[F.trim("gl_account")])
        .where(F.col("category").isNotNull())
        .groupBy("account_id", month_of("posting_date").alias("month"), "category")
        .agg(F.sum("amount").alias("ledger_amount"))
    )
    j = settle.join(led, ["account_id", "month", "category"], "full_outer")
    settled, posted = (F.coalesce(c, F.lit(0).cast(MONEY)) for c in ("settlement_amount", "ledger_amount"))
    delta = posted - settled
    return j.select(
        "account_id",
        "month",
        "category",
        settled.cast("double").alias("settlement_amount"),
        posted.cast("double").alias("ledger_amount"),
        delta.cast("double").alias("delta"),
        F.when(F.abs(delta) <= CENT, "MATCH").otherwise("BREAK").alias("status"),
    )


GOLD_MEASURES = ["net_sales", "gross_sales", "referral_fees", "fba_fees", "net_units"]


def gold_silver_reconciliation(resolved: DataFrame, brand: DataFrame, start: str, end: str) -> DataFrame:
    """Published brand totals vs the silver lines they came from, per measure."""
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES) & in_period("posted_date", start, end))
    measures = {
        "net_sales": zero_if_null("product_sales") + zero_if_null("promotional_rebates"),
        "gross_sales": zero_if_null("product_sales"),
        "referral_fees": -zero_if_null("selling_fees"),
        "fba_fees": -zero_if_null("fba_fees"),
        "net_units": F.coalesce(F.col("quantity"), F.lit(0)).cast("double"),
    }
    resolved_flag = F.col("canonical_sku").isNotNull()
    silver = sold.agg(
        *[F.coalesce(F.sum(F.when(resolved_flag, e.cast(MONEY))), F.lit(0).cast(MONEY)).alias(f"s_{m}") for m, e in measures.items()],
        *[F.coalesce(F.sum(F.when(~resolved_flag, e.cast(MONEY))), F.lit(0).cast(MONEY)).alias(f"x_{m}") for m, e in measures.items()],
    )
    gold = brand.agg(*[F.coalesce(F.sum(F.col(m).cast(MONEY)), F.lit(0).cast(MONEY)).alias(f"g_{m}") for m in GOLD_MEASURES])
    one = attach_one_row(silver, gold)
    rows = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"s_{m}").alias("silver_amount"),
                        F.col(f"g_{m}").alias("gold_amount"),
                        F.col(f"x_{m}").alias("excluded_amount"),
                    )
                    for m in GOLD_MEASURES
                ]
            )
        )
    )
    delta = F.round(F.col("gold_amount") - F.col("silver_amount"), 4)
    return rows.select(
        "measure",
        F.col("silver_amount").cast("double").alias("silver_amount"),
        F.col("gold_amount").cast("double").alias("gold_amount"),
        delta.cast("double").alias("delta"),
        F.col("excluded_amount").cast("double").alias("excluded_amount"),
        F.when(F.abs(delta) <= CENT, "PASS").otherwise("FAIL").alias("status"),
    )


def closed_period_changes(tx: DataFrame, as_of_1: str, as_of_2: str, materiality: float) -> DataFrame:
    """Closed-month figures that differ between two load cut-offs.

    ``tx`` must span every month to compare and carry ``_loaded_at``. Both
    snapshots come out of one grouped aggregate with conditional sums, so
    there is no snapshot-to-snapshot join.
    """
    t1 = F.col("_loaded_at") <= F.lit(as_of_1).cast("timestamp")
    t2 = F.col("_loaded_at") <= F.lit(as_of_2).cast("timestamp")
    g = tx.groupBy("month", "brand").agg(
        F.count_if(t1).alias("_n1"),
        F.count_if(t2).alias("_n2"),
        F.coalesce(F.sum(F.when(t1, F.col("net_sales").cast(MONEY))), F.lit(0).cast(MONEY)).alias("net_sales_1"),
        F.coalesce(F.sum(F.when(t2, F.col("net_sales").cast(MONEY))), F.lit(0).cast(MONEY)).alias("net_sales_2"),
        F.coalesce(F.sum(F.when(t1, F.col("contribution_margin").cast(MONEY))), F.lit(0).cast(MONEY)).alias("contribution_margin_1"),
        F.coalesce(F.sum(F.when(t2, F.col("contribution_margin").cast(MONEY))), F.lit(0).cast(MONEY)).alias("contribution_margin_2"),
    )
    month_end = F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    closed = month_end < F.to_date(F.lit(as_of_1).cast("timestamp"))
    limit = F.lit(str(materiality)).cast(MONEY)
    changed = F.lit(False)
    for c in ("net_sales", "contribution_margin"):
        changed |= F.round(F.abs(F.col(f"{c}_2") - F.col(f"{c}_1")), 4) > limit
    kind = (
        F.when((F.col("_n1") == 0) & (F.col("_n2") > 0), "NEW")
        .when((F.col("_n1") > 0) & (F.col("_n2") == 0), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        g.where(closed & ((F.col("_n1") > 0) | (F.col("_n2") > 0)) & changed)
        .select(
            "month",
            "brand",
            *(F.col(f"{c}_{i}").cast("double").alias(f"{c}_{i}") for c in ("net_sales", "contribution_margin") for i in (1, 2)),
            kind.alias("change_type"),
        )
    )


def period_snapshot(monthly: DataFrame, snapshot_date: str) -> DataFrame:
    return monthly.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        "month",
        "brand",
        "net_sales",
        "landed_cogs",
        "contribution_margin",
    )


def volume_vs_baseline(silver: DataFrame, k: int = 6) -> DataFrame:
    """Reports whose line count or amount departs sharply from the account's recent reports."""
    reports = silver.groupBy("settlement_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("posted_date").alias("report_start"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(zero_if_null("total")).alias("amount"),
    )
    bucket = F.coalesce(F.date_format("report_start", "yyyy-MM"), F.lit("0000-00"))
    b = trailing_mean(
        reports,
        ["account_id"],
        ["report_start", "settlement_id"],
        ["lines", "amount"],
        k,
        bucket,
    )
    flag = (
        (F.col("lines") < 0.5 * F.col("baseline_lines"))
        | (F.col("lines") > 2 * F.col("baseline_lines"))
        | (F.abs(F.col("amount") - F.col("baseline_amount")) > 0.5 * F.abs(F.col("baseline_amount")))
    )
    return b.where(F.col("baseline_lines").isNotNull() & flag).select(
        "settlement_id",
        "account_id",
        "report_start",
        F.col("lines").cast("bigint").alias("lines"),
        "amount",
        "baseline_lines",
        "baseline_amount",
    )
