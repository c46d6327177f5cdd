"""Split the differences between marketplace settlements and the ledger by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlane.functions import month_of, zero_if_null
from marginlane.operators.reconcile import CENT, LEDGER_CATEGORIES, MONEY

CAUSES = ("manual", "unreferenced", "foreign", "unposted", "timing", "difference")


def report_amounts(silver: DataFrame) -> DataFrame:
    """Settlement amount per account, report, month and ledger category."""

    def amount(column: str, only: str | None):
        value = zero_if_null(column).cast(MONEY)
        return F.sum(value if only is None else F.when(F.col("transaction_type") == only, value).otherwise(F.lit(0).cast(MONEY)))

    months = silver.where("posted_date IS NOT NULL").groupBy("account_id", "settlement_id", month_of("posted_date").alias("month")).agg(
        *(amount(column, only).alias(category) for category, column, only, _ in LEDGER_CATEGORIES)
    )
    by_category = F.array(*(F.struct(F.lit(c).alias("category"), F.col(c).alias("settled")) for c, *_ in LEDGER_CATEGORIES))
    return months.select("account_id", "settlement_id", "month", F.inline(by_category))


def ledger_break_causes(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per account, month and category that does not tie out, its delta split into six causes.

    Entries made by hand, without a report, or with a report of another account
    stand for themselves. The others are set against the report that they name:
    it was never posted, posted in another month, or posted with another amount.
    Entries and lines are added up per report and month before they meet.
    """
    category = F.create_map(*(F.lit(x) for c, _, _, account in LEDGER_CATEGORIES for x in (account, c)))[F.trim("gl_account")]
    reports = silver.select("account_id", "settlement_id").distinct().withColumn("known", F.lit(True))
    by_hand = F.when(F.col("is_manual"), "manual").when(F.coalesce(F.trim("settlement_ref"), F.lit("")) == "", "unreferenced")
    entries = (
        ledger.select("account_id", month_of("posting_date").alias("month"), category.alias("category"), by_hand.alias("cause"), "settlement_ref", "amount")
        .where("category IS NOT NULL")
        .groupBy("account_id", "month", "category", "cause", F.when(F.col("cause").isNull(), F.col("settlement_ref")).alias("settlement_id"))
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("posted"))
    )
    apart = entries.where("cause IS NOT NULL").select("account_id", "month", "category", "cause", F.col("posted").alias("amount"))
    named = entries.where("cause IS NULL").join(reports, ["account_id", "settlement_id"], "left")
    foreign = named.where("known IS NULL").select("account_id", "month", "category", F.lit("foreign").alias("cause"), F.col("posted").alias("amount"))

    nothing = F.lit(0).cast(MONEY)
    sides = named.where("known").select("account_id", "settlement_id", "month", "category", "posted", nothing.alias("settled"), F.lit(1).alias("entered")).unionByName(
        report_amounts(silver).select("account_id", "settlement_id", "month", "category", nothing.alias("posted"), "settled", F.lit(0).alias("entered"))
    )
    months = sides.groupBy("account_id", "settlement_id", "category", "month").agg(*(F.sum(c).alias(c) for c in ("posted", "settled", "entered")))
    report = Window.partitionBy("account_id", "settlement_id", "category")  # one row per month by now
    open_amount = F.sum(F.col("posted") - F.col("settled")).over(report)
    cause = F.when(F.sum("entered").over(report) == 0, "unposted").when(F.abs(open_amount) <= CENT, "timing").otherwise("difference")
    matched = months.select("account_id", "month", "category", cause.alias("cause"), (F.col("posted") - F.col("settled")).alias("amount"))

    split = apart.unionByName(foreign).unionByName(matched).groupBy("account_id", "month", "category").agg(
        F.sum("amount").alias("delta"), *(F.sum(F.when(F.col("cause") == c, F.col("amount"))).alias(f"{c}_amount") for c in CAUSES)
    )
    amounts = ("delta", *(f"{c}_amount" for c in CAUSES))
    return split.where(F.abs("delta") > CENT).select(
        "account_id", "month", "category", *(F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in amounts)
    )
