"""Jobs that explain figures: made-up rows with causes worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marginlane.operators.alias_impact import alias_approval_impact
from marginlane.operators.feed_gaps import feed_backfill_list
from marginlane.operators.ledger_breaks import CAUSES, ledger_break_causes
from marginlane.operators.margin_change import margin_change_bridge
from marginlane.plans import control_jobs, profit_jobs

PROFIT = "brand string, canonical_sku string, net_units bigint, net_sales double, referral_fees double, fba_fees double, landed_cogs double, contribution_margin double"


def test_margin_change_by_hand(spark):
    before = spark.createDataFrame([("A", "S1", 10, 100.0, 10.0, 10.0, 40.0, 40.0), (None, "OLD", 5, 50.0, 5.0, 0.0, 20.0, 25.0)], PROFIT)
    after = spark.createDataFrame([("A", "S1", 20, 240.0, 30.0, 20.0, 60.0, 130.0), ("A", "BACK", -2, -20.0, 0.0, 0.0, -8.0, -12.0)], PROFIT)
    got = {r.canonical_sku: tuple(r)[2:] for r in margin_change_bridge(before, after).collect()}
    # 10 units more at 4.00 each; price 10 -> 12, fees 2.00 -> 2.50, cost 4.00 -> 3.00, for 20 units
    assert got["S1"] == (90.0, 40.0, 40.0, -10.0, 20.0, 0.0)
    assert got["OLD"] == (-25.0, 0.0, 0.0, 0.0, 0.0, -25.0)
    assert got["BACK"] == (-12.0, 0.0, 0.0, 0.0, 0.0, -12.0)


def test_margin_effects_add_up(spark, small_dir):
    rows = profit_jobs.margin_change_bridge(spark, small_dir).collect()
    assert rows and all(abs(sum(tuple(r)[3:]) - r.margin_change) <= 0.03 for r in rows)


def test_feed_gaps_by_hand(spark):
    def sent(hour, minute, text, endpoint="sales"):
        return ("a", endpoint, dt.datetime(2026, 1, 1, hour, minute), text)

    rows = [sent(1, 0, "{}"), sent(1, 30, "cut off"), sent(3, 5, "cut off"), sent(3, 6, "[1]"), sent(5, 59, '{"x": 1}'), sent(7, 0, "{}", "stock"), sent(9, 0, "{}")]
    feed = spark.createDataFrame(rows, "account_id string, endpoint string, window_start timestamp, payload string")
    found = feed_backfill_list(feed, "2026-01-01 00:00:00", "2026-01-01 08:00:00").orderBy("endpoint", "gap_start").collect()
    assert [(r.endpoint, r.gap_start.hour, r.gap_end.hour, r.missing_hours, r.unusable_payloads) for r in found] == [
        ("sales", 0, 1, 1, 0), ("sales", 2, 5, 3, 2), ("sales", 6, 8, 2, 0), ("stock", 0, 7, 7, 0)
    ]


def test_ledger_causes_by_hand(spark):
    money = "product_sales double, shipping_credits double, promotional_rebates double, selling_fees double, fba_fees double, other_transaction_fees double, other double"
    jan, feb = dt.date(2026, 1, 31), dt.date(2026, 2, 1)
    lines = [("a", f"R{i}", "Order", day, amount, *[None] * 6) for i, day, amount in [(1, jan, 10.0), (2, jan, 20.0), (3, jan, 30.0), (4, jan, 5.0)]]
    silver = spark.createDataFrame(lines, f"account_id string, settlement_id string, transaction_type string, posted_date date, {money}")
    entries = [("R2", feb, "20", False), ("R3", jan, "31", False), ("R4", jan, "5", False), ("R9", jan, "7", False), (" ", jan, "2", False), (None, jan, "1", False), ("R4", jan, "100", True)]
    ledger = spark.createDataFrame([("a", r, d, "4000", Decimal(v), m) for r, d, v, m in entries], "account_id string, settlement_ref string, posting_date date, gl_account string, amount decimal(18,2), is_manual boolean")
    got = {r.month: {c: int(r[f"{c}_amount"]) for c in CAUSES if r[f"{c}_amount"]} for r in ledger_break_causes(silver, ledger).collect()}
    assert got == {"2026-01": {"manual": 100, "unreferenced": 3, "foreign": 7, "unposted": -10, "timing": -20, "difference": 1}, "2026-02": {"timing": 20}}


def test_ledger_causes_explain_every_break(spark, mid_dir):
    causes = control_jobs.ledger_break_causes(spark, mid_dir)
    assert causes.where(F.col("delta") != sum(F.col(f"{c}_amount") for c in CAUSES)).count() == 0
    breaks = control_jobs.ledger_reconciliation(spark, mid_dir).where("status = 'BREAK'")
    key = lambda df: {(r.account_id, r.month, r.category, round(float(r.delta), 2)) for r in df.collect()}
    assert key(causes) == key(breaks)


def test_alias_impact_by_hand(spark):
    day = dt.date(2026, 3, 5)
    lines = [
        ("Order", "OLD", None, "Pre", "BRAND_PREFIX", day, 10.0, -1.0),
        ("Refund", "OLD", None, "Pre", "BRAND_PREFIX", dt.date(2026, 4, 1), -4.0, None),
        ("Order", "OLD", None, "Pre", "BRAND_PREFIX", dt.date(2025, 1, 1), 99.0, None),  # before the alias holds
        ("Order", "TWO", "B", "Bee", "ALIAS_APPROVED", day, 8.0, None),
        ("Order", "REAL", "REAL", "Bee", "SKU_EXACT", day, 50.0, None),
    ]
    resolved = spark.createDataFrame(lines, "transaction_type string, raw_sku string, canonical_sku string, brand string, match_method string, posted_date date, product_sales double, promotional_rebates double")
    start = dt.date(2026, 1, 1)
    sheet = [(" old", "b", start, None, None), ("OLD", "B", start, None, None), ("TWO", "A", start, None, None), ("TWO", "C", start, None, None), ("REAL", "A", start, None, None), ("OLD", "A", start, None, "me")]
    aliases = spark.createDataFrame(sheet, "alias_sku string, canonical_sku string, valid_from date, valid_to date, approved_by string")
    products = spark.createDataFrame([("A", "Bee"), ("B", "Bee"), ("REAL", "Bee")], "sku string, brand string")
    got = {(r.alias_sku, r.canonical_sku): tuple(r)[4:] for r in alias_approval_impact(resolved, aliases, products).collect()}
    none = (0, 0, 0.0, 0.0, None, None)
    assert got == {("OLD", "B"): (2, 2, 5.0, 5.0, "2026-03", "2026-04"), ("TWO", "A"): (1, 0, 8.0, 0.0, "2026-03", "2026-03"), ("TWO", "C"): none, ("REAL", "A"): none}
