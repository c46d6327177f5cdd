"""Values worked out by hand for cases at the edges of the rules; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from marginlane.operators import margin, reconcile, staging
from marginlane.operators.payloads import tolerant_extract
from marginlane.plans import control_jobs, profit_jobs


def test_one_cent_apart_is_a_match(spark):
    money = ["product_sales", "shipping_credits", "promotional_rebates", "selling_fees", "fba_fees", "other_transaction_fees", "other"]
    schema = "account_id string, posted_date date, transaction_type string, " + ", ".join(f"{c} decimal(18,2)" for c in money)
    line = lambda account, sales: (account, date(2026, 4, 1), "Order", Decimal(sales), *[None] * 6)
    silver = spark.createDataFrame([line("a", "100.00"), line("b", "5.00"), line("c", "5.00")], schema)
    gl = next(g for c, col, _, g in reconcile.LEDGER_CATEGORIES if col == "product_sales")
    ledger = spark.createDataFrame(
        [(a, date(2026, 4, 9), gl, Decimal(x)) for a, x in (("a", "100.01"), ("b", "5.01"), ("c", "5.02"))],
        "account_id string, posting_date date, gl_account string, amount decimal(18,2)",
    )
    rows = reconcile.ledger_reconciliation(silver, ledger).filter("ledger_amount > 0").collect()
    assert {r.account_id: r.status for r in rows} == {"a": "MATCH", "b": "MATCH", "c": "BREAK"}


def test_closed_months_change_by_more_than_a_cent(spark):
    early, late = datetime(2024, 3, 1), datetime(2026, 5, 1)
    rows = [("2024-02", b, early, 100.0, 10.0) for b in "xyz"]
    rows += [("2024-02", "x", late, 0.01, 0.0), ("2024-02", "y", late, 0.02, 0.0), ("2026-04", "z", late, 9.0, 9.0)]
    tx = spark.createDataFrame(rows, "month string, brand string, _loaded_at timestamp, net_sales double, contribution_margin double")
    got = reconcile.closed_period_changes(tx, "2026-03-01 00:00:00", "2026-07-01 00:00:00", 0.01).collect()
    assert [(r.month, r.brand, r.net_sales_1, r.net_sales_2, r.change_type) for r in got] == [("2024-02", "y", 100.0, 100.02, "CHANGED")]


def test_lines_posted_before_2025_count(spark, small_dir, tmp_path):
    import os

    for name in os.listdir(small_dir):
        if name != "settlement_rows.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    lines = spark.read.parquet(f"{small_dir}/settlement_rows.parquet")
    old = lines.withColumn("posted_date", staging.F.regexp_replace("posted_date", "^2025-02", "2024-02"))
    old.write.parquet(str(tmp_path / "settlement_rows.parquet"))
    months = {r.month for r in control_jobs.period_snapshot(spark, str(tmp_path)).select("month").distinct().collect()}
    assert "2024-02" in months


def test_an_empty_period_has_a_total(spark, small_dir):
    tx = spark.createDataFrame([], "brand string, canonical_sku string, net_sales double, quantity int, landed_cogs double, contribution_margin double")
    (total,) = margin.profitability_rollup(tx).collect()
    assert (total.level, total.brand, total.net_sales, total.net_units) == ("TOTAL", None, 0.0, 0)


def test_only_numbers_are_read_as_numbers(spark):
    values = ['true', '"NaN"', '"1e400"', '"12.5"', '7', 'null', '"x"']
    rows = [(i, "a", None, None, '{"quantity": %s, "amount": {"value": %s}}' % (v, v)) for i, v in enumerate(values)]
    got = tolerant_extract(spark.createDataFrame(rows, "payload_id int, account_id string, window_start timestamp, received_at timestamp, payload string")).collect()
    assert [r.amount_value for r in sorted(got, key=lambda r: r.payload_id)] == [None, None, None, 12.5, 7.0, None, None]
    assert [r.quantity for r in sorted(got, key=lambda r: r.payload_id)][:2] == [None, None]


def test_settlement_scan_reads_only_what_is_used(spark, small_dir):
    plan = profit_jobs.platform_overhead(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [x.split("ReadSchema: ")[1] for x in plan.split("\n") if "ReadSchema" in x and "transaction_type" in x]
    assert scans and not any(c in s for s in scans for c in ("order_id", "marketplace", "quantity", "_source_file"))


def test_unread_po_dates_are_all_set_aside(spark, mid_dir):
    from collections import Counter

    rows = control_jobs.quarantine_po_dates(spark, mid_dir).collect()
    failures = control_jobs.dq_date_parse_failures(spark, mid_dir).filter("feed = 'purchase_order'").collect()
    counted = {r["_source_file"]: r["failures"] for r in failures if r["failures"]}
    assert rows and Counter(r["_source_file"] for r in rows) == counted
    assert all(r.raw_po_date.strip() for r in rows)
