"""Properties the profitability tables must hold on any input: totals foot,
levels agree, allocations tie to the cent, every line is accounted for."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marginlane.plans import control_jobs, profit_jobs


def _close(a, b, tol=0.011):
    return math.isclose(a or 0.0, b or 0.0, abs_tol=tol)


@pytest.fixture(scope="module")
def dirs(small_dir, data_root):
    import os

    return [small_dir, os.path.join(data_root, "odd")]


def test_profit_bridge_foots(spark, dirs):
    for d in dirs:
        rows = {r.line_order: r.signed_amount for r in profit_jobs.profit_bridge(spark, d).collect()}
        assert sorted(rows) == list(range(1, 13))
        assert _close(rows[1] + rows[2], rows[3])
        assert _close(rows[3] + rows[4] + rows[5] + rows[6], rows[7])
        assert _close(rows[7] + rows[8] + rows[9] + rows[10] + rows[11], rows[12])
        sku = profit_jobs.sku_profitability(spark, d).agg(
            F.sum("contribution_margin").alias("cm")
        ).first()
        assert _close(rows[7], sku.cm, tol=0.01 * 1000)


def test_rollup_levels_agree(spark, dirs):
    for d in dirs:
        r = profit_jobs.profitability_rollup(spark, d)
        lv = {
            x.level: x
            for x in r.groupBy("level")
            .agg(F.sum("net_sales").alias("ns"), F.sum("contribution_margin").alias("cm"),
                 F.sum("net_units").alias("u"), F.count("*").alias("n"))
            .collect()
        }
        assert lv["TOTAL"].n == 1
        for level in ("SKU", "BRAND"):
            assert _close(lv[level].ns, lv["TOTAL"].ns, tol=0.05)
            assert _close(lv[level].cm, lv["TOTAL"].cm, tol=0.05)
            assert lv[level].u == lv["TOTAL"].u


def test_brand_margin_pct_is_ratio_of_sums(spark, dirs):
    for d in dirs:
        for b in profit_jobs.brand_profitability(spark, d).collect():
            if b.net_sales:
                assert _close(b.contribution_margin_pct, b.contribution_margin / b.net_sales, tol=1e-9)
            else:
                assert b.contribution_margin_pct is None


def test_allocation_rounds_to_pool_totals(spark, dirs):
    for d in dirs:
        a = profit_jobs.allocation_rounded(spark, d)
        per_pool = a.groupBy("pool").agg(
            F.sum("exact_amount").alias("exact"), F.sum("rounded_amount").alias("rounded")
        ).collect()
        for p in per_pool:
            target = math.floor(abs(p.exact) * 100 + 0.5 + 1e-7) / 100 * (1 if p.exact >= 0 else -1)
            assert abs(float(p.rounded) - target) < 0.005, (p.pool, p.rounded, target)
        # each row moves by less than a cent
        worst = a.agg(F.max(F.abs(F.col("rounded_amount").cast("double") - F.col("exact_amount")))).first()[0]
        assert worst is None or worst < 0.01 + 1e-9


def test_every_line_has_one_exclusion_reason(spark, dirs):
    for d in dirs:
        clean = profit_jobs.settlement_clean(spark, d).count()
        ex = profit_jobs.excluded_rows(spark, d)
        assert ex.agg(F.sum("rows")).first()[0] == clean
        included = ex.where(F.col("reason") == "INCLUDED").where(
            F.col("transaction_type").isin("Order", "Refund")
        ).agg(F.sum("rows")).first()[0] or 0
        assert included == profit_jobs.tx_contribution_margin(spark, d).count()


def test_replay_load_completes_the_table_once(spark, dirs):
    for d in dirs:
        appended = control_jobs.replay_load(spark, d)
        keys = appended.select("settlement_id", "source_row")
        assert keys.count() == keys.distinct().count()
        clean = profit_jobs.settlement_clean(spark, d)
        early = clean.where(F.col("_loaded_at") <= F.lit("2026-01-01 00:00:00").cast("timestamp"))
        # the target holds the keys first loaded by the cutoff; the batch adds the rest exactly once
        assert early.count() + appended.count() == clean.count()
        assert appended.join(early, ["settlement_id", "source_row"], "left_semi").count() == 0


def test_month_close_writes_what_it_reports_and_reruns_in_place(spark, small_dir, tmp_path):
    from marginlane.plans import month_close
    from marginlane.plans.publishing import published_tables, read_published

    out = str(tmp_path)
    first = {r.table_name: (r.rows, r.published) for r in month_close.run_month_close(spark, small_dir, out).collect()}
    second = {r.table_name: (r.rows, r.published) for r in month_close.run_month_close(spark, small_dir, out).collect()}
    assert first == second
    assert first == {r.table_name: (r.rows, r.published) for r in month_close.month_close_summary(spark, small_dir).collect()}
    shown = {r.table_name for r in published_tables(spark, out).collect()}
    assert shown == {n for n, (_, published) in first.items() if published} | {"quarantine", "quarantine_po_dates"}
    for name, (rows, published) in first.items():
        if published:
            assert read_published(spark, out, name).count() == rows, name
    log = spark.read.parquet(f"{out}/_run_log").collect()
    assert [r.status for r in log] == ["SUCCEEDED"] * 2
    assert all(r.rows_written == sum(n for n, published in first.values() if published) for r in log)
    assert all("settlements:1.1.0" in r.contract_versions and r.rule_version for r in log)
    assert read_published(spark, out, "quarantine").count() == control_jobs.quarantine(spark, small_dir).count()


def test_a_quarter_and_its_last_month_are_both_kept(spark, small_dir, tmp_path):
    from marginlane.params import RunParams
    from marginlane.plans import month_close
    from marginlane.plans.publishing import read_published

    out = str(tmp_path)
    quarter, month = RunParams(), RunParams(period_start="2026-06-01", period_end="2026-06-30")
    lines = {}
    for p in (quarter, month):
        rows = {r.table_name: r.rows for r in month_close.run_month_close(spark, small_dir, out, p).collect()}
        lines[p.period_start] = rows["tx_contribution_margin"]
    kept = read_published(spark, out, "tx_contribution_margin").groupBy("period_start").count().collect()
    assert {str(r.period_start): r["count"] for r in kept} == lines
    assert lines["2026-04-01"] > lines["2026-06-01"] > 0


def test_a_close_that_stops_half_way_changes_nothing_for_readers(spark, small_dir, tmp_path, monkeypatch):
    from marginlane.plans import month_close
    from marginlane.plans.publishing import published_tables, read_published

    out, written = str(tmp_path), []
    month_close.run_month_close(spark, small_dir, out)
    before = published_tables(spark, out).orderBy("table_name").collect()
    write = month_close.write_counted

    def stop_after_three(df, folder):
        if len(written) == 3:
            raise OSError("disk is full")
        written.append(folder)
        return write(df, folder)

    monkeypatch.setattr(month_close, "write_counted", stop_after_three)
    with pytest.raises(OSError):
        month_close.run_month_close(spark, small_dir, out)
    assert published_tables(spark, out).orderBy("table_name").collect() == before
    assert read_published(spark, out, "settlement_clean").count() > 0
    log = {r.status: r for r in spark.read.parquet(f"{out}/_run_log").collect()}
    assert set(log) == {"SUCCEEDED", "FAILED"} and "disk is full" in log["FAILED"].error_message


def test_months_are_closed_side_by_side(spark, small_dir, tmp_path):
    from marginlane.plans import month_close
    from marginlane.plans.publishing import read_published

    out = str(tmp_path)
    closes = profit_jobs.monthly_close_history(spark, small_dir)
    key = lambda df: sorted((r.month, r.brand or "", r.canonical_sku, round(r.contribution_margin, 6)) for r in df.collect())
    month_close.close_months(spark, small_dir, out, ["2026-05", "2026-04"])
    month_close.close_months(spark, small_dir, out, ["2026-05", "1999-01"])
    assert key(read_published(spark, out, "monthly_close_history")) == key(closes.where("month IN ('2026-04', '2026-05')"))
    month_close.close_months(spark, small_dir, out)
    assert key(read_published(spark, out, "monthly_close_history")) == key(closes)
    log = spark.read.parquet(f"{out}/_run_log")
    assert log.where("period_start = '2026-05-01'").count() == 3
    # one month is closed as by a run of that month alone
    from marginlane.params import RunParams

    alone = profit_jobs.sku_profitability(spark, small_dir, RunParams(period_start="2026-05-01", period_end="2026-05-31"))
    assert key(alone.withColumn("month", F.lit("2026-05"))) == key(closes.where("month = '2026-05'"))
