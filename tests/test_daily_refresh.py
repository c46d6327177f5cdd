"""The stored daily table after a refresh."""

from __future__ import annotations

import os

from marginlane.plans import profit_jobs
from marginlane.plans.daily_refresh import daily_margin_refresh, days_with_new_lines, read_days, write_days
from marginlane.plans.pipeline import ProfitRun


def table(df):
    return sorted((str(r.posted_date), r.canonical_sku, str(r.marketplace), r.lines, r.net_units, round(r.contribution_margin, 6)) for r in df.collect())


def test_refresh_replaces_touched_days_only(spark, small_dir, tmp_path):
    folder, cutoff = str(tmp_path / "daily"), "2026-06-15 00:00:00"
    written = daily_margin_refresh(spark, small_dir, cutoff=cutoff, folder=folder)
    whole = table(profit_jobs.daily_sku_profitability(spark, small_dir))
    assert table(read_days(spark, folder)) == whole

    first, second = sorted(d for d in os.listdir(folder) if d.startswith("refresh="))
    days = {d for d in os.listdir(os.path.join(folder, second)) if d.startswith("posted_date=")}
    assert days == {f"posted_date={r.posted_date}" for r in written.where("new_lines > 0").select("posted_date").distinct().collect()}
    assert days and set(os.listdir(os.path.join(folder, first))) - days

    tx = ProfitRun(spark, small_dir).tx
    assert table(write_days(days_with_new_lines(tx, cutoff), folder)) == table(written)
    assert write_days(days_with_new_lines(tx, "2030-01-01 00:00:00"), folder).count() == 0
    assert table(read_days(spark, folder)) == whole
