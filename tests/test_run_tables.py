"""What a run stores can be read back, and a run id is written once."""

from __future__ import annotations

import re

import pytest


def test_batches_append_each_line_once(spark, small_dir, tmp_path):
    from marginlane.operators.replay import append_new_lines

    raw = spark.read.parquet(f"{small_dir}/settlement_rows.parquet")
    early = raw.where("_loaded_at <= '2026-01-01'")
    silver = str(tmp_path / "silver")
    for load_id, batch in (("1", early), ("2", raw), ("2", raw), ("3", raw)):
        append_new_lines(spark, batch, silver, load_id)
    stored = spark.read.parquet(silver)
    lines = raw.select("settlement_id", "source_row").distinct()
    assert stored.count() == lines.count() == stored.select("settlement_id", "source_row").distinct().count()
    assert stored.where("load_id = 1").count() == early.select("settlement_id", "source_row").distinct().count()


def test_landed_payloads_replace_only_their_days(spark, small_dir, tmp_path):
    from marginlane.operators.payloads import payload_bronze_landing, write_bronze_payloads

    landed = payload_bronze_landing(spark.read.parquet(f"{small_dir}/feed_payloads.parquet"))
    day = landed.agg({"load_date": "max"}).first()[0]
    write_bronze_payloads(landed, str(tmp_path / "bronze"))
    write_bronze_payloads(landed.where(landed.load_date == day), str(tmp_path / "bronze"))
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == landed.count()
