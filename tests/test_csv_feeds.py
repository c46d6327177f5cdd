"""Feeds read from CSV files; the short files are made up for the tests."""

from __future__ import annotations

import os

from marginlane.plans import profit_jobs
from marginlane.sources.csv_feeds import first_lines, land_csv_feed, read_csv_feed


def test_headers_in_any_order_and_quoted_cells(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('\ufeffSKU,"Product-Name", total \r\nX-1,"Lamp, small","1,200.50"\r\nX-2,"say ""hi""",\r\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("total,sku\n7,X-3\n", encoding="utf-8")
    rows = read_csv_feed(spark, str(tmp_path), types={"total": "int"}).orderBy("sku").collect()
    assert [(r.sku, r.product_name, r.total, r.source_row, os.path.basename(r["_source_file"])) for r in rows] == [
        ("X-1", "Lamp, small", None, 1, "a b.csv"),
        ("X-2", 'say "hi"', None, 2, "a b.csv"),
        ("X-3", None, 7, 1, "c.csv"),
    ]
    assert all(r["_loaded_at"] for r in rows)


def test_headers_are_read_without_the_files(spark, tmp_path):
    (tmp_path / "50%41 + é.csv").write_text("a,b\r\n" + "1,2\r\n" * 100_000, encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    found = {os.path.basename(r.file_path): r.line for r in first_lines(spark, str(tmp_path)).collect()}
    assert found == {"50%41 + é.csv": "a,b\r"}
    assert {r["_source_file"] for r in read_csv_feed(spark, str(tmp_path)).select("_source_file").distinct().collect()} == {"50%41 + é.csv"}


def test_empty_cells_can_be_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n,""\n" ","x\ny"\n', encoding="utf-8")
    rows = read_csv_feed(spark, str(tmp_path), multi_line=True, empty=None).orderBy("source_row").collect()
    assert [(r.a, r.b) for r in rows] == [(None, None), (" ", "x\ny")]


def test_row_numbers_of_a_split_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(1, 20_001)), encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        rows = read_csv_feed(spark, str(tmp_path), types={"n": "bigint"})
        assert rows.count() == 20_000 and rows.where("n <> source_row or source_row is null").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_and_parquet_give_the_same_lines(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/settlement_rows.parquet").na.fill("")
    raw.write.parquet(str(tmp_path / "parquet" / "settlement_rows.parquet"))
    as_delivered = {"emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    raw.repartition(3).write.options(**as_delivered).csv(str(tmp_path / "csv"), header=True, escape='"')
    land_csv_feed(spark, str(tmp_path / "csv"), str(tmp_path / "landed"), "settlement_rows")
    want, got = (sorted(map(str, profit_jobs.settlement_clean(spark, str(tmp_path / d)).collect())) for d in ("parquet", "landed"))
    assert want and got == want
