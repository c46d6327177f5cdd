"""Stored schemas against contracts, also those read from JSON files made up for the tests."""

from __future__ import annotations

import json

from marginlane.operators.table_schema import table_schema_drift, table_schema_fields, table_schema_snapshot
from marginlane.plans import control_jobs
from marginlane.sources.contracts import read_json_contracts


def contract(**changes):
    columns = [
        {"name": "Order-ID", "type": "STRING", "required": True},
        {"name": "posted-date", "type": "DATE", "required": True, "aliases": ["day"]},
        {"name": "amount", "type": "INTEGER", "required": True},
        {"name": "fees", "type": "NUMERIC", "required": True, "mode": "REPEATED"},
        {"name": "note", "type": "STRING"},
        {"name": "total", "type": "FLOAT64", "required": True},
    ]
    return {"contract_version": "1.0.0", "source": "shop", "object": "sales", "owner": "finance", "columns": columns} | changes


def test_every_kind_of_difference(spark, tmp_path):
    (tmp_path / "old.json").write_text(json.dumps(contract(columns=[{"name": "x", "type": "STRING"}], effective_from="2020-01-01T00:00:00")))
    (tmp_path / "now.json").write_text(json.dumps(contract(contract_version="2.0.0", effective_from="2025-01-01T00:00:00"), indent=1))
    (tmp_path / "draft.json").write_text(json.dumps(contract(contract_version="3.0.0", owner=None, effective_from="2025-06-01T00:00:00", columns=[])))
    contracts = read_json_contracts(spark, str(tmp_path))
    table = spark.createDataFrame([], "order_id string, day date, amount string, fees decimal(9,2), buyer struct<name: string, tags: array<string>>")
    fields = table_schema_fields(spark, {"sales": table, "unknown": table})
    found = table_schema_drift(fields, contracts, "2026-01-01 00:00:00").collect()
    assert sorted((r.source_object, r.field_path, r.change_type, r.severity) for r in found) == [
        ("sales", "amount", "TYPE_CHANGE", "ERROR"),
        ("sales", "buyer", "ADDED_FIELD", "WARN"),
        ("sales", "buyer.name", "ADDED_FIELD", "WARN"),
        ("sales", "buyer.tags", "ADDED_FIELD", "WARN"),
        ("sales", "fees", "MODE_CHANGE", "ERROR"),
        ("sales", "note", "REMOVED_FIELD", "WARN"),
        ("sales", "total", "REMOVED_FIELD", "ERROR"),
    ]
    assert table_schema_drift(fields, contracts, "2019-01-01 00:00:00").count() == 0
    hashes = {r.source_object: (r.field_count, r.schema_hash) for r in table_schema_snapshot(fields).collect()}
    assert hashes["sales"] == hashes["unknown"] and hashes["sales"][0] == 7


def test_silver_tables_against_the_contract_table(spark, small_dir):
    found = {(r.source_object, r.field_path): r.change_type for r in control_jobs.table_schema_drift(spark, small_dir).collect()}
    assert found == {
        **{("settlements", c): "ADDED_FIELD" for c in ("source_row", "marketplace", "account_id", "_source_file", "_loaded_at")},
        ("settlements", "tax-collected"): "REMOVED_FIELD",
        **{("purchase_orders", c): "ADDED_FIELD" for c in ("_source_file", "source_row", "canonical_sku", "case_pack", "sellable_units", "check_delta")},
        ("purchase_orders", "description"): "REMOVED_FIELD",
    }
