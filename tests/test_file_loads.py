"""Load decisions for made-up files and runs."""

from __future__ import annotations

import datetime as dt

from marginlane.operators.file_loads import file_load_plan

RUNS = [
    ("done", "FAILED", "h1"), ("done", "SUCCEEDED", "h1"),
    ("wait", "FAILED", "h1"), ("wait", "RUNNING", None),
    ("copy", "PARTIAL", "h1"),
    ("again", "FAILED", None), ("again", "FAILED", "h9"),
]


def test_decisions_and_headers(spark, tmp_path):
    headers = {"done": "id,amount", "wait": "ID ,amount\r", "copy": "id", "again": "", "new": "id,amount,id"}
    for name, line in headers.items():
        (tmp_path / f"{name}.csv").write_bytes(f"{line}\nid,amount,more\n1,2,3\n".encode())
    when = dt.datetime(2026, 1, 5)
    files = spark.createDataFrame([(n, "orders", when, f"file:{tmp_path}/{n}.csv") for n in headers], "file_uri string, source_object string, received_at timestamp, path string")
    runs = spark.createDataFrame([(u, s, h, "orders") for u, s, h in RUNS], "uri string, status string, payload_hash string, source_object string")
    contract = [("shop", "orders", "v1", dt.datetime(2025, 1, 1), None, "me", f, f == "id", [], "STRING") for f in ("id", "amount")]
    contracts = spark.createDataFrame(
        contract,
        "source_system string, source_object string, contract_version string, effective_from timestamp, effective_to timestamp, approved_by string,"
        " field_path string, is_required boolean, accepted_aliases array<string>, expected_data_type string",
    )
    got = {r.file_uri: tuple(r)[2:] for r in file_load_plan(files, f"{tmp_path}/*.csv", runs, contracts).collect()}
    assert got == {
        "done": (2, "PASS", 1, "DONE"),
        "wait": (2, "PASS", 1, "WAIT"),
        "copy": (1, "REVIEW", 1, "SKIP"),
        "again": (1, "BLOCK", 2, "RELOAD"),
        "new": (3, "BLOCK", 0, "LOAD"),
    }
