"""Staged copies equal the landed files byte for byte. The files are made up for the test."""

from __future__ import annotations

import os

from starmart.plans.staging import stage_landed_files

FILES = {
    "landing/20250101/sales_20250101_a.csv": b"id\r\n1\xff\r\n", "landing/20250101/sales_20250101_b.csv": b"",
    "landing/20250102/sales_20250102_a.csv": b"id\n1\n", "landing/20250102/Sales_20250102_a.csv": b"id\n2\n",
    "stage/20250102/sales_20250102_a.csv": b"id\n1", "stage/20250102/only_20250102_x.csv": b"left alone",
}


def read_all(root):
    return {os.path.relpath(os.path.join(d, n), root): open(os.path.join(d, n), "rb").read() for d, _, names in os.walk(root)
            for n in names if n.endswith(".csv") and not n.startswith(".")}


def test_missing_and_differing_copies_are_staged(spark, scratch_dir):
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(content)
    found = {(str(r["run_date"]), r["file_name"]): (r["action"], r["bytes"]) for r in stage_landed_files(spark, scratch_dir).collect()}
    assert found == {("2025-01-01", "sales_20250101_a.csv"): ("copied", 8), ("2025-01-01", "sales_20250101_b.csv"): ("copied", 0),
                     ("2025-01-02", "sales_20250102_a.csv"): ("replaced", 5), ("2025-01-02", "Sales_20250102_a.csv"): ("copied", 5)}
    staged = {n.replace("landing", "stage"): c for n, c in FILES.items() if n.startswith("landing")}
    assert read_all(scratch_dir) == FILES | staged
    assert {r["action"] for r in stage_landed_files(spark, scratch_dir).collect()} == {"kept"}
    assert read_all(scratch_dir) == FILES | staged
