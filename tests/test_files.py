"""File jobs against DuckDB statements, and CSV scans against Python's csv reader."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest

from compare import assert_same_rows, rows_key
from tables import duck, tables_dir
from starmart.functions.text import normalize_email
from starmart.plans import file_jobs

CASES = [
    (file_jobs.file_checksums, file_jobs.FILE_CHECKSUMS_SQL),
    (file_jobs.file_row_counts, file_jobs.FILE_ROW_COUNTS_SQL),
    (file_jobs.ingest_manifest, file_jobs.INGEST_MANIFEST_SQL),
    (file_jobs.reconcile_row_counts, file_jobs.RECONCILE_ROW_COUNTS_SQL),
    (file_jobs.checksum_compare, file_jobs.CHECKSUM_COMPARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    data = tables_dir(folder)
    assert_same_rows(job(spark, data), duck(data), sql)


def _landed(folder, prefix):
    con = duck(tables_dir(folder))
    return [(p, bytes(c)) for p, c in con.execute(
        f"SELECT path, content FROM file_drops WHERE path LIKE '/mnt/feeds/landing/%/{prefix}%'").fetchall()]


def _records(content):
    rows = [r for r in csv.reader(io.StringIO(content.decode("utf-8", "replace"), newline="")) if r]
    return rows[0] if rows else None, rows[1:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_reader(spark, folder):
    import datetime as dt
    from decimal import Decimal

    want = []
    for path, content in _landed(folder, "sales_"):
        header, recs = _records(content)
        if header != list(file_jobs.SALES_HEADER):
            continue
        for r in recs:
            if len(r) != 6:
                continue
            try:
                def num(v):
                    if v == "":
                        return None
                    assert re.fullmatch(r"-?[0-9]+", v)
                    return int(v)

                def day(v):
                    if v == "":
                        return None
                    assert re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)
                    return dt.date.fromisoformat(v)

                def money(v):
                    if v == "":
                        return None
                    assert re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v)
                    return Decimal(v)

                want.append((path, num(r[0]), day(r[1]), num(r[2]), num(r[3]), num(r[4]), money(r[5])))
            except (AssertionError, ValueError):
                continue
    got = [tuple(r) for r in file_jobs.csv_scan(spark, tables_dir(folder)).collect()]
    assert rows_key(got) == rows_key(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_scan_matches_python_reader(spark, folder):
    want = []
    for path, content in _landed(folder, "customer_"):
        header, recs = _records(content)
        if header != list(file_jobs.CUSTOMER_HEADER):
            continue
        for r in recs:
            if len(r) != 4 or (r[0] and not re.fullmatch(r"-?[0-9]+", r[0])) or r[3] not in ("", "0", "1"):
                continue
            want.append((path.rsplit("/", 1)[1], int(r[0]) if r[0] else None, r[1] or None, r[2] or None,
                         {"": None, "0": False, "1": True}[r[3]]))
    got = [tuple(r) for r in file_jobs.landing_scan(spark, tables_dir(folder)).collect()]
    assert rows_key(got) == rows_key(want)


def test_reconcile_outcome_flags_missing_and_mismatch(spark):
    # made-up reconciliation rows for the test
    schema = "run_date date, file_name string, landing_rows long, stage_rows long, status string"
    import datetime as dt
    d = dt.date(2025, 1, 1)
    ok = spark.createDataFrame([(d, "a.csv", 1, 1, "ok")], schema)
    mismatch = ok.union(spark.createDataFrame([(d, "b.csv", 2, 3, "mismatch")], schema))
    missing = mismatch.union(spark.createDataFrame([(d, "c.csv", 2, None, "missing")], schema))
    assert file_jobs.reconcile_outcome(ok) == 0
    assert file_jobs.reconcile_outcome(mismatch) == 2
    assert file_jobs.reconcile_outcome(missing) == 1
    assert file_jobs.reconcile_outcome(ok.limit(0)) == 1


def test_extract_sources_fails_before_reading(spark, scratch_dir):
    from starmart.sources import feeds

    src = tables_dir("sf0.001")
    for name in ("order_feed", "customer_feed"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    with pytest.raises(FileNotFoundError, match="product"):
        feeds.extract_sources(spark, scratch_dir)


def test_csv_scan_sets_aside_bad_records(spark, scratch_dir):
    # made-up landed files for the test: a good one, one with bad fields, one with a wrong header
    good = b"order_id,order_date,customer_id,product_id,quantity,sales_amount\r\n1,2025-01-02,3,4,5,6.50\r\n\r\n"
    bad = (b"order_id,order_date,customer_id,product_id,quantity,sales_amount\n"
           b"2,2025-02-30,3,4,5,6.5\n3,2025-01-02,x,4,5,6.5\n4,2025-01-02,3,4,5,6.555\n5,,,,,\n\"6\",\"2025-01-03\",1,1,1,1")
    wrong = b"id,date\n1,2\n"
    rows = [(f"/mnt/feeds/landing/20250101/sales_20250101_{n}.csv", c) for n, c in
            (("a", good), ("b", bad), ("c", wrong))]
    files = spark.createDataFrame(rows, "path string, content binary")
    ok, quarantined, headers = file_jobs.scan_sales_files(files)
    assert sorted(r["order_id"] for r in ok.collect()) == [1, 5, 6]
    assert {r["record"].split(",")[0]: r["reasons"] for r in quarantined.collect()} == {
        "2": ["order_date"], "3": ["customer_id"], "4": ["sales_amount"]}
    assert [r["path"].rsplit("_", 1)[1] for r in headers.collect()] == ["c.csv"]


def test_short_long_and_headerless_files_lose_nothing(spark):
    """Made-up files: a record without its last field, a 200,000-character field, and a blank first line."""
    head = ",".join(file_jobs.SALES_HEADER)
    texts = {
        "short": f"{head}\n1,2024-01-01,2,3,4\n5,2024-01-01,2,3,4,9.50\n",
        "long": f"{head}\n{'7' * 200_000},2024-01-01,2,3,4,1.00\n6,2024-01-01,2,3,4,1.00\n",
        "blank": f"\n{head}\n8,2024-01-01,2,3,4,1.00\n",
    }
    files = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in texts.items()], "path string, content binary")
    good, bad, headers = file_jobs.scan_sales_files(files)
    assert {r["order_id"] for r in good.collect()} == {5, 6}
    assert {(r["path"], r["record_no"], tuple(r["reasons"])) for r in bad.collect()} == {("short", 1, ("field_count",)), ("long", 1, ("order_id_range",))}
    assert [r["path"] for r in headers.collect()] == ["blank"]


def test_addresses_are_lowered_character_by_character(spark):
    rows = spark.createDataFrame([("İΑΣ@X.Org",), (None,)], "email string").select(normalize_email("email")).collect()
    assert [r[0] for r in rows] == ["iασ@x.org", "unknown@example.com"]
