"""Loading of landed files: the report, repeated runs, incomplete run dates and late files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from compare import rows_key
from starmart.plans import file_jobs, landed_load
from starmart.session import feed_root
from starmart.sinks import writers
from tables import duck, tables_dir

SALES = b"order_id,order_date,customer_id,product_id,quantity,sales_amount\n"
CUSTOMERS = b"customer_id,email,region,is_vip\n"


def lines(content: bytes) -> int:
    return max(0, content.count(b"\n") + (not content.endswith(b"\n") and content != b"") - 1)


def fits(value: str, pattern: str, limit: int | None = None) -> bool:
    return not value or bool(re.fullmatch(pattern, value)) and (limit is None or -limit <= int(value) < limit)


def is_date(value: str) -> bool:
    try:
        return not value or bool(re.fullmatch(r"\d{4}-\d\d-\d\d", value)) and bool(dt.date.fromisoformat(value))
    except ValueError:
        return False


def expected(files):
    """The report by plain Python."""
    zones = defaultdict(dict)
    for path, content in files:
        _, zone, day, name = path.rsplit("/", 3)
        zones[dt.datetime.strptime(day, "%Y%m%d").date()][zone, name] = content
    for day, held in sorted(zones.items()):
        names, code, failed = sorted(n for z, n in held if z == "landing"), 0, None
        for name in names:
            staged = held.get(("stage", name))
            if staged is None or lines(staged) != lines(held["landing", name]):
                code, failed = (1 if staged is None else 2), name
                break
        customers = orders = rejected = 0
        amount = Decimal(0)
        for name in names if not code else []:
            header, *records = [r for r in csv.reader(io.StringIO(held["stage", name].decode(), newline="")) if r] or [None]
            if name.startswith("customer_") and header == CUSTOMERS.decode().strip().split(","):
                good = [r for r in records if len(r) == 4 and fits(r[0], r"-?[0-9]+", 2 ** 63) and r[3] in ("", "0", "1")]
                customers += len(good)
            elif name.startswith("sales_") and header == SALES.decode().strip().split(","):
                good = [r for r in records if len(r) == 6 and is_date(r[1]) and all(fits(r[i], r"-?[0-9]+", 2 ** 63) for i in (0, 2, 3))
                        and fits(r[4], r"-?[0-9]+", 2 ** 31) and fits(r[5], r"-?[0-9]+(\.[0-9]{1,2})?")]
                orders += len(good)
                amount += sum(Decimal(r[5]) for r in good if r[5])
            else:
                continue
            rejected += len(records) - len(good)
        yield day, code if names else 1, failed, customers, orders, rejected, amount


def state(spark, root):
    return {t: rows_key([tuple(r) for r in writers.read_published(spark, root, t).collect()])
            for t in ("fact_sales", "dim_customer", "load_ledger", "load_rejects")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_equals_plain_computation_and_repeats(spark, folder):
    data = tables_dir(folder)
    files = duck(data).execute("SELECT path, content FROM file_drops").fetchall()
    first = landed_load.landed_batch_load(spark, data)
    assert rows_key([tuple(r) for r in first.collect()]) == rows_key(expected(files))
    root = feed_root(spark, data, "landed_load")
    before = state(spark, root)
    again = landed_load.landed_batch_load(spark, data)
    assert rows_key([tuple(r) for r in again.collect()]) == rows_key(expected(files))
    assert state(spark, root) == before


def listing(spark, files):
    rows = [(f"/mnt/feeds/{path}", dt.datetime(2025, 1, 1), len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_incomplete_dates_wait_and_late_files_load(spark, scratch_dir):
    """Made-up files: one run date is complete, the other lacks a staged copy that arrives later."""
    files = {f"{zone}/20250101/sales_20250101_a.csv": SALES + b"1,2025-01-01,7,8,1,2.50\n2,2025-13-01,7,8,1,1\n,2025-01-01,7,8,1,1\n"
             for zone in ("landing", "stage")}
    files["landing/20250102/customer_20250102_a.csv"] = CUSTOMERS + b"7,A@x.org,NA,1\n"
    files["landing/20250102/sales_20250102_a.csv"] = files["stage/20250102/sales_20250102_a.csv"] = SALES + b"1,2025-01-01,7,8,3,7.50\n"
    with pytest.raises(landed_load.IncompleteRunError, match="1 run dates"):
        landed_load.run_landed_load(spark, listing(spark, files), scratch_dir)
    report = writers.read_published(spark, scratch_dir, "load_report").orderBy("run_date").collect()
    assert [tuple(r)[1:] for r in report] == [(0, None, 0, 2, 1, Decimal("3.50")), (1, "customer_20250102_a.csv", 0, 0, 0, Decimal(0))]
    assert [(r["order_id"], r["quantity"]) for r in writers.read_published(spark, scratch_dir, "fact_sales").collect()] == [(1, 1)]
    assert {tuple(r["reasons"]) for r in writers.read_published(spark, scratch_dir, "load_rejects").collect()} == {("order_date",), ("missing_order_id",)}

    files["stage/20250102/customer_20250102_a.csv"] = files["landing/20250102/customer_20250102_a.csv"]
    for zone in ("landing", "stage"):  # another file for the run date that was loaded already
        files[f"{zone}/20250101/sales_20250101_b.csv"] = SALES + b"9,2025-01-01,7,8,4,1\n1,2025-01-01,7,8,5,1\n"
    report = landed_load.run_landed_load(spark, listing(spark, files), scratch_dir)
    assert [r["orders"] for r in report.orderBy("run_date").collect()] == [4, 1]
    fact = {r["order_id"]: r["quantity"] for r in writers.read_published(spark, scratch_dir, "fact_sales").collect()}
    assert fact == {1: 3, 9: 4}  # the record of the later run date stays
    assert [tuple(r)[:4] for r in writers.read_published(spark, scratch_dir, "dim_customer").collect()] == [(7, "a@x.org", "NA", True)]


def test_undecodable_records_are_set_aside(spark):
    """Made-up file whose second record holds a byte that is not UTF-8."""
    files = spark.createDataFrame([("a", bytearray(CUSTOMERS + "1,é@x.org,EU,1\n".encode() + b"2,\xff@x.org,EU,0\n3,c@x.org,EU,0\n"))],
                                  "path string, content binary")
    good, bad = file_jobs.scan_customer_files(files)
    assert [(r["customer_id"], r["email"]) for r in good.collect()] == [(1, "é@x.org"), (3, "c@x.org")]
    assert [tuple(r) for r in bad.collect()] == [("a", 2, "2,�@x.org,EU,0", ["encoding"])]
