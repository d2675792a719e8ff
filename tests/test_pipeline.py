"""The star build, its writers, the daily load and the backfill."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_key
from tables import duck, tables_dir
from starmart.plans import history_jobs, pipeline
from starmart.sinks import writers
from starmart.sources import feeds


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_star_matches_statement(spark, folder):
    data = tables_dir(folder)
    assert_same_rows(pipeline.build_star(spark, data), duck(data), pipeline.BUILD_STAR_SQL)


def test_load_targets_counts(spark):
    data = tables_dir("sf0.001")
    got = {r["table_name"]: r["row_count"] for r in pipeline.load_targets(spark, data).collect()}
    tables = pipeline.build_tables(spark, data)
    assert got == {name: df.count() for name, df in tables.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip(spark, folder):
    data = tables_dir(folder)
    back = pipeline.csv_sink(spark, data)
    assert rows_key([tuple(r) for r in back.collect()]) == rows_key(
        [tuple(r) for r in feeds.customers(spark, data).collect()])


def test_csv_overwrite_replaces(spark, scratch_dir):
    # made-up rows for the test, with quoting and spacing edge cases
    df = spark.createDataFrame([(1, ' a, "b"\nc ', ""), (2, None, "x")], "id long, t string, u string")
    path = os.path.join(scratch_dir, "out")
    writers.write_csv(df, path)
    writers.write_csv(df.limit(1).filter(F.col("id") == 1), path)
    back = writers.read_csv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [(1, ' a, "b"\nc ', "")]


def test_clustered_layout(spark):
    data = tables_dir("sf0.001")
    out = pipeline.clustered_write(spark, data)
    assert rows_key([tuple(r) for r in out.collect()]) == rows_key(
        [tuple(r) for r in history_jobs.product_history(spark, data).collect()])
    files = out.inputFiles()
    seen = {}
    for f in files:
        t = pq.read_table(f.removeprefix("file:"), columns=["product_id", "effective_date"]).to_pylist()
        keys = [(r["product_id"], r["effective_date"]) for r in t]
        assert keys == sorted(keys)
        for pid, _ in keys:
            assert seen.setdefault(pid, f) == f


def test_warehouse_table_loads_twice(spark):
    data = tables_dir("odd")
    name = f"dim_customer_{uuid.uuid4().hex[:8]}"
    first = sorted(tuple(r) for r in pipeline.warehouse_tables(spark, data, name).collect())
    second = sorted(tuple(r) for r in pipeline.warehouse_tables(spark, data, name).collect())
    assert first == second
    assert all(len(r[1] or "") <= 255 and len(r[2] or "") <= 16 for r in first)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) and None not in ids


def test_daily_batch_blocks_on_gate(spark, scratch_dir):
    data = tables_dir("sf0.001")
    rows = pipeline.run_daily_batch(spark, data, scratch_dir, stop_on_failure=False).collect()
    assert {(r["table_name"], r["published"]) for r in rows} == {(t, False) for t in ("fact_sales", "dim_customer", "dim_product_scd2")}
    assert len({r["gate_failure"] for r in rows} - {None}) == 1
    with pytest.raises(Exception, match=rows[0]["gate_failure"]):
        pipeline.run_daily_batch(spark, data, scratch_dir)
    assert writers.published(spark, scratch_dir) == {}


def test_daily_batch_publishes_clean_day(spark, scratch_dir):
    # A run date early enough to precede any negative or keyless order.
    data = tables_dir("sf0.001")
    early = feeds.orders(spark, data).agg(F.min("run_date")).first()[0]
    rows = pipeline.run_daily_batch(spark, data, scratch_dir, run_date=early, stop_on_failure=False).collect()
    assert all(r["published"] for r in rows)
    for r in rows:
        assert writers.read_published(spark, scratch_dir, r["table_name"]).count() == r["row_count"]
    with pytest.raises(AssertionError, match="parity"):
        pipeline.run_daily_batch(spark, data, scratch_dir, run_date=early)


def test_interrupted_publish_leaves_the_earlier_run(spark, scratch_dir, monkeypatch):
    tables = {name: spark.range(3) for name in ("a", "b")}
    writers.publish(spark, tables, scratch_dir, "first")
    with monkeypatch.context() as patched:
        patched.setattr(writers, "_write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            writers.publish(spark, {name: spark.range(9) for name in tables}, scratch_dir, "second")
    assert [writers.read_published(spark, scratch_dir, name).count() for name in tables] == [3, 3]
    writers.publish(spark, {"b": spark.range(5)}, scratch_dir, "third")
    assert [writers.read_published(spark, scratch_dir, name).count() for name in tables] == [3, 5]


def test_backfill_resumes_and_matches_batch(spark, scratch_dir):
    data = tables_dir("sf0.001")
    partial = pipeline.backfill(spark, data, scratch_dir, step="quarter", stop_after=3)
    assert partial.count() > 0
    final = pipeline.backfill(spark, data, scratch_dir, step="quarter")
    want = history_jobs.fact_upsert(spark, data)
    assert rows_key([tuple(r) for r in final.collect()]) == rows_key([tuple(r) for r in want.collect()])
    hist = writers.read_published(spark, scratch_dir, "dim_product_scd2")
    assert rows_key([tuple(r) for r in hist.collect()]) == rows_key(
        [tuple(r) for r in history_jobs.product_history(spark, data).collect()])


def test_backfill_step_writes_its_own_records_only(spark, scratch_dir, monkeypatch):
    # Made-up feeds: five quarters with ten orders each, of which the first is corrected in every quarter.
    data = f"{scratch_dir}/feeds"
    days = [dt.date(2023 + q // 4, 1 + q % 4 * 3, 1) for q in range(5)]

    def land(table, schema, name, rows):
        rows = [(*row, day, f"{name}_{day:%Y%m%d}.csv", line, dt.datetime(day.year, day.month, 2, tzinfo=dt.timezone.utc))
                for q, day in enumerate(days) for line, row in enumerate(rows(q, day), 1)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{data}/{table}.parquet")

    money = decimal.Decimal("9.50")
    land("order_feed", feeds.ORDER_FEED, "sales", lambda q, day: [(q * 10 + i if i else 0, str(day), 1, 1, q, money) for i in range(10)])
    land("customer_feed", feeds.CUSTOMER_FEED, "customer", lambda q, day: [(1, f"q{q}@example.org", "EU", 0)])
    land("product_feed", feeds.PRODUCT_FEED, "product", lambda q, day: [(1, "Kitchen", money + q)])
    written, write = [], writers.write_version
    monkeypatch.setattr(writers, "write_version", lambda *args: written.append(write(*args)) or written[-1])
    with monkeypatch.context() as stopped, pytest.raises(OSError, match="stopped"):
        stopped.setattr(pipeline, "fold_state", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        pipeline.backfill(spark, data, scratch_dir, step="quarter")
    want = rows_key([tuple(r) for r in history_jobs.fact_upsert(spark, data).collect()])
    assert rows_key([tuple(r) for r in pipeline.backfill_fact(spark, scratch_dir).collect()]) == want
    final = pipeline.backfill(spark, data, scratch_dir, step="quarter")
    assert rows_key([tuple(r) for r in final.collect()]) == want
    assert writers.read_published(spark, scratch_dir, "order_state").count() == len(want)
    # Every record is written at most once by the steps and once by the fold.
    states = [tables["order_state"] for tables in written if "order_state" in tables]
    stored = sum(spark.read.parquet(state).count() for state in states)
    assert len(states) == 6 and stored <= 2 * feeds.orders(spark, data).count()
