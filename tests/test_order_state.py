"""The streaming ingest's order state: compaction and replays change no order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_key
from tables import tables_dir
from starmart.plans import history_jobs
from starmart.sinks import writers
from starmart.sources import feeds
from starmart.streaming import orders


def stored(spark, root):
    return rows_key(tuple(r) for r in orders.ingested_fact(spark, root).collect())


def test_compaction_changes_no_order(spark, scratch_dir, monkeypatch):
    data = tables_dir("odd")
    feed = feeds.orders(spark, data).withColumn("batch", F.pmod(F.hash("source_file"), F.lit(3)))
    ingest = orders.OrderUpsert(scratch_dir, compact_every=100)
    for batch in range(3):
        ingest(feed.filter(feed.batch == batch), batch)
        before = stored(spark, scratch_dir)
        if batch == 1:
            def stop(*args):
                raise OSError("stopped for the test")
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(writers, "_write_text", stop)
                orders.compact_orders(spark, scratch_dir)
            assert stored(spark, scratch_dir) == before
        for _ in range(2):
            orders.compact_orders(spark, scratch_dir)
            assert stored(spark, scratch_dir) == before
        ingest(feed.filter(feed.batch == batch), batch)
        assert stored(spark, scratch_dir) == before
    assert orders._order_pointer(spark, scratch_dir)["deltas"] == []
    assert before == rows_key(tuple(r) for r in history_jobs.fact_upsert(spark, data).collect())


def test_a_record_is_rewritten_once_per_size_of_delta(spark, scratch_dir, monkeypatch):
    data = tables_dir("sf0.001")
    feed = feeds.orders(spark, data).withColumn("batch", F.pmod(F.hash("source_file"), F.lit(9))).cache()
    written, write = [], writers.write_clustered
    monkeypatch.setattr(writers, "write_clustered", lambda df, path, *args: written.append(path) or write(df, path, *args))
    ingest = orders.OrderUpsert(scratch_dir, compact_every=3)
    for batch in range(9):
        ingest(feed.filter(feed.batch == batch), batch)
    rewritten = sum(spark.read.parquet(path).count() for path in written)
    assert rewritten <= 2 * feed.count()
    assert len(orders._order_pointer(spark, scratch_dir)["deltas"]) == 1
    assert stored(spark, scratch_dir) == rows_key(tuple(r) for r in history_jobs.fact_upsert(spark, data).collect())


def test_a_compacted_state_is_read_without_a_shuffle(spark, scratch_dir):
    feed = feeds.orders(spark, tables_dir("odd")).withColumn("batch", F.pmod(F.hash("source_file"), F.lit(2)))
    ingest = orders.OrderUpsert(scratch_dir, compact_every=100)
    for batch in range(2):
        ingest(feed.filter(feed.batch == batch), batch)
    assert "Exchange" in orders.ingested_fact(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    orders.compact_orders(spark, scratch_dir)
    assert "Exchange" not in orders.ingested_fact(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
