"""Properties that hold whatever the data: sampling, history invariants, replay, approximations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import history
from starmart.operators.records import ORDER_PRECEDENCE, run_changes
from starmart.operators.sampling import exact_sample, sample_size
from starmart.plans import history_jobs
from starmart.sources import feeds
from tables import tables_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sample_size_rounds_half_up():
    assert sample_size(10, 0.05) == 1   # 0.5 rounds up
    assert sample_size(29, 0.05) == 1   # 1.45
    assert sample_size(30, 0.05) == 2   # 1.5
    assert sample_size(0, 0.05) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seeded_sample_is_exact_and_repeatable(spark, folder):
    data = tables_dir(folder)
    snap = history_jobs.newest_product_snapshot(spark, data)
    n = snap.count()
    a = {r[0] for r in history_jobs.seeded_sample(spark, data).collect()}
    assert len(a) == sample_size(n, 0.05)
    b = {r[0] for r in exact_sample(snap.repartition(7).orderBy(F.rand(3)), "product_id", 0.05, 42).collect()}
    assert a == b
    c = {r[0] for r in exact_sample(snap, "product_id", 0.05, 7).collect()}
    assert len(c) == len(a)


def test_sample_of_many_keys_crosses_buckets(spark):
    keys = spark.range(0, 20000).withColumnRenamed("id", "k")
    got = exact_sample(keys, "k", 0.3, 1)
    assert got.count() == 6000
    assert got.distinct().count() == 6000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_integrity_holds(spark, folder):
    rows = {r["rule"]: r["violations"] for r in history_jobs.check_history_integrity(spark, tables_dir(folder)).collect()}
    assert set(rows) == {"multiple_current", "overlap", "current_with_end", "closed_without_end",
                         "end_before_start", "null_key"}
    assert all(v == 0 for v in rows.values())


def test_integrity_detects_broken_history(spark):
    # made-up versions for the test: key 1 has two current overlapping versions, key 2 ends before it starts
    def t(day):
        return dt.datetime(2025, 1, day)

    rows = [(1, True, t(1), None), (1, True, t(5), None), (2, False, t(9), t(3)), (3, False, t(1), None),
            (None, True, t(1), None)]
    df = spark.createDataFrame(rows, "product_id long, is_current boolean, effective_date timestamp, end_date timestamp")
    got = {r["rule"]: r["violations"] for r in history.integrity_report(df, "product_id").collect()}
    assert got == {"multiple_current": 1, "overlap": 1, "current_with_end": 0, "closed_without_end": 1,
                   "end_before_start": 1, "null_key": 1}


def test_merge_replay_changes_nothing(spark):
    data = tables_dir("sf0.001")
    merged = history_jobs.scd2_merge(spark, data)
    snap = history_jobs._snap(spark, data, history_jobs.NEW_SNAPSHOT)
    at = F.lit(dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    again = history.scd2_merge(merged, snap, "product_id", history_jobs.TRACKED, at, "product_sk")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_scd2_init_rejects_partial_history(spark):
    df = spark.createDataFrame([(1, True)], "product_id long, is_current boolean")
    with pytest.raises(ValueError):
        history.scd2_init(df, None)


def test_snapshot_history_equals_iterated_merges(spark):
    data = tables_dir("odd")
    prod = feeds.products(spark, data)
    dates = sorted(r[0] for r in prod.select("run_date").distinct().collect())
    hist = None
    for d in dates:
        snap = history_jobs._snap(spark, data, d)
        if hist is None:
            hist = history_jobs._init(snap, d)
        else:
            at = F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)).cast("timestamp")
            hist = history.scd2_merge(hist, snap, "product_id", history_jobs.TRACKED, at, "product_sk")
    want = sorted(map(tuple, hist.collect()), key=repr)
    got = sorted(map(tuple, history_jobs.product_history(spark, data).collect()), key=repr)
    assert got == want


def test_customer_upsert_laws(spark):
    data = tables_dir("odd")
    feed = feeds.customers(spark, data)
    whole = history_jobs.upsert_customers(None, feed)
    dates = sorted(r[0] for r in feed.select("run_date").distinct().collect())
    mid = dates[len(dates) // 2]
    first = history_jobs.upsert_customers(None, feed.filter(F.col("run_date") < mid))
    batched = history_jobs.upsert_customers(first, feed.filter(F.col("run_date") >= mid))
    replayed = history_jobs.upsert_customers(batched, feed.filter(F.col("run_date") == mid))
    assert _rows(batched) == _rows(whole) == _rows(replayed)


def test_fact_upsert_laws(spark):
    data = tables_dir("odd")
    feed = feeds.orders(spark, data)
    whole = history_jobs.upsert_facts(None, feed)
    newest = feed.agg(F.max("run_date")).first()[0]
    late_first = history_jobs.upsert_facts(None, feed.filter(F.col("run_date") == newest))
    then_rest = history_jobs.upsert_facts(late_first, feed.filter(F.col("run_date") < newest))
    twice = history_jobs.upsert_facts(then_rest, feed)
    assert _rows(then_rest) == _rows(whole) == _rows(twice)


def test_gate_raises_on_first_failure(spark):
    from starmart.operators.quality import QualityGateError
    from starmart.plans import checks

    # made-up orders for the test: a negative amount and a missing product
    rows = [(1, 1, 1, 2, 10.0), (2, 1, None, 1, -5.0)]
    facts = spark.createDataFrame(rows, "order_id long, customer_id long, product_id long, quantity int, "
                                        "sales_amount double")
    with pytest.raises(QualityGateError) as err:
        checks.run_quality_gate(facts)
    assert err.value.check == "negative_amount"


def test_upsert_into_published_table(spark, scratch_dir):
    data = tables_dir("odd")
    feed = feeds.orders(spark, data)
    newest = feed.agg(F.max("run_date")).first()[0]
    history_jobs.upsert_published(spark, scratch_dir, "fact_sales", history_jobs.upsert_facts,
                                  feed.filter(F.col("run_date") == newest))
    got = history_jobs.upsert_published(spark, scratch_dir, "fact_sales", history_jobs.upsert_facts, feed)
    assert _rows(got) == _rows(history_jobs.upsert_facts(None, feed))


def _brute_presence_changes(rows):
    """Deletions and returns found by walking each key's snapshots in order."""
    dates = sorted({d for _, d, _ in rows})
    held = {}
    for key, d, value in rows:
        if key is not None:
            held.setdefault(key, {})[d] = value
    events = set()
    for key, by_date in held.items():
        last = None
        for i, d in enumerate(dates):
            if d in by_date:
                if last is not None and dates[i - 1] not in by_date:
                    events.add((d, key, "returned", last, i - dates.index(last) - 1, by_date[d]))
                last = d
            elif i > 0 and dates[i - 1] in by_date:
                events.add((d, key, "deleted", dates[i - 1], None, by_date[dates[i - 1]]))
    return events


def test_presence_changes_match_a_walk_over_snapshots(spark):
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [
        (1, d[0], "a"), (1, d[1], "a"), (1, d[4], "b"),              # dropped, back after two misses
        (2, d[0], "c"), (2, d[2], "c"),                               # back, then dropped again at once
        (3, d[5], "d"),                                               # first seen in the newest snapshot
        (4, d[0], "e"), (4, d[1], "e"), (4, d[2], "e"), (4, d[3], "e"), (4, d[4], "e"), (4, d[5], "e"),
        (None, d[3], "z"),                                            # a record without a key
        (5, d[1], "f"), (5, d[3], None),                              # back with a null value
    ]
    snaps = spark.createDataFrame(rows, "k long, run_date date, v string")
    got = {tuple(r) for r in history.presence_changes(snaps, "k", ["v"]).collect()}
    assert got == _brute_presence_changes(rows)
    assert (d[2], 2, "returned", d[0], 1, "c") in got and (d[3], 2, "deleted", d[2], None, "c") in got


def test_run_changes_match_a_walk_over_run_dates(spark):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 5)
    t1, t2 = dt.datetime(2024, 3, 6, 1), dt.datetime(2024, 3, 6, 2)
    rows = [
        (1, 2, 10.0, d1, "a.csv", 1, t1), (1, 2, 10.0, d1, "a.csv", 1, t1),  # an exact copy
        (1, 3, 10.0, d2, "b.csv", 4, t1),                                    # quantity corrected
        (1, 3, 10.0, d3, "c.csv", 2, t1),                                    # re-sent unchanged
        (2, 1, 5.0, d1, "a.csv", 2, t1), (2, 1, 7.0, d1, "z.csv", 1, t2),    # two files of one run date
        (2, 1, None, d3, "c.csv", 3, t1),                                    # amount lost
        (3, 4, 8.0, d2, "b.csv", 5, t1),                                     # only one run date
        (None, 9, 9.0, d2, "b.csv", 6, t1),                                  # a record without a key
        (4, 1, 1.0, d1, "a.csv", 3, t1), (4, 2, 2.0, d2, "b.csv", 7, t1), (4, 1, 1.0, d3, "c.csv", 4, t1),
    ]
    feed = spark.createDataFrame(
        rows, "order_id long, quantity int, sales_amount double, run_date date, source_file string, "
              "line_no int, landed_at timestamp")
    got = {tuple(r) for r in run_changes(feed, "order_id", ORDER_PRECEDENCE, ["quantity", "sales_amount"]).collect()}

    winners = {}
    for oid, q, amt, run, src, line, landed in rows:
        if oid is None:
            continue
        rank = (landed, line, src)
        if (oid, run) not in winners or rank > winners[(oid, run)][0]:
            winners[(oid, run)] = (rank, q, amt)
    want = set()
    for oid in {k for k, _ in winners}:
        runs = sorted(r for k, r in winners if k == oid)
        for before, after in zip(runs, runs[1:]):
            old, new = winners[(oid, before)][1:], winners[(oid, after)][1:]
            if old != new:
                want.add((oid, after, before, *old, *new))
    assert got == want
    assert (2, d3, d1, 1, 7.0, 1, None) in got and not any(r[0] == 3 for r in got)
