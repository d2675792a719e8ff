"""Refreshing the published star equals building it anew, however the files are split."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same_rows, rows_key
from starmart.plans import history_jobs, star_refresh
from starmart.sinks import writers
from tables import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changed_rows_match_the_statement(spark, folder):
    assert_same_rows(star_refresh.star_refresh(spark, tables_dir(folder)), duck(tables_dir(folder)), star_refresh.STAR_REFRESH_SQL)


def stars(spark, root):
    fact = star_refresh.current_fact(spark, root).select("order_id", *star_refresh.FACT_VALUES)
    tables = [fact] + [writers.read_published(spark, root, t) for t in ("dim_customer", "dim_product_scd2", "product_lookup")]
    return [rows_key([tuple(r) for r in t.select(*sorted(t.columns)).collect()]) for t in tables]


def test_any_split_gives_the_same_star(spark, scratch_dir):
    data = tables_dir("sf0.001")
    star_refresh.refresh_landed(spark, data, f"{scratch_dir}/whole", None, None)
    want = stars(spark, f"{scratch_dir}/whole")
    cuts = [None, *(dt.datetime(*day, tzinfo=dt.timezone.utc) for day in ((2024, 5, 20), (2025, 7, 1, 12), (2025, 10, 3), (2025, 11, 7))), None]
    for start, end in zip(cuts, cuts[1:]):
        star_refresh.refresh_landed(spark, data, f"{scratch_dir}/split", start, end)
    assert stars(spark, f"{scratch_dir}/split") == want
    assert star_refresh.refresh_landed(spark, data, f"{scratch_dir}/split", cuts[-2], None).count() == 0
    assert stars(spark, f"{scratch_dir}/split") == want
    assert want[2] == rows_key([tuple(r[c] for c in sorted(history_jobs.HISTORY_OUT)) for r in history_jobs.product_history(spark, data).collect()])


def test_a_first_load_writes_each_table_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(star_refresh, "new_run_folder", lambda *args: f"{scratch_dir}/work")
    star_refresh.refresh_landed(spark, tables_dir("sf0.001"), f"{scratch_dir}/star", None, None)
    assert os.listdir(f"{scratch_dir}/work") == ["customers"]


def test_rows_without_new_records_are_not_shuffled(spark):
    known = spark.createDataFrame([(n, 1, "old") for n in range(50)], "id long, version int, value string")
    new = spark.createDataFrame([(7, 2, "new"), (8, 0, "late"), (99, 1, "first"), (None, 3, "no key")], known.schema)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = star_refresh.winners(new, known, "id", ("version",))
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = {r["id"]: r["known"] and r["known"]["value"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == {7: "old", 99: None}
    assert "LeftSemi, BuildRight" in plan
