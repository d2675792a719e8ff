"""Lookup joins with heavy keys: same rows as a plain join, dealt evenly over the tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starmart.operators import skew
from starmart.plans import checks, history_jobs, reports
from tables import duck, tables_dir


@pytest.fixture()
def without_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def orders(spark):
    """40,000 rows: two thirds share three keys, a tenth has none, a few keys are unknown."""
    key = (F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 5 == 0, 2).when(F.col("id") % 7 == 0, 3)
           .when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5000))
    return spark.range(40_000).select(F.col("id").alias("order_id"), key.alias("customer_id"))


def test_join_keeps_rows_and_spreads_heavy_keys(spark, without_broadcast):
    rows = orders(spark)
    lookup = spark.range(4900).select(F.col("id").alias("customer_id"), (F.col("id") * 2).alias("value"))
    joined = skew.join_lookup(rows, lookup, "customer_id", "order_id")
    assert joined.columns == ["order_id", "customer_id", "value"]
    plain = rows.join(lookup, "customer_id", "left").select(*joined.columns)
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 2 * 40_000 / 8
    assert plain.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] > 2 * 40_000 / 8


def test_lookup_with_few_rows_is_broadcast_whatever_its_files_weigh(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        lookup = spark.range(4900).select(F.col("id").alias("customer_id"), (F.col("id") * 2).alias("value"))
        joined = skew.join_lookup(orders(spark), lookup, "customer_id", "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert joined.count() == 40_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quarantine_moves_orders_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = checks.classify_orders(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin LeftOuter" not in plan.replace("[", " ") and plan.count("BroadcastHashJoin") >= 2


def test_number_of_heavy_keys_is_bounded(spark):
    heavy = skew.heavy_keys(orders(spark).select("customer_id"), "customer_id", 8)
    assert {r["customer_id"]: r["copies"] for r in heavy.collect()}.keys() == {1, 2, 3}
    assert skew.heavy_keys(orders(spark).select("customer_id").limit(0), "customer_id", 8).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (reports.enrich_customer_orders, reports.ENRICH_CUSTOMER_SQL), (reports.enrich_product_orders, reports.ENRICH_PRODUCT_SQL),
    (history_jobs.point_in_time_margin, history_jobs.POINT_IN_TIME_MARGIN_SQL), (checks.quarantine_bad_orders, checks.QUARANTINE_BAD_ORDERS_SQL),
], ids=["customer", "product", "point_in_time", "quarantine"])
def test_jobs_match_their_statements_without_broadcast(spark, without_broadcast, folder, job, sql):
    assert_same_rows(job(spark, tables_dir(folder)), duck(tables_dir(folder)), sql)
