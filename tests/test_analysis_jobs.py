"""Cohorts, product classes, products bought together, cost changes, profiles and cube cells against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows
from tables import duck, tables_dir
from starmart.operators.ranking import rank_with_totals
from starmart.plans import buying, cost_changes, profiles, reconcile

CASES = [
    (buying.customer_cohorts, buying.CUSTOMER_COHORTS_SQL),
    (buying.product_abc, buying.PRODUCT_ABC_SQL),
    (buying.product_affinity, buying.PRODUCT_AFFINITY_SQL),
    (cost_changes.cost_change_impact, cost_changes.COST_CHANGE_IMPACT_SQL),
    (profiles.feed_profile, profiles.FEED_PROFILE_SQL),
    (reconcile.cube_cell_reconciliation, reconcile.CUBE_CELL_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    data = tables_dir(folder)
    assert_same_rows(job(spark, data), duck(data), sql)


def test_ranks_run_through_all_ranges(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id % 7 as decimal(12,2)) as amount")
    got = rank_with_totals(rows, "amount", "id").orderBy("rank").collect()
    want = sorted(((Decimal(i % 7), i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert [(r["rank"], r["id"]) for r in got] == [(n, i) for n, (_, i) in enumerate(want, 1)]
    better = 0
    for row, (amount, _) in zip(got, want):
        assert row["better"] == better
        better += amount
    assert {r["total"] for r in got} == {better}
    assert rank_with_totals(rows.limit(0), "amount", "id").count() == 0


def test_profile_of_timestamps_does_not_depend_on_the_session(spark):
    instant = dt.datetime(2025, 10, 26, 0, 30, 0, 7, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(instant,), (instant + dt.timedelta(hours=1),), (None,)], "seen timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = profiles.profile(rows, "visits").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["min_value"], row["max_value"]) == ("2025-10-26 00:30:00.000007", "2025-10-26 01:30:00.000007")
    assert (row["records"], row["nulls"], row["distinct_values"], row["top_count"]) == (3, 1, 2, 1)
