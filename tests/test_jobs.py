"""Check, feed and history jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import duck, tables_dir
from starmart.operators import quality
from starmart.plans import checks, feed_jobs, history_jobs, reconcile

CASES = [
    (checks.check_non_negative, checks.CHECK_NON_NEGATIVE_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    (checks.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (checks.quality_gate, checks.QUALITY_GATE_SQL),
    (checks.orphan_customers, checks.ORPHAN_CUSTOMERS_SQL),
    (checks.orphan_products, checks.ORPHAN_PRODUCTS_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
    (checks.quarantine_bad_orders, checks.QUARANTINE_BAD_ORDERS_SQL),
    (feed_jobs.extract_sources, feed_jobs.EXTRACT_SOURCES_SQL),
    (feed_jobs.dedupe_order_feed, feed_jobs.DEDUPE_ORDER_FEED_SQL),
    (feed_jobs.parse_order_date, feed_jobs.PARSE_ORDER_DATE_SQL),
    (feed_jobs.normalize_email, feed_jobs.NORMALIZE_EMAIL_SQL),
    (feed_jobs.surrogate_keys, feed_jobs.SURROGATE_KEYS_SQL),
    (feed_jobs.audit_columns, feed_jobs.AUDIT_COLUMNS_SQL),
    (feed_jobs.ensure_columns, feed_jobs.ENSURE_COLUMNS_SQL),
    (feed_jobs.union_versions, feed_jobs.UNION_VERSIONS_SQL),
    (feed_jobs.order_corrections, feed_jobs.ORDER_CORRECTIONS_SQL),
    (feed_jobs.late_correction_report, feed_jobs.LATE_CORRECTION_REPORT_SQL),
    (history_jobs.reprice_products, history_jobs.REPRICE_PRODUCTS_SQL),
    (history_jobs.snapshot_diff, history_jobs.SNAPSHOT_DIFF_SQL),
    (history_jobs.scd2_changes, history_jobs.SCD2_CHANGES_SQL),
    (history_jobs.scd2_init, history_jobs.SCD2_INIT_SQL),
    (history_jobs.scd2_merge, history_jobs.SCD2_MERGE_SQL),
    (history_jobs.product_history, history_jobs.PRODUCT_HISTORY_SQL),
    (history_jobs.product_deletions, history_jobs.PRODUCT_DELETIONS_SQL),
    (history_jobs.point_in_time_margin, history_jobs.POINT_IN_TIME_MARGIN_SQL),
    (history_jobs.customer_dim_upsert, history_jobs.CUSTOMER_DIM_UPSERT_SQL),
    (history_jobs.fact_upsert, history_jobs.FACT_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    data = tables_dir(folder)
    assert_same_rows(job(spark, data), duck(data), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(reconcile.kpi_parity, reconcile.KPI_PARITY_SQL),
                                     (reconcile.cube_parity_report, reconcile.CUBE_PARITY_REPORT_SQL)],
                         ids=["kpi_parity", "cube_parity_report"])
def test_reconciliation(spark, folder, job, sql):
    data = tables_dir(folder)
    assert_same_rows(job(spark, data), duck(data), sql)


def test_key_check_counts_no_records_before_dealing_them_out(spark):
    """Counting in the tasks that read the files would hold a row in memory for nearly every record of a file."""
    rows = spark.range(100).selectExpr("id AS order_id", "'a' AS source_file", "id AS line_no")
    plan = quality.primary_key_violations(rows, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")
