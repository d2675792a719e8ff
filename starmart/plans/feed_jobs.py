"""Record-level jobs over the landed feeds: sizes, deduplication, parsing,
normalisation, keys, audit stamps, column alignment and late corrections."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date
from starmart.functions.text import normalize_email as email_rule
from starmart.operators import history
from starmart.operators.audit import with_audit_columns
from starmart.operators.records import ORDER_PRECEDENCE, distinct_records, run_changes
from starmart.sources import feeds

log = logging.getLogger(__name__)

# The run timestamp the registered audit job stamps; a real run passes its own.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)

UNION_DATES = (dt.date(2025, 7, 1), dt.date(2025, 10, 1))


def extract_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load customer, product and sales by name and report their sizes.

    Fails with ``FileNotFoundError`` before any read when a feed is missing.
    """
    sizes = feeds.source_sizes(feeds.extract_sources(spark, tables_dir))
    for row in sizes.collect():
        log.info("source %s: %s files, %s records", row["source"], row["files"], row["records"])
    return sizes


EXTRACT_SOURCES_SQL = """
SELECT 'customer' AS source, count(DISTINCT source_file) AS files, count(*) AS records FROM customer_feed
UNION ALL SELECT 'product', count(DISTINCT source_file), count(*) FROM product_feed
UNION ALL SELECT 'sales', count(DISTINCT source_file), count(*) FROM order_feed
"""


def dedupe_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order record once; twice-delivered copies collapse."""
    return distinct_records(feeds.orders(spark, tables_dir))


DEDUPE_ORDER_FEED_SQL = "SELECT DISTINCT * FROM order_feed\n"


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct order record: the date text as given and its strict parse."""
    recs = distinct_records(feeds.orders(spark, tables_dir))
    return recs.select(
        "order_id", "source_file", "line_no", F.col("order_date").alias("order_date_text"),
        strict_date("order_date").alias("order_date"),
    )


PARSE_ORDER_DATE_SQL = """
SELECT DISTINCT order_id, source_file, line_no, order_date AS order_date_text,
       CASE WHEN length(order_date) = 10 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date
FROM order_feed
"""


def normalize_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct customer record: the email as given and lower-cased, defaulted when missing."""
    recs = distinct_records(feeds.customers(spark, tables_dir))
    return recs.select("customer_id", "source_file", "line_no", "email", email_rule("email").alias("email_norm"))


NORMALIZE_EMAIL_SQL = """
SELECT DISTINCT customer_id, source_file, line_no, email, coalesce(lower(email), 'unknown@example.com') AS email_norm
FROM customer_feed
"""


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys of customers and products, copied from their business keys."""
    def keyed(df: DataFrame, key: str, entity: str) -> DataFrame:
        ids = df.select(F.col(key).alias("business_key")).distinct()
        return ids.select(F.lit(entity).alias("entity"), "business_key", F.col("business_key").alias("surrogate_key"))

    return keyed(feeds.customers(spark, tables_dir), "customer_id", "customer").unionByName(
        keyed(feeds.products(spark, tables_dir), "product_id", "product")
    )


SURROGATE_KEYS_SQL = """
SELECT DISTINCT 'customer' AS entity, customer_id AS business_key, customer_id AS surrogate_key FROM customer_feed
UNION ALL
SELECT DISTINCT 'product', product_id, product_id FROM product_feed
"""


def audit_columns(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every product record stamped with the run's id and ingestion time."""
    return with_audit_columns(feeds.products(spark, tables_dir), run_ts)


AUDIT_COLUMNS_SQL = """
SELECT *, '20260102' AS etl_run_id, TIMESTAMP '2026-01-02 03:04:05' AS ingestion_ts FROM product_feed
"""


def ensure_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product records with the history columns appended as nulls where missing."""
    return history.ensure_columns(feeds.products(spark, tables_dir), history.HISTORY_COLUMNS)


ENSURE_COLUMNS_SQL = """
SELECT *, CAST(NULL AS BOOLEAN) AS is_current, CAST(NULL AS TIMESTAMP) AS effective_date,
       CAST(NULL AS TIMESTAMP) AS end_date
FROM product_feed
"""


def union_versions(spark: SparkSession, tables_dir: str, run_dates=UNION_DATES) -> DataFrame:
    """Product records of two run dates concatenated by name, duplicates kept."""
    cols = ["product_id", "category", "unit_cost", "run_date", "line_no"]
    prod = feeds.products(spark, tables_dir)
    first, second = (prod.filter(F.col("run_date") == F.lit(d)).select(*cols) for d in run_dates)
    return history.union_versions(first, second)


UNION_VERSIONS_SQL = """
SELECT product_id, category, unit_cost, run_date, line_no FROM product_feed WHERE run_date = DATE '2025-07-01'
UNION ALL
SELECT product_id, category, unit_cost, run_date, line_no FROM product_feed WHERE run_date = DATE '2025-10-01'
"""


def order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order whose record for a later run date changed its quantity or amount.

    One row per (run_date, order_id) correction, with the record it replaced.
    """
    return run_changes(feeds.orders(spark, tables_dir), "order_id", ORDER_PRECEDENCE, ("quantity", "sales_amount"))


def late_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, the orders it corrected and how much the corrections moved sales.

    A correction is an order whose winning record for a run date differs in
    quantity or amount from its winning record of the previous run date it
    appeared in. ``sales_change`` is what the corrections add to total sales
    (a null amount adds nothing), so it sizes the restatement of reports
    already published; ``quantity_change`` does the same for units.
    """
    changes = order_corrections(spark, tables_dir)
    return changes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("corrected_orders"),
        F.sum(F.coalesce(F.col("quantity_after"), F.lit(0)) - F.coalesce(F.col("quantity_before"), F.lit(0)))
        .cast("long").alias("quantity_change"),
        F.coalesce(F.sum("sales_amount_before"), F.lit(0)).cast("decimal(22,2)").alias("sales_before"),
        F.coalesce(F.sum("sales_amount_after"), F.lit(0)).cast("decimal(22,2)").alias("sales_after"),
        F.sum(F.coalesce(F.col("sales_amount_after"), F.lit(0)) - F.coalesce(F.col("sales_amount_before"), F.lit(0)))
        .cast("decimal(22,2)").alias("sales_change"),
    )


ORDER_CORRECTIONS_SQL = """
WITH winners AS (
  SELECT order_id, run_date, quantity, sales_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, run_date
                  ORDER BY landed_at DESC NULLS LAST, line_no DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_id IS NOT NULL AND run_date IS NOT NULL)
  WHERE rn = 1
), paired AS (
  SELECT order_id, run_date, lag(run_date) OVER w AS previous_run_date,
         lag(quantity) OVER w AS quantity_before, lag(sales_amount) OVER w AS sales_amount_before,
         quantity AS quantity_after, sales_amount AS sales_amount_after
  FROM winners WINDOW w AS (PARTITION BY order_id ORDER BY run_date)
)
SELECT * FROM paired
WHERE previous_run_date IS NOT NULL
  AND (quantity_after IS DISTINCT FROM quantity_before OR sales_amount_after IS DISTINCT FROM sales_amount_before)
"""


LATE_CORRECTION_REPORT_SQL = """
WITH winners AS (
  SELECT order_id, run_date, quantity, sales_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, run_date
                  ORDER BY landed_at DESC NULLS LAST, line_no DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_id IS NOT NULL AND run_date IS NOT NULL)
  WHERE rn = 1
), paired AS (
  SELECT run_date, lag(run_date) OVER w AS previous_run_date,
         lag(quantity) OVER w AS quantity_before, quantity AS quantity_after,
         lag(sales_amount) OVER w AS sales_amount_before, sales_amount AS sales_amount_after
  FROM winners WINDOW w AS (PARTITION BY order_id ORDER BY run_date)
)
SELECT run_date, count(*) AS corrected_orders,
       CAST(sum(coalesce(quantity_after, 0) - coalesce(quantity_before, 0)) AS BIGINT) AS quantity_change,
       CAST(coalesce(sum(sales_amount_before), 0) AS DECIMAL(22,2)) AS sales_before,
       CAST(coalesce(sum(sales_amount_after), 0) AS DECIMAL(22,2)) AS sales_after,
       CAST(sum(coalesce(sales_amount_after, 0) - coalesce(sales_amount_before, 0)) AS DECIMAL(22,2)) AS sales_change
FROM paired
WHERE previous_run_date IS NOT NULL
  AND (quantity_after IS DISTINCT FROM quantity_before OR sales_amount_after IS DISTINCT FROM sales_amount_before)
GROUP BY run_date
"""
