"""Shared inputs of the report and check jobs.

``order_facts`` is the enriched order set most reports start from: one row per
order (its latest record), strict order date, calendar parts, and optionally
customer and product attributes and the row margin. Only the lookups a report
asks for are joined, so a report over orders alone never scans the
dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import records
from starmart.operators.enrich import enrich_customer, enrich_product, with_calendar, with_gross_margin
from starmart.sources import feeds


def order_facts(spark: SparkSession, tables_dir: str, customer: bool = False, product: bool = False,
                run_date_upto=None) -> DataFrame:
    feed = feeds.orders(spark, tables_dir)
    facts = records.current_orders(feed, run_date_upto)
    facts = with_calendar(facts)
    if customer:
        facts = enrich_customer(facts, records.customer_lookup(feeds.customers(spark, tables_dir), run_date_upto), feed)
    if product:
        facts = enrich_product(facts, records.product_lookup(feeds.products(spark, tables_dir), run_date_upto), feed)
        facts = with_gross_margin(facts)
    return facts


# DuckDB SQL shared by the statements the report jobs are tested against: the same
# record selection as ``order_facts``, over views named like the feed tables.
ORDERS_CTE = """
orders AS (
  SELECT order_id, customer_id, product_id, quantity, sales_amount, run_date, source_file, line_no,
         landed_at, order_date AS order_date_text,
         CASE WHEN length(order_date) = 10 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY run_date DESC, landed_at DESC, line_no DESC, source_file DESC) AS rn
        FROM order_feed)
  WHERE rn = 1
)"""

PRODUCTS_CTE = """
products AS (
  SELECT product_id, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM product_feed WHERE run_date = (SELECT max(run_date) FROM product_feed))
  WHERE rn = 1
)"""

CUSTOMERS_CTE = """
customers AS (
  SELECT customer_id, region, CASE is_vip WHEN 1 THEN true WHEN 0 THEN false END AS is_vip
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY run_date DESC, line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM customer_feed)
  WHERE rn = 1
)"""

FACTS_CTE = """
facts AS (
  SELECT o.*, CAST(year(o.order_date) AS INTEGER) AS order_year,
         CAST(quarter(o.order_date) AS INTEGER) AS order_qtr,
         p.category, p.unit_cost,
         CAST(o.sales_amount - o.quantity * p.unit_cost AS DECIMAL(24,2)) AS gross_margin,
         c.region, c.is_vip
  FROM orders o LEFT JOIN products p ON o.product_id = p.product_id
                LEFT JOIN customers c ON o.customer_id = c.customer_id
)"""

WITH_FACTS = "WITH " + ",".join([ORDERS_CTE, PRODUCTS_CTE, CUSTOMERS_CTE, FACTS_CTE]) + "\n"
