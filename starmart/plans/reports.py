"""Sales reports over the current orders.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the feed
tables, and returns a DataFrame. The ``*_SQL`` constants state the same result
in DuckDB SQL over views named like the feed tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total, total_or_zero
from starmart.operators.cube import cube_margin
from starmart.plans.common import WITH_FACTS, order_facts

REPORT_YEAR = 2025
AS_OF = dt.date(2025, 12, 31)
TRAILING_DAYS = 365


def year_slice(facts: DataFrame, year: int) -> DataFrame:
    """Orders dated in one calendar year, as a date range the scan can prune on."""
    return facts.filter(
        (F.col("order_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("order_date") < F.lit(dt.date(year + 1, 1, 1)))
    )


def trailing_window(facts: DataFrame, as_of=AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Orders dated strictly after ``as_of - days``, with no upper bound."""
    return facts.filter(F.col("order_date") > F.date_sub(F.lit(as_of).cast("date"), days))


# ---------------------------------------------------------------- yearly sales

def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per order year; orders without a valid date form the null year."""
    facts = order_facts(spark, tables_dir)
    return facts.groupBy("order_year").agg(total("sales_amount").alias("sales"))


SALES_BY_YEAR_SQL = WITH_FACTS + """
SELECT order_year, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales FROM facts GROUP BY order_year
"""


def sales_by_year_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales sorted by year ascending, the null year last."""
    return sales_by_year(spark, tables_dir).orderBy(F.col("order_year").asc_nulls_last())


SALES_BY_YEAR_ORDERED_SQL = SALES_BY_YEAR_SQL.rstrip() + " ORDER BY order_year ASC NULLS LAST\n"


def vip_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales of orders whose customer is a VIP; 0 when none qualify."""
    facts = order_facts(spark, tables_dir, customer=True)
    return facts.agg(total_or_zero(F.when(F.col("is_vip"), F.col("sales_amount"))).alias("vip_sales"))


VIP_SALES_SQL = WITH_FACTS + """
SELECT CAST(coalesce(sum(sales_amount) FILTER (WHERE is_vip), 0) AS DECIMAL(38,2)) AS vip_sales FROM facts
"""


# --------------------------------------------------------------- margin KPIs

def trailing_margin(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Summed row margin of the trailing window before ``as_of``; 0 when empty."""
    facts = trailing_window(order_facts(spark, tables_dir, product=True), as_of, days)
    return facts.agg(total_or_zero("gross_margin").alias("trailing_margin"))


TRAILING_MARGIN_SQL = WITH_FACTS + """
SELECT CAST(coalesce(sum(gross_margin), 0) AS DECIMAL(38,2)) AS trailing_margin
FROM facts WHERE order_date > DATE '2025-12-31' - INTERVAL 365 DAY
"""


def trailing_filter(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Orders of the trailing window, future-dated ones included."""
    facts = trailing_window(order_facts(spark, tables_dir), as_of, days)
    return facts.select("order_id", "order_date", "sales_amount")


TRAILING_FILTER_SQL = WITH_FACTS + """
SELECT order_id, order_date, sales_amount FROM facts WHERE order_date > DATE '2025-12-31' - INTERVAL 365 DAY
"""


def margin_by_category(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Sales, summed row margin and the cube's margin per product category in a year.

    The cube's margin is ``sales - avg(unit_cost) * quantity``, computed from
    the group's totals after aggregation.
    """
    facts = year_slice(order_facts(spark, tables_dir, product=True), year)
    cells = facts.groupBy("category").agg(
        total("sales_amount").alias("sales_amount"),
        total("gross_margin").alias("gross_margin"),
        F.sum("quantity").alias("_qty"),
        F.sum("unit_cost").alias("_cost_sum"),
        F.count("unit_cost").alias("_cost_n"),
    )
    return cells.select(
        "category", "sales_amount", "gross_margin",
        cube_margin("sales_amount", "_qty", "_cost_sum", "_cost_n").alias("cube_gross_margin"),
    )


MARGIN_BY_CATEGORY_SQL = WITH_FACTS + """
SELECT category,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(gross_margin) AS DECIMAL(38,2)) AS gross_margin,
       CAST(sum(sales_amount) AS DOUBLE)
         - (CAST(sum(unit_cost) AS DOUBLE) / count(unit_cost)) * CAST(sum(quantity) AS DOUBLE)
         AS cube_gross_margin
FROM facts WHERE order_year = 2025 GROUP BY category
"""


def gross_margin_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, row margin and cube margin per customer region and order year.

    The customer-side companion of ``margin_by_category``: one partial
    aggregate per (region, year) over orders carrying both lookups. Orders
    without a valid date fall into the null year; customers missing from the
    customer feed fall into the null region.
    """
    facts = order_facts(spark, tables_dir, customer=True, product=True)
    cells = facts.groupBy("region", "order_year").agg(
        total("sales_amount").alias("sales_amount"),
        total("gross_margin").alias("gross_margin"),
        F.sum("quantity").alias("_qty"),
        F.sum("unit_cost").alias("_cost_sum"),
        F.count("unit_cost").alias("_cost_n"),
        F.count(F.lit(1)).alias("orders"),
    )
    return cells.select(
        "region", "order_year", "orders", "sales_amount", "gross_margin",
        cube_margin("sales_amount", "_qty", "_cost_sum", "_cost_n").alias("cube_gross_margin"),
    )


GROSS_MARGIN_BY_REGION_SQL = WITH_FACTS + """
SELECT region, order_year, count(*) AS orders,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(gross_margin) AS DECIMAL(38,2)) AS gross_margin,
       CAST(sum(sales_amount) AS DOUBLE)
         - (CAST(sum(unit_cost) AS DOUBLE) / count(unit_cost)) * CAST(sum(quantity) AS DOUBLE)
         AS cube_gross_margin
FROM facts GROUP BY region, order_year
"""


def year_totals(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Exactly one row for the year: sales, quantity, row margin and cube margin.

    The aggregate has no grouping key, so it yields one row even when no order
    falls in the year; the measures are then null.
    """
    facts = year_slice(order_facts(spark, tables_dir, product=True), year)
    cells = facts.agg(
        total("sales_amount").alias("sales_amount"),
        F.sum("quantity").cast("long").alias("quantity"),
        total("gross_margin").alias("gross_margin"),
        F.sum("unit_cost").alias("_cost_sum"),
        F.count("unit_cost").alias("_cost_n"),
    )
    return cells.select(
        F.lit(year).cast("int").alias("order_year"), "sales_amount", "quantity", "gross_margin",
        cube_margin("sales_amount", "quantity", "_cost_sum", "_cost_n").alias("cube_gross_margin"),
    )


YEAR_TOTALS_SQL = WITH_FACTS + """
SELECT CAST(2025 AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(gross_margin) AS DECIMAL(38,2)) AS gross_margin,
       CAST(sum(sales_amount) AS DOUBLE)
         - (CAST(sum(unit_cost) AS DOUBLE) / count(unit_cost)) * CAST(sum(quantity) AS DOUBLE)
         AS cube_gross_margin
FROM facts WHERE order_year = 2025
"""


def daily_kpi_rollup(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per day of the year with orders: distinct orders, sales and average order value.

    Orders are already one row per order_id, so the distinct count is a plain
    count and needs no second shuffle.
    """
    facts = year_slice(order_facts(spark, tables_dir), year)
    cells = facts.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"), total("sales_amount").alias("sales_amount")
    )
    return cells.withColumn("avg_order_value", F.col("sales_amount").cast("double") / F.col("order_count"))


DAILY_KPI_ROLLUP_SQL = WITH_FACTS + """
SELECT order_date, count(DISTINCT order_id) AS order_count,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM facts WHERE order_year = 2025 GROUP BY order_date
"""


# ------------------------------------------------------------- order columns

def negative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of orders with a negative quantity and with a negative amount."""
    facts = order_facts(spark, tables_dir)
    return facts.agg(
        F.count_if(F.col("quantity") < 0).cast("long").alias("neg_qty"),
        F.count_if(F.col("sales_amount") < 0).cast("long").alias("neg_amt"),
    )


NEGATIVE_COUNTS_SQL = WITH_FACTS + """
SELECT count(*) FILTER (WHERE quantity < 0) AS neg_qty, count(*) FILTER (WHERE sales_amount < 0) AS neg_amt
FROM facts
"""


def negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a negative quantity or amount, with a flag per column."""
    facts = order_facts(spark, tables_dir)
    neg_q = F.coalesce(F.col("quantity") < 0, F.lit(False))
    neg_a = F.coalesce(F.col("sales_amount") < 0, F.lit(False))
    return facts.filter(neg_q | neg_a).select(
        "order_id", "quantity", "sales_amount",
        neg_q.alias("negative_quantity"), neg_a.alias("negative_amount"),
    )


NEGATIVE_ROWS_SQL = WITH_FACTS + """
SELECT order_id, quantity, sales_amount,
       coalesce(quantity < 0, false) AS negative_quantity, coalesce(sales_amount < 0, false) AS negative_amount
FROM facts WHERE quantity < 0 OR sales_amount < 0
"""


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: its date, calendar year and quarter."""
    return order_facts(spark, tables_dir).select("order_id", "order_date", "order_year", "order_qtr")


CALENDAR_PARTS_SQL = WITH_FACTS + "SELECT order_id, order_date, order_year, order_qtr FROM facts\n"


def gross_margin_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: amount, quantity, the newest unit cost and the row margin."""
    facts = order_facts(spark, tables_dir, product=True)
    return facts.select("order_id", "sales_amount", "quantity", "unit_cost", "gross_margin")


GROSS_MARGIN_SQL = WITH_FACTS + "SELECT order_id, sales_amount, quantity, unit_cost, gross_margin FROM facts\n"


def enrich_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's region and VIP flag (null when unknown)."""
    facts = order_facts(spark, tables_dir, customer=True)
    return facts.select("order_id", "customer_id", "region", "is_vip")


ENRICH_CUSTOMER_SQL = WITH_FACTS + "SELECT order_id, customer_id, region, is_vip FROM facts\n"


def enrich_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its product's newest category and unit cost (null when unknown)."""
    facts = order_facts(spark, tables_dir, product=True)
    return facts.select("order_id", "product_id", "category", "unit_cost")


ENRICH_PRODUCT_SQL = WITH_FACTS + "SELECT order_id, product_id, category, unit_cost FROM facts\n"


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per landing date, records that arrived more than a week after their order date."""
    from starmart.functions.dates import strict_date
    from starmart.operators.records import distinct_records
    from starmart.sources import feeds

    recs = distinct_records(feeds.orders(spark, tables_dir))
    lag = F.datediff("run_date", strict_date("order_date"))
    late = recs.select("run_date", lag.alias("lag")).filter(F.col("lag") > threshold_days)
    return late.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_records"), F.max("lag").cast("int").alias("max_lag_days")
    )


LATE_ARRIVALS_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM order_feed
), lags AS (
  SELECT run_date,
         date_diff('day', CASE WHEN length(order_date) = 10
                                AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, run_date) AS lag
  FROM recs
)
SELECT run_date, count(*) AS late_records, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags WHERE lag > 7 GROUP BY run_date
"""
