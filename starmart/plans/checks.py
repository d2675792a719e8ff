"""Data-quality jobs over the current orders and the feeds.

Each job returns a report DataFrame; ``quality_gate`` can additionally stop a
run through ``enforce_gate``. The ``*_SQL`` constants state the same reports in
DuckDB SQL over views named like the feed tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date
from starmart.operators import quality
from starmart.operators.records import ORDER_PRECEDENCE, latest_per_key
from starmart.operators.skew import join_lookup
from starmart.plans.common import ORDERS_CTE, WITH_FACTS, order_facts
from starmart.session import new_run_folder
from starmart.sources import feeds

log = logging.getLogger(__name__)

REQUIRED_SALES_COLUMNS = ("order_date", "customer_id", "product_id", "quantity", "sales_amount")


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives and nulls in quantity and sales_amount, lenient and strict verdicts."""
    return quality.non_negative_report(order_facts(spark, tables_dir), ["quantity", "sales_amount"])


CHECK_NON_NEGATIVE_SQL = WITH_FACTS + """
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity < 0) AS negatives,
       count(*) FILTER (WHERE quantity IS NULL) AS nulls,
       count(*) FILTER (WHERE quantity < 0) = 0 AS passed_lenient,
       count(*) FILTER (WHERE quantity < 0 OR quantity IS NULL) = 0 AS passed_strict FROM facts
UNION ALL
SELECT 'sales_amount', count(*) FILTER (WHERE sales_amount < 0), count(*) FILTER (WHERE sales_amount IS NULL),
       count(*) FILTER (WHERE sales_amount < 0) = 0,
       count(*) FILTER (WHERE sales_amount < 0 OR sales_amount IS NULL) = 0 FROM facts
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a missing customer or product key, per key column."""
    return quality.not_null_report(order_facts(spark, tables_dir), ["customer_id", "product_id"])


CHECK_NOT_NULL_SQL = WITH_FACTS + """
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM facts
UNION ALL
SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE product_id IS NULL) = 0
FROM facts
"""


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the sales feed carries each column the load requires."""
    return quality.required_columns_report(spark, feeds.orders_as_stored(spark, tables_dir), REQUIRED_SALES_COLUMNS)


CHECK_REQUIRED_COLUMNS_SQL = """
SELECT r.column_name, EXISTS (SELECT 1 FROM (DESCRIBE order_feed) d WHERE d.column_name = r.column_name) AS present
FROM (VALUES ('order_date'), ('customer_id'), ('product_id'), ('quantity'), ('sales_amount')) r(column_name)
"""


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id values held by more than one stored row, or null."""
    return quality.primary_key_violations(feeds.orders(spark, tables_dir), "order_id")


CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT (source_file, line_no)) AS distinct_records
FROM order_feed GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's four checks over the current orders, in gate order.

    Returns the report; ``run_quality_gate`` stops a run on it.
    """
    return quality.gate_report(order_facts(spark, tables_dir))


def run_quality_gate(facts: DataFrame) -> DataFrame:
    """Gate a load: raise naming the first failed check, else log yearly and VIP sales."""
    report = quality.gate_report(facts)
    quality.enforce_gate(report)
    log_gate_success(facts)
    return report


QUALITY_GATE_SQL = WITH_FACTS + """
, c AS (
  SELECT count(*) FILTER (WHERE quantity < 0) AS q, count(*) FILTER (WHERE sales_amount < 0) AS a,
         count(*) FILTER (WHERE customer_id IS NULL) AS cu, count(*) FILTER (WHERE product_id IS NULL) AS p
  FROM facts
)
SELECT check_order, "check", violations, violations = 0 AS passed, greatest(q, a, cu, p) > 0 AS blocked
FROM c, (SELECT 1 AS check_order, 'negative_quantity' AS "check", q AS violations FROM c
         UNION ALL SELECT 2, 'negative_amount', a FROM c
         UNION ALL SELECT 3, 'missing_customer', cu FROM c
         UNION ALL SELECT 4, 'missing_product', p FROM c) x
"""


def orphan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer is null or in no customer_feed record."""
    return quality.orphan_count(order_facts(spark, tables_dir), feeds.customers(spark, tables_dir),
                                "customer_id", "orphan_cust")


ORPHAN_CUSTOMERS_SQL = WITH_FACTS + """
SELECT count(*) AS orphan_cust FROM facts f
WHERE f.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = f.customer_id)
"""


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose product is null or in no product_feed record of any snapshot."""
    return quality.orphan_count(order_facts(spark, tables_dir), feeds.products(spark, tables_dir),
                                "product_id", "orphan_prod")


ORPHAN_PRODUCTS_SQL = WITH_FACTS + """
SELECT count(*) AS orphan_prod FROM facts f
WHERE f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = f.product_id)
"""


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four warehouse violation counts: negatives and orphans."""
    dims = {"orphan_cust": ("customer_id", feeds.customers(spark, tables_dir)), "orphan_prod": ("product_id", feeds.products(spark, tables_dir))}
    rules = {"neg_qty": F.col("quantity") < 0, "neg_amt": F.col("sales_amount") < 0}
    return quality.violation_counts(order_facts(spark, tables_dir), dims, rules)


QUALITY_REPORT_SQL = WITH_FACTS + """
, v AS (
  SELECT 'neg_qty' AS "check", count(*) FILTER (WHERE quantity < 0) AS violations FROM facts
  UNION ALL SELECT 'neg_amt', count(*) FILTER (WHERE sales_amount < 0) FROM facts
  UNION ALL SELECT 'orphan_cust', count(*) FROM facts f WHERE f.customer_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = f.customer_id)
  UNION ALL SELECT 'orphan_prod', count(*) FROM facts f WHERE f.product_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = f.product_id)
)
SELECT "check", violations, violations = 0 AS passed FROM v
"""


# Rules of the quarantine, in the order reasons are listed.
QUARANTINE_RULES = (
    "bad_date", "missing_customer", "unknown_customer", "missing_product", "unknown_product",
    "missing_quantity", "negative_quantity", "missing_amount", "negative_amount",
)


def unknown_keys(feed: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Keys in a feed that ``known`` lacks, once each."""
    return feed.filter(F.col(key).isNotNull()).select(key).distinct().join(known.select(key), key, "left_anti")


def classify_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with ``reasons``: every quarantine rule each one breaks.

    Orders are joined with the keys that no customer or product record has. Those are few, so the orders stay where they are.
    """
    feed = feeds.orders(spark, tables_dir)
    orders = latest_per_key(feed, "order_id", ORDER_PRECEDENCE)
    cust = unknown_keys(feed, feeds.customers(spark, tables_dir), "customer_id").withColumn("_cust_unknown", F.lit(True))
    prod = unknown_keys(feed, feeds.products(spark, tables_dir), "product_id").withColumn("_prod_unknown", F.lit(True))
    joined = join_lookup(orders, cust, "customer_id", "order_id", feed)
    joined = join_lookup(joined, prod, "product_id", "order_id", feed)
    tests = {
        "bad_date": strict_date("order_date").isNull(),
        "missing_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("_cust_unknown").isNotNull(),
        "missing_product": F.col("product_id").isNull(),
        "unknown_product": F.col("_prod_unknown").isNotNull(),
        "missing_quantity": F.col("quantity").isNull(),
        "negative_quantity": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "missing_amount": F.col("sales_amount").isNull(),
        "negative_amount": F.coalesce(F.col("sales_amount") < 0, F.lit(False)),
    }
    flagged = F.array(*[F.when(tests[r], F.lit(r)) for r in QUARANTINE_RULES])
    return joined.withColumn("reasons", F.filter(flagged, lambda x: x.isNotNull())).drop("_cust_unknown", "_prod_unknown")


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined orders with every broken rule and the first one.

    Every order is classified once and written in one pass to a table
    partitioned by ``disposition``: ``loaded`` orders form the fact and
    ``quarantined`` ones keep their reasons. The quarantine partition is
    returned; reading it prunes the loaded one.
    """
    classified = classify_orders(spark, tables_dir)
    root = new_run_folder(spark, "quarantine_bad_orders")
    quarantined = F.size("reasons") > 0
    out = classified.select(
        "order_id",
        F.when(quarantined, F.col("reasons")).alias("reasons"),
        F.when(quarantined, F.col("reasons")[0]).alias("first_reason"),
        *[c for c in classified.columns if c not in ("order_id", "reasons")],
        F.when(quarantined, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("disposition"),
    )
    out.write.mode("errorifexists").partitionBy("disposition").parquet(root + "/orders")
    written = spark.read.parquet(root + "/orders")
    return written.filter(F.col("disposition") == "quarantined").select("order_id", "reasons", "first_reason")


QUARANTINE_BAD_ORDERS_SQL = "WITH " + ORDERS_CTE + """
, r AS (
  SELECT o.order_id, list_filter([
      CASE WHEN o.order_date IS NULL THEN 'bad_date' END,
      CASE WHEN o.customer_id IS NULL THEN 'missing_customer' END,
      CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer' END,
      CASE WHEN o.product_id IS NULL THEN 'missing_product' END,
      CASE WHEN o.product_id IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM product_feed p WHERE p.product_id = o.product_id) THEN 'unknown_product' END,
      CASE WHEN o.quantity IS NULL THEN 'missing_quantity' END,
      CASE WHEN o.quantity < 0 THEN 'negative_quantity' END,
      CASE WHEN o.sales_amount IS NULL THEN 'missing_amount' END,
      CASE WHEN o.sales_amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM orders o
)
SELECT order_id, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0
"""


def log_gate_success(facts: DataFrame) -> None:
    """After a passed gate, log sales by year and VIP sales (no thresholds)."""
    by_year = facts.groupBy("order_year").agg(F.sum("sales_amount").alias("sales")).orderBy("order_year").collect()
    for row in by_year:
        log.info("sales in %s: %s", row["order_year"], row["sales"])
    if "is_vip" in facts.columns:
        vip = facts.agg(F.coalesce(F.sum(F.when(F.col("is_vip"), F.col("sales_amount"))), F.lit(0))).first()[0]
        log.info("VIP sales: %s", vip)
