"""Enrichment of orders with dimension attributes.

Both joins are left equi-joins with SQL equality: an order with a null or
unknown key keeps its row with null attributes. The dimension side is always
one row per key (the latest customer record, the newest product snapshot), so
enrichment never multiplies orders. A small dimension is broadcast; with a large
one, the orders of heavy keys (the walk-in customer, the popular products) are
dealt over several tasks. ``counted`` names the feed in which to look for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import gross_margin
from starmart.operators.skew import join_lookup


def enrich_customer(orders: DataFrame, customers: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``region`` and ``is_vip`` from a one-row-per-customer lookup."""
    return join_lookup(orders, customers.select("customer_id", "region", "is_vip"), "customer_id", "order_id", counted)


def enrich_product(orders: DataFrame, products: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``category`` and ``unit_cost`` from a one-row-per-product lookup."""
    return join_lookup(orders, products.select("product_id", "category", "unit_cost"), "product_id", "order_id", counted)


def with_gross_margin(df: DataFrame, name: str = "gross_margin") -> DataFrame:
    return df.withColumn(name, gross_margin("sales_amount", "quantity", "unit_cost"))


def with_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumns(
        {"order_year": F.year(date_col).cast("int"), "order_qtr": F.quarter(date_col).cast("int")}
    )
