"""What vendor cost changes did to margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_midnight
from starmart.functions.money import TOTAL
from starmart.plans.common import ORDERS_CTE, order_facts
from starmart.plans.history_jobs import PRODUCT_HISTORY_SQL, build_product_history
from starmart.sources import feeds


def cost_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of a product that directly follows another, with both costs and the units sold while it was valid.

    ``margin_effect`` is what the change added to the margin of these units: negative after a rise. Orders are summed per
    product and day before they meet the versions, so a popular product brings as many rows as days.
    """
    history = build_product_history(feeds.products(spark, tables_dir))
    versions = Window.partitionBy("product_id").orderBy("effective_date")
    changes = history.select(
        "product_id", "effective_date", "end_date", F.lag("unit_cost").over(versions).alias("old_cost"),
        F.col("unit_cost").alias("new_cost"), F.lag("end_date").over(versions).alias("_previous_end"),
    ).filter(F.col("_previous_end") == F.col("effective_date"))

    sold = order_facts(spark, tables_dir).filter(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    days = sold.groupBy(F.col("product_id").alias("_product"), utc_midnight("order_date").alias("_day")).agg(
        F.count("*").alias("_orders"), F.sum("quantity").alias("_units"))
    valid = (F.col("_day") >= F.col("effective_date")) & (F.col("end_date").isNull() | (F.col("_day") < F.col("end_date")))
    found = changes.join(days, (F.col("product_id") == F.col("_product")) & valid, "left")
    impact = found.groupBy("product_id", "effective_date", "old_cost", "new_cost").agg(
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("_units"), F.lit(0)).alias("units"))
    effect = (F.col("old_cost") - F.col("new_cost")) * F.col("units")
    return impact.withColumn("margin_effect", effect.cast(TOTAL))


COST_CHANGE_IMPACT_SQL = "WITH " + ORDERS_CTE + """
, hist AS (""" + PRODUCT_HISTORY_SQL + """)
SELECT v.product_id, v.effective_date, p.unit_cost AS old_cost, v.unit_cost AS new_cost, count(o.order_id) AS orders,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units,
       CAST(-(v.unit_cost - p.unit_cost) * coalesce(sum(o.quantity), 0) AS DECIMAL(38,2)) AS margin_effect
FROM hist v JOIN hist p ON p.product_id = v.product_id AND p.end_date = v.effective_date
LEFT JOIN orders o ON o.product_id = v.product_id AND CAST(o.order_date AS TIMESTAMP) >= v.effective_date
  AND (v.end_date IS NULL OR CAST(o.order_date AS TIMESTAMP) < v.end_date)
GROUP BY v.product_id, v.effective_date, p.unit_cost, v.unit_cost
"""
