"""How customers buy: repeat purchases by cohort, products bought together, and the products that carry the business.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named like the feed tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL, total
from starmart.operators.ranking import rank_with_totals
from starmart.operators.records import latest_per_key
from starmart.plans.common import ORDERS_CTE, order_facts
from starmart.session import new_run_folder
from starmart.sources import feeds

# Among an order's records of one run date, the later file name and line count here.
FILE_PRECEDENCE = ("run_date", "source_file", "line_no")
MIN_SUPPORT_PERCENT = 1

LATEST_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, source_file DESC, line_no DESC) AS rn
                 FROM order_feed)
  WHERE rn = 1
)"""


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the new buyers of each quarter: how many order in it and in every later quarter, and for how much.

    Orders are summed per customer and quarter first. A customer then has one row per quarter, however many orders
    the walk-in account holds, and their first quarter is found among these few rows.
    """
    orders = order_facts(spark, tables_dir).filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    quarters = orders.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter")).agg(F.sum("sales_amount").alias("amount"))
    active = quarters.withColumn("cohort_start", F.min("quarter").over(Window.partitionBy("customer_id")))
    since = (F.year("quarter") - F.year("cohort_start")) * 4 + F.quarter("quarter") - F.quarter("cohort_start")
    cells = active.groupBy("cohort_start", since.cast("int").alias("quarters_since")).agg(
        F.count("*").alias("customers"), total("amount").alias("sales_amount"))
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_start"))
    return cells.withColumn("retention", F.col("customers") / size)


CUSTOMER_COHORTS_SQL = "WITH " + ORDERS_CTE + """
, bought AS (
  SELECT customer_id, sales_amount, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter,
         CAST(date_trunc('quarter', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_start
  FROM orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), sizes AS (
  SELECT cohort_start, count(DISTINCT customer_id) AS size FROM bought GROUP BY cohort_start
)
SELECT cohort_start, CAST(date_diff('quarter', cohort_start, quarter) AS INTEGER) AS quarters_since,
       count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       count(DISTINCT customer_id) / any_value(size) AS retention
FROM bought JOIN sizes USING (cohort_start) GROUP BY cohort_start, quarter
"""


def product_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with sales, ranked by them, in classes: A until four fifths of all sales are reached, B until 95 %, then C."""
    orders = latest_per_key(feeds.orders(spark, tables_dir), "order_id", FILE_PRECEDENCE)
    sales = orders.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(total("sales_amount").alias("sales_amount"))
    ranked = rank_with_totals(sales.filter(F.col("sales_amount") > 0), "sales_amount", "product_id")
    share = (F.col("better") + F.col("sales_amount")).cast("double") / F.col("total").cast("double")
    # Shares are compared as whole multiples, since a rounded quotient could move a product across a border.
    abc = F.when(F.col("better") * 5 < F.col("total") * 4, "A").when(F.col("better") * 20 < F.col("total") * 19, "B").otherwise("C")
    return ranked.select("product_id", F.col("sales_amount").cast(TOTAL).alias("sales_amount"), F.col("rank").alias("sales_rank"),
                         share.alias("cumulative_share"), abc.alias("abc_class"))


PRODUCT_ABC_SQL = "WITH " + LATEST_CTE + """
, sales AS (
  SELECT product_id, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount
  FROM latest WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(sales_amount) > 0
), ranked AS (
  SELECT *, row_number() OVER w AS sales_rank, sum(sales_amount) OVER w AS upto, sum(sales_amount) OVER () AS total
  FROM sales WINDOW w AS (ORDER BY sales_amount DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, sales_amount, sales_rank, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (upto - sales_amount) * 5 < total * 4 THEN 'A' WHEN (upto - sales_amount) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def product_affinity(spark: SparkSession, tables_dir: str, min_support_percent: int = MIN_SUPPORT_PERCENT) -> DataFrame:
    """Pairs of products with enough common buyers, and how far their number exceeds chance.

    Both products of such a pair have enough buyers themselves, so all others are dropped before pairs are formed. The
    products left number at most ``100 / min_support_percent`` times those that an average customer buys. This bounds the
    basket of every customer, also of an account that many people share, and with it the pairs of a basket.
    """
    orders = latest_per_key(feeds.orders(spark, tables_dir), "order_id", FILE_PRECEDENCE)
    folder = new_run_folder(spark, "bought-products")
    bought = orders.select("customer_id", "product_id").dropna().distinct()
    bought.write.parquet(folder)
    bought = spark.read.schema(bought.schema).parquet(folder)

    everyone = bought.agg(F.count_distinct("customer_id").alias("n"))
    enough = F.col("customers") * 100 >= F.col("n") * min_support_percent
    frequent = bought.groupBy("product_id").agg(F.count("*").alias("customers")).join(everyone).filter(enough)
    baskets = bought.join(frequent, "product_id", "left_semi").groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    common = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers"))

    a = frequent.select(F.col("product_id").alias("product_a"), F.col("customers").alias("customers_a"), "n")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("customers").alias("customers_b"))
    lift = F.col("customers").cast("double") * F.col("n") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return common.join(a, "product_a").filter(enough).join(b, "product_b").select(
        "product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift"))


PRODUCT_AFFINITY_SQL = "WITH " + LATEST_CTE + """
, bought AS (
  SELECT DISTINCT customer_id, product_id FROM latest WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.customers, a.customers AS customers_a, b.customers AS customers_b,
       CAST(p.customers AS DOUBLE) * n / (CAST(a.customers AS DOUBLE) * b.customers) AS lift
FROM pairs p JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b,
     (SELECT count(DISTINCT customer_id) AS n FROM bought)
WHERE p.customers * 100 >= n
"""
