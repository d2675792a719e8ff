"""Product history jobs: snapshots, sampling and repricing, comparison, type-2
versions, their invariants and point-in-time costing; and the type-1 customer
dimension and the order fact as merges of the latest records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date, utc_midnight
from starmart.functions.money import gross_margin, round_half_up_cents
from starmart.functions.text import normalize_email, vip_flag
from starmart.operators import history
from starmart.operators.records import (
    CUSTOMER_PRECEDENCE,
    ORDER_PRECEDENCE,
    SNAPSHOT_PRECEDENCE,
    latest_per_key,
    merge_by_key,
    snapshot_at,
)
from starmart.operators.sampling import exact_sample
from starmart.operators.skew import join_lookup
from starmart.plans.common import ORDERS_CTE, order_facts
from starmart.session import feed_root, new_run_folder
from starmart.sinks import writers
from starmart.sources import feeds

OLD_SNAPSHOT = dt.date(2025, 7, 1)
NEW_SNAPSHOT = dt.date(2025, 10, 1)
PRODUCT_VALUES = ("category", "unit_cost")
TRACKED = ("unit_cost",)
HISTORY_OUT = ("product_id", "category", "unit_cost", "product_sk", "is_current", "effective_date", "end_date")


def snapshot_records_by_product(product_feed: DataFrame) -> DataFrame:
    """One record per (run_date, product_id), hash-partitioned by product_id.

    Partitioning on the product alone lets the per-snapshot pick and the later
    per-product windows share one shuffle.
    """
    return latest_per_key(product_feed.repartition("product_id"), ["product_id", "run_date"], SNAPSHOT_PRECEDENCE)


def newest_product_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starmart.operators.records import newest_snapshot

    return newest_snapshot(feeds.products(spark, tables_dir)).select("product_id", "category", "unit_cost")


def seeded_sample(spark: SparkSession, tables_dir: str, frac: float = 0.05, seed: int = 42) -> DataFrame:
    """Exactly round(frac * n) products of the newest snapshot, the same for the same seed."""
    return exact_sample(newest_product_snapshot(spark, tables_dir), "product_id", frac, seed)


def reprice(snapshot: DataFrame, chosen, factor: float = 1.05) -> DataFrame:
    """Raise the cost of chosen products by ``factor``, rounded half up to cents."""
    hit = chosen & F.col("unit_cost").isNotNull()
    return snapshot.withColumns(
        {
            "unit_cost": F.when(hit, round_half_up_cents(F.col("unit_cost") * F.lit(factor).cast("decimal(4,2)")))
            .otherwise(F.col("unit_cost")),
            "repriced": F.coalesce(hit, F.lit(False)),
        }
    )


def reprice_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new snapshot with the cost of every twentieth product raised by 5%."""
    snap = newest_product_snapshot(spark, tables_dir)
    return reprice(snap, F.col("product_id") % 20 == 0).select("product_id", "category", "unit_cost", "repriced")


NEWEST_SNAPSHOT_CTE = """
snap AS (
  SELECT product_id, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM product_feed WHERE run_date = (SELECT max(run_date) FROM product_feed))
  WHERE rn = 1
)"""

REPRICE_PRODUCTS_SQL = "WITH " + NEWEST_SNAPSHOT_CTE + """
SELECT product_id, category,
       CASE WHEN product_id % 20 = 0 AND unit_cost IS NOT NULL
            THEN CAST(round(unit_cost * 1.05, 2) AS DECIMAL(12,2)) ELSE unit_cost END AS unit_cost,
       coalesce(product_id % 20 = 0 AND unit_cost IS NOT NULL, false) AS repriced
FROM snap
"""


def _snap(spark: SparkSession, tables_dir: str, run_date) -> DataFrame:
    return snapshot_at(feeds.products(spark, tables_dir), run_date).select("product_id", *PRODUCT_VALUES)


def _snap_sql(name: str, run_date: str) -> str:
    return f"""
{name} AS (
  SELECT product_id, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM product_feed WHERE run_date = DATE '{run_date}')
  WHERE rn = 1
)"""


def snapshot_diff(spark: SparkSession, tables_dir: str, old=OLD_SNAPSHOT, new=NEW_SNAPSHOT) -> DataFrame:
    """Products of two snapshots compared by key and tagged by presence."""
    diff = history.snapshot_diff(_snap(spark, tables_dir, old), _snap(spark, tables_dir, new), ["product_id"])
    return diff.select("product_id", "category_cur", "unit_cost_cur", "category_new", "unit_cost_new", "presence")


SNAPSHOT_DIFF_SQL = "WITH " + _snap_sql("a", "2025-07-01") + "," + _snap_sql("b", "2025-10-01") + """
SELECT coalesce(a.product_id, b.product_id) AS product_id, a.category AS category_cur, a.unit_cost AS unit_cost_cur,
       b.category AS category_new, b.unit_cost AS unit_cost_new,
       CASE WHEN a.product_id IS NOT NULL AND b.product_id IS NOT NULL THEN 'both'
            WHEN a.product_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS presence
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
"""


def scd2_changes(spark: SparkSession, tables_dir: str, old=OLD_SNAPSHOT, new=NEW_SNAPSHOT) -> DataFrame:
    """Products in both snapshots, flagged when their unit cost changed (null equals null)."""
    diff = history.snapshot_diff(_snap(spark, tables_dir, old), _snap(spark, tables_dir, new), ["product_id"])
    both = diff.filter(F.col("presence") == "both")
    return both.select(
        "product_id", F.col("unit_cost_cur").alias("unit_cost_old"), F.col("unit_cost_new"),
        history.changed(TRACKED).alias("changed"),
    )


SCD2_CHANGES_SQL = "WITH " + _snap_sql("a", "2025-07-01") + "," + _snap_sql("b", "2025-10-01") + """
SELECT a.product_id, a.unit_cost AS unit_cost_old, b.unit_cost AS unit_cost_new,
       a.unit_cost IS DISTINCT FROM b.unit_cost AS changed
FROM a JOIN b ON a.product_id = b.product_id
"""


def _init(snapshot: DataFrame, run_date) -> DataFrame:
    start = utc_midnight(F.lit(run_date).cast("date"))
    return history.scd2_init(snapshot, start, "product_id", "product_sk").select(*HISTORY_OUT)


def scd2_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest snapshot as a history: one current, open version per product."""
    prod = feeds.products(spark, tables_dir)
    first = prod.agg(F.min("run_date")).first()[0]
    return _init(_snap(spark, tables_dir, first), first)


SCD2_INIT_SQL = """
WITH first AS (SELECT min(run_date) AS d FROM product_feed),
s AS (
  SELECT product_id, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM product_feed WHERE run_date = (SELECT d FROM first))
  WHERE rn = 1
)
SELECT product_id, category, unit_cost, product_id AS product_sk, true AS is_current,
       CAST((SELECT d FROM first) AS TIMESTAMP) AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM s
"""


def scd2_merge(spark: SparkSession, tables_dir: str, old=OLD_SNAPSHOT, new=NEW_SNAPSHOT) -> DataFrame:
    """History of the old snapshot merged with the new snapshot at its run date."""
    base = _init(_snap(spark, tables_dir, old), old)
    at = utc_midnight(F.lit(new).cast("date"))
    return history.scd2_merge(base, _snap(spark, tables_dir, new), "product_id", TRACKED, at, "product_sk")


SCD2_MERGE_SQL = "WITH " + _snap_sql("a", "2025-07-01") + "," + _snap_sql("b", "2025-10-01") + """
SELECT a.product_id, a.category, a.unit_cost, a.product_id AS product_sk,
       NOT (b.product_id IS NULL OR a.unit_cost IS DISTINCT FROM b.unit_cost) AS is_current,
       TIMESTAMP '2025-07-01 00:00:00' AS effective_date,
       CASE WHEN b.product_id IS NULL OR a.unit_cost IS DISTINCT FROM b.unit_cost
            THEN TIMESTAMP '2025-10-01 00:00:00' END AS end_date
FROM a LEFT JOIN b ON a.product_id = b.product_id
UNION ALL
SELECT b.product_id, b.category, b.unit_cost, b.product_id, true, TIMESTAMP '2025-10-01 00:00:00', NULL
FROM b LEFT JOIN a ON a.product_id = b.product_id
WHERE a.product_id IS NULL OR a.unit_cost IS DISTINCT FROM b.unit_cost
"""


def build_product_history(product_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """Type-2 product history from every snapshot up to ``run_date_upto``, tracking unit_cost."""
    feed = product_feed
    if run_date_upto is not None:
        feed = feed.filter(F.col("run_date") <= F.lit(run_date_upto).cast("date"))
    snaps = snapshot_records_by_product(feed).select("product_id", "run_date", *PRODUCT_VALUES)
    hist = history.history_from_snapshots(snaps, "product_id", TRACKED, PRODUCT_VALUES, "product_sk",
                                          run_dates=feed.select("run_date"))
    return hist.select(*HISTORY_OUT)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product snapshot applied in run-date order as a type-2 history.

    The history is written as dim_product_scd2 clustered by product_id and
    sorted by (product_id, effective_date), and read back.
    """
    path = new_run_folder(spark, "product_history") + "/dim_product_scd2"
    writers.write_clustered(build_product_history(feeds.products(spark, tables_dir)), path,
                            "product_id", ("product_id", "effective_date"))
    return spark.read.parquet(path).select(*HISTORY_OUT)


PRODUCT_HISTORY_SQL = """
WITH recs AS (
  SELECT product_id, run_date, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, run_date
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn FROM product_feed)
  WHERE rn = 1
), cal AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS snap, lead(run_date) OVER (ORDER BY run_date) AS next_run
  FROM (SELECT DISTINCT run_date FROM product_feed)
), marked AS (
  SELECT r.*, c.snap, c.next_run,
         CASE WHEN lag(c.snap) OVER w IS NULL OR lag(c.snap) OVER w <> c.snap - 1
                   OR r.unit_cost IS DISTINCT FROM lag(r.unit_cost) OVER w THEN 1 ELSE 0 END AS opens
  FROM recs r JOIN cal c USING (run_date)
  WINDOW w AS (PARTITION BY r.product_id ORDER BY c.snap)
), grouped AS (
  SELECT *, sum(opens) OVER (PARTITION BY product_id ORDER BY snap ROWS UNBOUNDED PRECEDING) AS version FROM marked
)
SELECT product_id, arg_min_null(category, snap) AS category, arg_min_null(unit_cost, snap) AS unit_cost,
       product_id AS product_sk, arg_max_null(next_run, snap) IS NULL AS is_current,
       CAST(min(run_date) AS TIMESTAMP) AS effective_date, CAST(arg_max_null(next_run, snap) AS TIMESTAMP) AS end_date
FROM grouped GROUP BY product_id, version
"""


def check_history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product history's invariants, one row per rule."""
    return history.integrity_report(build_product_history(feeds.products(spark, tables_dir)), "product_id")


def product_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each snapshot dropped, and products that came back after a gap.

    A product missing from a snapshot closes its history version there, so
    these are the deletions a type-2 history records silently; listing them
    per snapshot date, with the date each product was last seen, lets a team
    tell a catalogue clean-up from a feed that lost rows.
    """
    feed = feeds.products(spark, tables_dir)
    snaps = snapshot_records_by_product(feed).select("product_id", "run_date", *PRODUCT_VALUES)
    keyed_dates = feed.filter(F.col("product_id").isNotNull()).select("run_date")
    return history.presence_changes(snaps, "product_id", PRODUCT_VALUES, run_dates=keyed_dates)


PRODUCT_DELETIONS_SQL = """
WITH recs AS (
  SELECT product_id, run_date, category, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, run_date
                  ORDER BY line_no DESC, landed_at DESC, source_file DESC) AS rn
        FROM product_feed WHERE product_id IS NOT NULL)
  WHERE rn = 1
), cal AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS snap
  FROM (SELECT DISTINCT run_date FROM product_feed WHERE product_id IS NOT NULL)
), seen AS (
  SELECT r.*, c.snap FROM recs r JOIN cal c USING (run_date)
), returned AS (
  SELECT s.run_date AS snapshot_date, s.product_id, 'returned' AS change,
         (SELECT max(p.run_date) FROM seen p WHERE p.product_id = s.product_id AND p.snap < s.snap) AS last_seen,
         CAST(s.snap - (SELECT max(p.snap) FROM seen p WHERE p.product_id = s.product_id AND p.snap < s.snap) - 1
              AS INTEGER) AS missed_snapshots,
         s.category, s.unit_cost
  FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.product_id = s.product_id AND p.snap = s.snap - 1)
    AND EXISTS (SELECT 1 FROM seen p WHERE p.product_id = s.product_id AND p.snap < s.snap - 1)
), deleted AS (
  SELECT c.run_date AS snapshot_date, s.product_id, 'deleted' AS change, s.run_date AS last_seen,
         CAST(NULL AS INTEGER) AS missed_snapshots, s.category, s.unit_cost
  FROM seen s JOIN cal c ON c.snap = s.snap + 1
  WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.product_id = s.product_id AND p.snap = s.snap + 1)
)
SELECT * FROM returned UNION ALL SELECT * FROM deleted
"""


def version_at(facts: DataFrame, hist: DataFrame, key: str, date_col: str, values: list[str], row_id: str,
               counted: DataFrame | None = None) -> DataFrame:
    """Attach to each fact the values of its key's version valid at the date's 00:00 UTC.

    A left join on the key with the validity range as a join condition; the
    versions of one key never overlap, so each fact keeps exactly one row.
    Facts of heavy keys, looked for in ``counted``, are dealt over several tasks by ``row_id``.
    """
    h = hist.select(key, F.col("effective_date").alias("_eff"), F.col("end_date").alias("_end"),
                    *[F.col(v).alias(f"_v_{v}") for v in values])
    at = utc_midnight(F.col(date_col))
    cond = (at >= F.col("_eff")) & (F.col("_end").isNull() | (at < F.col("_end")))
    joined = join_lookup(facts, h, key, row_id, counted, cond)
    return joined.select(*facts.columns, *[F.col(f"_v_{v}").alias(v) for v in values])


def point_in_time_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order costed with the product version valid on its order date."""
    orders = order_facts(spark, tables_dir).select("order_id", "order_date", "product_id", "quantity", "sales_amount")
    hist = build_product_history(feeds.products(spark, tables_dir))
    costed = version_at(orders, hist, "product_id", "order_date", ["unit_cost"], "order_id",
                        feeds.orders(spark, tables_dir))
    return costed.select(
        "order_id", "order_date", "product_id", "unit_cost",
        gross_margin("sales_amount", "quantity", "unit_cost").alias("gross_margin"),
    )


POINT_IN_TIME_MARGIN_SQL = "WITH " + ORDERS_CTE + """
, hist AS (""" + PRODUCT_HISTORY_SQL + """)
SELECT o.order_id, o.order_date, o.product_id, h.unit_cost,
       CAST(o.sales_amount - o.quantity * h.unit_cost AS DECIMAL(24,2)) AS gross_margin
FROM orders o LEFT JOIN hist h ON o.product_id = h.product_id
  AND CAST(o.order_date AS TIMESTAMP) >= h.effective_date
  AND (h.end_date IS NULL OR CAST(o.order_date AS TIMESTAMP) < h.end_date)
"""


def customer_dimension(customer_records: DataFrame) -> DataFrame:
    """Type-1 customer rows from the latest (run_date, line_no) record per customer."""
    latest = latest_per_key(customer_records, "customer_id", CUSTOMER_PRECEDENCE)
    return latest.select(
        "customer_id", normalize_email("email").alias("email"), "region", vip_flag("is_vip").alias("is_vip"),
        F.col("customer_id").alias("customer_sk"), F.col("run_date").alias("last_run_date"),
    )


def upsert_customers(dim: DataFrame | None, change_records: DataFrame) -> DataFrame:
    """Merge change records into the type-1 customer dimension by customer_id.

    The batch's latest record per customer replaces the stored row unless the
    stored row comes from a later run date. A customer occurs in one file per
    run date, so re-applying a run date reproduces the stored row.
    """
    return merge_by_key(dim, customer_dimension(change_records), "customer_id", ["last_run_date"])


def upsert_published(spark: SparkSession, root: str, table: str, merge, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the table published under ``root`` (or create it) and publish the result.

    The merged table is written to a new version folder before the pointer
    moves, so the table being merged into is never overwritten while read.
    """
    current = writers.current_location(spark, root, table)
    existing = spark.read.parquet(current) if current else None
    writers.publish(spark, {table: merge(existing, updates)}, root, "upsert")
    return writers.read_published(spark, root, table)


def customer_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after merging every change file into it by customer_id; the table is kept between runs."""
    root = feed_root(spark, tables_dir, "customer_dim_upsert")
    return upsert_published(spark, root, "dim_customer", upsert_customers, feeds.customers(spark, tables_dir))


CUSTOMER_DIM_UPSERT_SQL = """
SELECT customer_id, coalesce(lower(email), 'unknown@example.com') AS email, region,
       CASE is_vip WHEN 1 THEN true WHEN 0 THEN false END AS is_vip, customer_id AS customer_sk,
       run_date AS last_run_date
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                ORDER BY run_date DESC, line_no DESC, landed_at DESC, source_file DESC) AS rn FROM customer_feed)
WHERE rn = 1
"""

FACT_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "sales_amount", "run_date")


def fact_rows(order_records: DataFrame, *more: str) -> DataFrame:
    """Per order_id the record with the latest run date, in fact columns and ``more`` columns of the records."""
    latest = latest_per_key(order_records, "order_id", ORDER_PRECEDENCE)
    return latest.withColumn("order_date", strict_date("order_date")).select(*FACT_COLUMNS, *more)


def upsert_facts(fact: DataFrame | None, order_records: DataFrame) -> DataFrame:
    """Merge landed order records into the fact by order_id; a later run date wins.

    An order has at most one record per run date, so on a run-date tie the
    rows are the same record and either may stay.
    """
    return merge_by_key(fact, fact_rows(order_records), "order_id", ["run_date"])


def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact after merging every landed record into it by order_id; the table is kept between runs."""
    root = feed_root(spark, tables_dir, "fact_upsert")
    return upsert_published(spark, root, "fact_sales", upsert_facts, feeds.orders(spark, tables_dir))


FACT_UPSERT_SQL = """
SELECT order_id,
       CASE WHEN length(order_date) = 10 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       customer_id, product_id, quantity, sales_amount, run_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                ORDER BY run_date DESC, landed_at DESC, line_no DESC, source_file DESC) AS rn FROM order_feed)
WHERE rn = 1
"""
