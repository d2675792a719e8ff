"""Refresh of the published star with what landed since its last load.

Only orders that can have changed are recomputed: those with new records, those of customers whose region or VIP flag changed, and
those of products whose category or cost in the newest snapshot changed. The stored tables keep where each row's record came from, so a
file that arrives late under an older run date is weighed like any other, however files are split between refreshes.

The fact is a base and the rows changed since that base was written. A refresh writes the changed rows alone, and folds them into a new base once
they make up a good part of it. Everything is published together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date
from starmart.functions.text import normalize_email, vip_flag
from starmart.operators import history
from starmart.operators.enrich import enrich_customer, enrich_product, with_calendar, with_gross_margin
from starmart.operators.records import latest_per_key
from starmart.operators.skew import join_lookup, small
from starmart.plans import history_jobs
from starmart.session import new_run_folder
from starmart.sinks import writers
from starmart.sources import feeds

LAST_LOAD = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
# Precedence of the records of one key, strongest first; exact copies are equal in all of them.
ORDER_RANK = ("run_date", "source_file", "line_no")
CUSTOMER_RANK = ("run_date", "line_no", "source_file")
PRODUCT_RANK = ("run_date", "line_no", "source_file")
ORDER_VALUES = ("order_date", "customer_id", "product_id", "quantity", "sales_amount")
FACT_VALUES = (*ORDER_VALUES, "order_year", "order_qtr", "region", "is_vip", "category", "unit_cost", "gross_margin")
# Changed rows are folded into the base when there are more than this share of its rows.
FOLD_FROM = 0.2


def stored(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    location = writers.current_location(spark, root, table)
    return spark.read.parquet(location) if location else None


def current_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The fact as last refreshed: changed rows replace those of the base."""
    base, changed = stored(spark, root, "fact_sales"), stored(spark, root, "fact_changes")
    return base if changed is None else base.join(changed, "order_id", "left_anti").unionByName(changed)


def rank(columns: tuple[str, ...], prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in columns])


def winners(records: DataFrame, known: DataFrame | None, key: str, order: tuple[str, ...]) -> DataFrame:
    """The latest record of each key, unless a known row stems from a stronger one. Adds the known row as ``known``, null if there is none."""
    latest = latest_per_key(records.filter(F.col(key).isNotNull()), key, order)
    if known is None:
        return latest.withColumn("known", F.lit(None))
    # Few known rows have new records. Their keys are found first, so that all other rows stay where they are.
    met = known.select(key).join(records.select(key), key, "left_semi")
    met = known.join(small(met), key, "left_semi").select(F.col(key), F.struct("*").alias("known"))
    return latest.join(met, key, "left").filter(F.col("known").isNull() | (rank(order) > rank(order, "known.")))


def replaced(known: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    return rows if known is None else known.join(rows, key, "left_anti").unionByName(rows)


def differs(columns: tuple[str, ...], old: str) -> Column:
    """Whether the known row is missing or holds another value in any column."""
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"{old}.{c}"))
    return F.col(old).isNull() | ~same


def refreshed_products(records: DataFrame, known: DataFrame | None) -> DataFrame | None:
    """The newest snapshot with the new records, or None when they are all older than it."""
    newest = records.agg(F.max("run_date")).first()[0]
    before = known and known.agg(F.max("run_date")).first()[0]
    if newest is None or (before and newest < before):
        return None
    latest = records.filter(F.col("run_date") == F.lit(newest)).select("product_id", "category", "unit_cost", *PRODUCT_RANK)
    if before == newest:
        latest = latest.unionByName(known)
    return latest_per_key(latest, "product_id", PRODUCT_RANK)


def refreshed_history(known: DataFrame | None, new: DataFrame, landed: DataFrame, applied) -> DataFrame:
    """The product history with the new snapshots merged in, or rebuilt when one of them is not newer than those it has."""
    dates = sorted(r[0] for r in new.select("run_date").distinct().collect())  # one row per snapshot
    if known is None or dates[0] <= applied:
        return history_jobs.build_product_history(landed)
    for date in dates:
        snapshot = latest_per_key(new.filter(F.col("run_date") == F.lit(date)), "product_id", PRODUCT_RANK)
        at = F.lit(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc)).cast("timestamp")
        known = history.scd2_merge(known, snapshot.select("product_id", *history_jobs.PRODUCT_VALUES), "product_id", history_jobs.TRACKED, at, "product_sk")
    return known.select(*history_jobs.HISTORY_OUT)


def refresh(spark: SparkSession, root: str, orders: DataFrame, customers: DataFrame, products: DataFrame, all_products: DataFrame) -> DataFrame:
    """Bring the star under ``root`` up to date with new feed records and return the changed fact rows.

    Besides the fact's values they have ``change`` (``inserted`` or ``updated``) and ``known``, the row before the change.

    ``all_products`` holds every product record landed so far, for the case that an older snapshot changed. The first refresh of an empty folder
    loads the whole star. Records without key are left out. Repeating a refresh changes nothing and returns no rows.
    """
    fact, dim, lookup = current_fact(spark, root), stored(spark, root, "dim_customer"), stored(spark, root, "product_lookup")
    work, tables, versions = new_run_folder(spark, "star_refresh"), {}, {}

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def stage(df: DataFrame, name: str) -> None:
        """Write a table's next version, once and for good; readers see it when all tables are switched."""
        versions.update(writers.write_version({name: df}, root, "refresh"))
        tables[name] = spark.read.schema(df.schema).parquet(versions[name])

    customer = winners(customers, dim, "customer_id", CUSTOMER_RANK).withColumns({
        "email": normalize_email("email"), "is_vip": vip_flag("is_vip")})
    customer = written(customer.select("customer_id", "email", "region", "is_vip", *CUSTOMER_RANK,
                                       differs(("region", "is_vip"), "known").alias("moved")) if dim is not None else
                       customer.select("customer_id", "email", "region", "is_vip", *CUSTOMER_RANK, F.lit(True).alias("moved")), "customers")
    stage(replaced(dim, customer.drop("moved"), "customer_id"), "dim_customer")

    newer = refreshed_products(products, lookup)
    if newer is not None:
        stage(newer, "product_lookup")
    if not products.isEmpty():
        applied = lookup and lookup.agg(F.max("run_date")).first()[0]
        stage(refreshed_history(stored(spark, root, "dim_product_scd2"), products, all_products, applied), "dim_product_scd2")
    costs = tables.get("product_lookup", lookup)

    order = winners(orders.withColumn("order_date", strict_date("order_date")), fact, "order_id", ORDER_RANK)
    if fact is not None:
        rows = written(order.select("order_id", *ORDER_VALUES, *ORDER_RANK, "known"), "orders")
        moved = customer.filter("moved").select("customer_id", F.lit(True).alias("customer_moved"))
        old, new = (t.select("product_id", F.struct("category", "unit_cost").alias(name)) for t, name in ((lookup, "old"), (costs, "new")))
        recosted = old.join(new, "product_id", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select("product_id", F.lit(True).alias("recosted"))
        met = join_lookup(join_lookup(fact, moved, "customer_id", "order_id"), recosted, "product_id", "order_id")
        met = met.filter("customer_moved OR recosted").select(*fact.columns).join(rows, "order_id", "left_anti")
        rows = rows.unionByName(met.select("order_id", *ORDER_VALUES, *ORDER_RANK, F.struct(*fact.columns).alias("known")))
    else:
        rows = order.select("order_id", *ORDER_VALUES, *ORDER_RANK)
    rows = enrich_product(enrich_customer(with_calendar(rows), tables["dim_customer"]), costs)
    rows = with_gross_margin(rows)
    columns = ["order_id", *FACT_VALUES, *ORDER_RANK]
    if fact is None:
        stage(rows.select(*columns), "fact_sales")
        no_row = F.lit(None).cast(tables["fact_sales"].schema)
        changes = tables["fact_sales"].withColumns({"change": F.lit("inserted"), "known": no_row})
    else:
        change = F.when(F.col("known").isNull(), "inserted").when(differs(FACT_VALUES, "known"), "updated")
        seen = written(rows.select(*columns, change.alias("change"), "known"), "changes")
        changes = seen.filter("change IS NOT NULL")
        # A stronger record with equal values is no change, but later records are weighed against it.
        stage(replaced(stored(spark, root, "fact_changes"), seen.select(*columns), "order_id"), "fact_changes")
        base, delta = stored(spark, root, "fact_sales"), tables["fact_changes"]
        if delta.count() > FOLD_FROM * base.count():
            stage(base.join(delta, "order_id", "left_anti").unionByName(delta), "fact_sales")
            stage(delta.limit(0), "fact_changes")
    writers.switch(spark, root, "refresh", versions)
    return changes


def landed_between(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Records that landed from ``start`` up to but not including ``end``."""
    feed = feed if start is None else feed.filter(F.col("landed_at") >= F.lit(start))
    return feed if end is None else feed.filter(F.col("landed_at") < F.lit(end))


def refresh_landed(spark: SparkSession, tables_dir: str, root: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Refresh the star under ``root`` with the feed records that landed in a period."""
    products = feeds.products(spark, tables_dir)
    new = [landed_between(feed, start, end) for feed in (feeds.orders(spark, tables_dir), feeds.customers(spark, tables_dir), products)]
    return refresh(spark, root, *new, landed_between(products, None, end))


def star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star as of its last load, refresh it with everything that landed since, and return the fact rows that changed."""
    root = new_run_folder(spark, "star_refresh")
    refresh_landed(spark, tables_dir, root, None, LAST_LOAD)
    return refresh_landed(spark, tables_dir, root, LAST_LOAD, None).select("order_id", "change", *FACT_VALUES)


def fact_sql(name: str, landed: str) -> str:
    """The fact over the feed rows that fulfil a condition."""
    return f"""
{name} AS (
  WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, source_file DESC, line_no DESC) AS rn
                            FROM order_feed WHERE {landed}) WHERE rn = 1),
  c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, line_no DESC, source_file DESC) AS rn
                       FROM customer_feed WHERE {landed}) WHERE rn = 1),
  p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC, source_file DESC) AS rn
                       FROM product_feed WHERE {landed} AND run_date = (SELECT max(run_date) FROM product_feed WHERE {landed})) WHERE rn = 1),
  d AS (SELECT *, CASE WHEN length(order_date) = 10 AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS parsed FROM o)
  SELECT d.order_id, d.parsed AS order_date, d.customer_id, d.product_id, d.quantity, d.sales_amount,
         CAST(year(d.parsed) AS INTEGER) AS order_year, CAST(quarter(d.parsed) AS INTEGER) AS order_qtr, c.region,
         CASE c.is_vip WHEN 1 THEN true WHEN 0 THEN false END AS is_vip, p.category, p.unit_cost,
         CAST(d.sales_amount - d.quantity * p.unit_cost AS DECIMAL(24,2)) AS gross_margin
  FROM d LEFT JOIN c ON d.customer_id = c.customer_id LEFT JOIN p ON d.product_id = p.product_id
)"""


STAR_REFRESH_SQL = "WITH" + fact_sql("published", "landed_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'") + "," + fact_sql("refreshed", "true") + """
SELECT r.order_id, CASE WHEN p.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change, r.* EXCLUDE (order_id)
FROM refreshed r LEFT JOIN published p ON r.order_id = p.order_id
WHERE p.order_id IS NULL OR r IS DISTINCT FROM p
"""
