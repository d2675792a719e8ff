"""Refresh of the stored sales cube from changed fact rows.

The stored cube has a cell per order date, category and region, with additive partial sums. A changed fact row takes its old
values out of one cell and adds its new ones to another, so a refresh costs what changed and not what is stored. Averages are
computed from the sums when cells are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.plans import star_refresh
from starmart.session import new_run_folder
from starmart.sinks import writers

LAST_LOAD = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
CELL = ("order_date", "category", "region")
SUMMED = {"sales_amount": TOTAL, "quantity": "bigint", "unit_cost": TOTAL}
PARTIALS = ("orders", *[f"{kind}_{c}" for c in SUMMED for kind in ("sum", "n")])
MEASURES = ("orders", "sales_amount", "quantity", "unit_cost")


def contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What each fact row adds to its cell, or takes from it with ``sign`` -1."""
    parts = [F.lit(sign).cast("long").alias("orders")]
    for c, kind in SUMMED.items():
        parts += [(F.coalesce(c, F.lit(0)) * sign).cast(kind).alias(f"sum_{c}"), F.when(F.col(c).isNull(), 0).otherwise(sign).cast("long").alias(f"n_{c}")]
    return rows.select(*CELL, *parts)


def summed(parts: DataFrame) -> DataFrame:
    """One row per cell, without cells that no order is left in."""
    totals = {f"sum_{c}": kind for c, kind in SUMMED.items()}
    return parts.groupBy(*CELL).agg(*[F.sum(p).cast(totals.get(p, "long")).alias(p) for p in PARTIALS])


def measures(prefix: str) -> list[Column]:
    """A cell's measures from its partial sums in the struct ``prefix``."""
    def total(c: str) -> Column:
        return F.when(F.col(f"{prefix}.n_{c}") > 0, F.col(f"{prefix}.sum_{c}"))

    average = total("unit_cost").cast("double") / F.col(f"{prefix}.n_unit_cost")
    values = (F.col(f"{prefix}.orders"), total("sales_amount"), total("quantity"), average)
    return [value.alias(f"{prefix}_{name}") for name, value in zip(MEASURES, values)]


def apply_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply changed fact rows to the cube stored under ``root`` (or create it) and return the cells whose measures changed.

    ``changes`` holds the new rows and, in ``known``, those they replace. Returns the cell's members and ``old_`` and ``new_`` measures,
    null on a side that lacks the cell. Null is a member of its own.
    """
    removed = changes.filter("known IS NOT NULL").select("known.*")
    delta = contributions(changes, 1).union(contributions(removed, -1))
    location = writers.current_location(spark, root, "sales_cells")
    cells = spark.read.parquet(location) if location else summed(delta.limit(0))
    same_cell = reduce(Column.__and__, [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in CELL])
    touched = summed(delta).alias("d").join(cells.alias("c"), same_cell, "left")
    before = F.when(F.col("c.orders").isNotNull(), F.struct(*[F.col(f"c.{p}").alias(p) for p in PARTIALS]))
    after = F.struct(*[(F.col(f"d.{p}") + F.coalesce(f"c.{p}", F.lit(0))).cast(cells.schema[p].dataType).alias(p) for p in PARTIALS])
    touched = touched.select(*[F.col(f"d.{k}").alias(k) for k in CELL], before.alias("old"), after.alias("new"))
    folder = new_run_folder(spark, "cube_refresh")
    touched.withColumn("new", F.when(F.col("new.orders") > 0, F.col("new"))).write.parquet(folder)
    touched = spark.read.parquet(folder)
    kept = cells.alias("c").join(touched.alias("d"), same_cell, "left_anti")
    writers.publish(spark, {"sales_cells": kept.unionByName(touched.filter("new IS NOT NULL").select(*CELL, "new.*"))}, root, "refresh")
    found = touched.select(*CELL, *measures("old"), *measures("new"))
    same = reduce(Column.__and__, [F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in MEASURES])
    return found.filter(~same).select(*CELL, *[f"{side}_{m}" for m in MEASURES for side in ("old", "new")])


def refresh_landed(spark: SparkSession, tables_dir: str, root: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Refresh star and cube under ``root`` with the feed records that landed in a period; returns the changed cells."""
    return apply_changes(spark, root, star_refresh.refresh_landed(spark, tables_dir, root, start, end))


def cube_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cube as of its last load, refresh it with everything that landed since, and return the cells that changed."""
    root = new_run_folder(spark, "cube_refresh")
    refresh_landed(spark, tables_dir, root, None, LAST_LOAD)
    return refresh_landed(spark, tables_dir, root, LAST_LOAD, None)


CELLS_SQL = """
  SELECT order_date, category, region, count(*) AS orders, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
         CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(unit_cost) AS DOUBLE) / count(unit_cost) AS unit_cost
  FROM {fact} GROUP BY ALL
"""

CUBE_REFRESH_SQL = ("WITH" + star_refresh.fact_sql("published", "landed_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'") + ","
                    + star_refresh.fact_sql("refreshed", "true") + f"""
, o AS ({CELLS_SQL.format(fact="published")}), n AS ({CELLS_SQL.format(fact="refreshed")})
SELECT CASE WHEN n.orders IS NULL THEN o.order_date ELSE n.order_date END AS order_date,
       CASE WHEN n.orders IS NULL THEN o.category ELSE n.category END AS category,
       CASE WHEN n.orders IS NULL THEN o.region ELSE n.region END AS region,
       o.orders AS old_orders, n.orders AS new_orders, o.sales_amount AS old_sales_amount, n.sales_amount AS new_sales_amount,
       o.quantity AS old_quantity, n.quantity AS new_quantity, o.unit_cost AS old_unit_cost, n.unit_cost AS new_unit_cost
FROM o FULL JOIN n ON o.order_date IS NOT DISTINCT FROM n.order_date AND o.category IS NOT DISTINCT FROM n.category
                  AND o.region IS NOT DISTINCT FROM n.region
WHERE o.orders IS DISTINCT FROM n.orders OR o.sales_amount IS DISTINCT FROM n.sales_amount OR o.quantity IS DISTINCT FROM n.quantity
   OR o.unit_cost IS DISTINCT FROM n.unit_cost
""")
