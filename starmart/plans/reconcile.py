"""Reconciliation of our figures with those the legacy cube reported.

Both jobs first reduce the orders to small per-day cells (one row per order
date, or per date and category), whose count is bounded by the calendar and
the category list rather than by the number of orders; the reported figures
are then matched to these cells. No order-level data meets the report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL, relative_difference
from starmart.plans.common import WITH_FACTS, order_facts
from starmart.sources import feeds

TOLERANCE = 0.01
TRAILING_DAYS = 365


def _verdict(df: DataFrame, ours: str, other: str) -> DataFrame:
    rel = F.when(F.col(other).isNotNull(), relative_difference(ours, other))
    return df.withColumn("rel_diff", rel).withColumn(
        "passed", F.coalesce(F.col("rel_diff") < F.lit(TOLERANCE), F.lit(False))
    )


def trailing_sums(daily: DataFrame, as_of: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """For each as-of date, the sum of daily values dated after ``as_of - days``.

    ``daily`` has ``order_date`` and ``value``; ``as_of`` has ``as_of``. A dense
    calendar from the first order date to the last holds suffix sums (the
    total of all later days), so each as-of date needs one equi-join lookup.
    The calendar has one row per day, so ordering it on one partition is safe.
    """
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    dense = calendar.join(daily, "order_date", "left").fillna(0, ["value"])
    w = Window.orderBy(F.col("order_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    suffix = dense.select("order_date", F.sum("value").over(w).alias("suffix"))
    first_day = F.date_sub("as_of", days - 1)
    lookup = as_of.withColumn("_from", first_day).crossJoin(F.broadcast(bounds))
    joined = lookup.join(suffix, F.col("_from") == F.col("order_date"), "left")
    all_sum = daily.agg(F.sum("value").alias("_all"))
    joined = joined.crossJoin(F.broadcast(all_sum))
    value = (
        F.when(F.col("lo").isNull(), F.lit(0))
        .when(F.col("_from") <= F.col("lo"), F.col("_all"))
        .when(F.col("_from") > F.col("hi"), F.lit(0))
        .otherwise(F.col("suffix"))
    )
    return joined.select(*as_of.columns, F.coalesce(value, F.lit(0)).cast(TOTAL).alias("kpi"))


def kpi_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 365-day row margin against each reported trailing figure."""
    facts = order_facts(spark, tables_dir, product=True)
    return kpi_parity_of(spark, facts, feeds.legacy_kpis(spark, tables_dir))


def kpi_parity_of(spark: SparkSession, facts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Parity of a fact (``order_date``, ``gross_margin``) with reported trailing figures."""
    facts = facts.filter(F.col("order_date").isNotNull())
    daily = facts.groupBy("order_date").agg(F.sum("gross_margin").alias("value"))
    legacy = legacy.filter(F.col("kpi_name") == "trailing_margin_365")
    as_of = legacy.select("kpi_id", F.col("period_date").alias("as_of"), F.col("value").alias("other"))
    out = trailing_sums(daily, as_of)
    return _verdict(out, "kpi", "other").select("kpi_id", "as_of", "kpi", "other", "rel_diff", "passed")


KPI_PARITY_SQL = WITH_FACTS + """
, k AS (
  SELECT l.kpi_id, l.period_date AS as_of, l.value AS other,
         CAST(coalesce((SELECT sum(gross_margin) FROM facts f
                        WHERE f.order_date > l.period_date - INTERVAL 365 DAY), 0) AS DECIMAL(38,2)) AS kpi
  FROM legacy_kpis l WHERE l.kpi_name = 'trailing_margin_365'
)
SELECT kpi_id, as_of, kpi, other,
       CASE WHEN other IS NOT NULL THEN abs(CAST(kpi AS DOUBLE) - CAST(other AS DOUBLE))
            / greatest(abs(CAST(kpi AS DOUBLE)), 1.0) END AS rel_diff,
       coalesce(abs(CAST(kpi AS DOUBLE) - CAST(other AS DOUBLE)) / greatest(abs(CAST(kpi AS DOUBLE)), 1.0) < 0.01,
                false) AS passed
FROM k
"""

PARITY_MEASURES = ("order_count", "sales_amount", "quantity", "gross_margin")


def cube_parity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily and yearly reported figure against ours, within 1%.

    Orders are reduced to (date, category) cells; day and year figures, for
    one category or all, are summed from these cells.
    """
    facts = order_facts(spark, tables_dir, product=True).filter(F.col("order_date").isNotNull())
    cells = facts.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_margin").alias("gross_margin"),
    )
    cells = cells.withColumn("_year_start", F.trunc("order_date", "year"))
    sums = [F.sum(m).alias(m) for m in PARITY_MEASURES]
    day_grain = cells.groupingSets(
        [["order_date", "category"], ["order_date"]], "order_date", "category"
    ).agg(*sums, F.grouping("category").alias("_all"))
    year_grain = cells.groupingSets(
        [["_year_start", "category"], ["_year_start"]], "_year_start", "category"
    ).agg(*sums, F.grouping("category").alias("_all"))
    ours = day_grain.select(F.lit("day").alias("grain"), F.col("order_date").alias("period_date"), "category",
                            "_all", *PARITY_MEASURES).unionByName(
        year_grain.select(F.lit("year").alias("grain"), F.col("_year_start").alias("period_date"), "category",
                          "_all", *PARITY_MEASURES)
    )
    stacked = ours.select(
        "grain", "period_date", "category", "_all",
        F.inline(F.array(*[F.struct(F.lit(m).alias("kpi_name"), F.col(m).cast(TOTAL).alias("ours"))
                           for m in PARITY_MEASURES])),
    )
    legacy = feeds.legacy_kpis(spark, tables_dir).filter(F.col("grain").isin("day", "year"))
    # A reported figure for all categories matches the roll-up cell; one for a
    # category matches that category's cell (a null category is not a member).
    cond = (
        (legacy["grain"] == stacked["grain"]) & (legacy["period_date"] == stacked["period_date"])
        & (legacy["kpi_name"] == stacked["kpi_name"])
        & (
            (legacy["member"].isNull() & (stacked["_all"] == 1))
            | ((stacked["_all"] == 0) & (legacy["member"] == stacked["category"]))
        )
    )
    joined = legacy.join(stacked, cond, "left").select(
        legacy["kpi_id"], legacy["kpi_name"], legacy["grain"], legacy["period_date"], legacy["member"],
        F.coalesce(stacked["ours"], F.lit(0).cast(TOTAL)).alias("ours"), legacy["value"].alias("other"),
    )
    return _verdict(joined, "ours", "other").select(
        "kpi_id", "kpi_name", "grain", "period_date", "member", "ours", "other", "rel_diff", "passed"
    )


CUBE_PARITY_REPORT_SQL = WITH_FACTS + """
, o AS (
  SELECT l.kpi_id, l.kpi_name, l.grain, l.period_date, l.member, l.value AS other,
    CAST(coalesce((SELECT CASE l.kpi_name WHEN 'order_count' THEN count(*) WHEN 'sales_amount' THEN sum(sales_amount)
                                  WHEN 'quantity' THEN sum(quantity) WHEN 'gross_margin' THEN sum(gross_margin) END
                   FROM facts f
                   WHERE f.order_date IS NOT NULL
                     AND ((l.grain = 'day' AND f.order_date = l.period_date)
                          OR (l.grain = 'year' AND year(f.order_date) = year(l.period_date)))
                     AND (l.member IS NULL OR f.category = l.member)), 0) AS DECIMAL(38,2)) AS ours
  FROM legacy_kpis l WHERE l.grain IN ('day', 'year')
)
SELECT kpi_id, kpi_name, grain, period_date, member, ours, other,
       CASE WHEN other IS NOT NULL THEN abs(CAST(ours AS DOUBLE) - CAST(other AS DOUBLE))
            / greatest(abs(CAST(ours AS DOUBLE)), 1.0) END AS rel_diff,
       coalesce(abs(CAST(ours AS DOUBLE) - CAST(other AS DOUBLE)) / greatest(abs(CAST(ours AS DOUBLE)), 1.0) < 0.01,
                false) AS passed
FROM o
"""


CELL = ("measure", "order_year", "order_qtr", "region", "vip")
CELL_MEASURES = ("sales_amount", "quantity", "gross_margin")


def legacy_layout_cells(facts: DataFrame) -> DataFrame:
    """Dated orders summed to the cells the legacy cube exports: one row per ``CELL`` with the value ``ours``.

    Quarter 0 is the whole year, and region and VIP flag have a member ``All``. Orders are summed to the finest cells first; only
    these few are copied to the totals they belong to.
    """
    vip = F.when(F.col("is_vip"), "Y").when(~F.col("is_vip"), "N").otherwise("Unknown")
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(m) for m in CELL_MEASURES]
    finest = facts.filter(F.col("order_date").isNotNull()).groupBy(
        "order_year", "order_qtr", F.coalesce("region", F.lit("Unknown")).alias("region"), vip.alias("vip")).agg(*sums)
    cells = finest
    for level, everything in (("order_qtr", 0), ("region", "All"), ("vip", "All")):
        cells = cells.withColumn(level, F.explode(F.array(level, F.lit(everything))))
    cells = cells.groupBy("order_year", "order_qtr", "region", "vip").agg(*sums)
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("ours")) for m in CELL_MEASURES])
    return cells.select("order_year", "order_qtr", "region", "vip", F.inline(values))


def cube_cell_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell found in the legacy cube's export or in the feeds, with both values and how they compare.

    ``status`` is ``legacy_only`` or ``ours_only`` where one side lacks the cell, ``no_value`` where the export has it without
    a value, ``ok`` within 1 %, and else ``differs``.
    """
    ours = legacy_layout_cells(order_facts(spark, tables_dir, customer=True, product=True)).withColumn("_in_ours", F.lit(True))
    legacy = feeds.legacy_cells(spark, tables_dir).select(*CELL, F.col("value").alias("other"), F.lit(True).alias("_in_legacy"))
    both = ours.join(legacy, list(CELL), "full").withColumn("rel_diff", F.when(F.col("other").isNotNull(), relative_difference("ours", "other")))
    status = (F.when(F.col("_in_ours").isNull(), "legacy_only").when(F.col("_in_legacy").isNull(), "ours_only")
              .when(F.col("other").isNull(), "no_value").when(F.col("rel_diff") < TOLERANCE, "ok").otherwise("differs"))
    return both.select(*CELL, "ours", "other", "rel_diff", status.alias("status"))


CUBE_CELL_RECONCILIATION_SQL = WITH_FACTS + """
, named AS (
  SELECT order_year, order_qtr, coalesce(region, 'Unknown') AS region, sales_amount, quantity, gross_margin,
         CASE is_vip WHEN true THEN 'Y' WHEN false THEN 'N' ELSE 'Unknown' END AS vip
  FROM facts WHERE order_date IS NOT NULL
), cells AS (
  SELECT order_year, CASE WHEN grouping(order_qtr) = 1 THEN 0 ELSE order_qtr END AS order_qtr,
         CASE WHEN grouping(region) = 1 THEN 'All' ELSE region END AS region, CASE WHEN grouping(vip) = 1 THEN 'All' ELSE vip END AS vip,
         coalesce(sum(sales_amount), 0) AS sales_amount, coalesce(sum(quantity), 0) AS quantity, coalesce(sum(gross_margin), 0) AS gross_margin
  FROM named GROUP BY order_year, CUBE (order_qtr, region, vip)
), ours AS (
  SELECT 'sales_amount' AS measure, order_year, order_qtr, region, vip, CAST(sales_amount AS DECIMAL(38,2)) AS ours FROM cells
  UNION ALL SELECT 'quantity', order_year, order_qtr, region, vip, quantity FROM cells
  UNION ALL SELECT 'gross_margin', order_year, order_qtr, region, vip, gross_margin FROM cells
), compared AS (
  SELECT measure, order_year, order_qtr, region, vip, ours, value AS other, cell_id,
         abs(CAST(ours AS DOUBLE) - CAST(value AS DOUBLE)) / greatest(abs(CAST(ours AS DOUBLE)), 1.0) AS difference
  FROM ours FULL JOIN legacy_cells USING (measure, order_year, order_qtr, region, vip)
)
SELECT measure, order_year, order_qtr, region, vip, ours, other,
       CASE WHEN ours IS NOT NULL AND other IS NOT NULL THEN difference END AS rel_diff,
       CASE WHEN ours IS NULL THEN 'legacy_only' WHEN cell_id IS NULL THEN 'ours_only' WHEN other IS NULL THEN 'no_value'
            WHEN difference < 0.01 THEN 'ok' ELSE 'differs' END AS status
FROM compared
"""
