"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_folder


def rank_with_totals(rows: DataFrame, value: str, tie: str) -> DataFrame:
    """Number ``rows`` from 1 by ``value``, largest first and ties by smaller ``tie``, as column ``rank``.

    ``better`` is the sum of ``value`` over all better-ranked rows and ``total`` that over all rows. The rows are split into
    ranges of the order and written, so that every range keeps its rows while each is numbered by itself. What comes before a
    range is summed from one row per range.
    """
    order = [F.col(value).desc(), F.col(tie)]
    spark, folder = rows.sparkSession, new_run_folder(rows.sparkSession, "ranking")
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(folder)
    ranges = spark.read.schema(ranges.schema).parquet(folder)

    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"), F.sum("_sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranges.select("*", F.count("*").over(inside).alias("_row"), F.sum(value).over(inside).alias("_upto"))
    return numbered.join(starts, "_range").select(
        *rows.columns, (F.col("_rows_before") + F.col("_row")).alias("rank"),
        (F.col("_sum_before") + F.col("_upto") - F.col(value)).alias("better"), "total")
