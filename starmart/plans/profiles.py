"""Column profiles of the feeds, to size and check a migration before it starts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from starmart.sources import feeds

PROFILED = ("order_feed", "customer_feed", "product_feed")
DAY = 86_400_000_000


def as_text(c: Column, field: StructField) -> Column:
    """A value as text: timestamps in UTC with microseconds in any session, everything else as Spark writes it."""
    if not isinstance(field.dataType, TimestampType):
        return c.cast("string")
    micros = F.unix_micros(c)
    inside = F.pmod(micros, F.lit(DAY))
    day = F.date_from_unix_date(((micros - inside) / DAY).cast("int")).cast("string")
    seconds = (inside / 1_000_000).cast("int")
    clock = [(seconds / 3600).cast("int"), (seconds / 60).cast("int") % 60, seconds % 60, inside % 1_000_000]
    return F.when(c.isNotNull(), F.format_string("%s %02d:%02d:%02d.%06d", day, *clock))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: how full, varied and skewed it is, its range, and the length of its texts.

    Ranges and lengths come from one pass without a shuffle. Different values are counted exactly, for all columns in one
    shuffle, after equal values were added up where they were read.
    """
    def summary(field: StructField) -> Column:
        c, text = F.col(field.name), isinstance(field.dataType, StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("records"), (F.count("*") - F.count(c)).alias("nulls"),
            as_text(F.min(c), field).alias("min_value"), as_text(F.max(c), field).alias("max_value"),
            (F.count_if(c == "") if text else F.lit(None)).cast("long").alias("empty_texts"),
            (F.max(F.length(c)) if text else F.lit(None)).cast("int").alias("max_length"))

    columns = table.agg(F.array(*[summary(f) for f in table.schema]).alias("columns")).select(F.inline("columns"))
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(F.col(f.name), f).alias("value")) for f in table.schema])
    values = table.select(F.inline(cells)).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    varied = values.groupBy("column_name").agg(F.count("*").alias("distinct_values"), F.max("rows").alias("top_count"))
    return columns.join(varied, "column_name", "left").select(
        F.lit(name).alias("feed"), "column_name", "records", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("top_count", F.lit(0)).alias("top_count"), "min_value", "max_value", "empty_texts", "max_length")


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of the order, customer and product feeds; every stored record counts."""
    return reduce(DataFrame.unionByName, [profile(feeds.read_table(spark, tables_dir, name), name) for name in PROFILED])


def _column_sql(table: str, field: StructField) -> str:
    c, text = field.name, isinstance(field.dataType, StringType)
    shown = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if isinstance(field.dataType, TimestampType) else "CAST({} AS VARCHAR)"
    return f"""
SELECT '{table}' AS feed, '{c}' AS column_name, count(*) AS records, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count({c}) AS n FROM {table} GROUP BY {c})), 0) AS top_count,
       {shown.format(f"min({c})")} AS min_value, {shown.format(f"max({c})")} AS max_value,
       {f"count(*) FILTER (WHERE {c} = '')" if text else "NULL"} AS empty_texts, {f"max(length({c}))" if text else "NULL"} AS max_length
FROM {table}"""


FEED_PROFILE_SQL = "\nUNION ALL".join(_column_sql(table, field) for table in PROFILED for field in feeds.SCHEMAS[table])
