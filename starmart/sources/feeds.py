"""Declared schemas and readers for the landed retail feeds.

Every feed is read with its declared schema instead of an inferred one, so a
drifted file fails at the scan rather than producing silently retyped columns.
The ``extract_sources`` job resolves every path before the first read and fails
early when a feed is missing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)

_LINEAGE = [
    StructField("run_date", DateType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("landed_at", TimestampType()),
]

ORDER_FEED = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("sales_amount", MONEY),
        *_LINEAGE,
    ]
)

CUSTOMER_FEED = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("email", StringType()),
        StructField("region", StringType()),
        StructField("is_vip", IntegerType()),
        *_LINEAGE,
    ]
)

PRODUCT_FEED = StructType(
    [
        StructField("product_id", LongType()),
        StructField("category", StringType()),
        StructField("unit_cost", MONEY),
        *_LINEAGE,
    ]
)

FILE_DROPS = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

LEGACY_KPIS = StructType(
    [
        StructField("kpi_id", LongType()),
        StructField("kpi_name", StringType()),
        StructField("grain", StringType()),
        StructField("period_date", DateType()),
        StructField("member", StringType()),
        StructField("value", DecimalType(18, 2)),
        StructField("reported_at", TimestampType()),
    ]
)

LEGACY_CELLS = StructType(
    [
        StructField("cell_id", LongType()),
        StructField("measure", StringType()),
        StructField("order_year", IntegerType()),
        StructField("order_qtr", IntegerType()),
        StructField("region", StringType()),
        StructField("vip", StringType()),
        StructField("value", DecimalType(18, 2)),
        StructField("reported_at", TimestampType()),
    ]
)

SCHEMAS = {
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "file_drops": FILE_DROPS,
    "legacy_kpis": LEGACY_KPIS,
    "legacy_cells": LEGACY_CELLS,
}

# Logical source names used by the daily load, mapped to their tables.
SOURCES = {"customer": "customer_feed", "product": "product_feed", "sales": "order_feed"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with the schema its files carry, to inspect drift."""
    return spark.read.parquet(table_path(tables_dir, name))


def orders_as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_as_stored(spark, tables_dir, "order_feed")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_feed")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_feed")


def file_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_drops")


def legacy_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_kpis")


def legacy_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_cells")


# Streams still read files this much older than the newest one; the default would skip those that land a week late.
FEED_RETENTION = "3650d"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def resolve_sources(spark: SparkSession, tables_dir: str, sources: dict[str, str] | None = None) -> dict[str, str]:
    """Map each source name to its path, failing before any read if one is missing."""
    sources = sources or SOURCES
    paths = {name: table_path(tables_dir, table) for name, table in sources.items()}
    missing = [f"{name} ({path})" for name, path in paths.items() if not _exists(spark, path)]
    if missing:
        raise FileNotFoundError("missing sources: " + ", ".join(missing))
    return paths


def extract_sources(spark: SparkSession, tables_dir: str, sources: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Load every source by name with its declared schema.

    All paths are resolved first, so a missing feed raises ``FileNotFoundError``
    before any of them is read.
    """
    sources = sources or SOURCES
    paths = resolve_sources(spark, tables_dir, sources)
    return {name: spark.read.schema(SCHEMAS[sources[name]]).parquet(path) for name, path in paths.items()}


def source_sizes(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per source: number of distinct source files and stored records.

    Each source is aggregated in one pass; the per-source rows are unioned.
    """
    parts = [
        df.agg(
            F.countDistinct("source_file").cast("long").alias("files"),
            F.count(F.lit(1)).cast("long").alias("records"),
        ).select(F.lit(name).alias("source"), "files", "records")
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
