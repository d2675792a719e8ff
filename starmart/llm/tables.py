"""Corpus tables and intermediate tables.

``keep`` writes an intermediate result to shared storage and reads it back.
That cuts the lineage, so a lost executor costs a re-read and not a
recomputation, and it leaves both sides of a later join as plain scans, which
adaptive execution can split when one key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return it as a scan of that folder."""
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
